"""Format reply tree paths as training conversations with a loss mask.

Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. To prevent special token
injection, text is escaped by adding a backslash wherever ``<`` is followed by zero or more
backslashes and ``|``. Escaping is reversible and leaves all other text unchanged. Roles are
percent-encoded.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.documents import text_or_empty
from tillbook.llm.expressions import running
from tillbook.llm.reply_trees import as_reply_trees, select_best_paths

START, END = "<|im_start|>", "<|im_end|>"

_PATH_KEY = ["tree_id", "leaf_id"]
_TURN_PATTERN = re.compile(
    f"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL
)
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGESTS_PER_BATCH = 10_000


def format_reply_trees(
    messages: DataFrame,
    *,
    paths_per_tree: int | None = 1,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 1_024,
) -> DataFrame:
    """Format each best path as a conversation. See ``select_best_paths`` for input and edge cases.

    Returns ``tree_id``, ``leaf_id``, ``path_score``, ``part``, ``text`` and ``loss_spans``: the
    code point ranges (``start``, exclusive ``end``) of messages from ``trained_roles``.
    Conversations longer than ``turns_per_part`` are split across rows, so row size does not grow
    with thread length. Concatenate ``text`` in ``part`` order to reconstruct the conversation.
    Null roles and texts are rendered as empty strings.
    """
    header = F.concat(F.lit(START), F.url_encode(text_or_empty("role")), F.lit("\n"))
    body = F.regexp_replace(text_or_empty(), r"<(\\*+)\|", r"<\\$1|")
    turn = F.struct(
        "turn",
        F.concat(header, body, F.lit(f"{END}\n")).alias("written"),
        F.when(F.col("role").isin(*trained_roles), F.length(body)).alias(
            "trained_chars"
        ),
    )
    parts = (
        select_best_paths(messages, paths_per_tree)
        .groupBy(
            *_PATH_KEY, "path_score", F.expr(f"turn DIV {turns_per_part}").alias("part")
        )
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )
    return parts.select(
        *_PATH_KEY,
        "path_score",
        "part",
        F.array_join("turns.written", "").alias("text"),
        _loss_spans(F.col("turns")).alias("loss_spans"),
    )


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation, or one part of it, into the original (role, text) pairs."""
    return [
        (unquote_plus(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute digests of the model input and training targets.

    Returns one row per ``tree_id`` and ``leaf_id`` with ``n_turns``; ``turns_sha256`` over each
    turn's newline-terminated role and text; ``loss_chars`` and ``loss_sha256`` over the unescaped
    text in the loss spans; and ``formatted_chars``. Each conversation is hashed incrementally in
    ``part`` order.
    """
    schema = StructType(
        [*formatted.select(*_PATH_KEY).schema, *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            dict(zip(arrow_schema.names, (*path_key, *_digest(path_parts))))
            for path_key, path_parts in groupby(parts, itemgetter(*_PATH_KEY))
        )
        while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    sorted_parts = formatted.repartition(*_PATH_KEY).sortWithinPartitions(
        *_PATH_KEY, "part"
    )
    return sorted_parts.mapInArrow(digest_partition, schema)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Convert flat conversations to reply trees, format them and return digests per ``conv_id``."""
    digests = digest_conversations(format_reply_trees(as_reply_trees(turns)))
    return digests.withColumnRenamed("tree_id", "conv_id").drop("leaf_id")


def _loss_spans(turns: Column) -> Column:
    def build_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(f"{END}\n")
        return F.struct((end - turn["trained_chars"]).alias("start"), end.alias("end"))

    turn_ends = running(F.transform(turns, lambda turn: F.length(turn["written"])))
    return F.filter(
        F.zip_with(turns, turn_ends, build_span), lambda s: s["start"] < s["end"]
    )


def _digest(parts: Iterable[dict]) -> tuple[int, str, int, str, int]:
    n_turns = loss_chars = formatted_chars = 0
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
