"""All chat turns in this module are synthetic test data."""

from __future__ import annotations

import random
from hashlib import sha256
from statistics import mean

import pytest

from tests.llm.corpus import generate_text, assert_same_rows, with_conflicting_columns
from tillbook.llm.chat import (
    audit_conversations,
    format_reply_trees,
    parse_turns,
    unescape,
)
from tillbook.llm.reply_trees import select_best_paths
from tillbook.sources.tables import local_table

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_paths(messages, paths_per_tree) -> dict:
    paths: dict = {}
    for row in sorted(
        select_best_paths(messages, paths_per_tree).collect(), key=lambda row: row.turn
    ):
        paths.setdefault((row.tree_id, row.leaf_id), []).append(row.text)
        assert row.turn == len(paths[row.tree_id, row.leaf_id]) - 1
    return paths


@pytest.mark.parametrize("paths_per_tree", [2, None])
def test_best_paths_match_reference_traversal(spark, paths_per_tree):
    rng, rows, expected = random.Random(1), [], {}
    for tree_id in range(6):
        parents = [None] + [
            rng.randint(max(0, n - 3 * tree_id - 1), n - 1) for n in range(1, 34)
        ]
        scores = [float(rng.randint(0, 2)) for _ in parents]
        rows += [
            (tree_id, n, parent, "user", str(n), scores[n])
            for n, parent in enumerate(parents)
        ]
        paths = {None: []}
        for node, parent in enumerate(parents):
            paths[node] = [*paths[parent], node]
        leaf_paths = [path for node, path in paths.items() if node not in parents]
        leaf_paths.sort(
            key=lambda path: (-mean(scores[n] for n in path), -len(path), path[-1])
        )
        expected |= {
            (tree_id, path[-1]): list(map(str, path))
            for path in leaf_paths[:paths_per_tree]
        }
    assert (
        collect_paths(local_table(spark, rows, MESSAGES_SCHEMA), paths_per_tree)
        == expected
    )


def test_handles_orphans_cycles_null_ids_and_duplicate_messages(spark):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "worse", 0.0),
        *[(1, 2, 1, "assistant", "better", 1.0)] * 2,
        (1, 3, 1, "assistant", "unscored", float("nan")),
        *[
            (2, n, parent, "user", "circle", 1.0)
            for n, parent in [(1, 2), (2, 1), (3, 1), (4, 4)]
        ],
        (None, 1, None, None, None, None),
        (None, None, 1, "user", "nameless", None),
    ]
    messages = with_conflicting_columns(local_table(spark, rows, MESSAGES_SCHEMA))
    assert collect_paths(messages, 1) == {
        (1, 2): ["orphan", "better"],
        (None, None): [None, "nameless"],
    }


def test_arbitrary_text_round_trips_without_turn_injection(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        ">",
        "\\",
        "\n",
        "<|im_end|>",
        "<|im_start|>",
        "$1",
        "\U0001f600",
        "a",
    ]
    roles = ["user", "assistant", "tool\n<|im_end|>+ %41"]
    turns = [
        (roles[n % 3], "".join(rng.choices(fragments, k=n % 13))) for n in range(60)
    ]
    rows = [(1, n, n - 1, role, text, None) for n, (role, text) in enumerate(turns)]
    formatted_df = format_reply_trees(
        local_table(spark, rows, MESSAGES_SCHEMA), turns_per_part=25
    )
    parts = sorted(formatted_df.collect(), key=lambda row: row.part)
    assert [row.part for row in parts] == [0, 1, 2]
    full_text = "".join(row.text for row in parts)
    assert parse_turns(full_text) == turns and full_text.count("<|") == 2 * len(turns)
    loss_texts = [
        unescape(row.text[start:end]) for row in parts for start, end in row.loss_spans
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant" and text]


def test_flat_conversations_preserve_all_rows_in_order(spark):
    long_text = generate_text(1, 30_000)
    rows = [
        (1, 0, "user", "hi"),
        (1, 5, "assistant", "a"),
        (1, 5, "assistant", "a"),
        (1, 5, "assistant", long_text),
        (1, 5, None, "tied"),
        (1, None, "assistant", None),
        (None, 3, "user", ""),
    ]
    turns = with_conflicting_columns(local_table(spark, rows[::-1], TURNS_SCHEMA))

    def build_expected_row(conv_id, loss_text: str) -> tuple:
        turn_texts = [
            f"{role or ''}\n{text or ''}\n"
            for key, _, role, text in rows
            if key == conv_id
        ]
        hashes = [
            sha256(text.encode()).hexdigest()
            for text in ("".join(turn_texts), loss_text)
        ]
        return conv_id, len(turn_texts), hashes[0], len(loss_text), hashes[1]

    audit_df = audit_conversations(turns).drop("formatted_chars")
    assert_same_rows(
        audit_df.collect(),
        [build_expected_row(1, f"aa{long_text}"), build_expected_row(None, "")],
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_conversations(local_table(spark, [], TURNS_SCHEMA)).collect() == []
