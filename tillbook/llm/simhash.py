"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the search, so any number of exact duplicates costs one index
entry. Edges between distinct fingerprints are then clustered into connected components.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillbook.llm.documents import (
    DOC_KEY_COLUMNS,
    drop_documents,
    key_to_doc_id,
    key_columns,
    wrap_with_key,
)
from tillbook.llm.gray_index import find_hamming_edges
from tillbook.llm.texts import (
    counts_to_offsets,
    map_text_blocks,
    concat_ranges,
    split_words,
)
from tillbook.operators.components import connected_components
from tillbook.operators.joins import prepare_for_skew_join
from tillbook.sources.scratch import materialize, workspace

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of ``text``: the bits set in over half of its XXH64 shingle hashes.

    Shingles are word n-grams, ASCII-lowercased and joined by spaces; every occurrence counts. A
    text shorter than ``shingle_words`` is a single shingle, and one with no words hashes to 0.
    """
    return map_text_blocks(partial(_compute_fingerprints, shingle_words), "long")


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and the document key for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``component_id`` is the lowest id in the connected component, or null if all its ids are null.
    Null and empty texts have fingerprint 0 and are clustered like any other. Unconnected rows that
    share an id stay in separate clusters, which may then have the same ``component_id``. Other
    columns are ignored, and empty input produces an empty result.
    """
    clusters = _with_cluster_leaders(docs, shingle_words, max_distance)
    component_id = key_to_doc_id(F.col("leader.doc_key")).alias("component_id")
    return clusters.select("doc_id", "fingerprint", component_id, *DOC_KEY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the lowest id, unchanged, from each of the ``near_duplicate_groups``.

    Ties are broken by a hash of the text, then by a hash of the whole row.
    """
    clusters = _with_cluster_leaders(docs, shingle_words, max_distance)
    is_leader = (F.struct(*DOC_KEY_COLUMNS) == F.col("leader")).alias("leads")
    duplicate_keys = materialize(
        clusters.groupBy(*DOC_KEY_COLUMNS, is_leader)
        .count()
        .filter("NOT leads OR count > 1")
    )
    unique_docs = drop_documents(docs, duplicate_keys)
    duplicate_leaders = duplicate_keys.filter("leads")
    if duplicate_leaders.isEmpty():
        return unique_docs
    tied_docs = wrap_with_key(docs).join(
        duplicate_leaders, DOC_KEY_COLUMNS, "left_semi"
    )
    representative = F.min_by("doc", F.xxhash64(F.to_json("doc"))).alias("doc")
    return unique_docs.union(
        tied_docs.groupBy(F.struct(*DOC_KEY_COLUMNS))
        .agg(representative)
        .select("doc.*")
    )


def _with_cluster_leaders(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint and ``leader``, the lowest key in its connected component."""
    if shingle_words < 1 or not 0 <= max_distance <= 32:
        raise ValueError(
            "shingle_words must be at least 1, and max_distance from 0 to 32."
        )
    fingerprints = docs.select(
        "doc_id", fingerprint(shingle_words).alias("fingerprint"), *key_columns()
    )
    fingerprints = materialize(fingerprints)
    with workspace(docs.sparkSession) as scratch_dir:
        distinct = fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("leader"),
            F.count("*").alias("rows"),
        )
        distinct = materialize(distinct, scratch_dir)
        codes = distinct.selectExpr("fingerprint AS id", "fingerprint AS code")
        components = connected_components(find_hamming_edges(codes, max_distance))
        members = (
            distinct.join(
                components.toDF("fingerprint", "component"), "fingerprint", "left"
            )
            .filter("rows > 1 OR component IS NOT NULL")
            .withColumn("component", F.coalesce("component", "fingerprint"))
        )
        component_leaders = members.groupBy("component").agg(
            F.min("leader").alias("leader")
        )
        leaders = members.drop("leader").join(
            prepare_for_skew_join(component_leaders), "component"
        )
        leaders = materialize(leaders.select("fingerprint", "leader"))
    clusters = fingerprints.join(leaders, "fingerprint", "left")
    return clusters.withColumn(
        "leader", F.coalesce("leader", F.struct(*DOC_KEY_COLUMNS))
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    hashes, n_shingles = _shingle_hashes(texts, shingle_words)
    histogram_starts = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    majority_bits = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        histograms = np.bincount(histogram_starts + byte, minlength=256 * len(texts))
        majority_bits.append(
            2 * (histograms.reshape(-1, 256) @ _BYTE_TO_BITS) > n_shingles[:, None]
        )
    return pa.array(np.packbits(np.hstack(majority_bits)).view(np.int64))


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes and the number of shingles per text."""
    words, text_indices = split_words(pc.ascii_lower(texts))
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
    joined = joined[0].as_buffer().to_pybytes()
    word_starts = counts_to_offsets(pc.binary_length(words).to_numpy() + 1)

    n_words = np.bincount(text_indices, minlength=len(texts))
    widths = n_words.clip(1, shingle_words)
    n_shingles = n_words - widths + 1
    first_word_indices = concat_ranges(counts_to_offsets(n_words)[:-1], n_shingles)
    starts = word_starts[first_word_indices]
    ends = word_starts[first_word_indices + np.repeat(widths, n_shingles)] - 1
    hashes = (
        xxh64_intdigest(joined[start:end], _SEED)
        for start, end in zip(starts.data, ends.data)
    )
    return np.fromiter(hashes, np.uint64, len(starts)), n_shingles
