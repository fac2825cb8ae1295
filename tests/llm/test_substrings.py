from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)
from tillbook.llm.collection_bwt import SuffixIndex, task_files
from tillbook.llm.pieces import get_bytes_and_offsets, chunk_texts
from tillbook.llm.substrings import remove_repeated_substrings


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        data, removed_spans = (row[1] or "").encode(), []
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                span_start = (
                    removed_spans.pop()[0]
                    if removed_spans and removed_spans[-1][1] >= start
                    else start
                )
                removed_spans.append((span_start, start + window))
            seen.add(data[start : start + window])
        boundaries = [
            0,
            *(offset for span in removed_spans for offset in span),
            len(data),
        ]
        retained_bytes = b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        results[row] = (row[0], len(data), removed_spans, retained_bytes)
    return [results[row] for row in rows]


def run_substring_dedup(docs, **options) -> list[tuple]:
    rows = remove_repeated_substrings(docs, **options).collect()
    return [
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    ]


@pytest.mark.parametrize("seed", range(40))
def test_suffix_index_matches_naive_suffix_sort(tmp_path, seed):
    rng = random.Random(seed)
    alphabet = [0, 255, 7, 97, 98][: rng.randint(1, 5)]
    strings = [bytes(rng.choices(alphabet, k=rng.randint(0, 14))) for _ in range(12)]
    depth = rng.choice([1, 3, 5, 300])
    chunk_rows = rng.choice([1, 7, 1000])
    suffixes = sorted(
        (s[pos:], n, pos) for n, s in enumerate(strings) for pos in range(len(s) + 1)
    )
    texts = [text for text, *_ in suffixes]
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), depth)
        for pair in zip([b"", *texts], texts)
    ]
    expected_bwt = [strings[n][pos - 1] if pos else 0 for _, n, pos in suffixes]

    with task_files(str(tmp_path)) as files:
        index = SuffixIndex(
            *get_bytes_and_offsets(pa.array(strings)), depth, files, chunk_rows
        )
        bwt, lcp = (np.concatenate(parts).tolist() for parts in zip(*index.rows()))
        repeats = list(zip(*index.repeats()))
    assert lcp == expected_lcp
    assert sorted(zip(texts, bwt)) == sorted(zip(texts, expected_bwt))
    repeated_prefixes = {
        text[:depth] for text, length in zip(texts, expected_lcp) if length == depth
    }
    expected_positions = {
        (n, pos) for text, n, pos in suffixes if text[:depth] in repeated_prefixes
    }
    assert {repeat[1:] for repeat in repeats} == expected_positions
    assert len(
        {(group_id, strings[n][pos : pos + depth]) for group_id, n, pos in repeats}
    ) == len(repeated_prefixes)
    assert len({group_id for group_id, *_ in repeats}) == len(repeated_prefixes)
    assert list(tmp_path.iterdir()) == []


def test_chunking_is_independent_of_position_in_batch():
    text = generate_text(1, 20_000)
    standalone_chunks = chunk_texts(*get_bytes_and_offsets(pa.array([text])), 100, 33)
    batched_chunks = chunk_texts(
        *get_bytes_and_offsets(pa.array(["", "x" * 777, text, "y" * 50])), 100, 33
    )
    batched_chunks = batched_chunks.select(batched_chunks.owners == 2)
    assert batched_chunks.anchors.tolist() == standalone_chunks.anchors.tolist()
    assert (
        (batched_chunks.starts - 777).tolist()
        == standalone_chunks.starts.tolist()
        == [0, *standalone_chunks.ends[:-1]]
    )
    assert standalone_chunks.ends[-1] == len(text.encode()) - 99


def test_dedup_handles_duplicates_shared_passages_overlaps_and_edge_cases(spark):
    passage = generate_text(1, 200).encode("ascii", "ignore").decode()
    rows = [
        (5, f"{generate_text(2, 60)} {passage} {generate_text(3, 60)}"),
        (3, f"{generate_text(4, 30)}|{passage[:400]}"),
        (7, f"#{passage[500:600]}#{passage[700:799]}#"),
        (8, passage[:100] + passage[300:400]),
        (9, "ab" * 300),
        (10, "x" * 100),
        (11, "x" * 99),
        (12, "0123456789" * 6),
        (13, "0123456789" * 6),
        (14, "0123456789" * 10),
        (15, "ä" + "中" * 40),
        (16, "Ĥ" + "中" * 40),
        *[(100 + n, generate_text(5, 100)) for n in range(20)],
        *edge_case_rows(),
    ]
    assert_same_rows(
        run_substring_dedup(with_conflicting_columns(documents(spark, rows))),
        reference_substring_dedup(rows, 100),
    )


@pytest.mark.parametrize(
    ("window", "max_group"), [(12, 3), (12, 10_000), (1, 1), (100, 5)]
)
def test_splitting_skewed_anchors_preserves_results(spark, window, max_group):
    rng = random.Random(window)
    shared_text = generate_text(1, 16)
    noise = ["".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(120)]
    rows = [(n, noise[n] + shared_text + noise[-n]) for n in range(120)]
    actual = run_substring_dedup(
        documents(spark, rows), window=window, max_group=max_group
    )
    assert_same_rows(actual, reference_substring_dedup(rows, window))


def test_groups_spanning_batches_are_fully_indexed(small_batches):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices("ab", k=30))) for n in range(40)]
    actual = run_substring_dedup(
        documents(small_batches, rows), window=9, index_pieces=10
    )
    assert_same_rows(actual, reference_substring_dedup(rows, 9))


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(documents(spark, [])) == []
