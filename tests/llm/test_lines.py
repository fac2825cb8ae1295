from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_rows,
    assert_same_rows,
    with_conflicting_columns,
)
from tillbook.llm.lines import apply_bitmaps, keep_bitmaps


def reference_dedup(
    rows: list[tuple], min_documents: int, keep_first: bool
) -> list[tuple]:
    def get_dedup_key(line: str) -> bytes:
        return line.encode().strip().lower()

    distinct_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    doc_freq = Counter(
        k
        for _, text in distinct_rows
        for k in set(map(get_dedup_key, (text or "").split("\n")))
    )
    seen, cleaned_texts = set(), {}
    for doc_id, text in distinct_rows:
        retained_lines = []
        for line in (text or "").split("\n"):
            is_common = (
                get_dedup_key(line) and doc_freq[get_dedup_key(line)] >= min_documents
            )
            if not is_common or (keep_first and get_dedup_key(line) not in seen):
                retained_lines.append(line)
            seen.add(get_dedup_key(line))
        cleaned_texts[doc_id, text] = text and "\n".join(retained_lines)
    return [(row[0], cleaned_texts[row]) for row in rows]


@pytest.mark.parametrize("session", ["spark", "small_batches"])
@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(10, False), (10, True), (1, True)]
)
def test_line_dedup_matches_reference(request, session, min_documents, keep_first):
    rng = random.Random(1)
    lines = ["Menu", " MENU\r", "\x0bmenu\t"] * 15 + ["", " ", "É", "é", " menu"]
    lines += [f"line {n}" for n in range(40)]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 14)))) for n in range(120)
    ]
    rows += [rows[7], (None, "menu\nline 3\n"), *edge_case_rows()]
    docs = with_conflicting_columns(documents(request.getfixturevalue(session), rows))
    bitmaps = keep_bitmaps(docs, min_documents=min_documents, keep_first=keep_first)
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in reference_dedup(rows, min_documents, keep_first)
    ]
    assert_same_rows(apply_bitmaps(docs, bitmaps).collect(), expected)


def test_threshold_counts_documents_not_occurrences(small_batches):
    rows = [(n, "nine\n" * 5 + f"ten\nown {n}") for n in range(9)] + [(9, "TEN")]
    bitmaps = keep_bitmaps(documents(small_batches, rows + rows[:3])).collect()
    assert_same_rows(
        [(r.doc_id, r.n_lines, r.n_dropped, list(map(tuple, r.keep))) for r in bitmaps],
        [(n, 7, 1, [(0, 5), (6, 1)]) for n in range(9)] + [(9, 1, 1, [])],
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert apply_bitmaps(docs, keep_bitmaps(docs)).collect() == []
