from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_rows,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)
from tillbook.llm.decontamination import (
    LeakConfig,
    _build_seed_index,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tillbook.llm.texts import tokenize
from tillbook.llm.tiling import greedy_string_tiling
from tillbook.sources.tables import local_table

ITEMS = [(n, generate_text(100 + n, 40)) for n in range(4)]
WORDS = ITEMS[0][1].split()


def create_benchmark_df(spark, items):
    return local_table(spark, items, "item_id long, text string")


def reference_tiles(item: list, doc: list, min_length: int) -> list[tuple]:
    item, doc, tiles = [*item, "item ends"], [*doc, "document ends"], []
    while True:
        matches = [
            (
                -next(n for n, (a, b) in enumerate(zip(item[i:], doc[j:])) if a != b),
                i,
                j,
            )
            for i in range(len(item))
            for j in range(len(doc))
        ]
        neg_length, i, j = min(matches)
        if (length := -neg_length) < min_length:
            return tiles
        tiles.append((i, j, length))
        item[i : i + length], doc[j : j + length] = ["item tile"] * length, [
            "doc tile"
        ] * length


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 2), max_size=25)] * 2, st.integers(1, 4))
def test_tiles_match_brute_force_search(item, doc, min_length):
    tiles = greedy_string_tiling(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_length
    )
    assert tiles == reference_tiles(item, doc, min_length)


@pytest.mark.parametrize("rule", [LeakConfig(), LeakConfig(block_bytes=300)])
def test_detects_full_reordered_and_half_items_but_not_lower_coverage(spark, rule):
    rows = [
        (1, f"{generate_text(1, 20_000)} {ITEMS[0][1]}"),
        (
            2,
            " pause ".join(
                " ".join(WORDS[start : start + 10]) for start in (30, 10, 0, 20)
            ),
        ),
        (3, "Question:" + "’,\n".join(WORDS).upper()),
        (4, " ".join(WORDS[:20])),
        (5, " pause ".join([" ".join(WORDS[:19])] * 3)),
        (6, " ".join(reversed(WORDS))),
        (7, f"{ITEMS[3][1]} {ITEMS[1][1]}"),
        (8, generate_text(8, 5_000)),
    ]
    leaks = find_leaks(documents(spark, rows), create_benchmark_df(spark, ITEMS), rule)
    assert_same_rows(
        leaks.selectExpr("doc_id", "item_id", "coverage", "size(tiles)").collect(),
        [(1, 0, 1.0, 1), (2, 0, 1.0, 4), (3, 0, 1.0, 1), (4, 0, 0.5, 1)]
        + [(7, 1, 1.0, 1), (7, 3, 1.0, 1)],
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    edge_case_items = [
        *ITEMS,
        ITEMS[1],
        (None, ITEMS[2][1]),
        (5, None),
        (6, ""),
        (7, "the"),
    ]
    benchmark_df = with_conflicting_columns(create_benchmark_df(spark, edge_case_items))
    contaminated_rows = [
        (None, ITEMS[2][1]),
        (9006, ITEMS[1][1]),
        *[(3, f"{ITEMS[3][1]} {ITEMS[1][1]}")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, edge_case_rows() + contaminated_rows)
    )
    assert_same_rows(
        flag_contaminated(docs, benchmark_df)
        .select("doc_id", "n_items", "item_id")
        .collect(),
        [(doc_id, 0, None) for doc_id, _ in edge_case_rows()]
        + [(None, 2, None), (9006, 1, 1), (3, 2, 1), (3, 2, 1)],
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark_df).collect(),
        [(*row, *CONFLICTING_COLUMNS) for row in edge_case_rows()],
    )


def test_handles_empty_tables(spark):
    assert (
        flag_contaminated(
            documents(spark, []), create_benchmark_df(spark, ITEMS)
        ).collect()
        == []
    )
    flagged_df = flag_contaminated(
        documents(spark, ITEMS), create_benchmark_df(spark, [])
    )
    assert [row.contaminated for row in flagged_df.collect()] == [False] * len(ITEMS)


def test_phrase_shared_by_all_items_does_not_cause_join_fanout():
    phrase = "Which of the following is true?"
    items = tokenize(
        pa.array([f"{phrase} {generate_text(n, 20)}" for n in range(1_000)])
    )
    index, _ = _build_seed_index(items, LeakConfig())
    [(_, _, seeds)] = index.probe(tokenize(pa.array([phrase])))
    assert len(seeds) == len(index.join(seeds)[0]) == 3


@pytest.mark.parametrize("n_with_phrase", [0, 25])
def test_seed_index_finds_all_pairs_and_tiles(spark, n_with_phrase):
    rng = random.Random(1)
    items = [rng.choices("abcd", k=rng.randint(3, 12)) for _ in range(15)]
    docs = [rng.choices("abcde", k=rng.randint(0, 40)) for _ in range(30)]
    items += [[*"vwxyz", *rng.choices("abcd", k=n % 14)] for n in range(n_with_phrase)]
    docs += [[*doc, *"vwxyz"[n % 3 :]] for n, doc in enumerate(docs[:n_with_phrase])]
    expected = [
        (doc_id, item_id, tiles)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        for tiles in [reference_tiles(item, doc, 3)]
        if 2 * sum(length for *_, length in tiles) >= len(item)
    ]
    leaks = find_leaks(
        documents(spark, enumerate(map(" ".join, docs))),
        create_benchmark_df(spark, enumerate(map(" ".join, items))),
        LeakConfig(min_tile=3),
    )
    assert len(expected) > 50
    assert_same_rows(
        [(r.doc_id, r.item_id, list(map(tuple, r.tiles))) for r in leaks.collect()],
        expected,
    )
