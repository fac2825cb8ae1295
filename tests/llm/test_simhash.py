from __future__ import annotations

import random

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_rows,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)
from tillbook.llm import gray_index
from tillbook.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tillbook.sources.tables import local_table


def signed(code: int) -> int:
    return code - (code >> 63 << 64)


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(num_nodes: int, edges) -> list[frozenset]:
    components = [frozenset([node]) for node in range(num_nodes)]
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components = [
                merged if node in merged else component
                for node, component in enumerate(components)
            ]
    return components


def reference_hamming_clusters(codes: list[int], max_distance: int) -> list[frozenset]:
    pairs = ((a, b) for a in range(len(codes)) for b in range(a))
    edges = (
        (a, b) for a, b in pairs if (codes[a] ^ codes[b]).bit_count() <= max_distance
    )
    return reference_components(len(codes), edges)


@pytest.mark.parametrize(
    ("distance", "page_size", "lead_blocks"),
    [(4, 4096, 1), (4, 16, 1), (4, 200, 2), (2, 200, 3), (7, 100, 1), (0, 100, 1)],
)
def test_index_connected_components_match_brute_force(
    spark, monkeypatch, distance, page_size, lead_blocks
):
    rng = random.Random(distance)

    def flip_random_bits(code: int, num_bits: int) -> int:
        return code ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    codes = [0, 2**64 - 1] + [rng.getrandbits(64) for _ in range(300)]
    codes += [flip_random_bits(code, distance + n % 2) for n, code in enumerate(codes)]
    codes += [flip_random_bits(codes[5], rng.randint(1, 6)) for _ in range(300)]
    codes = list(set(codes))
    monkeypatch.setattr(gray_index, "_lead_blocks", lambda *_: lead_blocks)
    codes_df = local_table(spark, enumerate(map(signed, codes)), "id long, code long")
    edges = gray_index.find_hamming_edges(codes_df, distance, page_size).collect()
    assert reference_components(len(codes), edges) == reference_hamming_clusters(
        codes, distance
    )


def generate_corpus() -> list[tuple]:
    words = generate_text(1, 600).split()
    near_duplicates = [
        (n, " ".join(["edit"] * 2 * n + words[2 * n :])) for n in range(12)
    ]
    whitespace_variants = [
        (100 + n, generate_text(2, 50).replace(" ", "\t ", n).title())
        for n in range(30)
    ]
    short_docs = [
        (200, "One"),
        (201, "one two THREE"),
        (202, "a b c d"),
        (203, "É"),
        (204, "é"),
    ]
    return near_duplicates + whitespace_variants + short_docs + edge_case_rows()


def reference_duplicate_groups() -> list[tuple]:
    rows = generate_corpus()
    codes = [reference_fingerprint(text) for _, text in rows]
    canonical_rows = [
        min((rows[n] for n in members), key=lambda row: (row[0] is None, row[0]))
        for members in reference_hamming_clusters(codes, 4)
    ]
    return list(zip(rows, codes, canonical_rows))


def test_near_duplicate_groups_match_brute_force(cluster_like):
    groups_df = near_duplicate_groups(
        with_conflicting_columns(documents(cluster_like, generate_corpus()))
    )
    expected = [
        (row[0], signed(code), canonical[0])
        for row, code, canonical in reference_duplicate_groups()
    ]
    assert len({code for _, code, component_id in expected if component_id == 0}) > 1
    assert_same_rows(
        groups_df.select("doc_id", "fingerprint", "component_id").collect(), expected
    )


def test_keeps_exactly_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, generate_corpus()))
    )
    assert_same_rows(
        deduplicated_df.collect(),
        {
            (*canonical, *CONFLICTING_COLUMNS)
            for *_, canonical in reference_duplicate_groups()
        },
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
