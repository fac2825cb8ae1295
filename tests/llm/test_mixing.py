from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    edge_case_rows,
    assert_same_rows,
    with_conflicting_columns,
)
from tests.support.plans import get_query_plan
from tillbook.llm.mixing import (
    MixConfig,
    sample_mix,
    named_weights,
    plan_mix,
    round_robin_weights,
)
from tillbook.sources.tables import Tables, local_table

DOCS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS = round_robin_weights([5, 2, 1])


def generate_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = ["B"] * 4 + ["a"] * 300 + ["b"] * 60 + ["～"] * 50 + ["\U0001f600"] * 40
    sources += [None] * 30
    return [
        (n, "w\x0b" * rng.randint(1, 90), source) for n, source in enumerate(sources)
    ]


def reference_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    capped: dict = {}
    while True:
        remaining_budget = sizes.total() - sum(capped.values())
        uncapped_weight = sum(
            weights[source] for source in sources if source not in capped
        )
        targets = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sources
            if source not in capped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in targets
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def test_sources_reach_capped_targets_within_half_a_document(cluster_like):
    plan = plan_mix(
        local_table(cluster_like, generate_corpus(), DOCS_SCHEMA), WEIGHTS
    ).collect()
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in generate_corpus():
        sizes[source] += len(text.split())
    targets = reference_targets(sizes)
    assert targets["B"] == 3 * sizes["B"]
    for row in plan:
        sampled_sizes[row.source] += row.taken
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source], rel=1e-12)
        assert row.taken == row.copies * row.size
        assert row.copies <= 3 and row.copies - row.target // row.source_size in (0, 1)
    assert all(abs(sampled_sizes[source] - targets[source]) <= 45 for source in sizes)


def test_sample_depends_on_seed_not_row_order_or_partitioning(spark, cluster_like):
    docs = local_table(spark, generate_corpus(), DOCS_SCHEMA)
    baseline = plan_mix(docs, WEIGHTS).collect()
    shuffled_df = local_table(
        cluster_like, generate_corpus()[::-1], DOCS_SCHEMA
    ).repartition(5)
    assert_same_rows(plan_mix(shuffled_df, WEIGHTS).collect(), baseline)
    assert set(plan_mix(docs, WEIGHTS, MixConfig(seed=1)).collect()) != set(baseline)


def test_sample_has_exact_size_and_follows_inclusion_probabilities(spark):
    docs = spark.range(6_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(1 + id % 3)) AS text", "'web' AS source"
    )
    weights = named_weights({"web": 1})
    unit_size_plan = plan_mix(docs, weights, MixConfig(share=0.25, size=F.lit(1)))
    assert unit_size_plan.agg(F.sum("copies")).first()[0] == 1_500

    plan = plan_mix(docs, weights, MixConfig(share=0.8, preference=lambda size: size))
    rates = (
        plan.groupBy("size")
        .agg(F.avg("copies"), F.avg("inclusion"))
        .orderBy("size")
        .collect()
    )
    assert [row[2] for row in rates] == pytest.approx([0.36, 0.72, 1.0])
    assert [row[1] for row in rates] == pytest.approx([0.36, 0.72, 1.0], abs=0.03)


def test_plan_preserves_edge_case_rows_and_mix_excludes_unweighted_sources(spark):
    rows = [(*row, "web") for row in edge_case_rows()] + [
        (1, "a b", "spam"),
        (2, None, "silent"),
    ]
    docs = with_conflicting_columns(local_table(spark, rows, DOCS_SCHEMA))
    weights = named_weights({"web": 1, "silent": 1})
    config = MixConfig(share=5)
    plan = plan_mix(docs, weights, config)
    word_counts = [
        (doc_id, len(re.findall(r"[^ \t-\r]+", text or "")), source)
        for doc_id, text, source in rows
    ]
    expected = [
        (doc_id, size, 3 * size * (source == "web"))
        for doc_id, size, source in word_counts
    ]
    assert_same_rows(plan.select("doc_id", "size", "taken").collect(), expected)

    mixed_df = sample_mix(docs, weights, config)
    assert mixed_df.columns == [*docs.columns, "copy"]
    sampled_rows = [
        row for row, (*_, sampled_size) in zip(rows, expected) if sampled_size
    ]
    assert_same_rows(
        mixed_df.collect(),
        [
            (*row, *CONFLICTING_COLUMNS, copy)
            for row in sampled_rows
            for copy in (1, 2, 3)
        ],
    )


def planned_copies(docs, config: MixConfig) -> list[tuple]:
    plan = plan_mix(docs, WEIGHTS, config).collect()
    return [(row.doc_id, copy + 1) for row in plan for copy in range(row.copies)]


# With the second config, many documents have inclusion probability 1 and tie at rank 0.
@pytest.mark.parametrize(
    "rule", [MixConfig(seed=3), MixConfig(0.7, preference=lambda size: size**3)]
)
def test_sampled_copies_match_plan(cluster_like, rule):
    docs = local_table(cluster_like, generate_corpus(), DOCS_SCHEMA)
    mixed_df = sample_mix(docs, WEIGHTS, rule).select("doc_id", "copy")
    assert_same_rows(mixed_df.collect(), planned_copies(docs, rule))


def test_includes_all_duplicate_rows_at_sample_cutoff(spark):
    docs = local_table(spark, [(1, "a b", "web")] * 2, DOCS_SCHEMA)
    mixed_df = sample_mix(docs, WEIGHTS, MixConfig(share=0.5))
    assert_same_rows(mixed_df.collect(), [(1, "a b", "web", 1)] * 2)


def test_mixes_texts_without_shuffle(spark, sample_tables):
    docs = Tables(spark, sample_tables)["documents"]
    mixed_df = sample_mix(docs, WEIGHTS)
    query_plan = get_query_plan(mixed_df)
    assert (
        not re.search(r"\bExchange", query_plan)
        and query_plan.count("regexp_extract_all") == 1
    )
    assert_same_rows(
        mixed_df.select("doc_id", "copy").collect(), planned_copies(docs, MixConfig())
    )


def test_empty_input_returns_no_rows(spark):
    assert sample_mix(local_table(spark, [], DOCS_SCHEMA), WEIGHTS).collect() == []
    assert plan_mix(local_table(spark, [], DOCS_SCHEMA), WEIGHTS).collect() == []
