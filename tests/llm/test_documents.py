from __future__ import annotations

import pytest
from pyspark import TaskContext

from tests.llm.corpus import documents, edge_case_rows, generate_text, assert_same_rows
from tillbook.llm.documents import drop_documents, wrap_with_key, training_sample
from tillbook.llm.lines import keep_bitmaps
from tillbook.llm.simhash import near_duplicate_groups
from tillbook.llm.substrings import remove_repeated_substrings


@pytest.mark.parametrize(("n_rows", "size"), [(50_000, 30), (20, 30)])
def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, n_rows, size
):
    samples = [
        training_sample(spark.range(0, n_rows, 1, n), "id", size).collect()
        for n in (1, 7)
    ]
    assert len(samples[0]) == min(n_rows, size)
    assert_same_rows(*samples)


def test_drops_documents_above_broadcast_threshold(cluster_like, monkeypatch):
    monkeypatch.setattr("tillbook.llm.documents.MAX_BROADCAST_DOCUMENTS", 0)
    docs, docs_to_drop = (
        documents(cluster_like, rows)
        for rows in (edge_case_rows(), edge_case_rows()[7:])
    )
    assert_same_rows(
        drop_documents(docs, wrap_with_key(docs_to_drop)).collect(),
        edge_case_rows()[:7],
    )


@pytest.mark.parametrize(
    "apply", [keep_bitmaps, near_duplicate_groups, remove_repeated_substrings]
)
def test_results_are_unchanged_when_every_read_task_is_retried(spark, apply):
    def fail_after_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    docs = documents(
        spark,
        [
            (n, f"{generate_text(n % 9, 40)}\n{generate_text(99, 30)}")
            for n in range(30)
        ],
    )
    flaky_df = docs.mapInArrow(fail_after_first_attempt, docs.schema)
    assert_same_rows(apply(flaky_df).collect(), apply(docs).collect())
