from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    edge_case_rows,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)
from tillbook.llm.label_model import fit_label_model
from tillbook.llm.quality import assess_quality, drop_low_quality
from tillbook.sources.tables import Tables

WORD = re.compile(r"[^ \t-\r]+")


def reference_signals(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "A",
        "#<",
        "\U0001f600",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 90))) for n in range(400)
    ] + edge_case_rows()
    assessed_rows = assess_quality(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert_same_rows(
        [(row.doc_id, *row.signals[:5]) for row in assessed_rows],
        [(doc_id, *reference_signals(text)) for doc_id, text in rows],
    )


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(1)
    accuracies = {"a": 0.95, "b": 0.85, "c": 0.7, "d": 0.55}
    true_labels = rng.choice([1, -1], 40_000, p=[0.7, 0.3])
    votes_by_rule = {
        rule: true_labels
        * rng.choice(
            [1, -1, 0], len(true_labels), p=[0.8 * accuracy, 0.8 * (1 - accuracy), 0.2]
        )
        for rule, accuracy in accuracies.items()
    }
    vote_cols = {rule: F.col(rule) for rule in votes_by_rule}
    model = fit_label_model(spark.createDataFrame(pa.table(votes_by_rule)), vote_cols)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_drops_low_quality_documents_but_tolerates_one_negative_vote(spark):
    clean_rows = [(n, generate_text(n, 50 + n)) for n in range(40)] + [
        (50, generate_text(50, 90).upper())
    ]
    # Generate synthetic low-quality documents by corrupting clean text.
    low_quality_rows = [
        (60 + n, sep.join(generate_text(n, 90).split()))
        for n, sep in enumerate(["### ", "$$$ "] * 3)
    ]
    low_quality_rows += [
        (70, generate_text(70, 49)),
        (71, f"{generate_text(71, 30)} " * 3),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + low_quality_rows + edge_case_rows())
    )
    expected = clean_rows + [
        row for row in edge_case_rows() if reference_signals(row[1])[0] >= 50
    ]
    assert_same_rows(
        drop_low_quality(docs).collect(),
        [(*row, *CONFLICTING_COLUMNS) for row in expected],
    )
    accepted_df = assess_quality(docs).filter("kept").select("doc_id")
    assert_same_rows(accepted_df.collect(), [row[:1] for row in expected])


def test_repetition_threshold_allows_exactly_half_of_words(spark):
    rows = [
        (n, f"{generate_text(1, 20)} {generate_text(2, 40 - n)} {generate_text(1, 20)}")
        for n in (0, 1)
    ]
    assessed_df = assess_quality(documents(spark, rows)).select("doc_id", "base_failed")
    assert_same_rows(assessed_df.collect(), [(0, False), (1, True)])


def test_predictions_match_held_out_labels(spark, large_tables):
    tables = Tables(spark, large_tables)
    assessed_df = assess_quality(tables["documents"]).filter("NOT base_failed")
    by_label = assessed_df.join(tables["labels"], "doc_id").groupBy("quality")
    acceptance_rates = by_label.agg(F.expr("avg(int(kept))"))
    assert dict(acceptance_rates.collect()) == pytest.approx({0: 0.0, 1: 1.0}, abs=0.01)


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).collect() == []
