"""All credentials in these tests are fake and grant no access."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    assert_same_rows,
    with_conflicting_columns,
)
from tillbook.llm.markov import fit_randomness_model
from tillbook.llm.queries import secret_spans
from tillbook.llm.secrets import bootstrap_samples, scan_secrets
from tillbook.sources.tables import Tables

ASSIGNMENT = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PATTERNS = [
    ("assign", ASSIGNMENT, 8),
    ("access", "(AKIA[A-Z0-9]+)", 16),
    ("hex", "([0-9a-f]+)", 32),
]


@pytest.fixture(scope="module")
def model(spark, sample_tables):
    return fit_randomness_model(
        bootstrap_samples(Tables(spark, sample_tables)["documents"])
    )


def reference_findings(text: str | None) -> list[tuple]:
    findings = [
        (kind, *match.span(1))
        for kind, pattern, min_length in PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def test_pattern_findings_match_reference(spark, model):
    rng = random.Random(1)
    fragments = [
        "Token=",
        'API_KEY" : "',
        "passwd:",
        "ſecret=",
        "AKIA",
        "EXAMPLE0",
        "0123abcd" * 2,
    ]
    fragments += ["x", "7", " ", "\n", "\U0001f600", "=", "'"]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 60))) for n in range(600)
    ] + edge_case_rows()
    rows.append((700, "é token = example-value " * 5_000))
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "secrets", F.lit(1)
    )
    scanned_rows = scan_secrets(docs, model).collect()
    expected = [(doc_id, reference_findings(text)) for doc_id, text in rows]
    assert {kind for _, findings in expected for kind, *_ in findings} == {
        "assign",
        "access",
        "hex",
    }
    pattern_findings = [
        (r.doc_id, [s[:] for s in r.secrets if s.kind != "random"])
        for r in scanned_rows
    ]
    assert_same_rows(pattern_findings, expected)


def test_flags_held_out_keys_but_not_real_identifiers(spark, model):
    rng = random.Random(1)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += [
        string.ascii_uppercase + string.digits,
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets * 100
    ]
    modules = (F, pytest, type(spark), type(spark.range(1)), random, re, string)
    identifiers = {
        name for module in modules for name in dir(module) if len(name) >= 20
    }
    identifiers |= {
        "internationalization",
        "Donaudampfschifffahrtsgesellschaft",
        "-" * 40,
        "1" * 25,
    }
    docs = documents(
        spark, [(1, key) for key in keys] + [(0, name) for name in identifiers]
    )
    detection_rates = (
        scan_secrets(docs, model)
        .groupBy("doc_id")
        .agg(F.avg(F.sign(F.size("secrets"))))
    )
    assert len(identifiers) > 30
    assert dict(detection_rates.collect()) == pytest.approx({0: 0.0, 1: 1.0}, abs=0.03)


def test_model_only_adds_spans_not_covered_by_patterns(spark, model):
    key = "q7Zp2LxV9mKd4RtB8wYc1NhG"
    [row] = scan_secrets(
        documents(spark, [(1, f"é {key} token={key}.{key}")]), model
    ).collect()
    assert row.secrets == [("random", 2, 26), ("assign", 33, 82)]


def test_secret_spans_reports_full_matches_and_filters_assignments_by_value(
    spark, tmp_path
):
    text = (
        f'\U0001f600 Token = "{"0123abcd" * 4}" password=short secret:AKIAEXAMPLE00000'
    )
    documents(spark, [(1, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:43,hex:11:43,assign:60:83,access:67:83"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert secret_spans(spark, str(tmp_path)).collect() == [
        (1, 2, 1, 1, digest, spans, 0)
    ]


def test_scan_plan_has_no_python_udf_or_shuffle(spark, model, sample_tables, capsys):
    scan_secrets(Tables(spark, sample_tables)["documents"], model).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_empty_input_returns_no_rows_and_neutral_model(spark):
    docs = documents(spark, [])
    neutral_model = fit_randomness_model(bootstrap_samples(docs))
    assert not any(neutral_model.log_ratios)
    assert scan_secrets(docs, neutral_model).collect() == []
