from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)
from tillbook.llm.alignment import GAP, MATCH, MISMATCH, align
from tillbook.llm.license_templates import TEMPLATES, Template
from tillbook.llm.licenses import scan_licenses

LICENSE_TEXTS = [re.sub("[{}]", "", template.text).strip() for template in TEMPLATES]
MIT = LICENSE_TEXTS[0]


def scan(spark, texts, **options) -> list:
    rows = scan_licenses(documents(spark, enumerate(texts)), **options).collect()
    return [row.matches for row in sorted(rows)]


@settings(max_examples=300, deadline=None, database=None)
@given(
    *[st.lists(st.integers(0, 3), min_size=1, max_size=15)] * 2,
    st.integers(-6, 6),
    st.integers(0, 6),
)
def test_alignment_score_matches_reference_dp_table(
    template, text, band_start, band_width
):
    scores: dict = {}
    for i, token in enumerate(template):
        for j in range(
            max(0, i + band_start), min(len(text), i + band_start + band_width + 1)
        ):
            diagonal_score = scores.get((i - 1, j - 1), 0) + (
                MATCH if token == text[j] else MISMATCH
            )
            gap_score = max(scores.get((i - 1, j), 0), scores.get((i, j - 1), 0)) + GAP
            scores[i, j] = max(0, diagonal_score, gap_score)
    alignment = align(
        np.array(template), np.array(text), band_start, band_start + band_width
    )
    assert alignment.score == max(scores.values(), default=0)
    assert [template[i] for i in alignment.template_places] == [
        text[j] for j in alignment.text_places
    ]


def test_detects_each_template_with_correct_id_and_span(spark):
    texts = [
        f"\U0001f600 {generate_text(n, 50)}\n{license_text}\n{generate_text(-n, 30)}"
        for n, license_text in enumerate(LICENSE_TEXTS)
    ]
    for template, license_text, text, [match] in zip(
        TEMPLATES, LICENSE_TEXTS, texts, scan(spark, texts)
    ):
        assert (match.license_id, match.coverage) == (template.license_id, 1.0)
        assert text[match.start : match.end] == license_text.rstrip("./")


def test_edits_reduce_coverage_and_fragments_do_not_match(spark):
    edited_text = MIT.replace(
        "AUTHORS OR COPYRIGHT HOLDERS", "Example Bicycles and all its seven heirs"
    )
    commented_text = "\n# ".join(
        edited_text.replace("merge, publish,", "").lower().split()
    )
    [match], fragment_matches = scan(spark, [commented_text, MIT[: len(MIT) // 2]])
    assert match.license_id == "MIT" and 0.9 < match.coverage < 1
    assert fragment_matches == []


def test_similar_license_notices_do_not_match(spark):
    texts = [
        "Released under the BSD License.",
        "Licensed under the Apache License, Version 2.1",
        "Licensed under CC BY-XY 4.0.",
        "All other rights reserved",
    ]
    assert scan(spark, texts) == [[]] * len(texts)


def test_reports_every_occurrence_in_long_text(spark):
    text = f"{MIT} {MIT} {generate_text(1, 30_000)}" + " All rights reserved." * 3
    [matches] = scan(spark, [text])
    assert [m.license_id for m in matches] == ["MIT"] * 2 + [
        "LicenseRef-All-Rights-Reserved"
    ] * 3
    assert matches[-1].end == len(text) - 1


def test_breaks_ties_by_template_order(spark):
    tied_templates = [
        Template("second-by-name", "free for all"),
        Template("first-by-name", "free for all"),
    ]
    [[match]] = scan(spark, ["Free for all!"], templates=tied_templates)
    assert match.license_id == "second-by-name"
    with pytest.raises(ValueError, match="at least 3 tokens"):
        scan(spark, [], templates=[Template("short", "free")])


def test_handles_edge_cases_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), (None, MIT), (None, MIT)])
    )
    expected = [(doc_id, []) for doc_id, _ in edge_case_rows()] + [(None, ["MIT"])] * 2
    assert_same_rows(scan_licenses(docs).drop("matches").collect(), expected)
    assert scan(spark, []) == []
