from __future__ import annotations

import duckdb
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.__main__ import main
from tillbook.llm.queries_sql import COMMON_LINES
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables, local_table

BENCHMARK_ITEM = generate_text(500, 40)


def create_corpus_df(spark, rows):
    docs = documents(spark, rows).selectExpr(
        "*",
        "string(NULL) AS lang",
        "IF(doc_id IS NULL, NULL, 'web') AS source",
        "bigint(length(text)) AS n_chars",
    )
    return with_conflicting_columns(docs)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = local_table(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean_texts = {n: generate_text(n, 80) for n in range(1, 13)}
    rows = [
        (n, f"{text}\nSubscribe to the newsletter.") for n, text in clean_texts.items()
    ]
    # The low-quality text is synthetic test data.
    rows += [
        (20, "buy " * 80),
        (21, clean_texts[1].replace(" ", "  ")),
        (22, f"{generate_text(22, 60)} {BENCHMARK_ITEM}"),
    ]
    docs = create_corpus_df(spark, rows)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, folder))
        assert result_df.dtypes == docs.dtypes
        assert result_df.filter("n_chars != length(text)").isEmpty()
        stage_outputs.append(dict(result_df.select("doc_id", "text").collect()))
        docs = result_df
    assert [sorted(set(output) - set(clean_texts)) for output in stage_outputs] == [
        [21, 22],
        [21, 22],
        [22],
        [],
    ]
    assert stage_outputs[-1] == clean_texts

    create_corpus_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    mixed_df = corpus_pipeline.run(spark, folder).select("doc_id", "text", "copy")
    assert_same_rows(
        mixed_df.collect(), [(n, text, 1) for n, text in clean_texts.items()]
    )


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        ("quality_rules", [9004, 9005, 9005, 9006, 9006, None]),
        ("line_dedup", [doc_id for doc_id, _ in edge_case_rows()]),
        ("simhash_near_dedup", [9001, 9004, 9005, 9006, 9006, -(2**62)]),
        ("benchmark_decontamination", [doc_id for doc_id, _ in edge_case_rows()]),
    ],
)
def test_stages_handle_edge_cases_and_empty_input(spark, folder, stage, kept_ids):
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    output_rows = run_stage(
        spark, create_corpus_df(spark, edge_case_rows()), folder
    ).collect()
    assert_same_rows([row[:1] for row in output_rows], zip(kept_ids))
    assert run_stage(spark, create_corpus_df(spark, []), folder).collect() == []


def test_mixing_stage_handles_edge_cases_and_empty_input(spark, folder):
    mixed_rows = corpus_pipeline.mix_sources(
        spark, create_corpus_df(spark, edge_case_rows()), folder
    ).collect()
    assert sorted(row.copy for row in mixed_rows if row.source is None) == [1, 2, 3]
    assert all(row.text.strip() for row in mixed_rows) and 9004 in {
        row.doc_id for row in mixed_rows
    }
    assert (
        corpus_pipeline.mix_sources(
            spark, create_corpus_df(spark, []), folder
        ).collect()
        == []
    )


def test_common_lines_report_matches_reference_sql(spark, sample_tables):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_tables}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(COMMON_LINES).fetchall()
    assert_same_rows(queries.common_lines(spark, sample_tables).collect(), expected)


@pytest.mark.parametrize(
    "report",
    [
        queries.source_mix,
        queries.benchmark_leaks,
        queries.license_matches,
        queries.simhash_groups,
        queries.repeated_substrings,
        queries.quality_verdicts,
        queries.secret_spans,
    ],
)
def test_reports_have_one_row_per_document(spark, sample_tables, report):
    doc_ids = Tables(spark, sample_tables)["documents"].select("doc_id").collect()
    assert_same_rows(
        [row[:1] for row in report(spark, sample_tables).collect()], doc_ids
    )


def test_report_runs_from_cli(spark, sample_tables, tmp_path, capsys):
    main(["license_matches", sample_tables])
    assert "licenses" in capsys.readouterr().out
    main(["page_texts", sample_tables, "--output", str(tmp_path / "texts")])
    output_df = spark.read.parquet(str(tmp_path / "texts"))
    assert (
        output_df.filter("n_chars > 0").count()
        == Tables(spark, sample_tables)["pages"].count()
    )
