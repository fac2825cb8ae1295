"""Queries that run each operator on a data directory and report one compact row per input row.

The directory holds the ``documents``, ``benchmark`` and ``pages`` Parquet tables. When an operator
rewrites texts, the report includes their SHA-256 so runs can be compared without storing them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import html_text, lines, markov, mixing, secrets
from tillbook.llm.decontamination import flag_contaminated
from tillbook.llm.documents import DOC_KEY_COLUMNS
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.quality import assess_quality
from tillbook.llm.simhash import near_duplicate_groups
from tillbook.llm.substrings import remove_repeated_substrings
from tillbook.sources.tables import Tables

SOURCE_WEIGHTS = mixing.round_robin_weights([5, 2, 1])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix the same size as the corpus."""
    return mixing.plan_mix(Tables(spark, data_dir)["documents"], SOURCE_WEIGHTS).drop(
        *DOC_KEY_COLUMNS
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and the best match by coverage."""
    tables = Tables(spark, data_dir)
    return flag_contaminated(tables["documents"], tables["benchmark"])


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document, with the span and coverage of every match."""
    return scan_licenses(Tables(spark, data_dir)["documents"])


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(Tables(spark, data_dir)["documents"])
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 100-byte spans seen earlier in the corpus."""
    cleaned = remove_repeated_substrings(Tables(spark, data_dir)["documents"])
    return cleaned.selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines per document are dropped for appearing in ten or more documents."""
    docs = Tables(spark, data_dir)["documents"].select("doc_id", "text")
    return lines.with_filtered_text(docs, lines.keep_bitmaps(docs)).selectExpr(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        "sha2(coalesce(kept_text, ''), 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main quality signals and whether it passes the filter."""
    signal_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assess_quality(Tables(spark, data_dir)["documents"]).select(
        "doc_id",
        *[f"signals.{name}" for name in signal_names],
        "base_failed",
        "kept",
        "probability",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using weights learned from pages with article markup."""
    pages = Tables(spark, data_dir)["pages"].select("page_id", "url", "html")
    weights = html_text.learn_weights(html_text.label_by_markup(pages))
    extracted = html_text.extract_main_text(pages, weights)
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, formatted as kind:start:end, with counts by kind.

    ``base_sha256`` hashes only the regex findings, so it is stable across retraining. Each finding
    spans the full regex match, so an assignment starts at the variable name.
    """
    docs = Tables(spark, data_dir)["documents"]
    model = markov.fit_randomness_model(secrets.bootstrap_samples(docs))

    def count_findings(kind: str) -> Column:
        findings = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return F.size(findings).cast("long").alias(f"n_{kind}")

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    regex_findings = F.filter("secrets", lambda secret: secret["kind"] != "random")
    return secrets.scan_secrets(docs, model, whole_assignments=True).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        F.sha2(format_spans(regex_findings), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_findings("random"),
    )
