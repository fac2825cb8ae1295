"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight sources.

Each stage is checkpointed as Parquet in the shared directory, so losing an executor recomputes at
most part of one stage. Edge-case rows are handled as described in ``tillbook.llm``, extra columns
pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import decontamination, lines, mixing, quality, simhash
from tillbook.llm.queries import SOURCE_WEIGHTS
from tillbook.sources.scratch import IterationCheckpoint, temporaries
from tillbook.sources.tables import Tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Keeps duplicates."""
    return quality.drop_low_quality(docs)


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and recompute ``n_chars``.

    All rows are kept, even if their text becomes empty. Null text stays null, with a null count.
    """
    stripped_df = lines.apply_bitmaps(docs, lines.keep_bitmaps(docs))
    return stripped_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row in each near-duplicate group. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, Tables(spark, sf_dir)["benchmark"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, numbering copies in ``copy``. Drops documents without words."""
    return mixing.sample_mix(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", strip_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``sf_dir``, deleting each stage's checkpoint once the next is written."""
    docs = Tables(spark, sf_dir)["documents"]
    checkpoint = IterationCheckpoint(spark)
    for _, stage in STAGES:
        with temporaries(spark):
            docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
