"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source gets a target size based on its weight and is copied in full as many times as fits the
target. The remainder is a fixed-size sample: documents are ranked by the odds of a uniform draw
divided by the odds of their inclusion probability, and selected in that order until the target is
met. Only narrow rows are shuffled, and sources are ranked in slices so they can be of any size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import DOC_KEY_COLUMNS, key_columns, text_or_empty
from tillbook.operators.ordered import OrderedGroups, number_rows
from tillbook.sources.scratch import materialize, workspace

# Maps a source's name and its 1-based position among the sorted names to its weight.
SourceWeight = Callable[[Column, Column], Column]

# Decimal sums are order-independent, so reruns produce identical results.
_DECIMAL_TYPE = "decimal(28,9)"
_RANDOM_BITS = 52


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> SourceWeight:
    """Assign weights by source name. Unlisted sources and the null source get ``default``."""

    def get_weight(source: Column, _position: Column) -> Column:
        cases = [
            F.when(source == name, float(value)) for name, value in weights.items()
        ]
        return F.coalesce(*cases, F.lit(default))

    return get_weight


def round_robin_weights(weights: Sequence[float]) -> SourceWeight:
    """Assign weights round-robin to the sources, sorted by code point with null last."""
    return lambda _source, position: F.lit(list(weights))[
        ((position - 1) % len(weights)).cast("int")
    ]


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(r"\S+"))


@dataclass(frozen=True)
class MixConfig:
    """Settings for allocating ``share`` of the corpus size across sources by weight.

    Each target is capped at ``max_copies`` times its source's size; the excess is redistributed.
    ``size`` defaults to word count; with ``F.lit(1)`` targets are document counts. Inclusion
    probabilities within a source are proportional to ``preference(size)``, which must be positive.
    By default, short fragments are less likely to be sampled than full documents.
    """

    share: float = 1.0
    max_copies: int = 3
    size: Column | None = None
    preference: Callable[[Column], Column] = F.log1p
    seed: int = 0

    def __post_init__(self):
        if self.share < 0 or self.max_copies < 1:
            raise ValueError(
                "share must not be negative, and max_copies must be at least 1."
            )


def plan_mix(
    docs: DataFrame, weights: SourceWeight, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    Returns one row per input row with ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``
    (size times copies), ``source``, ``copies``, ``inclusion`` and the document key. Each source is
    within half a document of its target. A null ``source`` is treated as its own source. Documents
    of size 0, such as null and empty texts, and sources of weight 0 get no copies. Duplicate rows
    count separately, and rank ties are broken by id. Other columns are ignored, and empty input
    returns no rows.
    """
    with workspace(docs.sparkSession) as scratch_dir:
        flagged = _flag_sampled(
            *_compute_sizes_and_sources(docs, weights, config, scratch_dir), config
        )
    copies = _copy_count(F.col("sampled"))
    return flagged.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
        "inclusion",
        *DOC_KEY_COLUMNS,
    )


def sample_mix(
    docs: DataFrame, weights: SourceWeight, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each document as planned by ``plan_mix``, adding a 1-based ``copy`` column.

    A sample consists of all rows up to a cutoff rank. Ranks are therefore recomputed on read and
    compared with each source's cutoff, which avoids shuffling the texts to join them to the plan.

    An existing ``copy`` column is replaced; other columns are preserved. Rows with the same id,
    text and source share a rank, so all get the highest copy count planned for any of them. Empty
    input returns no rows.
    """
    sort_key = F.struct(F.isnull("rank").alias("unranked"), "rank", *DOC_KEY_COLUMNS)
    with workspace(docs.sparkSession) as scratch_dir:
        sized_docs, sources = _compute_sizes_and_sources(
            docs, weights, config, scratch_dir
        )
        sampled = _flag_sampled(sized_docs, sources, config).filter("sampled")
        cutoffs = sampled.groupBy("source_no").agg(F.max(sort_key).alias("cut"))
        sources = materialize(sources.join(cutoffs, "source_no", "left"))
    ranked = _with_pareto_rank(
        _with_sizes(docs, F.struct("*").alias("doc"), config), sources, config
    )
    copies = _copy_count(sort_key <= F.col("cut"))
    copy_numbers = F.when(copies > 0, F.sequence(F.lit(1), copies))
    replicated = ranked.select("doc", F.explode(copy_numbers).alias("copy"))
    return replicated.withColumn(
        "doc", F.col("doc").withField("copy", F.col("copy"))
    ).select("doc.*")


def _with_sizes(
    docs: DataFrame, passthrough_col: Column, config: MixConfig
) -> DataFrame:
    size = F.zeroifnull(word_count() if config.size is None else config.size).cast(
        "long"
    )
    return docs.select(passthrough_col, "source", size.alias("size"), *key_columns())


def _compute_sizes_and_sources(
    docs: DataFrame, weights: SourceWeight, config: MixConfig, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    sized_docs = materialize(_with_sizes(docs, F.col("doc_id"), config), scratch_dir)
    targets = materialize(
        _compute_source_targets(sized_docs, weights, config.share, config.max_copies),
        scratch_dir,
    )
    weighted_docs = sized_docs.withColumn(
        "preference", config.preference(F.col("size"))
    )
    return sized_docs, materialize(
        _with_inclusion_rates(targets, weighted_docs), scratch_dir
    )


def _compute_source_targets(
    sized_docs: DataFrame, weights: SourceWeight, share: float, max_copies: int
) -> DataFrame:
    sources = sized_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = number_rows(
        sources, [F.asc_nulls_last("source")], "source_no"
    ).withColumns(
        {
            "weight": weights(F.col("source"), F.col("source_no")),
            "capacity": F.col("source_size") * max_copies,
        }
    )
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level = (
        _compute_water_filling_levels(
            sources.withColumn("total", F.lit(total)), []
        ).first()["level"]
        or 0.0
    )
    target = F.least(F.col("capacity").cast("double"), F.col("weight") * level)
    whole_copies = F.zeroifnull(F.floor(F.try_divide(target, "source_size")))
    return sources.select(
        "source",
        "source_no",
        "source_size",
        target.alias("target"),
        whole_copies.alias("whole_copies"),
        (target - whole_copies * F.col("source_size")).alias("sample_size"),
    )


def _with_inclusion_rates(targets: DataFrame, weighted_docs: DataFrame) -> DataFrame:
    """Add the ``level`` at which probabilities min(1, level * preference) meet each sample size."""
    preference_totals = weighted_docs.groupBy("source", "preference").agg(
        F.sum("size").alias("capacity")
    )
    buckets = _join_sources(preference_totals, targets).withColumns(
        {
            "weight": F.col("capacity") * F.col("preference"),
            "total": F.col("sample_size"),
        }
    )
    return targets.join(
        _compute_water_filling_levels(buckets, ["source_no"]), "source_no", "left"
    )


def _compute_water_filling_levels(
    buckets: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Find each group's ``level`` at which min(capacity, level * weight) sums to its ``total``.

    Buckets saturate in order of capacity / weight. Each bucket gives a candidate level by treating
    earlier buckets as saturated and splitting the remainder by weight. No candidate exceeds the
    true level and one equals it, so the maximum is the solution.
    """
    buckets = buckets.select(
        *group_cols,
        "total",
        "capacity",
        F.col("weight").cast(_DECIMAL_TYPE).alias("weight"),
    ).filter("weight > 0")
    ordered_groups = OrderedGroups(
        group_cols, [F.col("capacity") / F.col("weight").cast("double"), "weight"]
    )
    scanned = ordered_groups.scan(
        ordered_groups.slice(buckets),
        running={
            "capacity_so_far": F.col("capacity"),
            "weight_so_far": F.col("weight"),
        },
        overall={"all_weight": F.col("weight")},
    )
    remaining_total = F.col("total") - (F.col("capacity_so_far") - F.col("capacity"))
    remaining_weight = F.col("all_weight") - F.col("weight_so_far") + F.col("weight")
    level = F.try_divide(remaining_total, remaining_weight.cast("double"))
    return scanned.groupBy(*group_cols).agg(F.max(level).alias("level"))


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join null-safely on ``source``.

    Spark broadcasts the materialized sources if they are small, or else splits skewed partitions.
    """
    sources = sources.withColumnRenamed("source", "name")
    return df.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name")


def _with_pareto_rank(
    sized_docs: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Add source statistics, the ``inclusion`` probability and the Pareto ``rank`` to each row."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), *DOC_KEY_COLUMNS), 64 - _RANDOM_BITS
    )
    uniform = (bits + 0.5) / 2**_RANDOM_BITS
    inclusion = F.least(
        F.zeroifnull(F.col("level") * config.preference(F.col("size"))), F.lit(1.0)
    )
    rank = F.try_divide(uniform * (1 - inclusion), (1 - uniform) * inclusion)
    return _join_sources(sized_docs, sources).withColumns(
        {"inclusion": inclusion, "rank": rank}
    )


def _flag_sampled(
    sized_docs: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Flag rows as ``sampled`` in rank order until each source reaches its sample size."""
    by_rank = OrderedGroups(["source_no"], [F.asc_nulls_last("rank"), *DOC_KEY_COLUMNS])
    sliced = by_rank.slice(_with_pareto_rank(sized_docs, sources, config).drop("level"))
    scanned = by_rank.scan(sliced, running={"size_so_far": F.col("size")})
    return scanned.withColumn("sampled", F.expr("size_so_far - size / 2 < sample_size"))


def _copy_count(is_sampled: Column) -> Column:
    copies = F.col("whole_copies") + F.zeroifnull(is_sampled.cast("int"))
    return F.when(F.col("size") > 0, copies).otherwise(0).cast("int")
