"""Streaming aggregations and joins over order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import epoch_hour
from tillbook.functions.money import GROSS_TYPE, NET_TYPE, line_net
from tillbook.operators.joins import ChangedKeys
from tillbook.operators.keyed import union_all
from tillbook.operators.sizing import bounded_tasks
from tillbook.plans.totals import gross_per_store, totals_per_order
from tillbook.sources.tables import Tables
from tillbook.streaming.sink import BatchOutput, LiveTable, run_stream, sum_by_key
from tillbook.streaming.source import TriggerConfig, Streams, deduplicate_changes

MATCH_TOLERANCE = "INTERVAL 10 MINUTES"

# Salt buckets per axis: each (order, hour) join key is spread over a _GRID x _GRID grid of tasks.
# The salts are part of the streaming state, so this must not change while a target is in use.
_GRID = 4


def _drop_matched_placeholders(rows: DataFrame) -> DataFrame:
    matches = rows.filter("order_change_id IS NOT NULL")
    matched_ids = matches.select("line_change_id").distinct()
    placeholders = rows.filter("order_change_id IS NULL").dropDuplicates(
        ["line_change_id"]
    )
    return matches.unionByName(
        placeholders.join(matched_ids, "line_change_id", "left_anti")
    )


SALES_BY_STORE = LiveTable(
    "sales_by_store",
    f"store_name string, lines bigint, total_sales {GROSS_TYPE}",
    sum_by_key("store_name"),
)
LINE_MATCHES = LiveTable(
    "line_matches",
    "line_change_id bigint, order_change_id bigint, order_id bigint, item_id bigint,"
    f" store_id bigint, net {NET_TYPE}",
    _drop_matched_placeholders,
)


def stream_sales_by_store(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``SALES_BY_STORE``: the gross sales report, updated as order lines arrive.

    Each micro-batch is aggregated with the batch report's logic and added to the running totals.
    """
    tables = Tables(spark, data_dir)
    orders = tables["store_orders"]
    stores = tables["stores"]

    def write_batch(lines: DataFrame, batch: BatchOutput) -> None:
        order_totals = batch.stage(
            "orders", totals_per_order(lines).drop("units", "net")
        )
        sales_deltas = (
            gross_per_store(
                order_totals, ChangedKeys(order_totals, "order_id").rows_of(orders)
            )
            .join(stores, "store_id")
            .selectExpr("store_name", "lines", "gross AS total_sales")
        )
        batch.merge(SALES_BY_STORE, SALES_BY_STORE.fold(sales_deltas))

    streams = Streams(spark, data_dir, pace)
    return run_stream(
        streams, streams["order_items"], write_batch, SALES_BY_STORE, target
    )


def stream_match_lines_to_orders(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``LINE_MATCHES``: each line change joined to its order's changes within ten minutes.

    An unmatched line has one row with a null ``order_change_id``. A stream-stream outer join would
    need a watermark to emit that row, and would then drop late matches. Instead, every line is
    written as an unmatched placeholder on arrival, which its first match supersedes.
    """
    streams = Streams(spark, data_dir, pace)
    lines = streams["order_item_feed"].select(
        "change_id",
        "changed_at",
        "order_id",
        "item_id",
        line_net().cast(NET_TYPE).alias("net"),
    )
    orders = streams["order_feed"].select(
        "change_id", "changed_at", "order_id", "store_id"
    )
    # Adding the hour to the join key spreads a hot key across tasks and keeps state lookups small.
    order_windows = (
        deduplicate_changes(orders)
        .selectExpr(
            "change_id AS order_change_id",
            "order_id",
            "store_id",
            f"changed_at - {MATCH_TOLERANCE} AS earliest",
            f"changed_at + {MATCH_TOLERANCE} AS latest",
        )
        .withColumn(
            "hour", F.explode(F.sequence(epoch_hour("earliest"), epoch_hour("latest")))
        )
    )
    hourly_lines = deduplicate_changes(lines).withColumn(
        "hour", epoch_hour("changed_at")
    )
    join_keys = ["order_id", "hour", "row", "column"]
    matches = (
        _salt_for_grid_join(hourly_lines, "change_id", "row", "column")
        .join(
            _salt_for_grid_join(order_windows, "order_change_id", "column", "row"),
            join_keys,
        )
        .filter("changed_at BETWEEN earliest AND latest")
    )
    stream = union_all([matches, lines]).selectExpr(
        "change_id AS line_change_id",
        "order_change_id",
        "order_id",
        "item_id",
        "store_id",
        "net",
    )

    def write_batch(rows: DataFrame, batch: BatchOutput) -> None:
        staged_rows = batch.stage("arrivals", rows)
        with bounded_tasks(spark, staged_rows.count()):
            batch.add(LINE_MATCHES, LINE_MATCHES.fold(staged_rows))

    return run_stream(streams, stream, write_batch, LINE_MATCHES, target)


def _salt_for_grid_join(
    changes: DataFrame, change_id: str, salt_col: str, replica_col: str
) -> DataFrame:
    """Salt changes on one grid axis and replicate them on the other, so each pair joins once."""
    return changes.selectExpr(
        "*",
        f"int(pmod(xxhash64({change_id}), {_GRID})) AS `{salt_col}`",
        f"explode(sequence(0, {_GRID - 1})) AS `{replica_col}`",
    )
