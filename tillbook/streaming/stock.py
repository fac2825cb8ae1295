"""Streaming stock levels and shortfall alerts for products whose orders exceed their stock."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.loading import rules
from tillbook.operators.joins import ChangedKeys
from tillbook.operators.keyed import last_per_key, union_all
from tillbook.schema import CSV_LINES, ORDER_ITEMS, STOCKS
from tillbook.sources.csv_folder import read_csv_files
from tillbook.sources.delivery import FILE_EXTENT, FILE_ORDER, Delivery, describe_files
from tillbook.sources.releases import list_published_releases
from tillbook.sources.scratch import scratch_path
from tillbook.sources.tables import Tables
from tillbook.streaming.corrections import build_retraction_stream
from tillbook.streaming.sink import (
    BatchOutput,
    LiveTable,
    LiveView,
    run_stream,
    sum_by_key,
    without_retracted,
)
from tillbook.streaming.source import TriggerConfig, Streams

STOCK_LEVELS = LiveTable(
    "stock_levels",
    f"{STOCKS.ddl}, file_id bigint, line_no bigint, written timestamp, path string",
    partial(last_per_key, key=STOCKS.key, order=["written", "path", *FILE_ORDER]),
)
STOCK_REJECTS = LiveTable(
    "rejects", "file_id bigint, line_no bigint, reason string, line string"
)
STOCK_LINES = LiveTable("stock_lines", CSV_LINES.ddl)
LANDED_FILES = LiveTable("landed_files", "file_id bigint")
INBOX_FILES = LiveTable("inbox_files", "file_id bigint, path string, written timestamp")
PRODUCT_BALANCES = LiveTable(
    "product_balances",
    "product_id bigint, ordered bigint, in_stock bigint, listed bigint",
    sum_by_key("product_id"),
)
SHORTFALL_ALERTS = LiveTable(
    "shortfall_alerts",
    "product_id bigint, ordered bigint, in_stock bigint, shortfall bigint, sign bigint",
    without_retracted,
)
SHORTFALLS = LiveView(
    "shortfalls", [SHORTFALL_ALERTS], lambda alerts: alerts.drop("sign")
)


def stream_load_stock_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    inbox: str | None = None,
) -> DataFrame:
    """Maintain ``STOCK_LEVELS`` by upserting incoming stock files over the stored levels.

    Records are validated as in a batch load, but against the stored stores and products. Invalid
    records go to ``STOCK_REJECTS``. For each store and product, the last valid record in file order
    is kept, regardless of arrival order.

    Input comes from ``csv_lines``, or from CSV files moved into an ``inbox`` folder once complete.
    Inbox files are ordered by modification time, then by path, and ``INBOX_FILES`` maps each
    ``file_id`` to its path. New lines for a known file may invalidate that file and restore the
    levels it had overridden, so a batch containing such lines revalidates all lines.
    """
    tables = Tables(spark, data_dir)
    parent_tables = {field.parent: tables[field.parent] for field in STOCKS.references}
    initial_levels = tables["stocks"].selectExpr(
        "*", "bigint(NULL) AS file_id", "bigint(NULL) AS line_no"
    )
    is_stock = F.col("table_name") == STOCKS.name

    def validate_and_write(
        lines: DataFrame, files: DataFrame, batch: BatchOutput, full_refresh: bool
    ) -> None:
        files = batch.stage("source_files", files)
        delivery = Delivery(lines, files, files.count())
        validated = rules.check_references(
            rules.validate_cells(delivery, STOCKS), STOCKS, parent_tables.get
        )
        records = batch.stage("records", rules.clear_valid_raw_lines(validated))
        file_metadata = files.select(*FILE_EXTENT, "written", "path")
        valid_records = rules.filter_valid(records).withColumn(
            "table_name", F.lit(STOCKS.name)
        )
        levels = delivery.join_files(valid_records, file_metadata).select(
            *initial_levels.columns, "written", "path"
        )
        write = batch.replace if full_refresh else batch.add
        write(
            STOCK_LEVELS,
            STOCK_LEVELS.fold(
                union_all([levels, initial_levels]) if full_refresh else levels
            ),
        )
        write(STOCK_REJECTS, rules.select_rejects(records))

    def write_lines_batch(incoming_lines: DataFrame, batch: BatchOutput) -> None:
        lines, extends_known_file = _record_new_lines(incoming_lines, batch)
        if extends_known_file:
            lines = lines.unionByName(batch.history(STOCK_LINES))
        null_metadata = ["timestamp(NULL) AS written", "string(NULL) AS path"]
        files = describe_files(lines).selectExpr("*", *null_metadata)
        validate_and_write(
            lines, files, batch, full_refresh=batch.is_first or extends_known_file
        )

    def write_files_batch(incoming_files: DataFrame, batch: BatchOutput) -> None:
        incoming_files = batch.stage("arrivals", incoming_files)
        batch.add(INBOX_FILES, incoming_files)
        # Collect only the file list, which Spark has already built on the driver to plan the batch.
        lines, _ = read_csv_files(
            spark, dict(incoming_files.select("path", "file_id").collect())
        )
        files = describe_files(lines.filter(is_stock)).join(incoming_files, "file_id")
        validate_and_write(lines, files, batch, full_refresh=batch.is_first)

    streams = Streams(spark, data_dir, pace)
    target = target or scratch_path(spark)
    if inbox:
        stream = streams.csv_files(inbox)
        write_batch = write_files_batch
    else:
        stream = streams["csv_lines"].filter(is_stock)
        write_batch = write_lines_batch
    levels = run_stream(streams, stream, write_batch, STOCK_LEVELS, target)
    return (
        levels.select(initial_levels.columns)
        if list_published_releases(spark, target)
        else initial_levels
    )


def _record_new_lines(
    incoming_lines: DataFrame, batch: BatchOutput
) -> tuple[DataFrame, bool]:
    """Record previously unseen lines, and return them along with whether any extend a known file."""
    lines = batch.stage("arrivals", incoming_lines.dropDuplicates(FILE_ORDER))
    file_ids = batch.stage("file_ids", lines.select("file_id").distinct())
    changed_keys = ChangedKeys(file_ids, "file_id")
    extends_known_file = False
    known_files = changed_keys.rows_of(batch.history(LANDED_FILES))
    if not known_files.isEmpty():
        existing_lines = changed_keys.rows_of(batch.history(STOCK_LINES))
        lines = batch.stage(
            "unseen", lines.join(existing_lines, FILE_ORDER, "left_anti")
        )
        extends_known_file = (
            not lines.select("file_id")
            .distinct()
            .join(known_files, "file_id")
            .isEmpty()
        )
    batch.add(LANDED_FILES, file_ids.join(known_files, "file_id", "left_anti"))
    batch.add(STOCK_LINES, lines)
    return lines, extends_known_file


def stream_stock_shortfalls(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain ``SHORTFALLS``: products whose newly ordered quantity exceeds stock across all stores.

    Only the latest version of a line counts, so a correction can retract an alert. Stock is
    aggregated once, in the first batch. Later batches look up the affected ``PRODUCT_BALANCES``
    and write only new or retracted alerts.
    """
    tables = Tables(spark, data_dir)
    opening_balances = [
        tables["stocks"]
        .filter("quantity > 0")
        .selectExpr("product_id", "quantity AS in_stock"),
        tables["products"].selectExpr("product_id", "1 AS listed"),
    ]

    def write_batch(changes: DataFrame, batch: BatchOutput) -> None:
        signed_quantities = changes.filter("quantity > 0").selectExpr(
            "product_id", "sign * quantity AS ordered"
        )
        deltas = batch.stage("added", PRODUCT_BALANCES.fold(signed_quantities))
        if batch.is_first:
            balances = PRODUCT_BALANCES.fold(union_all([deltas, *opening_balances]))
            batch.add(
                SHORTFALL_ALERTS,
                _build_shortfall_alerts(batch.replace(PRODUCT_BALANCES, balances), 1),
            )
            return
        affected_balances = ChangedKeys(deltas, "product_id").rows_of(
            batch.history(PRODUCT_BALANCES)
        )
        before = batch.stage("before", PRODUCT_BALANCES.fold(affected_balances))
        after = PRODUCT_BALANCES.fold(union_all([before, deltas]))
        batch.add(
            PRODUCT_BALANCES, deltas.selectExpr("*", "0L AS in_stock", "0L AS listed")
        )
        batch.add(
            SHORTFALL_ALERTS,
            without_retracted(
                _build_shortfall_alerts(before, -1).union(
                    _build_shortfall_alerts(after, 1)
                )
            ),
        )

    streams = Streams(spark, data_dir, pace)
    value_columns = ["product_id", "quantity"]
    stream = build_retraction_stream(
        streams["order_item_feed"], ORDER_ITEMS.key, value_columns
    )
    return run_stream(streams, stream, write_batch, SHORTFALLS, target)


def _build_shortfall_alerts(balances: DataFrame, sign: int) -> DataFrame:
    return (
        balances.fillna(0, ["in_stock"])
        .filter("listed > 0 AND ordered > in_stock")
        .drop("listed")
        .selectExpr("*", "ordered - in_stock AS shortfall", f"{sign}L AS sign")
    )
