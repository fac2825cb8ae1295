"""Test that streams match batch results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import os
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import plain_load
from tests.support.chain import FEED_START, generate_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.support.files import file_lines
from tests.support.tables import add_file, read_rows, write_tables
from tests.support.tasks import tasks_per_stage
from tillbook.loading.retention import list_superseded_outputs
from tillbook.merging.feeds import upsert_order_items
from tillbook.schema import STOCKS
from tillbook.session import child_session
from tillbook.sources.releases import (
    Release,
    new_release,
    list_published_releases,
    release_number,
)
from tillbook.streaming import (
    orders,
    orders_sql,
    sales,
    sales_sql,
    sink,
    stock,
    stock_sql,
)
from tillbook.streaming.source import TriggerConfig


def stop_before_publishing(release: Release) -> None:
    raise InterruptedError


def stop_after_publishing(release: Release, publish=Release.publish) -> None:
    publish(release)
    raise InterruptedError


def run_with_interruptions(
    spark, job, data_dir: Path, target: str, monkeypatch, batches: list[dict]
):
    """Run the job on three batches, failing the first after publishing and the second before."""
    monkeypatch.setattr(sink, "BATCHES_PER_FOLD", 2)
    for tables, failing_publish in zip(
        batches, [stop_after_publishing, stop_before_publishing, None]
    ):
        for name, rows in tables.items():
            add_file(data_dir, name, rows)
        if failing_publish:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Release, "publish", failing_publish)
                job(spark, str(data_dir), target)
    result = job(spark, str(data_dir), target)
    assert len(list_published_releases(spark, target)) == 3
    return result


@pytest.mark.parametrize(
    "job, sql, feeds",
    [
        (orders.stream_upsert_orders, orders_sql.STREAM_UPSERT_ORDERS, ["order_feed"]),
        (
            orders.stream_orders_by_city,
            orders_sql.STREAM_ORDERS_BY_CITY,
            ["order_feed"],
        ),
        (
            orders.stream_hourly_order_changes,
            orders_sql.STREAM_HOURLY_ORDER_CHANGES,
            ["order_feed"],
        ),
        (
            orders.stream_overdue_orders,
            orders_sql.STREAM_OVERDUE_ORDERS,
            ["order_feed"],
        ),
        (sales.stream_sales_by_store, sales_sql.STREAM_SALES_BY_STORE, ["order_items"]),
        (
            stock.stream_stock_shortfalls,
            stock_sql.STREAM_STOCK_SHORTFALLS,
            ["order_item_feed"],
        ),
        (
            sales.stream_match_lines_to_orders,
            sales_sql.STREAM_MATCH_LINES_TO_ORDERS,
            ["order_feed", "order_item_feed"],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_processes_records_exactly_once_across_restarts(
    spark, tmp_path, target, monkeypatch, job, sql, feeds
):
    tables = generate_edge_case_tables()
    write_tables(
        tmp_path, **{name: rows for name, rows in tables.items() if name not in feeds}
    )
    batches = [{name: tables[name][offset::3] for name in feeds} for offset in range(3)]
    result = run_with_interruptions(spark, job, tmp_path, target, monkeypatch, batches)
    assert not result.isEmpty()
    assert_matches_sql(result, str(tmp_path), sql)


def test_stock_files_apply_in_file_order_regardless_of_arrival_order(
    spark, sample_tables, tmp_path, target, monkeypatch
):
    tables = {
        name: read_rows(sample_tables, name)
        for name in ("stores", "products", "stocks")
    }
    lines = read_rows(sample_tables, "csv_lines")
    parent_keys = {
        field.parent: {(row[field.name],) for row in tables[field.parent]}
        for field in STOCKS.references
    }
    stock_levels = {
        tuple(row.values())[:2]: (row["quantity"], None, None)
        for row in tables["stocks"]
    }
    rejects = []
    for file in plain_load.read_files(
        [row for row in lines if row["table_name"] == "stocks"]
    ):
        for record in file.records:
            location = (record.file_id, record.line_no)
            if reason := plain_load.get_validation_error(record, STOCKS, parent_keys):
                rejects.append((*location, reason, record.line))
            else:
                stock_levels[record.of(STOCKS.key)] = (
                    record.values["quantity"],
                    *location,
                )
    write_tables(tmp_path, **tables)
    batches = [
        {"csv_lines": [row for row in lines if row["file_id"] % 3 in buckets]}
        for buckets in ([2], [0], [1, 2])
    ]

    job = stock.stream_load_stock_files
    result = run_with_interruptions(spark, job, tmp_path, target, monkeypatch, batches)

    assert_rows_equal(result, [(*key, *level) for key, level in stock_levels.items()])
    assert_rows_equal(stock.STOCK_REJECTS.read(spark, target), rejects)


def test_most_recently_modified_inbox_file_takes_precedence(spark, tmp_path, target):
    products = [(i, "Bell") for i in (1, 2, 3)]
    data_dir = write_tables(
        tmp_path / "shop", stores=[(1,)], products=products, stocks=[(1, 3, 9)]
    )
    inbox = tmp_path / "inbox [100%]"
    (inbox / "stocks").mkdir(parents=True)

    def ingest_stock_file(
        name: str, mtime_offset_days: int, text: str
    ) -> dict[int, int]:
        (inbox / name).write_text(text)
        os.utime(
            inbox / name, (0, (FEED_START + timedelta(mtime_offset_days)).timestamp())
        )
        stock_df = stock.stream_load_stock_files(
            spark, data_dir, target, inbox=str(inbox)
        )
        return dict(rows_of(stock_df.select("product_id", "quantity")))

    header = "store_id,product_id,quantity\n"
    assert ingest_stock_file("stocks/empty.csv", 1, "") == {3: 9}
    assert ingest_stock_file("stocks/new.csv", 60, f"{header}1,1,5\n7,1,1\n") == {
        1: 5,
        3: 9,
    }
    assert ingest_stock_file("stocks/old.csv", 2, f"{header}1,1,4\n1,2,6\n") == {
        1: 5,
        2: 6,
        3: 9,
    }

    files_df = stock.INBOX_FILES.read(spark, target)
    (reject,) = (
        stock.STOCK_REJECTS.read(spark, target).join(files_df, "file_id").collect()
    )
    assert (Path(reject.path).name, reject.line_no, reject.reason) == (
        "new.csv",
        3,
        "reference",
    )


def test_long_run_compacts_changes_and_deletes_old_releases(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(sink, "BATCHES_PER_FOLD", 2)
    non_utc_session = child_session(spark)
    non_utc_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    data_dir = write_tables(tmp_path)
    feed = generate_edge_case_tables()["order_feed"]
    for offset in range(6):
        add_file(data_dir, "order_feed", feed[offset::6])

    result = orders.stream_hourly_order_changes(
        non_utc_session, data_dir, target, TriggerConfig(files_per_batch=1)
    )

    # Release 3 holds the first four batches, and release 5 the next two.
    assert list(map(release_number, list_published_releases(spark, target))) == [
        3,
        4,
        5,
        6,
    ]
    superseded_dirs = [
        row.path.rpartition("/")[0]
        for row in list_superseded_outputs(spark, target).collect()
    ]
    assert set(map(release_number, superseded_dirs)) == {4}
    assert_matches_sql(result, data_dir, orders_sql.STREAM_HOURLY_ORDER_CHANGES)
    late_events = {
        change for change in feed if change[2] - change[1] > timedelta(hours=6)
    }
    assert_rows_equal(orders.LATE_ARRIVALS.read(spark, target), late_events)


def make_change_event(change_id: int, day: int, **values) -> dict:
    event_time = FEED_START + timedelta(days=day - 1)
    return {
        "change_id": change_id,
        "changed_at": event_time,
        "received_at": event_time,
        **values,
    }


def test_order_becomes_overdue_when_other_orders_advance_event_time(
    spark, tmp_path, target
):
    due_date = date(2024, 1, 3)
    data_dir = write_tables(
        tmp_path,
        order_feed=[make_change_event(1, 3, order_id=1, required_date=due_date)],
    )
    assert orders.stream_overdue_orders(spark, data_dir, target).isEmpty()

    add_file(data_dir, "order_feed", [make_change_event(2, 5, order_id=2)])
    alerts_df = orders.stream_overdue_orders(spark, data_dir, target)
    assert rows_of(alerts_df) == [(1, None, due_date, "waiting", 2)]


def test_line_correction_moves_shortfall_alert_to_new_product(spark, tmp_path, target):
    line = {"order_id": 1, "item_id": 1, "quantity": 5}
    data_dir = write_tables(
        tmp_path,
        products=[(1, "Bell"), (2, "Lamp")],
        stocks=[(1, 1, 3), (2, 1, -9)],
        order_item_feed=[make_change_event(1, 1, **line, product_id=1)],
    )
    assert rows_of(stock.stream_stock_shortfalls(spark, data_dir, target)) == [
        (1, 5, 3, 2)
    ]

    add_file(
        data_dir, "order_item_feed", [make_change_event(2, 2, **line, product_id=2)]
    )
    assert rows_of(stock.stream_stock_shortfalls(spark, data_dir, target)) == [
        (2, 5, 0, 5)
    ]


def test_stream_rejects_target_with_releases_from_another_writer(
    spark, odd_tables, target
):
    with new_release(spark, target):
        pass
    with pytest.raises(FileExistsError):
        sales.stream_sales_by_store(spark, odd_tables, target)


def test_stream_cannot_resume_with_replaced_source_table_or_different_job(
    spark, tmp_path, target
):
    warehouse = write_tables(tmp_path / "warehouse", **generate_edge_case_tables())
    totals = rows_of(sales.stream_sales_by_store(spark, warehouse, target))
    upsert_order_items(spark, warehouse, target=warehouse)

    for job in (sales.stream_sales_by_store, orders.stream_upsert_orders):
        with pytest.raises(FileExistsError, match="new target"):
            job(spark, warehouse, target)

    assert_rows_equal(sales.SALES_BY_STORE.read(spark, target), totals)


@pytest.mark.parametrize("pace", [TriggerConfig(), TriggerConfig(files_per_batch=1)])
def test_loads_stock_file_delivered_in_parts(
    spark, tmp_path, target, monkeypatch, pace
):
    monkeypatch.setattr(sink, "BATCHES_PER_FOLD", 2)
    header = "store_id,product_id,quantity"
    valid_file = file_lines(1, "stocks", header, *[f"1,{i},{i}" for i in range(1, 5)])
    malformed_file = file_lines(2, "stocks", header, "1,1,99", '1,2,"open')
    data_dir = write_tables(
        tmp_path,
        stores=[(1,)],
        products=[(i, "Bell") for i in range(1, 5)],
        csv_lines=valid_file[:3] + malformed_file[:2],
    )
    add_file(data_dir, "csv_lines", valid_file[3:] + malformed_file[2:])

    stock_df = stock.stream_load_stock_files(spark, data_dir, target, pace)

    assert_rows_equal(stock_df, [(1, i, i, 1, i + 1) for i in range(1, 5)])
    rejects_df = stock.STOCK_REJECTS.read(spark, target).drop("line")
    assert_rows_equal(rejects_df, [(2, 2, "broken_file"), (2, 3, "broken_file")])


def test_compaction_does_not_restore_overwritten_rows(spark, target, monkeypatch):
    monkeypatch.setattr(sink, "BATCHES_PER_FOLD", 2)
    table = sink.LiveTable("numbers", "id bigint")
    for batch_id in range(6):
        release = Release(spark, target, batch_id)
        batch = sink.BatchOutput(
            release, list_published_releases(spark, target), target
        )
        (batch.replace if batch_id == 4 else batch.add)(
            table, spark.range(batch_id, batch_id + 1)
        )
        release.publish()
    assert_rows_equal(table.read(spark, target), [(4,), (5,)])


@pytest.mark.parametrize("pace", [TriggerConfig(), TriggerConfig(files_per_batch=1)])
def test_inbox_files_with_equal_mtime_are_ordered_by_path(
    spark, tmp_path, target, pace
):
    data_dir = write_tables(tmp_path / "shop", stores=[(1,)], products=[(1, "Bell")])
    inbox = tmp_path / "stocks"
    inbox.mkdir()
    for name, quantity in [("b.csv", 200), ("a.csv", 100)]:
        (inbox / name).write_text(
            f"store_id,product_id,quantity\n1,1,{quantity}\n1,7,1\n"
        )
        os.utime(inbox / name, (0, FEED_START.timestamp()))

    stock_df = stock.stream_load_stock_files(spark, data_dir, target, pace, str(inbox))

    assert rows_of(stock_df.select("quantity")) == [(200,)]
    assert (
        stock.STOCK_REJECTS.read(spark, target).select("file_id").distinct().count()
        == 2
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (orders.stream_orders_by_city, orders_sql.STREAM_ORDERS_BY_CITY),
        (orders.stream_overdue_orders, orders_sql.STREAM_OVERDUE_ORDERS),
        (stock.stream_stock_shortfalls, stock_sql.STREAM_STOCK_SHORTFALLS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_small_batch_does_not_read_or_rewrite_full_history(
    spark, tmp_path, target, monkeypatch, job, sql
):
    late_shipment = {
        "required_date": date(2023, 1, 1),
        "shipped_date": date(2023, 2, 1),
    }
    line = {"item_id": 1, "quantity": 1}
    history_ids = range(3_000)
    data_dir = write_tables(
        tmp_path / "shop",
        customers=[{"customer_id": i, "city": f"City {i}"} for i in history_ids],
        products=[(i, "Bell") for i in range(5)],
        order_feed=[
            make_change_event(i, 1, order_id=i, customer_id=i, **late_shipment)
            for i in history_ids
        ],
        order_item_feed=[
            make_change_event(i, 1, order_id=i, product_id=i % 5, **line)
            for i in history_ids
        ],
    )
    job(spark, data_dir, target)
    add_file(
        data_dir, "order_feed", [make_change_event(9_000, 2, order_id=7, customer_id=8)]
    )
    add_file(
        data_dir,
        "order_item_feed",
        [make_change_event(9_000, 2, order_id=7, product_id=3, **line)],
    )
    rows_read = []
    original_history = sink.BatchOutput.history

    def spy_history(batch, table):
        rows_read.append(original_history(batch, table).count())
        return original_history(batch, table)

    monkeypatch.setattr(sink.BatchOutput, "history", spy_history)

    assert_matches_sql(job(spark, data_dir, target), data_dir, sql)

    output_files = Path(target).glob("release-0000000001-*/*/part-*")
    assert (
        sum(rows_read) <= 5
        and 0 < sum(pq.read_metadata(file).num_rows for file in output_files) <= 6
    )


def test_join_skewed_on_one_order_and_hour_is_spread_across_tasks(
    spark, tmp_path, target
):
    lines = [make_change_event(i, 1, order_id=1, item_id=i) for i in range(2_000)]
    changes = [make_change_event(i, 1, order_id=1) for i in range(40)]
    data_dir = write_tables(tmp_path, order_feed=changes, order_item_feed=lines)
    pairs_per_task = []
    original_stage = sink.BatchOutput.stage

    def spy_stage(batch, name, df):
        staged_df = original_stage(batch, name, df)
        pair_counts_df = (
            staged_df.filter("order_change_id IS NOT NULL")
            .groupBy("_metadata.file_path")
            .count()
        )
        pairs_per_task.extend(count for _, count in pair_counts_df.collect())
        return staged_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sink.BatchOutput, "stage", spy_stage)
        assert (
            sales.stream_match_lines_to_orders(spark, data_dir, target).count()
            == 80_000
        )
    assert max(pairs_per_task) < 0.4 * 80_000


def test_task_count_scales_with_match_backlog(spark, tmp_path, target, monkeypatch):
    monkeypatch.setattr("tillbook.operators.sizing.ROWS_PER_TASK", 50)
    lines = [make_change_event(i, 1, order_id=i, item_id=1) for i in range(1_000)]
    changes = [make_change_event(i, 1, order_id=i) for i in range(200)]
    data_dir = write_tables(tmp_path, order_feed=changes, order_item_feed=lines)
    max_task_counts = []
    original_add = sink.BatchOutput.add

    def spy_add(batch, table, df):
        with tasks_per_stage(spark) as task_counts:
            original_add(batch, table, df)
        max_task_counts.append(max(task_counts))

    monkeypatch.setattr(sink.BatchOutput, "add", spy_add)
    matches_df = sales.stream_match_lines_to_orders(spark, data_dir, target)
    expected = [(i, i if i < 200 else None) for i in range(1_000)]
    assert_rows_equal(matches_df.select("line_change_id", "order_change_id"), expected)
    output_files = list(Path(target).glob("release-*/*/part-*"))
    assert max_task_counts[0] >= 1_200 / 50
    assert max(pq.read_metadata(file).num_rows for file in output_files) <= 2 * 50
