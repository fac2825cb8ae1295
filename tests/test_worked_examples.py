"""Test the analyses against hand-calculated results for ties, boundary values and missing data."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from tests.support.chain import FEED_START
from tests.support.compare import assert_rows_equal
from tests.support.tables import write_tables
from tillbook.merging.feeds import order_status_history
from tillbook.plans.customers import customer_rfm_scores
from tillbook.plans.fulfilment import daily_order_backlog, shipping_delays_by_store
from tillbook.plans.inventory import allocate_stock_to_open_orders, plan_stock_transfers
from tillbook.plans.sales import daily_sales_trend, product_abc_classes, sales_subtotals
from tillbook.plans.staff import staff_sales_ranking


def day(day_number: int | None) -> date | None:
    """Convert a day number to a date, where day 1 is 2022-01-01."""
    return None if day_number is None else date(2021, 12, 31) + timedelta(day_number)


def order(
    order_id, ordered=1, due=None, shipped=None, store=1, customer=None, staff=None
) -> tuple:
    return order_id, customer, 1, day(ordered), day(due), day(shipped), store, staff


def line(order_id, quantity, product=1, item=1, discount=Decimal(0)) -> tuple:
    """Build an order line with unit price 1, so its undiscounted amount equals its quantity."""
    return order_id, item, product, quantity, Decimal(1), discount


def test_transfers_match_largest_surplus_and_shortage_and_break_ties_by_store(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        stores=zip(range(1, 6)),
        stocks=[(1, 1, 5), (2, 1, 7), (3, 1, -9), (4, 1, None), (5, 1, 1), (99, 1, 50)],
        store_orders=[*(order(i, store=i) for i in (2, 3, 4, 5)), order(9, shipped=2)],
        order_items=[*map(line, [2, 3, 4, 5, 9], [2, 3, 6, 4, 5]), line(4, -6, item=2)],
    )
    expected = [(1, 1, 4, 5), (1, 2, 4, 1), (1, 2, 3, 3), (1, 2, 5, 1)]
    assert_rows_equal(plan_stock_transfers(spark, data_dir), expected)


def test_stock_is_allocated_fifo_with_null_order_dates_last(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stocks=[(1, 1, 6), (1, 2, -3)],
        store_orders=[
            order(1, None),
            order(2, 5),
            order(3, 5),
            order(4, 4),
            order(5, shipped=2),
        ],
        order_items=[
            *[
                line(1, 1),
                line(2, 2),
                line(2, 3, item=2),
                line(3, 1),
                line(4, 3),
                line(5, 9),
            ],
            *[
                line(4, 0, item=2),
                line(4, 2, product=2, item=3),
                line(4, 2, None, item=4),
            ],
        ],
    )
    assert_rows_equal(
        allocate_stock_to_open_orders(spark, data_dir).drop(
            "store_id", "product_id", "quantity"
        ),
        [
            (4, 1, 3, 0),
            (2, 1, 2, 0),
            (2, 2, 1, 2),
            (3, 1, 0, 1),
            (1, 1, 0, 1),
            (4, 3, 0, 2),
        ],
    )


def test_order_is_open_until_shipped_date_and_overdue_after_due_date(spark, tmp_path):
    orders = [
        order(1, -5, due=2, shipped=4),
        order(2, 2),
        order(3, 3, due=1, shipped=3),
    ]
    orders += [order(4, None, due=1), order(5, 4, due=1), order(6, 3, due=1, shipped=1)]
    data_dir = write_tables(tmp_path, stores=[(1,), (2,)], store_orders=orders)
    counts_by_store = {1: [(1, 0), (2, 0), (2, 1), (2, 1)], 2: [(0, 0)] * 4}
    expected = [
        (store, day(i + 1), *counts[i])
        for store, counts in counts_by_store.items()
        for i in range(4)
    ]
    assert_rows_equal(daily_order_backlog(spark, data_dir, day(1), day(4)), expected)


def test_subtotals_group_by_name_count_distinct_orders_and_separate_rollup_nulls(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        brands=[(1, "Ash"), (2, "Ash"), (3, "Elm")],
        categories=[(1, "Bells")],
        products=[(1, "a", 1, 1), (2, "b", 2, 1), (3, "c", 3, 1), (4, "d", 99, None)],
        store_orders=[order(1), order(2, None)],
        order_items=[
            *[line(1, 1, 1, 1), line(1, 2, 2, 2), line(1, 4, 3, 3), line(1, 8, 99, 4)],
            *[line(2, 16, 4, discount=None), line(99, 32)],
        ],
    )
    assert_rows_equal(
        sales_subtotals(spark, data_dir),
        [
            (3, 2022, "Bells", "Ash", 2, 1, 3),
            (3, 2022, "Bells", "Elm", 1, 1, 4),
            (2, 2022, "Bells", None, 3, 1, 7),
            (1, 2022, None, None, 3, 1, 7),
            *[(level, None, None, None, 1, 1, 0) for level in (1, 2, 3)],
            (0, None, None, None, 4, 2, 7),
        ],
    )


def test_cumulative_shares_of_exactly_80_and_95_percent_start_next_abc_class(
    spark, tmp_path
):
    net_sales = {2: 40, 1: 40, 3: 15, 4: 5, 5: -7}
    data_dir = write_tables(
        tmp_path,
        products=[(i, "Any") for i in range(1, 7)],
        order_items=[line(i, net, product=i) for i, net in net_sales.items()],
    )
    ranked = [(1, 40, 1, 0.0, "A"), (2, 40, 2, 0.4, "A")]
    ranked += [(3, 15, 3, 0.8, "B"), (4, 5, 4, 0.95, "C")]
    unranked = [(5, -7, None, None, "none"), (6, 0, None, None, "none")]
    assert_rows_equal(product_abc_classes(spark, data_dir), ranked + unranked)


def test_recurring_status_starts_new_period_and_zero_length_periods_are_kept(
    spark, tmp_path
):
    hours = [FEED_START + timedelta(hours=i) for i in range(4)]
    changes = [
        (9, 0, 1),
        (2, 1, 2),
        (3, 1, None),
        (3, 1, None),
        (4, 2, None),
        (5, 3, 1),
    ]
    feed = [
        (change_id, hours[hour], hours[3 - hour], 7, None, status)
        for change_id, hour, status in changes
    ]
    assert_rows_equal(
        order_status_history(spark, write_tables(tmp_path, order_feed=feed)),
        [
            (7, 1, 1, hours[0], hours[1], 1),
            (7, 2, 2, hours[1], hours[1], 1),
            (7, 3, None, hours[1], hours[3], 2),
            (7, 4, 1, hours[3], None, 1),
        ],
    )


def test_tied_values_share_their_lowest_rfm_score(spark, tmp_path):
    days_and_customers = [(1, 1), (5, 2), (5, 3), (2, 4), (9, 4), (None, 5), (9, 99)]
    data_dir = write_tables(
        tmp_path,
        customers=zip(range(1, 6)),
        store_orders=[
            order(i, order_day, customer=c)
            for i, (order_day, c) in enumerate(days_and_customers)
        ],
        order_items=[line(0, 9), line(1, -1), line(3, 2), line(4, 2)],
    )
    assert_rows_equal(
        customer_rfm_scores(spark, data_dir),
        [
            (1, day(1), 1, 9, 1, 1, 4),
            (2, day(5), 1, -1, 2, 1, 1),
            (3, day(5), 1, 0, 2, 1, 2),
            (4, day(9), 2, 4, 4, 4, 3),
        ],
    )


def test_shipping_delay_quantiles_use_nearest_rank(spark, tmp_path):
    orders = [order(delay, 10, due=26, shipped=10 + delay) for delay in range(-1, 19)]
    orders += [order(50, 10, due=1), order(51, 0), order(52, None, shipped=3)]
    data_dir = write_tables(tmp_path, stores=[(1,)], store_orders=orders)
    expected = [(1, 2022, 21, 20, 2, 8.5, 8, 17), (1, 2021, 1, 0, 0, None, None, None)]
    assert_rows_equal(shipping_delays_by_store(spark, data_dir), expected)


def test_rolling_totals_include_sales_before_start_date_and_ytd_resets(spark, tmp_path):
    sales_by_day = {-300: 1, -27: 2, -6: 4, 0: 8, 2: 16, 3: 32}
    data_dir = write_tables(
        tmp_path,
        stores=[(1,)],
        store_orders=[order(order_day, order_day) for order_day in sales_by_day],
        order_items=[line(*sale) for sale in sales_by_day.items()],
    )
    expected = [
        (1, day(0), 8, 12, 14, 15),
        (1, day(1), 0, 8, 12, 0),
        (1, day(2), 16, 24, 28, 16),
    ]
    assert_rows_equal(daily_sales_trend(spark, data_dir, day(0), day(2)), expected)


def test_tied_staff_share_rank_and_zero_store_total_gives_null_shares(spark, tmp_path):
    store_by_staff = {1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 6: 2, 7: 99}
    net_sales = {1: 4, 2: 4, 3: 2, 5: 3, 6: -3, 7: 9}
    data_dir = write_tables(
        tmp_path,
        stores=[(1,), (2,)],
        staffs=[
            {"staff_id": i, "store_id": store} for i, store in store_by_staff.items()
        ],
        store_orders=[
            *(order(i, store=2, staff=i) for i in net_sales),
            order(9, staff=1),
        ],
        order_items=[line(*sale) for sale in net_sales.items()],
    )
    store_1_rows = [
        (1, 1, 2, 4, 1, 0.4),
        (2, 1, 1, 4, 1, 0.4),
        (3, 1, 1, 2, 3, 0.2),
        (4, 1, 0, 0, 4, 0.0),
    ]
    store_2_rows = [(5, 2, 1, 3, 1, None), (6, 2, 1, -3, 2, None)]
    assert_rows_equal(staff_sales_ranking(spark, data_dir), store_1_rows + store_2_rows)
