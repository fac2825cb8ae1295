"""Staff sales and reporting hierarchy analyses. Former staff are included throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.hierarchy import subtree_totals, find_roots
from tillbook.operators.ordered import OrderedGroups
from tillbook.plans.totals import staff_with_sales
from tillbook.sources.scratch import keeps_only_result, materialize
from tillbook.sources.tables import Tables


def staff_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each store's staff by net sales, including orders they took at other stores.

    Ties share a rank. ``store_share`` is a member's share of total net sales by that store's staff.
    """
    tables = Tables(spark, data_dir)
    staff = staff_with_sales(tables).join(tables.keys("stores"), "store_id")
    staff = staff.select("staff_id", "store_id", "orders", "net")
    store_groups = OrderedGroups(["store_id"], [F.desc("net"), "staff_id"])
    tie_groups = OrderedGroups(["store_id", "net"], ["staff_id"])
    numbered_staff = store_groups.scan(
        store_groups.spread(staff, sized_like=tables["staffs"]),
        running={"place": F.lit(1)},
        overall={"store_net": F.col("net")},
    )
    return tie_groups.scan(
        numbered_staff, running={"place_among_equals": F.lit(1)}
    ).selectExpr(
        *staff.columns,
        "place - place_among_equals + 1 AS store_rank",
        "try_divide(double(net), double(store_net)) AS store_share",
    )


def staff_reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each staff member's reporting chain to its root, with no depth limit.

    ``outcome`` is "top" if the root has no manager, "unknown_manager" if the root's manager is
    missing from ``staffs``, and "circle" if the chain contains a cycle.
    """
    staff = Tables(spark, data_dir)["staffs"].selectExpr(
        "staff_id AS node", "manager_id AS parent"
    )
    return find_roots(staff).selectExpr(
        "node AS staff_id",
        """CASE WHEN top IS NULL THEN 'circle' WHEN broken_off THEN 'unknown_manager'
                ELSE 'top' END AS outcome""",
        "top AS top_id",
        "depth",
    )


@keeps_only_result
def manager_team_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum team size, orders and net sales for each member plus all direct and indirect reports."""
    tables = Tables(spark, data_dir)
    measures = ["team_size", "team_orders", "team_net"]
    staff = staff_with_sales(tables).selectExpr(
        "staff_id", "manager_id", "1L", "orders", "net"
    )
    team_totals = subtree_totals(
        materialize(staff.toDF("node", "parent", *measures)), measures
    )
    direct_report_counts = (
        tables["staffs"]
        .filter("manager_id != staff_id")
        .groupBy(F.col("manager_id").alias("node"))
        .count()
    )
    return team_totals.join(direct_report_counts, "node", "left").selectExpr(
        "node AS staff_id", "coalesce(count, 0) AS direct_reports", *measures
    )
