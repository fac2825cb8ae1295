"""Per-table summary counts reported by the load jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.keyed import union_all
from tillbook.schema import LOAD_ORDER
from tillbook.sources.tables import local_table


def sum_counts_by_table(*count_dfs: DataFrame) -> DataFrame:
    """Sum the count columns by ``table_name``, returning one row for each of the nine tables."""
    spark = count_dfs[0].sparkSession
    table_names = [(table.name,) for table in LOAD_ORDER]
    combined_df = union_all(
        [local_table(spark, table_names, "table_name string"), *count_dfs]
    )
    totals = [
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in combined_df.columns[1:]
    ]
    return combined_df.groupBy("table_name").agg(*totals)
