from __future__ import annotations

from tests.support.compare import assert_matches_sql, assert_rows_equal, rows_of
from tests.support.tables import read_rows, write_tables
from tillbook.quality.integrity import (
    cascade_delete_orphans,
    audit_foreign_keys,
    audit_constraints,
)
from tillbook.quality.integrity_sql import STORED_RULE_AUDIT
from tillbook.schema import LOAD_ORDER
from tillbook.sources.tables import Tables


def test_cascade_delete_accounts_for_all_rows_and_leaves_no_orphans(
    spark, odd_tables, target
):
    deleted_keys = {
        row[:3] for row in rows_of(cascade_delete_orphans(spark, odd_tables, target))
    }

    for table in LOAD_ORDER:
        expected = [
            row.values()
            for row in read_rows(odd_tables, table.name)
            if (table.name, *(row[name] for name in table.key), None)[:3]
            not in deleted_keys
        ]
        assert_rows_equal(Tables(spark, target)[table.name], expected)
    assert audit_foreign_keys(spark, target).filter("orphan_rows > 0").isEmpty()
    assert cascade_delete_orphans(spark, target).isEmpty()


def test_constraint_audit_counts_violations(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        brands=[(1, "é" * 255), (1, "é" * 256), (1, None)],
        stocks=[(1, 1, 5), (1, 1, 6), (1, 2, 5), (None, 1, 5)],
    )
    audit_df = audit_constraints(spark, data_dir)
    assert_matches_sql(audit_df, data_dir, STORED_RULE_AUDIT)
    assert_rows_equal(
        audit_df.filter("violations > 0"),
        [
            ("brands", "brand_id", "unique", 2),
            ("brands", "brand_name", "required", 1),
            ("brands", "brand_name", "length", 1),
            ("stocks", "store_id,product_id", "unique", 1),
            ("stocks", "store_id", "required", 1),
        ],
    )
