from __future__ import annotations

import logging
from collections import Counter

import pytest

from tests.support import plain_load
from tests.support.compare import assert_rows_equal, rows_of
from tests.support.files import file_lines
from tests.support.plain_load import load_source_files
from tests.support.tables import read_rows, write_tables
from tillbook import schema
from tillbook.loading import rules
from tillbook.loading.checker import DeliveryValidator
from tillbook.loading.diagnostics import (
    first_load_errors,
    refresh_impact,
    find_unresolved_references,
)
from tillbook.loading.export import export_tables_csv
from tillbook.loading.strict import load_files_strict
from tillbook.quality.integrity import cascade_delete_orphans
from tillbook.sources.delivery import open_delivery
from tillbook.sources.tables import Tables

SMALL_SHOP = [
    *file_lines(1, "stores", "store_id,store_name", "1,North", "2,South"),
    *file_lines(
        2, "customers", "customer_id,zip_code", "1,00701", "2,far too long a code"
    ),
    *file_lines(
        3, "store_orders", "order_id,customer_id,store_id", "1,1,1", "2,2,1", "3,,2"
    ),
    *file_lines(
        4,
        "order_items",
        "order_id,item_id,quantity,list_price",
        "1,1,2,1.5",
        "2,1,1,9",
        "3,1,,4",
    ),
]


@pytest.fixture(params=["odd_tables", "sample_tables"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


def assert_tables(spark, target: str, expected: dict[str, dict]) -> None:
    for table in schema.LOAD_ORDER:
        actual_df = Tables(spark, target).read(table.name, ddl=None)
        assert actual_df.dtypes == [(field.name, field.type) for field in table.fields]
        assert_rows_equal(actual_df, expected[table.name].values())


def test_strict_load_matches_reference_implementation(spark, source, target):
    loaded, outcomes = plain_load.load_strictly(load_source_files(source))
    assert {status for _, _, status, *_ in outcomes} == {"loaded", "refused"}
    assert_rows_equal(load_files_strict(spark, source, target), outcomes)
    assert_tables(spark, target, loaded)


def test_first_load_errors_lists_earliest_rejects_per_valid_file(spark, source):
    files = load_source_files(source)
    _, rejects = plain_load.load(files)
    expected = []
    for file in (file for file in files if file.status == "ok"):
        file_key = (file.table_name, file.file_id)
        line_numbers = [record.line_no for record in file.records]
        failures = [reject[2:4] for reject in rejects if reject[:2] == file_key]
        totals = (len(failures), len(line_numbers) - len(failures))
        expected += [
            (*file_key, error_no, line_no, line_numbers.index(line_no), reason, *totals)
            for error_no, (line_no, reason) in enumerate(failures[:5], start=1)
        ]
    assert_rows_equal(first_load_errors(spark, source), expected)


def test_unresolved_foreign_keys_are_traced_to_parent_records(spark, source):
    files = load_source_files(source)
    loaded, rejects = plain_load.load(files)
    reasons = {(file_id, line_no): reason for _, file_id, line_no, reason, _ in rejects}
    reject_counts, causes = Counter(), {}
    for table in schema.LOAD_ORDER:
        for _, record in plain_load.get_valid_file_records(files, table):
            location = (record.file_id, record.line_no)
            causes.setdefault(
                (table.name, *record.of(table.key)), (reasons.get(location), *location)
            )
            if reasons.get(location) == "reference":
                reject_counts.update(
                    (ref.parent, record.values[ref.name]) for ref in table.references
                )
    expected = [
        (parent, key, count, *causes.get((parent, key), ("not_delivered", None, None)))
        for (parent, key), count in reject_counts.items()
        if key is not None and (key,) not in loaded[parent]
    ]
    assert_rows_equal(find_unresolved_references(spark, source), expected)


def test_refresh_impact_counts_changes_per_table(spark, source):
    loaded, _ = plain_load.load(load_source_files(source))
    expected = []
    for table in schema.LOAD_ORDER:
        rows = [tuple(row.values()) for row in read_rows(source, table.name)]
        existing = {row[: len(table.key)]: row for row in rows}
        incoming = loaded[table.name]
        matched = len(existing.keys() & incoming.keys())
        unchanged = len(existing.items() & incoming.items())
        expected.append(
            (
                table.name,
                len(incoming) - matched,
                matched - unchanged,
                unchanged,
                len(existing) - matched,
            )
        )
    assert_rows_equal(refresh_impact(spark, source), expected)


def test_export_reports_rows_that_do_not_round_trip(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        brands=[(1, "None"), (2, "Ash")],
        products=[(1, "Bell", 1), (2, "Lamp", 2)],
        customers=[(1, "NA")],
    )
    expected = [
        ("brands", 2, 1, 0, 1),
        ("products", 2, 1, 0, 1),
        ("customers", 1, 0, 1, 0),
    ]
    assert_rows_equal(export_tables_csv(spark, data_dir).filter("rows > 0"), expected)


def test_export_shuffles_only_suspect_records_without_raw_lines(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillbook.loading.checker.SMALL_TABLE_RECORDS", 10)
    products = [(i, "Bell", 1) for i in range(50)] + [(50, "Lamp", 2)]
    data_dir = write_tables(tmp_path, brands=[(1, "Ash")], products=products)
    shuffled_rows = []
    check_references = rules.check_references

    def spy_check_references(records, table, rows_of):
        if table is schema.PRODUCTS:
            shuffled_rows.extend(records.select("product_id", "line").collect())
        return check_references(records, table, rows_of)

    monkeypatch.setattr(rules, "check_references", spy_check_references)
    expected = [("brands", 1, 1, 0, 0), ("products", 51, 50, 0, 1)]
    assert_rows_equal(export_tables_csv(spark, data_dir).filter("rows > 0"), expected)
    assert shuffled_rows == [(50, None)]


@pytest.mark.parametrize("most_keys", [0, 100])
def test_detects_existing_and_duplicate_keys_regardless_of_key_limit(
    spark, tmp_path, monkeypatch, most_keys
):
    monkeypatch.setattr("tillbook.loading.checker.SMALL_TABLE_RECORDS", 0)
    monkeypatch.setattr("tillbook.loading.suspects.MAX_SUSPECT_KEYS", most_keys)
    records = ["1,Ash", "2,Elm", "2,Oak", "3,Yew", ",Fir"]
    lines = file_lines(1, "brands", "brand_id,brand_name", *records)
    data_dir = write_tables(tmp_path, csv_lines=lines, brands=[(1, "Box")])
    tables = Tables(spark, data_dir)
    validator = DeliveryValidator(open_delivery(spark, data_dir))
    validated_df = validator.table(schema.BRANDS, tables.keys, loaded=tables["brands"])
    invalid_rows = [
        (1, "duplicate", "1,Ash"),
        (2, "duplicate", "2,Oak"),
        (None, "required", ",Fir"),
    ]
    valid_rows = [(2, None, None), (3, None, None)]
    assert_rows_equal(
        validated_df.select("brand_id", "reason", "line"), invalid_rows + valid_rows
    )
