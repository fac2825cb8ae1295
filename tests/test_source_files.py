from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.support import plain_load
from tests.support.compare import assert_rows_equal
from tests.support.plain_load import TABLES, get_valid_file_records
from tillbook.quality import source_files
from tillbook.schema import LOAD_ORDER, Field


@pytest.fixture(params=["odd_tables", "sample_tables", "empty_tables"])
def source(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(source) -> list[plain_load.File]:
    return plain_load.load_source_files(source)


def test_audit_describes_every_file(spark, source, files):
    expected = []
    for file in files:
        findings = (None, None, None)
        if file.table_name in TABLES and file.header is not None:
            header_cols = set(file.header)
            schema_cols = set(TABLES[file.table_name].columns)
            first_bad_line = min(file.bad_lines, default=None)
            findings = (
                len(header_cols - schema_cols),
                len(schema_cols - header_cols),
                first_bad_line,
            )
        summary = (
            file.table_name,
            file.file_id,
            file.encoding,
            file.status,
            len(file.records),
        )
        expected.append((*summary, *findings))
    assert_rows_equal(source_files.audit_source_files(spark, source), expected)


def test_preview_shows_each_header_and_first_record(spark, source, files):
    expected = []
    for file in files:
        columns = None if file.header is None else ", ".join(file.header)
        first_record = (
            (file.records[0].line_no, file.records[0].line)
            if file.records
            else (None, None)
        )
        expected.append(
            (file.table_name, file.file_id, file.status, columns, *first_record)
        )
    assert_rows_equal(source_files.preview_source_files(spark, source), expected)


def classify_cell(
    file: plain_load.File, record: plain_load.Record, column: Field
) -> str:
    cell = record.cells.get(column.name)
    value = record.values[column.name]
    if cell is None:
        return "missing" if column.name in file.header else "absent"
    if value is None:
        return "unfit"
    raw_values = {
        "string": cell,
        "int": plain_load.number(cell),
        "bigint": plain_load.number(cell),
    }
    return "clean" if value == raw_values.get(column.type, value) else "altered"


def test_profile_assigns_each_cell_to_one_category(spark, source, files):
    expected = []
    for table in LOAD_ORDER:
        records = get_valid_file_records(files, table)
        for column in table.fields:
            categories = Counter(
                classify_cell(file, record, column) for file, record in records
            )
            counts = [
                categories[name]
                for name in ("absent", "missing", "unfit", "altered", "clean")
            ]
            lengths = [
                len(r.cells[column.name]) for _, r in records if column.name in r.cells
            ]
            max_length = max(lengths, default=None)
            expected.append(
                (table.name, column.name, len(records), *counts, max_length)
            )
    assert_rows_equal(source_files.profile_source_columns(spark, source), expected)


def test_reports_every_cell_rule_violation(spark, source, files):
    expected = [
        (table.name, record.file_id, record.line_no, name, rule, record.cells.get(name))
        for table in LOAD_ORDER
        for _, record in get_valid_file_records(files, table)
        for name, rule in record.faults.items()
    ]
    assert_rows_equal(source_files.cell_rule_violations(spark, source), expected)


def test_duplicate_key_check_distinguishes_exact_duplicates_from_conflicts(
    spark, source, files
):
    expected = []
    for table in LOAD_ORDER:
        records_by_key = defaultdict(list)
        for _, record in get_valid_file_records(files, table):
            records_by_key[record.of(table.key)].append(record)
        for key, records in records_by_key.items():
            if len(records) > 1 and None not in key:
                versions = {
                    tuple(map(r.cells.get, table.value_columns)) for r in records
                }
                counts = (
                    len(records),
                    len({r.file_id for r in records}),
                    len(versions),
                )
                first_location = (records[0].file_id, records[0].line_no)
                expected.append(
                    (table.name, *(*key, None)[:2], *counts, *first_location)
                )
    assert_rows_equal(source_files.duplicate_primary_keys(spark, source), expected)
