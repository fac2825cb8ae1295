"""Sequential pure-Python reference implementation of the CSV load, used to verify the Spark jobs."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from fractions import Fraction

from tests.support.tables import read_rows
from tillbook.functions.cells import NULL_MARKERS
from tillbook.schema import LOAD_ORDER, Field, Table

TABLES = {table.name: table for table in LOAD_ORDER}
_LIMITS = {"int": 2**31, "bigint": 2**63, "decimal(10,2)": 10**8, "decimal(4,2)": 10**2}


@dataclass
class Record:
    """A CSV record. ``cells`` holds the raw non-null cells and ``faults`` the failed rule per column."""

    file_id: int
    line_no: int
    line: str
    cells: dict[str, str] = field(default_factory=dict)
    values: dict[str, object] = field(default_factory=dict)
    faults: dict[str, str] = field(default_factory=dict)

    def of(self, columns) -> tuple:
        return tuple(self.values[name] for name in columns)


@dataclass
class File:
    table_name: str
    file_id: int
    encoding: str
    header: list[str] | None
    records: list[Record]

    @property
    def bad_lines(self) -> list[int]:
        parsed_lines = [
            (record.line_no, split_line(record.line)) for record in self.records
        ]
        return [
            line_no
            for line_no, cells in parsed_lines
            if cells is None or len(cells) > len(self.header)
        ]

    @property
    def status(self) -> str:
        if self.table_name not in TABLES:
            return "stray"
        schema_columns = set(TABLES[self.table_name].columns)
        if self.header is None or len(schema_columns & set(self.header)) < len(
            self.header
        ):
            return "bad_header"
        return "bad_record" if self.bad_lines else "ok"


def split_line(line: str) -> list[str] | None:
    """Split a CSV line into cells, or return None if it is malformed."""
    cells, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            cells[-1] += "" if char == '"' else char
        elif char == ",":
            cells.append("")
            state = "start"
        elif char == '"' and state != "plain":
            cells[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            cells[-1] += char
            state = "plain"
    return None if state == "quoted" else cells


def number(cell: str) -> Fraction | None:
    match = re.fullmatch(r" *([+-]?[0-9]+(\.[0-9]+)?) *", cell)
    return Fraction(match[1]) if match else None


def convert(cell: str, column: Field):
    """Cast a non-null cell to the column's type, or return None if it is invalid for the column."""
    if column.type == "string":
        return (
            cell[: column.max_length]
            if not cell[column.max_length :].strip(" ")
            else None
        )
    if column.type == "boolean":
        return number(cell) != 0 and cell.lower() != "false"
    if column.type == "date":
        return _day(cell)
    value, limit = number(cell), _LIMITS[column.type]
    if value is None:
        return None
    if column.type in ("int", "bigint"):
        return int(value) if -limit <= int(value) < limit else None
    is_representable = (value * 100).denominator == 1 and abs(value) < limit
    return Decimal(int(value * 100)).scaleb(-2) if is_representable else None


def _day(cell: str) -> date | None:
    parts = re.fullmatch(
        "(?P<y>[0-9]{4})-(?P<m>[0-9]{2})-(?P<d>[0-9]{2})", cell
    ) or re.fullmatch("(?P<m>[0-9]{1,2})/(?P<d>[0-9]{1,2})/(?P<y>[0-9]{4})", cell)
    if not parts or not 1678 <= int(parts["y"]) <= 2261:
        return None
    try:
        return date(int(parts["y"]), int(parts["m"]), int(parts["d"]))
    except ValueError:
        return None


def read_files(csv_lines: list[dict]) -> list[File]:
    """Group lines into files ordered by file ID, and cast the records of well-formed files."""
    lines_by_file = defaultdict(dict)
    for row in sorted(csv_lines, key=lambda row: (row["file_id"], row["line_no"])):
        lines_by_file[row["table_name"], row["file_id"]][row["line_no"]] = row[
            "raw_line"
        ]
    files = [
        _read_file(*file_key, raw_lines)
        for file_key, raw_lines in lines_by_file.items()
    ]
    for file in files:
        if file.status == "ok":
            for record in file.records:
                _convert_record(record, file.header, TABLES[file.table_name])
    return files


def load_source_files(data_dir: str) -> list[File]:
    return read_files(read_rows(data_dir, "csv_lines"))


def _read_file(table_name: str, file_id: int, raw_lines: dict[int, bytes]) -> File:
    try:
        encoding, lines = "utf-8", {
            line_no: line.decode() for line_no, line in raw_lines.items()
        }
        lines[min(lines)] = lines[min(lines)].removeprefix("\ufeff")
    except UnicodeDecodeError:
        encoding, lines = "latin-1", {
            line_no: line.decode("latin-1") for line_no, line in raw_lines.items()
        }
    records = [
        Record(file_id, line_no, line) for line_no, line in lines.items() if line
    ]
    header = split_line(records[0].line) if records else None
    return File(table_name, file_id, encoding, header, records[1:])


def _convert_record(record: Record, header: list[str], table: Table) -> None:
    cells = zip(header, split_line(record.line))
    record.cells = {name: cell for name, cell in cells if cell not in NULL_MARKERS}
    for column in table.fields:
        name = column.name
        if name in record.cells:
            record.values[name] = convert(record.cells[name], column)
            if record.values[name] is None and column.type != "date":
                record.faults[name] = "length" if column.type == "string" else "type"
        else:
            record.values[name] = (
                True if column.type == "boolean" and name in header else None
            )
            if name in table.required_columns:
                record.faults[name] = "required"


def get_valid_file_records(
    files: list[File], table: Table
) -> list[tuple[File, Record]]:
    valid_files = [
        file for file in files if file.table_name == table.name and file.status == "ok"
    ]
    return [(file, record) for file in valid_files for record in file.records]


def get_validation_error(
    record: Record, table: Table, parent_tables: dict[str, dict] | None
) -> str | None:
    """Return the record's first validation error, if any. Duplicate keys are not checked.

    Foreign key checks are skipped when ``parent_tables`` is None.
    """
    if not record.values:
        return "broken_file"
    for rule in ("type", "required", "length"):
        if rule in record.faults.values():
            return rule
    for column in table.references if parent_tables is not None else []:
        value = record.values[column.name]
        if value is not None and (value,) not in parent_tables[column.parent]:
            return "reference"
    return None


def load(files: list[File]) -> tuple[dict[str, dict], list[tuple]]:
    """Return each table's loaded rows by primary key, and the rejected records."""
    loaded = {name: {} for name in TABLES}
    rejects = []
    for name, table in TABLES.items():
        for record in (
            r for file in files if file.table_name == name for r in file.records
        ):
            reason = get_validation_error(record, table, loaded)
            if not reason and record.of(table.key) in loaded[name]:
                reason = "duplicate"
            if reason:
                rejects.append(
                    (name, record.file_id, record.line_no, reason, record.line)
                )
            else:
                loaded[name][record.of(table.key)] = record.of(table.columns)
    return loaded, rejects


def load_strictly(files: list[File]) -> tuple[dict[str, dict], list[tuple]]:
    """Load only fully valid files. Return each table's rows by primary key and each file's outcome."""
    loaded = {name: {} for name in TABLES}
    outcomes = []
    for name, table in TABLES.items():
        seen_keys = set()
        for file in (file for file in files if file.table_name == name):
            is_valid = file.status == "ok"
            for record in file.records if is_valid else []:
                is_valid &= (
                    not get_validation_error(record, table, loaded)
                    and record.of(table.key) not in seen_keys
                )
                seen_keys.add(record.of(table.key))
            if is_valid:
                loaded[name] |= {
                    r.of(table.key): r.of(table.columns) for r in file.records
                }
            status = "loaded" if is_valid else "refused"
            record_count = len(file.records)
            outcomes.append(
                (
                    name,
                    file.file_id,
                    status,
                    record_count,
                    record_count if is_valid else 0,
                )
            )
    return loaded, outcomes
