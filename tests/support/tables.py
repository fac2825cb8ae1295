"""Helpers for reading and writing small Parquet tables without Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillbook.schema import DECLARED_TABLES

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(4,2)": pa.decimal128(4, 2),
}

Rows = Iterable[Sequence | Mapping]


def add_file(data_dir: Path | str, table_name: str, rows: Rows) -> None:
    """Append a Parquet file to a table.

    Each row is a sequence of values for the leading columns, or a mapping of any columns to values.
    """
    table = DECLARED_TABLES[table_name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    schema = pa.schema([(field.name, _TYPES[field.type]) for field in table.fields])
    path = Path(data_dir) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), path / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(data_dir: Path | str, **tables: Rows) -> str:
    """Write all declared tables. Tables that are not provided are written empty."""
    for table_name in DECLARED_TABLES:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def read_rows(data_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
