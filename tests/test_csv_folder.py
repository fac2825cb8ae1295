from __future__ import annotations

import csv
import io
import random
from pathlib import Path

import pytest
from tests.support.compare import assert_rows_equal, rows_of
from tests.support.files import UTF8_BOM
from tillbook.quality.source_files import audit_source_files
from tillbook.schema import BRANDS
from tillbook.session import child_session
from tillbook.sources.csv_folder import read_csv_folder
from tillbook.sources.delivery import CsvFolder


@pytest.fixture
def small_blocks(cluster_like):
    """Return a session that splits even small files into many input partitions."""
    session = child_session(cluster_like)
    session.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    return session


def write_source_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def test_line_numbers_are_preserved_across_file_splits(small_blocks, tmp_path):
    lines = [b"line %d" % line_no if line_no % 7 else b"" for line_no in range(1, 2000)]
    lines_df, _ = read_csv_folder(
        small_blocks, write_source_files(tmp_path, {"stocks.csv": b"\r\n".join(lines)})
    )
    assert_rows_equal(
        lines_df,
        [(1, "stocks", line_no, line) for line_no, line in enumerate(lines, start=1)],
    )


def test_table_name_is_inferred_from_file_or_folder_name(spark, tmp_path):
    files = {
        "brands.csv": UTF8_BOM + b"brand_id,brand_name\r\n1,Zo\xc3\xab",
        "categories.csv": b"",
        "notes.csv": b"anything\n",
        "orders.csv": b"order_id\n1\n2\n",
        "read me.txt": b"not a delivery\n",
        "stocks/100% [größe] + more.csv": b"store_id,product_id\n\xe9\n",
    }
    audit_df = audit_source_files(
        spark, write_source_files(tmp_path / "new [1] files", files)
    )
    assert_rows_equal(
        audit_df.select("table_name", "encoding", "status", "records"),
        [
            ("brands", "utf-8", "ok", 1),
            ("categories", "utf-8", "bad_header", 0),
            ("notes", "utf-8", "stray", 0),
            ("store_orders", "utf-8", "ok", 2),
            ("stocks", "latin-1", "ok", 1),
        ],
    )


def test_unclosed_quote_does_not_affect_other_files(spark, tmp_path):
    files = {
        "brands/1.csv": b'brand_id,brand_name\n1,"open\n' + b"2,x\n" * 2500,
        "brands/2.csv": b'brand_id,brand_name\n1,"two\nlines"\n',
    }
    audit_df = audit_source_files(
        spark, CsvFolder(write_source_files(tmp_path, files), multiline=True)
    )
    assert_rows_equal(
        audit_df.select("file_id", "status"), [(1, "bad_record"), (2, "ok")]
    )
