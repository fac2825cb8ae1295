"""Synthetic CSV source files for tests. The corrupt text is intentional."""

from __future__ import annotations

import random

from tillbook.schema import LOAD_ORDER, Field, Table

UTF8_BOM = b"\xef\xbb\xbf"

_NULL_MARKERS = ["", "NULL", "n/a", "#N/A N/A", "-1.#IND", "<NA>", "nan"]
EDGE_CASE_CELLS = {
    "bigint": [
        "007",
        "7.0",
        " 7 ",
        "+7",
        "-2.7",
        "-0.5",
        "7.",
        ".5",
        "1e3",
        "٧",
        "\t7",
        "7 7",
        " ",
    ]
    + [
        "9223372036854775807.9",
        "9223372036854775808",
        "-9223372036854775808",
        "0" * 50 + "3",
    ],
    "int": [
        "2.7",
        "-2.70",
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "x",
        "Null",
        "1,000",
    ],
    "decimal(10,2)": [
        "4.500",
        "1.005",
        " +3 ",
        "-0.0",
        "99999999.99",
        "100000000",
        "1e2",
        "$5",
    ]
    + [
        "4.5" + "0" * 50,
        "0" * 50 + "4.5",
        "4.5" + "0" * 50 + "1",
        "9" * 50,
        "Infinity",
    ],
    "decimal(4,2)": ["0.2", "0.125", "99.99", "100", "-99.990", ".2", "20%"],
    "date": [
        "3/9/2024",
        "03/09/2024",
        "2024-3-9",
        "2024-02-30",
        "2/29/2023",
        "13/1/2024",
        "2024",
    ]
    + [
        "1677-12-31",
        "1678-01-01",
        "12/31/2261",
        "1/1/2262",
        " 2024-03-09",
        "2024-03-09 00:00",
    ],
    "boolean": [
        "0",
        " -0.00 ",
        "FALSE",
        "fAlse",
        " false",
        "no",
        "2",
        "0.1",
        "f",
        "true",
    ],
    "string": [
        "Zoë",
        " padded ",
        'a "b"',
        '"',
        "a,b",
        "null ",
        "00701",
        "🚲",
        "\ufeffx",
        "a\\",
    ],
}
_VALID_CELLS = {"int": "3", "date": "2024-03-09", "boolean": "1", "string": "Plain"}


def file_lines(file_id: int, table_name: str, *lines: str | bytes) -> list[tuple]:
    """Build the ``csv_lines`` rows for one file."""
    return [
        (file_id, table_name, line_no, line.encode() if isinstance(line, str) else line)
        for line_no, line in enumerate(lines, start=1)
    ]


def generate_dirty_csv_lines(seed: int = 11) -> list[tuple]:
    """Generate shuffled ``csv_lines`` rows for several files per table, covering every error type."""
    rng = random.Random(seed)
    files = [
        (table.name, *_random_file(rng, table, style))
        for table in LOAD_ORDER
        for style in ("plain", "quoted", "latin-1", "partial")
    ]
    files += [
        ("brands", "brand_id,brand_name", "101,Faultless", "", "102,Also faultless"),
        (
            "products",
            "product_id,product_name,brand_id",
            "101,Of a faultless brand,101",
        ),
        ("brands", "brand_id,brand_name", "102,Repeats a key of another file"),
        ("brands", "brand_id,brand_name", "103,"),
        ("brands", "brand_id,brand_name", "103,Follows a faulty first copy"),
        ("brands", "brand_id,brand_name"),
        ("brands", ""),
        ("brands", UTF8_BOM),
        ("brands", UTF8_BOM, "brand_id,brand_name", "104,Below a bare mark", UTF8_BOM),
        (
            "brands",
            "",
            UTF8_BOM + b"brand_id,brand_name",
            "105,The mark does not open the file",
        ),
        ("brands", UTF8_BOM + b"brand_id,brand_name", b"106,Marked yet Latin-1 \xe9"),
        ("brands", "brand_id,brand_name", "107,é", b"108,\xed\xa0\x80", b'109,"\xc3"'),
        ("brands", "brand_id,brand_id", "110,110", "1,2,3"),
        ("brands", "brand_id,Brand_Name,colour,colour", "111,a,b,c"),
        ("brands", '"brand_id,brand_name', "112,Malformed header"),
        ("stores", "store_id,store_name", "101,Sound", "102,Too,wide", '103,"open'),
        ("stores", "store_id,store_name", '104,"closed" late'),
        ("stores", "store_name", "No key column"),
        ("stocks", "store_id,product_id,quantity", ",,", " "),
        ("Brands", "brand_id,brand_name", "113,Stray"),
        ("notes", '"', b"\xff"),
    ]
    rows = [
        row
        for file_id, file in enumerate(files, start=1)
        for row in file_lines(file_id, *file)
    ]
    rows_with_line_gaps = [
        (file_id, name, 3 * line_no, line) for file_id, name, line_no, line in rows
    ]
    return rng.sample(rows_with_line_gaps, len(rows_with_line_gaps))


def _random_file(rng: random.Random, table: Table, style: str) -> list[bytes]:
    fields = rng.sample(table.fields, len(table.fields))
    if style == "partial":
        fields = [
            field for field in fields if field.name in table.key or rng.random() < 0.5
        ]
    rows = [[field.name for field in fields]]
    for _ in range(30):
        cells = [_random_cell(rng, field) for field in fields]
        rows += [cells[:-1] if rng.random() < 0.05 else cells] * rng.choice(
            [1, 1, 1, 2]
        )
    lines = [
        ",".join(_format_csv_cell(cell, style == "quoted") for cell in row)
        for row in rows
    ]
    if style == "latin-1":
        return [line.encode("latin-1", "replace") for line in lines]
    encoded = [line.encode() for line in lines]
    return [UTF8_BOM + encoded[0], *encoded[1:]] if style == "quoted" else encoded


def _random_cell(rng: random.Random, field: Field) -> str:
    random_value = rng.random()
    if random_value < 0.05:
        return rng.choice(_NULL_MARKERS)
    if random_value < 0.08 and field.max_length:
        return "é" * field.max_length + rng.choice(["", "  ", " x", "\t"])
    if random_value < 0.2 or field.type in ("date", "boolean"):
        return rng.choice(EDGE_CASE_CELLS[field.type])
    return _VALID_CELLS.get(field.type) or str(rng.randint(1, 40))


def _format_csv_cell(cell: str, quote_all: bool) -> str:
    if quote_all or "," in cell or cell.startswith('"'):
        return '"' + cell.replace('"', '""') + '"'
    return cell
