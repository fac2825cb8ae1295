"""SQL expressions that parse raw cell text into typed values.

These are SQL strings rather than ``Column`` objects because a load applies them to fifty columns,
and strings can be passed to Spark in a single call per projection.
"""

from __future__ import annotations

import re

# Null markers written by spreadsheets and DataFrame libraries.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

INTEGER_TYPES = ("int", "bigint")

_NUMBER = r"^ *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_FALSE = r"^(?: *[+-]?0+(?:\.0+)? *|(?i:false))\z"

# Matches the years 1678 to 2261. Dates outside this range are treated as typos.
_YEAR = "(2[01][0-9][0-9]|1[7-9][0-9][0-9]|167[89]|16[89][0-9]|22[0-5][0-9]|226[01])"
_ISO_DATE = rf"^{_YEAR}-[0-9][0-9]-[0-9][0-9]\z"
_MONTH_FIRST_DATE = rf"^([0-9][0-9]?)/([0-9][0-9]?)/{_YEAR}\z"


def is_missing(cell: str) -> str:
    markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return f"coalesce({cell} IN ({markers}), true)"


def null_if_missing(cell: str) -> str:
    return f"IF({is_missing(cell)}, NULL, {cell})"


def to_integer(cell: str, sql_type: str) -> str:
    """Parse an integer, truncating toward zero. Truncating the string keeps 64-bit precision."""
    integer_part = f"try_cast(substring_index({cell}, '.', 1) AS {sql_type})"
    return f"IF({cell} RLIKE r'{_NUMBER}', {integer_part}, NULL)"


def to_decimal(cell: str, sql_type: str) -> str:
    """Parse a decimal only if ``sql_type`` represents it exactly, so prices are never rounded."""
    scale = re.fullmatch(r"decimal\(\d+,(\d+)\)", sql_type)[1]
    decimal_pattern = rf"^ *[+-]?[0-9]+(?:\.[0-9]{{1,{scale}}}0*)? *\z"
    return (
        f"IF({cell} RLIKE r'{decimal_pattern}', try_cast({cell} AS {sql_type}), NULL)"
    )


def to_date(cell: str) -> str:
    """Parse an ISO (2024-03-09) or month-first (3/9/2024) date. Invalid dates become null."""
    return f"""
        try_cast(CASE WHEN {cell} RLIKE r'{_ISO_DATE}' THEN {cell}
                      WHEN {cell} RLIKE r'{_MONTH_FIRST_DATE}'
                          THEN regexp_replace({cell}, r'{_MONTH_FIRST_DATE}', '$3-$1-$2')
                 END AS date)"""


def to_flag(cell: str) -> str:
    """Parse zero and case-insensitive "false" as false, and anything else (even null) as true."""
    return f"coalesce(NOT {cell} RLIKE r'{_FALSE}', true)"


def to_text(cell: str, max_length: int | str) -> str:
    """Trim trailing spaces beyond ``max_length``. Text that is still too long becomes null."""
    return f"IF(length(rtrim({cell})) <= {max_length}, substring({cell}, 1, {max_length}), NULL)"


def convert(cell: str, sql_type: str, max_length: int | str | None = None) -> str:
    """Convert a cell to ``sql_type``, or to null if the conversion fails."""
    if sql_type in INTEGER_TYPES:
        return to_integer(cell, sql_type)
    if sql_type.startswith("decimal"):
        return to_decimal(cell, sql_type)
    if sql_type == "string":
        return to_text(cell, max_length)
    return {"date": to_date, "boolean": to_flag}[sql_type](cell)


def get_conversion_error_rule(sql_type: str) -> str | None:
    """Return the rule that a failed conversion violates, if any. Invalid dates just become null."""
    return {"string": "length", "date": None, "boolean": None}.get(sql_type, "type")


def is_lossy_conversion(
    cell: str, sql_type: str, max_length: int | str | None = None
) -> str:
    """Check whether converting a valid cell drops a fractional part or trailing spaces."""
    if sql_type in INTEGER_TYPES:
        return rf"contains({cell}, '.') AND {cell} RLIKE r'\.0*[1-9]'"
    if sql_type == "string":
        return f"length({cell}) > {max_length}"
    return "false"
