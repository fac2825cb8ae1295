"""SQL expressions for parsing CSV lines.

A cell that starts with a quote extends to its closing quote, which must be followed by a comma or
the end of the line; quotes inside it are escaped by doubling. Quotes elsewhere are literal text.
The loader does not use Spark's CSV reader, which repairs malformed lines instead of reporting
them, and maps cells by position instead of by each file's own header.
"""

from __future__ import annotations

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_UNCLOSED_QUOTED_CELL = r'"[^"]*+(?:""[^"]*+)*+'
_CELL = rf'(?:{_UNCLOSED_QUOTED_CELL}"|(?!")[^,]*+)'
_WELL_FORMED = rf"^{_CELL}(?:,{_CELL})*+\z"
_UNCLOSED_QUOTE_LINE = rf"^(?:{_CELL},)*+{_UNCLOSED_QUOTED_CELL}\z"

# Sentinel cell count for malformed lines, larger than any header's column count.
MALFORMED_WIDTH = 2**31 - 1


def _has_quote(line: str) -> str:
    return f"""contains({line}, '"')"""


def _extract_raw_cells(line: str) -> str:
    return f"regexp_extract_all(concat({line}, ','), r'({_CELL}),', 1)"


def is_well_formed(line: str) -> str:
    return f"{line} RLIKE r'{_WELL_FORMED}'"


def ends_inside_quote(line: str, starts_inside: bool = False) -> str:
    text = f"""concat('"', {line})""" if starts_inside else line
    return f"{text} RLIKE r'{_UNCLOSED_QUOTE_LINE}'"


def stays_inside_quote(line: str) -> str:
    """Check whether a line that starts inside a quoted cell ends without closing that cell."""
    return rf"""concat('"', {line}) RLIKE r'^{_UNCLOSED_QUOTED_CELL}\z'"""


def count_cells(line: str) -> str:
    """Count the cells in a line. The result is the same for UTF-8 and Latin-1 input."""
    return f"""
        CASE WHEN NOT {_has_quote(line)}
                 THEN octet_length({line}) - octet_length(replace({line}, ',', '')) + 1
             WHEN {is_well_formed(line)} THEN size({_extract_raw_cells(line)})
             ELSE {MALFORMED_WIDTH} END"""


def split_cells(line: str) -> str:
    """Split a well-formed line into unquoted, unescaped cells."""
    unquoted = """
        IF(startswith(cell, '"'), replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    return f"""
        IF({_has_quote(line)},
           transform({_extract_raw_cells(line)}, cell -> {unquoted}),
           split({line}, ','))"""
