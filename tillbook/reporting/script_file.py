"""Split SQL scripts into numbered blocks. Parsing the SQL itself is left to Spark.

Each block follows a heading comment that numbers and describes it::

    -- 1. Orders that have not been shipped
    SELECT * FROM store_orders WHERE shipped_date IS NULL;

A block may contain several semicolon-separated statements. Blocks are numbered by their position
in the file, so one can be inserted without renumbering the headings. Text before the first heading
and headings without a statement are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

_HEADING = re.compile(r"^[ \t]*--[ \t]*\d+\.(?!\d)(?P<description>.*)$", re.MULTILINE)
_COMMENT_OR_QUOTED = re.compile(
    r"""(?P<comment>--[^\n]*|/\*.*?\*/)"""
    r"""|\b[Rr]'[^']*'|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`""",
    re.DOTALL,
)


class EmptyScriptError(ValueError):
    """Raised when a script has no statement under a numbered heading."""


@dataclass(frozen=True)
class Block:
    number: int
    description: str
    sql: str

    @property
    def statements(self) -> list[str]:
        return [
            part.strip()
            for part in split_top_level(self.sql, ";")
            if mask_comments_and_quotes(part).strip()
        ]


def parse_blocks(text: str) -> list[Block]:
    """Return the blocks that contain a statement, or raise ``EmptyScriptError`` if none do."""
    headings = list(_HEADING.finditer(text))
    end_offsets = [heading.start() for heading in headings[1:]] + [len(text)]
    blocks = [
        Block(number, heading["description"].strip(), text[heading.end() : end].strip())
        for number, (heading, end) in enumerate(zip(headings, end_offsets), start=1)
    ]
    if blocks := [block for block in blocks if block.statements]:
        return blocks
    raise EmptyScriptError(
        'The script has no statement under a heading such as "-- 1. Title".'
    )


def mask_comments_and_quotes(sql: str) -> str:
    """Replace comments with spaces and quoted text with dots, preserving character offsets."""
    return _COMMENT_OR_QUOTED.sub(
        lambda m: (" " if m["comment"] else ".") * len(m[0]), sql
    )


def split_top_level(sql: str, separator: str) -> list[str]:
    """Split on a case-insensitive regex, ignoring matches in comments, quotes and parentheses."""
    depth, separator_spans = 0, [(0, 0)]
    for match in re.finditer(
        rf"[()]|{separator}", mask_comments_and_quotes(sql), re.IGNORECASE
    ):
        if match[0] in "()":
            depth += 1 if match[0] == "(" else -1
        elif depth == 0:
            separator_spans.append(match.span())
    return [
        sql[left[1] : right[0]]
        for left, right in pairwise([*separator_spans, (len(sql), None)])
    ]
