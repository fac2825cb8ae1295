"""Run a user-supplied SQL script against the nine tables. See ``script_file`` for the format."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook.reporting.runner import (
    NumberedQuery,
    ShowCallback,
    select_queries,
    run_queries,
)
from tillbook.reporting.script_file import Block, parse_blocks
from tillbook.schema import LOAD_ORDER, TABLE_ALIASES, Table
from tillbook.session import child_session
from tillbook.sources.tables import Tables

log = logging.getLogger(__name__)


def read_script(script: str | None = None) -> list[Block]:
    """Parse a script file into blocks, defaulting to the bundled ``morning_checks.sql``."""
    path = (
        Path(script) if script else resources.files(__package__) / "morning_checks.sql"
    )
    return parse_blocks(path.read_text(encoding="utf-8-sig"))


def run_sql_script(
    spark: SparkSession,
    data_dir: str,
    script: str | None = None,
    numbers: Sequence[int] | None = None,
    show: ShowCallback = log.info,
) -> DataFrame:
    """Run the blocks of a Spark SQL script that have the given numbers (all by default).

    Each block's SQL is passed to ``show`` with its last statement's result or its first error.
    Returns a status and a row count or error per block; a failure does not stop later blocks.
    The script runs in an isolated session, where the tables are read-only views and any temporary
    views it creates last until it ends. A script without statements raises ``EmptyScriptError``.
    """
    session = child_session(spark)
    queries = [
        NumberedQuery(
            block.number,
            block.description,
            partial(_run_block, session, block),
            block.sql,
        )
        for block in read_script(script)
    ]
    selected_queries = select_queries(queries, numbers)
    tables = Tables(session, data_dir)
    for table in LOAD_ORDER:
        if table.name in tables:
            create_view(table, tables[table.name])
        else:
            log.warning(
                "There is no table %s; statements that read it will fail.", table.name
            )
    return run_queries(spark, selected_queries, show).withColumnRenamed(
        "number", "statement_no"
    )


def create_view(table: Table, rows: DataFrame) -> None:
    """Register ``rows`` as a read-only temporary view under the table's name and aliases."""
    # Spark allows INSERT through a view of a plain file scan, but not through a projection.
    view = rows.selectExpr(*table.columns)
    aliases = [alias for alias, name in TABLE_ALIASES.items() if name == table.name]
    for name in (table.name, *aliases):
        view.createOrReplaceTempView(name)


def _run_block(session: SparkSession, block: Block) -> DataFrame:
    *leading_statements, last_statement = block.statements
    for statement in leading_statements:
        session.sql(statement).write.format("noop").mode("append").save()
    return session.sql(last_statement)
