"""Apply SQL correction scripts to stored tables, committing each block atomically."""

from __future__ import annotations

import logging
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import NET_TYPE, line_net, coalesce_zero
from tillbook.merging.edits import StagedTables
from tillbook.reporting.runner import ShowCallback, summarize_error
from tillbook.reporting.script_file import Block, parse_blocks
from tillbook.schema import LOAD_ORDER
from tillbook.session import child_session
from tillbook.sources.releases import new_release
from tillbook.sources.scratch import scratch_path, temporaries
from tillbook.sources.tables import Tables, local_table

log = logging.getLogger(__name__)

_OUTCOMES = (
    "block_no int, status string, rows_affected bigint, customers bigint, orders bigint,"
    f" lines bigint, net {NET_TYPE}"
)


def apply_correction_script(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    script: str | None = None,
    show: ShowCallback = log.info,
) -> DataFrame:
    """Apply a script of UPDATE, DELETE and INSERT statements, one release per numbered block.

    Each statement sees earlier changes. A block that fails or introduces a constraint violation is
    rolled back, and later blocks still run. The tables are first copied to ``target``, unless it
    equals ``data_dir``. If no script is given, the bundled routine corrections are applied, but
    never in place.

    Returns each block's status, the number of rows affected by its last statement, and control
    totals after the block: customer, order and line counts, and net sales.
    """
    if script is None and target == data_dir:
        raise FileNotFoundError(
            "Name the script that is to change the tables in place."
        )
    script_path = (
        Path(script)
        if script
        else resources.files(__package__) / "routine_corrections.sql"
    )
    blocks = parse_blocks(script_path.read_text(encoding="utf-8-sig"))
    session = child_session(spark)
    target = target or scratch_path(spark)
    if target != data_dir:
        source_tables = Tables(session, data_dir)
        with new_release(session, target) as release:
            release.write_all(
                {table.name: source_tables[table.name] for table in LOAD_ORDER}
            )

    outcomes = []
    for block in blocks:
        title = f"{block.number}. {block.description}\n{block.sql}"
        try:
            affected_counts = _commit_block(session, target, block)
        except Exception as error:
            log.error("Block %d failed: %s", block.number, summarize_error(error))
            show(f"{title}\nRolled back: {summarize_error(error)}\n")
            outcome = "failed", None
        else:
            show(f"{title}\nRows affected: {', '.join(map(str, affected_counts))}\n")
            outcome = "ok", affected_counts[-1]
        outcomes.append(
            (block.number, *outcome, *_compute_control_totals(Tables(session, target)))
        )
    return local_table(spark, outcomes, _OUTCOMES)


def _commit_block(session: SparkSession, target: str, block: Block) -> list[int]:
    with temporaries(session), new_release(session, target) as release:
        staged = StagedTables(Tables(session, target))
        affected_counts = [staged.apply(statement) for statement in block.statements]
        release.write_all(staged.changed)
    return affected_counts


def _compute_control_totals(tables: Tables) -> tuple:
    line_totals = (
        tables["order_items"]
        .agg(F.count("*"), coalesce_zero(F.sum(line_net()), NET_TYPE))
        .first()
    )
    return tables["customers"].count(), tables["store_orders"].count(), *line_totals
