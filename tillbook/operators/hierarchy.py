"""Traversal of ``(node, parent)`` hierarchies that may contain dangling references or cycles.

Both operators use pointer doubling: each iteration replaces a node's pointer with its target's
pointer. This takes about log2(depth) iterations and keeps one row per node throughout, whereas a
recursive query would produce a row for every ancestor of every node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import prepare_for_skew_join
from tillbook.sources.scratch import IterationCheckpoint


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return the root (``top``) and ``depth`` of each ``node``.

    ``broken_off`` is true if the root references a parent that does not exist. All three columns
    are null for nodes whose ancestor path enters a cycle.
    """
    known_parents = nodes.selectExpr("node AS parent", "true AS known")
    checkpoint = IterationCheckpoint(nodes.sparkSession)
    state = checkpoint.store(
        nodes.join(known_parents, "parent", "left").selectExpr(
            "node",
            "IF(known, parent, node) AS pointer",
            "IF(known, 1L, 0L) AS steps",
            "IF(known, NULL, parent IS NOT NULL) AS broken_off",
        )
    )
    # Depths are contiguous, so if an iteration resolves no nodes, the rest will never resolve.
    prev_unresolved = None
    while (num_unresolved := state.filter("broken_off IS NULL").count()) not in (
        0,
        prev_unresolved,
    ):
        prev_unresolved = num_unresolved
        ancestors = state.selectExpr("node AS pointer", "struct(*) AS above")
        advanced = (
            state.filter("broken_off IS NULL")
            .join(ancestors, "pointer")
            .selectExpr(
                "node",
                "above.pointer",
                "steps + above.steps AS steps",
                "above.broken_off",
            )
        )
        state = checkpoint.store(
            state.filter("broken_off IS NOT NULL").unionByName(advanced)
        )
    return state.selectExpr(
        "node",
        "IF(broken_off IS NULL, NULL, pointer) AS top",
        "IF(broken_off IS NULL, NULL, int(steps)) AS depth",
        "broken_off",
    )


def subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` over each ``node`` and all of its descendants.

    Each node is counted once, so all members of a cycle get the same totals. ``nodes`` is scanned
    several times and should be cheap to read.
    """
    state = nodes.selectExpr(
        "node", "parent", "parent AS pointer", "node AS lowest", *measures
    )
    checkpoint = IterationCheckpoint(nodes.sparkSession)
    prev_reached = None
    while True:
        state = checkpoint.store(_pointer_jumping_step(state, measures))
        num_reached, num_lowered = (
            state.filter("reached").agg(F.count("*"), F.count_if("lowered")).first()
        )
        if not num_reached:
            return state.select("node", *measures)
        # The set of pointer targets shrinks every iteration until only cycle members remain.
        if num_reached == prev_reached and not num_lowered:
            return _with_cycle_totals(nodes, state, measures)
        prev_reached = num_reached


def _pointer_jumping_step(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run one iteration. When pointers span n hops, sums cover nodes fewer than n levels below.

    ``lowest`` tracks the minimum node on the ancestor path and becomes the identifier of a cycle.
    """
    ancestors = state.selectExpr("node AS pointer", "struct(pointer, lowest) AS above")
    descendant_totals = state.groupBy(F.col("pointer").alias("node")).agg(
        F.struct(*[F.sum(name).alias(name) for name in measures]).alias("below")
    )
    return (
        state.join(ancestors, "pointer", "left")
        .join(descendant_totals, "node", "left")
        .selectExpr(
            "node",
            "parent",
            "above.pointer",
            "least(lowest, above.lowest) AS lowest",
            *[f"{name} + coalesce(below.{name}, 0) AS {name}" for name in measures],
            "below IS NOT NULL AS reached",
            "above.lowest < lowest AS lowered",
        )
    )


def _with_cycle_totals(
    nodes: DataFrame, state: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Recompute the totals of cycle members, which pointer doubling overcounts.

    A cycle's total is its members' own values plus the final totals of the subtrees attached to it.
    """
    members = state.filter("reached").selectExpr("node", "lowest AS circle")
    acyclic = state.filter("NOT reached")
    member_values = nodes.join(members, "node").select("circle", *measures)
    subtrees = acyclic.join(members.toDF("parent", "circle"), "parent").select(
        "circle", *measures
    )
    totals = (
        member_values.union(subtrees)
        .groupBy("circle")
        .agg(*[F.sum(m).alias(m) for m in measures])
    )
    member_totals = members.join(prepare_for_skew_join(totals), "circle")
    return acyclic.select("node", *measures).union(
        member_totals.select("node", *measures)
    )
