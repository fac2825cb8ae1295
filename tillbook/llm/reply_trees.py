"""Find the best root-to-leaf paths in reply trees using pointer-doubling self-joins.

In the first phase, each iteration joins every message to its current ancestor, until all have their
depth and path score totals. The second phase reuses the jump tables to expand the selected leaves
into full paths. A depth of d takes about 2 log2 d joins of narrow rows, and no tree is ever
collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.ordered import OrderedGroups
from tillbook.sources.scratch import materialize, workspace

# Up to this rank, Spark applies a window group limit within each task before the shuffle.
MAX_PATHS_PER_TREE = 1_000

_NODE_KEY = ["tree", "node"]
_TOTAL_COLUMNS = ("length", "score_sum", "n_scores")


def as_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert flat conversations (``conv_id``, ``turn``, ``role``, ``text``) to linear trees.

    Each row becomes a reply to the previous one, ordered by turn, role and text, with nulls last.
    Duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation.
    """
    keyed_turns = turns.select(
        F.struct("conv_id").alias("tree"), "turn", "role", "text"
    )
    ordered_groups = OrderedGroups(
        ["tree"], [F.asc_nulls_last(c) for c in ("turn", "role", "text")]
    )
    numbered = ordered_groups.scan(
        ordered_groups.spread(keyed_turns), running={"message_id": F.lit(1)}
    )
    return numbered.select(
        F.col("tree.conv_id").alias("tree_id"),
        "message_id",
        F.nullifzero(F.col("message_id") - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(None).cast("double").alias("score"),
    )


def select_best_paths(messages: DataFrame, paths_per_tree: int | None = 1) -> DataFrame:
    """Return the turns of each tree's top ``paths_per_tree`` paths, or of all paths if None.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    The result has ``tree_id``, ``leaf_id``, ``path_score``, ``turn`` (zero-based), ``role`` and
    ``text``. Paths are ranked by the mean of their non-null scores, with unscored paths last; ties
    go to the longer path, then to the lower leaf id.

    A message whose parent is null or missing from its tree is a root. Messages in or below a cycle
    have no root and are excluded. Rows with the same id in a tree are deduplicated to the maximum
    by score, parent, role and text. Null tree ids form one tree, and a message with a null id
    cannot have replies. Other columns are ignored, and empty input returns no rows.
    """
    if paths_per_tree is not None and not 1 <= paths_per_tree <= MAX_PATHS_PER_TREE:
        raise ValueError(
            f"paths_per_tree must be None, or from 1 to {MAX_PATHS_PER_TREE}."
        )
    nodes = materialize(_build_nodes(messages))
    with workspace(messages.sparkSession) as scratch_dir:
        resolved, jump_tables = _aggregate_ancestors(nodes, scratch_dir)
        leaves = _rank_leaves(resolved.filter("is_leaf"), paths_per_tree)
        path_nodes = materialize(_expand_paths(leaves, jump_tables, scratch_dir))
    return _shuffle_join(path_nodes, nodes, _NODE_KEY).select(
        F.col("tree.id").alias("tree_id"),
        F.col("leaf.id").alias("leaf_id"),
        "path_score",
        "turn",
        "role",
        "text",
    )


def _build_nodes(messages: DataFrame) -> DataFrame:
    """Deduplicate to one row per message, wrapping ids in structs for null-safe joins."""
    tree, node, parent = (
        F.struct(F.col(name).alias("id"))
        for name in ("tree_id", "message_id", "parent_id")
    )
    content = F.struct(
        F.nanvl(F.col("score").cast("double"), F.lit(None)).alias("score"),
        F.when(F.col("parent_id").isNotNull(), parent).alias("parent"),
        "role",
        "text",
    )
    nodes = messages.select(
        tree.alias("tree"), node.alias("node"), content.alias("content")
    )
    return (
        nodes.groupBy(*_NODE_KEY)
        .agg(F.max("content").alias("content"))
        .select(*_NODE_KEY, "content.*")
    )


def _aggregate_ancestors(
    nodes: DataFrame, scratch_dir: str
) -> tuple[DataFrame, list[DataFrame]]:
    """Return path totals for messages that have a root, and jump tables for 1, 2, 4, ... levels.

    Each row aggregates the messages from ``node`` up to, but excluding, ``ancestor``. Depths are
    contiguous, so if an iteration resolves no rows, all remaining rows are in or below a cycle.
    """
    valid_parents = nodes.select(
        "tree", F.col("node").alias("parent"), F.lit(True).alias("known")
    )
    non_leaves = nodes.selectExpr(
        "tree", "parent AS node", "true AS answered"
    ).distinct()
    joined = _shuffle_join(
        _shuffle_join(nodes, non_leaves, _NODE_KEY, "left"),
        valid_parents,
        ["tree", "parent"],
        "left",
    )
    state = joined.select(
        *_NODE_KEY,
        F.col("answered").isNull().alias("is_leaf"),
        F.when(F.col("known"), F.col("parent")).alias("ancestor"),
        F.lit(1).cast("long").alias("length"),
        F.zeroifnull("score").alias("score_sum"),
        F.col("score").isNotNull().cast("long").alias("n_scores"),
    )
    resolved = state.limit(0)
    jump_tables = []
    prev_n_pending = None
    while True:
        state = materialize(state, scratch_dir)
        resolved = resolved.union(state.filter("ancestor IS NULL"))
        pending = state.filter("ancestor IS NOT NULL")
        n_pending = pending.count()
        if n_pending in (0, prev_n_pending):
            return resolved, jump_tables
        prev_n_pending = n_pending
        jump_tables.append(pending.select(*_NODE_KEY, "ancestor"))
        ancestor_state = resolved.union(pending).select(
            "tree",
            F.col("node").alias("ancestor"),
            F.struct("ancestor", *_TOTAL_COLUMNS).alias("upper"),
        )
        totals = [f"{name} + upper.{name} AS {name}" for name in _TOTAL_COLUMNS]
        state = _shuffle_join(pending, ancestor_state, ["tree", "ancestor"]).selectExpr(
            *_NODE_KEY, "is_leaf", "upper.ancestor", *totals
        )


def _rank_leaves(leaves: DataFrame, paths_per_tree: int | None) -> DataFrame:
    leaves = leaves.withColumn("path_score", F.try_divide("score_sum", "n_scores"))
    if paths_per_tree is None:
        return leaves
    window = Window.partitionBy("tree").orderBy(
        F.desc("path_score"), F.desc("length"), "node"
    )
    ranked = leaves.withColumn("rank", F.row_number().over(window))
    return ranked.filter(F.col("rank") <= paths_per_tree)


def _expand_paths(
    leaves: DataFrame, jump_tables: list[DataFrame], scratch_dir: str
) -> DataFrame:
    """Expand each leaf into one row per message on its path.

    Every distance is a unique sum of distinct powers of two, so each ancestor is reached once.
    """
    path_nodes = leaves.selectExpr(
        "tree", "node AS leaf", "path_score", "node", "length - 1 AS turn"
    )
    for level in reversed(range(len(jump_tables))):
        path_nodes = materialize(path_nodes, scratch_dir)
        ancestors = _shuffle_join(path_nodes, jump_tables[level], _NODE_KEY).selectExpr(
            "tree",
            "leaf",
            "path_score",
            "ancestor AS node",
            f"turn - {2**level} AS turn",
        )
        path_nodes = path_nodes.union(ancestors)
    return path_nodes


def _shuffle_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join instead of a broadcast.

    Ids compress so well that file size is a poor estimate of their in-memory size.
    """
    return left.join(right.hint("merge"), on, how)
