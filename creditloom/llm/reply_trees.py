"""Select the highest-scoring conversations from reply trees.

Messages have ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Traversal uses pointer
jumping: each self-join doubles the ancestor distance, so a depth of 1,000 takes ten joins. The joins carry only ids
and scores and are keyed by message to avoid skew from large trees. Text is joined to the selected paths last.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditloom.errors import require_columns
from creditloom.sources.storage import materialize

_MESSAGE = ["tree_id", "message_id"]


def select_best_branches(
    messages: DataFrame, max_branches: int | None = 1
) -> DataFrame:
    """Return the turns on each tree's highest-scoring root-to-leaf paths, or on all paths if ``max_branches=None``.

    The columns are ``tree_id``, ``branch`` (1-based rank), ``branch_score`` (the mean score on the path),
    ``turn`` (1 at the root), ``message_id``, ``role`` and ``text``. Ties are broken by the smaller leaf id.

    Null or NaN scores become 0, and a null role or text becomes empty. Messages with a null or missing parent are
    roots. Duplicate keys resolve to the smallest row. Messages with null ids, or in or below a cycle, are dropped.
    """
    require_columns(messages, *_MESSAGE, "parent_id", "role", "text", "score")
    score = F.expr("coalesce(nanvl(double(score), 0D), 0D) AS score")
    content_cols = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    ]
    by_message = messages.filter(
        "tree_id IS NOT NULL AND message_id IS NOT NULL"
    ).groupBy(*_MESSAGE)
    edges = materialize(
        by_message.agg(F.min(F.struct("parent_id", score)).alias("row")).select(
            *_MESSAGE, "row.*"
        )
    )
    resolved, jump_tables = _traverse_ancestors(edges)

    parents = edges.select("tree_id", F.col("parent_id").alias("message_id")).distinct()
    leaves = resolved.join(parents, _MESSAGE, "left_anti").selectExpr(
        *_MESSAGE, "score / turn AS branch_score", "turn"
    )
    rank_window = Window.partitionBy("tree_id").orderBy(
        F.desc("branch_score"), "message_id"
    )
    paths = leaves.withColumn("branch", F.row_number().over(rank_window))
    if max_branches is not None:
        # Spark applies this limit per task before the shuffle, so a large tree's leaves don't all go to one partition.
        paths = paths.filter(F.col("branch") <= max_branches)
    for jump_table in reversed(jump_tables):
        ancestors = jump_table.selectExpr(*_MESSAGE, "ancestor", "turn AS distance")
        stack_expr = "stack(2, message_id, turn, ancestor, turn - distance) AS (message_id, turn)"
        expanded = paths.join(ancestors, _MESSAGE, "left").selectExpr(
            "tree_id", "branch", "branch_score", stack_expr
        )
        paths = expanded.filter("turn > 0")

    contents = by_message.agg(
        F.min(F.struct("parent_id", score, *content_cols)).alias("row")
    )
    turns = paths.join(contents, _MESSAGE)
    return turns.select(
        "tree_id",
        "branch",
        "branch_score",
        "turn",
        "message_id",
        "row.role",
        "row.text",
    )


def conversations_to_trees(conversations: DataFrame) -> DataFrame:
    """Convert ``conv_id``, ``turn``, ``role`` and ``text`` rows to trees where each row's parent is the previous row.

    Every row becomes a message, including duplicates. Ties on ``turn`` are ordered by role and text, and null
    turns sort last.
    """
    require_columns(conversations, "conv_id", "turn", "role", "text")
    position = F.row_number().over(
        Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    )
    numbered = conversations.select(
        F.col("conv_id").alias("tree_id"), position.alias("message_id"), "role", "text"
    )
    return numbered.selectExpr(
        "*", "nullif(message_id - 1, 0) AS parent_id", "0D AS score"
    )


def _traverse_ancestors(edges: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each message's depth (``turn``) and cumulative ``score``, plus jump tables for distances 1, 2, 4, etc."""
    pointers = edges.selectExpr(
        *_MESSAGE, "parent_id AS ancestor", "1L AS turn", "score"
    )
    resolved, jump_tables, n_pending = [], [], None
    while True:
        resolved.append(pointers.filter("ancestor IS NULL"))
        pending = pointers.filter("ancestor IS NOT NULL")
        prev_n_pending = n_pending
        n_pending = pending.count()
        # Each join resolves at least one message to its root, unless only cycles remain.
        if n_pending in (0, prev_n_pending):
            return reduce(DataFrame.union, resolved), jump_tables
        jump_tables.append(pending)
        ancestors = reduce(DataFrame.union, resolved, pending).toDF(
            "tree_id", "ancestor", "next", "turns", "scores"
        )
        pointers = materialize(
            pending.join(ancestors, ["tree_id", "ancestor"], "left").selectExpr(
                *_MESSAGE,
                "next AS ancestor",
                "turn + coalesce(turns, 0) AS turn",
                "score + coalesce(scores, 0) AS score",
            )
        )
