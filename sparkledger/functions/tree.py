"""Paths through a tree that is stored as parent ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.store import materialize

# Doublings per stored pass: two passes reach sixteen levels.
DOUBLINGS = 2


def root_paths(nodes: DataFrame, label: str) -> DataFrame:
    """Add ``path`` to every node: the ids and labels from its root down to itself.

    Nodes have ``book_id``, ``id`` and ``parent_id``. A node whose parent is NULL
    or not a node of the book is a root; nodes that only a loop leads to are
    left out. Every node points to the nearest one above its known path, and
    takes over that one's path and pointer, so known paths double each time.
    What still waits after a pass that finished no node hangs on a loop.
    """
    known = nodes.select("book_id", F.col("id").alias("parent_id"), F.lit(True).alias("_known")).distinct()
    state = materialize(nodes.join(known, ["book_id", "parent_id"], "left").select(
        *nodes.columns, F.when(F.col("_known"), F.col("parent_id")).alias("_up"),
        F.array(F.struct("id", F.col(label).alias("label"))).alias("path")))
    before = None
    while True:
        for _ in range(DOUBLINGS):
            above = state.select("book_id", F.col("id").alias("_up"), F.col("_up").alias("_next"), F.col("path").alias("_above"))
            longer = (state.where(F.col("_up").isNotNull()).join(above, ["book_id", "_up"])
                      .select(*nodes.columns, F.col("_next").alias("_up"), F.concat("_above", "path").alias("path")))
            state = state.where(F.col("_up").isNull()).unionByName(longer)
        state = materialize(state)
        waiting = state.where(F.col("_up").isNotNull()).count()
        if waiting in (0, before):
            return state.where(F.col("_up").isNull()).drop("_up")
        before = waiting
