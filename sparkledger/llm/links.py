"""Connected components of a table of links, and where runs keep what they store."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkledger.functions.store import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Compute a table once and cut its lineage.

    It goes to the session's shared checkpoint folder, so later stages survive
    lost executors. A session without such a folder gets a persisted table.
    """
    return df.checkpoint() if checkpoint_dir(df) else df.persist()


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run's files, beside the session's checkpoints.

    Only a session without a shared checkpoint folder, which runs on one
    machine, gets a local temporary one.
    """
    return f"{checkpoint_dir(spark.range(0)) or tempfile.mkdtemp()}/{name}-{uuid.uuid4().hex}"


def join_heavy(rows: DataFrame, table: DataFrame, keys: list[str], heavy: Column) -> DataFrame:
    """Rows with their match in a table that has each key once; rows without one go.

    A key that many rows have would fill one task. ``heavy`` marks the entries
    of such keys, of which there may only be few: these are sent to all tasks.
    """
    others = [c for c in table.columns if c not in keys]
    found = rows.join(F.broadcast(table.where(heavy).withColumn("_heavy", F.lit(True))), keys, "left")
    light = found.where("_heavy is null").drop(*others, "_heavy").join(table.where(~heavy), keys)
    return found.where("_heavy").drop("_heavy").unionByName(light)


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour or itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    return (both.join(low, "a").where("b > a and b > low")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _children_to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; edges have a > b."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either has one smaller neighbour and no larger one, or only larger ones."""
    ends = (edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionByName(edges.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
    return not ends.groupBy("id").agg((F.sum("up") + F.max("down")).alias("roles")).where("roles > 1").count()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The smallest id that each linked id reaches: columns ``id`` and ``component``.

    Each pass hangs every node's neighbours under the smallest one around it,
    until all trees are stars; the number of passes grows with the logarithm
    of the longest chain. Ids without links do not appear. Loops and repeated
    links are harmless.
    """
    edges = stored(links.where(F.col(left) != F.col(right))
                   .select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b")).distinct())
    while not _only_stars(edges):
        edges = stored(_children_to_smallest(_to_smallest(edges)))
    roots = edges.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
