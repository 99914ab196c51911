"""Materializing relations that many branches of one plan read."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def checkpoint_dir(df: DataFrame) -> str | None:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``), if one is set."""
    sc = df.sparkSession.sparkContext
    where = sc.getCheckpointDir()
    if not where:
        where = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if where:
            sc.setCheckpointDir(where)
    return where


def materialize(df: DataFrame) -> DataFrame:
    """Compute a relation once and serve every later use from the stored copy.

    With ``spark.checkpoint.dir`` set (shared storage on a cluster) the
    relation is checkpointed there, which also cuts its lineage and survives
    the loss of executors; otherwise it is persisted in memory and on disk,
    and a lost block is recomputed from its lineage. Meant for small
    relations read by many branches: the category tree, the parsed provider
    series and the rate tables.
    """
    if checkpoint_dir(df):
        return df.checkpoint(eager=True)
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df
