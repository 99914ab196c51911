"""The tree of openings that conversations share.

Two conversations share a node of depth d if their first d turns are equal in
role and text. Every opening of every conversation gets a 128-bit digest. A
count-min sketch over the digests then proves most of them to occur once: what
follows such an opening belongs to one conversation and is put out where it
stands. Only openings that may be shared are shuffled and grouped exactly, so
the sketch never decides a result, only how much is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.llm.links import join_heavy, stored
from sparkledger.llm.sketch import Sketch

#: Most cells of the sketch. It bounds a task's sketch to 64 MB and the finished one to 8 MB.
MOST_CELLS = 1 << 26
#: A node with more than this share of all openings is joined by broadcast; there can be no more than its inverse.
_HEAVY = 1e-3


def _openings(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth: digests of the opening and of the one before it, length of the last text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.length(text).alias("chars"),
                        F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    rows = (rows.withColumn("depth", F.row_number().over(order))
            .withColumn("x", F.xxhash64("depth", "x")).withColumn("y", F.xxhash64("y", "depth")))
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    so_far = by_depth.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("conv_id", "depth", "chars", "x", "y", F.lead("depth").over(by_depth).isNull().alias("last"),
                       F.bit_xor("x").over(so_far).alias("a"), F.bit_xor("y").over(so_far).alias("b"))
    return rows.select("conv_id", "depth", "chars", "last", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("up_a"),
                       F.col("b").bitwiseXOR(F.col("y")).alias("up_b"))


def _screened(openings: DataFrame, most_cells: int) -> DataFrame:
    """Add ``alone`` and ``up_alone``: whether the sketch proves that the opening, and the one before it, occur once."""
    def hashes(batch: pa.RecordBatch, names: tuple[str, str] = ("a", "b")) -> Iterator[tuple[np.ndarray, ...]]:
        yield tuple(batch.column(c).to_numpy().astype(np.uint64) for c in names)

    sketch = Sketch(openings.select("a", "b"), hashes, 2, 2, 8 * openings.count(), most_cells)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, of in (("alone", ("a", "b")), ("up_alone", ("up_a", "up_b"))):
                batch = batch.append_column(name, pa.array(~sketch.often(next(hashes(batch, of)))))
            yield batch

    found = openings.mapInArrow(screen, openings.schema.simpleString()[7:-1] + ",alone:boolean,up_alone:boolean")
    return found.withColumn("up_alone", F.col("up_alone") & (F.col("depth") > 1))


def _with_groups(rows: DataFrame) -> DataFrame:
    """Add to openings the smallest conversation that has them, how many have them and how many end there."""
    keys = ["depth", "a", "b"]
    groups = stored(rows.where("not alone").groupBy(*keys).agg(
        F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.sum(F.col("last").cast("long")).alias("n_ends")))
    found = join_heavy(rows.where("not alone"), groups, keys, F.col("n_convs") > F.lit(_HEAVY) * F.lit(rows.count()))
    return found.unionByName(rows.where("alone").withColumns({
        "owner": F.col("conv_id"), "n_convs": F.lit(1).cast("long"), "n_ends": F.col("last").cast("long")}))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_cells: int = MOST_CELLS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and where each conversation ends in it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. A
    null role or text counts as empty. Turns follow their number, nulls first;
    turns of one number stand in a set order of their own. ``conversations``
    may name further conv_ids, which have no turn and end at the root. Rows
    without a conv_id form one conversation. Without any conversation there is
    no node.

    Nodes are named by the smallest conversation that has them and their depth:
    conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves (childless
    nodes below, itself included), saved_chars (characters that a cache of
    shared openings saves below and at the node). Endings: ending_id and the
    conv_id and depth of its node.
    """
    openings = stored(_openings(turns))
    rows = stored(_screened(openings, most_cells))
    tails = rows.where("up_alone")
    region = _with_groups(rows.where("not up_alone"))

    # along each conversation, from its end to its start; what lies outside the region is its own
    back = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    below = back.rowsBetween(Window.unboundedPreceding, 0)
    own, depth = F.col("owner").eqNullSafe(F.col("conv_id")), F.col("depth")
    leaf = F.when(F.col("last"), own & (F.col("n_ends") == F.col("n_convs"))).otherwise(F.lit(True))
    region = stored(region.select(
        "conv_id", "depth", "last", "owner", "n_convs", "n_ends",
        F.when(F.lead("depth").over(back) == depth - 1, F.lead("owner").over(back)).otherwise(F.col("conv_id")).alias("parent"),
        F.when(F.col("last"), False).when(F.lag("depth").over(back) == depth + 1, F.lag(own).over(back)).otherwise(F.lit(True)).alias("child"),
        F.first(leaf).over(below).alias("leaf"),
        F.sum(F.when(own, (F.col("n_convs") - 1) * F.col("chars")).otherwise(0)).over(below).alias("saved")))
    shared = region.groupBy("owner", "depth").agg(
        F.min("parent").alias("parent"), F.max("n_convs").alias("n_convs"), F.sum(F.col("child").cast("long")).alias("n_children"),
        F.sum(F.col("leaf").cast("long")).alias("n_leaves"), F.sum("saved").alias("saved_chars"))

    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")))
    ids = ids.distinct()
    everyone = ids.agg(F.min("conv_id").alias("root"), F.count("*").alias("n_convs")).where("n_convs > 0")
    top = stored(everyone.join(shared.where("depth = 1").agg(
        F.count("*").alias("n_children"), F.coalesce(F.sum("n_leaves"), F.lit(0)).alias("n_leaves"),
        F.coalesce(F.sum("saved_chars"), F.lit(0)).alias("saved_chars"))))

    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    root = F.broadcast(top.select("root"))
    nodes = (shared.join(root).select(F.col("owner").alias("conv_id"), "depth", F.when(depth == 1, F.col("root")).otherwise(F.col("parent")).alias("parent_conv_id"),
                                      *names[3:])
             .unionByName(tails.select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).alias("n_convs"),
                                       (~F.col("last")).cast("long").alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_chars")))
             .unionByName(top.select(F.col("root").alias("conv_id"), F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs",
                                     "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_chars"))
             .select(*[F.col(n).cast("long").alias(n) for n in names]))
    ending = F.col("conv_id").alias("ending_id")
    endings = (region.where("last").select(ending, F.col("owner").alias("conv_id"), "depth")
               .unionByName(tails.where("last").select(ending, "conv_id", "depth")))
    if conversations is not None:
        empty = ids.join(turns.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), "conv_id", "left_anti")
        endings = endings.unionByName(empty.join(root).select(ending, F.col("root").alias("conv_id"), F.lit(0).alias("depth")))
    return nodes, endings.withColumn("depth", depth.cast("long"))


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write runs of rows with equal keys as one row: the keys, the first id and all ids joined by commas."""
    for batch in batches:
        keys, ids = [batch.column(k).to_numpy(zero_copy_only=False) for k in ("conv_id", "depth")], batch.column("ending_id").to_pylist()
        cuts = np.flatnonzero(np.r_[True, (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])]) if len(ids) else []
        ends = [*cuts[1:], len(ids)]
        yield pa.RecordBatch.from_pydict({
            "conv_id": batch.column("conv_id").take(pa.array(cuts, pa.int64())), "depth": batch.column("depth").take(pa.array(cuts, pa.int64())),
            "first": pa.array([ids[a] for a in cuts], pa.int64()), "ids": pa.array([",".join(map(str, ids[a:b])) for a, b in zip(cuts, ends)], pa.string())})


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at, digest = None, None
    for batch in batches:
        for conv_id, depth, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if (conv_id, depth) == at:
                digest.update(b"," + ids.encode())
                continue
            if at:
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*at, digest.hexdigest())], ["conv_id", "depth", "ends_sha256"])
            at, digest = (conv_id, depth), hashlib.sha256(ids.encode())
    if at:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*at, digest.hexdigest())], ["conv_id", "depth", "ends_sha256"])


def ending_digests(endings: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids, ascending and joined by commas.

    Ids are joined in ranges, wherever they lie, so that a node with very many
    endings reaches the task that digests it as few long rows.
    """
    keys = ["conv_id", "depth"]
    parts = (endings.repartitionByRange(*keys, "ending_id").sortWithinPartitions(*keys, "ending_id").select(*keys, "ending_id")
             .mapInArrow(_joined, "conv_id long, depth long, first long, ids string"))
    return (parts.repartition(*keys).sortWithinPartitions(*keys, "first")
            .mapInArrow(_digested, "conv_id long, depth long, ends_sha256 string"))
