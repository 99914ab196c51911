"""Mix the sources of a corpus to target weights, in a random order over output shards.

A source above its size is repeated whole; the rest of its target is an exact
quota drawn without repeats. Documents are ordered by a hash, and the draw
takes them up to the place where the quota is filled. That place is found by
sums over ever finer ranges of the hash, so no task sees a whole source.
Blocks of documents then go down a splitting tree: at each node half of the
blocks, drawn at random over all sources, go to either side, so the sources'
numbers of blocks in a shard follow the multivariate hypergeometric law.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.llm.links import stored

#: Blocks that each source is dealt in, whatever its size.
BLOCKS = 128
_WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: list[float], total_share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words wanted from each source.

    Sources by code point, null last, take the weights in turn. They share
    ``total_share`` of all words, but none more than ``most`` times its own;
    what a source cannot take goes to the others by weight. Expects columns
    ``source`` and ``size``; returns ``source``, ``rank``, ``source_size`` and
    ``target``.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    table = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("rank", rank).withColumn("weight", weight)
             .withColumn("cap", F.col("source_size") * most).withColumn("full_at", F.col("cap") / F.col("weight")))
    # Sources fill up in the order of cap to weight; the level is where the rest share what is left.
    order = Window.orderBy("full_at", "rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(Window.partitionBy()) * total_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    return (table.withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "rank", "level"))).over(Window.partitionBy())["level"])
            .select("source", "rank", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target")))


def _per_block(sources: DataFrame) -> DataFrame:
    """A table of sources once for each block, so that a join spreads a large source's documents."""
    return sources.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))


def _limits(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """For each source the hash up to which documents are drawn, and one more document that fills the quota best."""
    gaps = sources.select("rank", F.col("quota").alias("gap"))
    running = Window.partitionBy("rank").orderBy("next")
    for shift in (53, 43):
        # Sums of the first ranges need no limit yet; later documents meet theirs by source and range.
        inside = docs if shift == 53 else docs.join(gaps.drop("gap"), "rank").where(F.shiftright("key", shift + 10) == F.col("range"))
        sums = (inside.groupBy("rank", F.shiftright("key", shift).alias("next")).agg(F.sum("size").alias("size"))
                .join(gaps.select("rank", "gap"), "rank").withColumn("sum", F.sum("size").over(running)))
        gaps = sums.where("sum > gap").groupBy("rank").agg(
            F.min("next").alias("range"), F.min_by(F.col("gap") - F.col("sum") + F.col("size"), "next").alias("gap"))
    last = (docs.join(gaps, "rank").where(F.shiftright("key", 43) == F.col("range"))
            .withColumn("sum", F.sum("size").over(Window.partitionBy("rank").orderBy("key"))).where("sum > gap")
            .groupBy("rank").agg(F.min("key").alias("limit"), F.min_by(F.col("gap") - F.col("sum") + F.col("size"), "sum").alias("gap")))
    filler = (docs.join(_per_block(last), ["rank", "block"]).where("key >= limit and abs(gap - size) < gap")
              .groupBy("rank").agg(F.min_by("key", F.struct(F.abs(F.col("gap") - F.col("size")), "key")).alias("filler")))
    return last.select("rank", "limit").join(filler, "rank", "left")


def _shards(blocks: DataFrame, levels: int, seed: int) -> DataFrame:
    """Send blocks down the splitting tree: adds ``shard``, below ``2 ** levels``."""
    blocks = blocks.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        drawn = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed + level), "rank", "block"), "rank", "block"))
        blocks = (blocks.withColumn("side", (2 * drawn > F.count("*").over(node) + 1).cast("int"))
                  .withColumn("shard", F.col("shard") * 2 + F.col("side")).drop("side"))
    return blocks


def mixture(documents: DataFrame, weights: list[float], id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
            seed: int = 7, levels: int = 4) -> DataFrame:
    """How often each document is taken, and to which output shard it goes.

    Returns the id, ``size`` (words; null: 0), ``source_size``, ``target``
    (its source's), ``copies`` (0 to 2), ``taken`` (words taken, repeats
    counted), ``shard`` and ``place``, a random order within the shard. The
    same rows give the same mix, however they are partitioned. A source's
    taken words miss its target by less than its smallest unused documents,
    in most cases by a few words.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 1)
    size = F.coalesce(F.regexp_count(text_col, F.lit(_WORDS)), F.lit(0)).cast("long")
    sizes = stored(documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), key.alias("key"))
                   .withColumn("block", F.pmod("key", F.lit(BLOCKS)).cast("int")))
    sources = (source_targets(sizes, weights)
               .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
               .withColumn("quota", F.col("target") - F.col("whole") * F.col("source_size")))
    sources = stored(sources)
    names = _per_block(sources.select(F.col("source").alias("name"), "rank")).withColumnRenamed("block", "part")
    docs = sizes.join(names, F.col("source").eqNullSafe(F.col("name")) & (F.col("block") == F.col("part"))).drop("source", "name", "part")
    plan = sources.join(_limits(docs, sources), "rank", "left").drop("source")
    blocks = _shards(_per_block(sources.select("rank")), levels, seed).join(plan, "rank")
    drawn = F.coalesce((F.col("key") < F.col("limit")) | (F.col("key") == F.col("filler")), F.lit(False)) & (F.col("quota") > 0)
    copies: Column = F.col("whole") + drawn.cast("int")
    return (docs.join(blocks, ["rank", "block"]).withColumn("copies", copies.cast("int"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"),
                    "shard", F.xxhash64(F.lit(seed + 1), "key").alias("place")))


def mix(documents: DataFrame, weights: list[float], id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        seed: int = 7, levels: int = 4) -> DataFrame:
    """The mixed corpus: each document as often as it is taken, in a random order, with its own columns.

    Rows are dealt out by a hash of the id, then ordered by shard and at
    random within each partition, so a document moves once.
    """
    taken = (mixture(documents, weights, id_col, text_col, source_col, seed, levels).where("copies > 0")
             .select(F.col(id_col).alias("id"), F.explode(F.sequence(F.lit(1), "copies")).alias("copy"), "shard", "place")
             .withColumn("place", F.xxhash64("place", "copy")).drop("copy").hint("shuffle_hash"))
    # whole rows in one column, so that no name of theirs can clash
    rows = documents.select(F.col(id_col).alias("id"), F.struct("*").alias("row"))
    return rows.join(taken, "id").sortWithinPartitions("shard", "place").select("row.*")
