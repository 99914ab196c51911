"""Near-duplicate documents: an exact Jaccard join on word shingles.

Every pair of documents whose shingle sets are similar enough is found; none
is lost to sampling or hashing luck. The steps:

1. Documents with equal sets form a class and go on as one.
2. Similar sets must share members, and among the smallest hashes of each set
   at least a known number of them. Classes that share fewer with all others
   together have no partner and stop here; in most corpora that is nearly all.
3. The rest are compared with a few pivots that share a smallest hash, which
   already joins most groups of copies.
4. Whatever pairs are left between different groups meet where they share one
   of their smallest hashes. A tree over count vectors (``count_tree``) drops
   those whose groups of members cannot overlap enough, and the survivors are
   compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm import count_tree
from sparkledger.llm.links import components, stored
from sparkledger.llm.words import mix, shingle_sets

#: Independent smallest hashes by which a class finds its pivots.
PIVOTS = 8
#: Up to so many ids that share a hash are paired without a tree.
FEW = 24
#: Ids that a group of hashes is searched with at once; more of them are split into blocks, and each pair of blocks is a group of its own.
BLOCK = 50_000
#: Hashes, in the mean, that are counted in one group.
COUNTED = 2_000_000


def _least(n, percent: int):
    """The fewest members that a set of ``n`` shares with a similar one."""
    return -(-percent * n // 100)


def _spare(n):
    """Members beyond the shortest prefix; more of them make the first test sharper."""
    return -(-n // 8)


def _as_longs(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _as_longs(np.concatenate([np.zeros(0, np.uint64), *arrays])))


def _class_of(shingles: np.ndarray) -> int:
    """A 64-bit name of a set: equal sets have equal names."""
    if not len(shingles):
        return 0
    with np.errstate(over="ignore"):
        place = mix(np.arange(1, len(shingles) + 1, dtype=np.uint64))
        return int(mix((shingles * (place | np.uint64(1))).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _sizes(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), _class_of(s)) for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([n for n, _ in sets], pa.int64()), pa.array([c for _, c in sets], pa.int64())],
                ["id", "n", "class"])
    return run


def _prefixes(words: int, percent: int, buckets: int):
    """Pack each batch's smallest hashes by bucket: a row holds many texts' hashes.

    A hash that several texts of the batch share is counted here for each of
    them, and goes on with one of them alone, so that a common passage does
    not fill its bucket. That one may count it twice, which loses no pair.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[int, np.ndarray] = {}
            for s in shingle_sets(batch.column("text"), words):
                if len(s):
                    seen.setdefault(_class_of(s), s[:len(s) - _least(len(s), percent) + _spare(len(s))])
            if not seen:
                continue
            hashes = np.concatenate(list(seen.values()))
            owner = np.repeat(np.arange(len(seen)), [len(x) for x in seen.values()])
            mixed = mix(hashes)
            _, lead, group, times = np.unique(mixed, return_index=True, return_inverse=True, return_counts=True)
            counted = np.bincount(owner[times[group] > 1], minlength=len(seen))
            mixed, owner = mixed[np.sort(lead)], owner[np.sort(lead)]
            bucket = (mixed >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            bucket, owner, short = bucket[order], owner[order], mixed[order].astype(np.uint32)
            names = np.fromiter(seen, np.int64, len(seen))
            cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            rows = []
            for a, b in zip(cuts, np.r_[cuts[1:], len(bucket)]):
                at = np.flatnonzero(np.r_[True, owner[a + 1:b] != owner[a:b - 1]])
                lengths = np.diff(np.r_[at, b - a]).astype(np.uint32)
                rows.append((int(bucket[a]), names[owner[a:b][at]].tobytes(), lengths.tobytes(), short[a:b].tobytes(), b"", b""))
            some, place = np.flatnonzero(counted), int(names[0]) % len(rows)
            rows[place] = (*rows[place][:4], names[some].tobytes(), counted[some].astype(np.int64).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 5))],
                ["bucket", "classes", "lengths", "hashes", "known", "times"])
    return run


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _shared(parts: int):
    """How many of a bucket's hashes each class shares with another class, and what was counted before.

    Counts are packed by the part that the class belongs to, so that there are
    no more rows where classes spread over more buckets.
    """
    def run(table: pa.Table) -> pa.Table:
        owner = np.repeat(_joined(table, "classes", np.int64), _joined(table, "lengths", np.uint32))
        hashes = _joined(table, "hashes", np.uint32)
        order = np.lexsort((owner, hashes))
        owner, hashes = owner[order], hashes[order]
        new_hash = np.r_[True, hashes[1:] != hashes[:-1]]
        new = new_hash | np.r_[True, owner[1:] != owner[:-1]]
        owner, group = owner[new], (np.cumsum(new_hash) - 1)[new]
        owner = owner[np.bincount(group)[group] > 1]
        names, times = np.unique(owner, return_counts=True)
        names, times = np.r_[names, _joined(table, "known", np.int64)], np.r_[times, _joined(table, "times", np.int64)]
        part = (names.view(np.uint64) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        names, times, part = names[order], times[order].astype(np.int64), part[order]
        cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else []
        pairs = list(zip(cuts, [*cuts[1:], len(part)]))
        return pa.table({"part": pa.array([int(part[a]) for a, _ in pairs], pa.int64()), "classes": pa.array([names[a:b].tobytes() for a, b in pairs], pa.binary()),
                         "times": pa.array([times[a:b].tobytes() for a, b in pairs], pa.binary())})
    return run


def _summed(table: pa.Table) -> pa.Table:
    names, own = np.unique(_joined(table, "classes", np.int64), return_inverse=True)
    times = np.bincount(own, _joined(table, "times", np.int64), len(names)).astype(np.int64)
    return pa.table({"class": pa.array(names), "shared": pa.array(times)})


def _points(words: int, percent: int):
    """Each text's whole set with its count vector, its prefix and the hashes that lead to pivots."""
    seeds = mix(np.arange(1, PIVOTS + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), words))
            vectors = [count_tree.counts(s) for s in sets]
            keys = [np.array([mix(s ^ seed).min() for seed in seeds], np.uint64) if len(s) else s for s in sets]
            prefix = [s[:len(s) - _least(len(s), percent) + 1] for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), _lists(sets), _lists(keys),
                 _lists(prefix), pa.array([v.tobytes() for v in vectors], pa.binary())],
                ["id", "n", "members", "keys", "prefix", "point"])
    return run


def _meet(percent: int):
    """Pairs of ids of different groups that share a hash of this bucket and pass the bound.

    Hashes shared by few ids pair them directly; those shared by more use a tree.
    Where two blocks of ids meet, pairs within a block are left to its own group.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, sizes, groups = (table.column(c).to_numpy() for c in ("id", "n", "group"))
        points = np.frombuffer(b"".join(table.column("point").to_pylist()), np.uint8).reshape(-1, count_tree.GROUPS)
        hashes = pa.concat_arrays([c.flatten() for c in table.column("hashes").chunks]).to_numpy()
        own = np.repeat(np.arange(len(ids)), pc.list_value_length(table.column("hashes")).to_numpy())
        order = np.lexsort((own, hashes))
        own, hashes = own[order], hashes[order]
        cuts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1], True])
        many = np.repeat(np.diff(cuts) > FEW, np.diff(cuts))
        found = [np.zeros(0, np.int64)]

        def add(i: np.ndarray, j: np.ndarray) -> None:
            found.append(np.unique(np.minimum(i, j) * len(ids) + np.maximum(i, j)))
            if len(found) > 64:
                found[:] = [np.unique(np.concatenate(found))]

        for step in range(1, FEW):
            near = np.flatnonzero((hashes[step:] == hashes[:-step]) & ~many[step:])
            i, j = own[near], own[near + step]
            other = groups[i] != groups[j]
            add(i[other], j[other])
        pairs = np.unique(np.concatenate(found))
        found = [pairs[count_tree.may_match(points, sizes, *np.divmod(pairs, len(ids)), percent)]]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > FEW:
                rows = own[a:b]
                i, j = count_tree.candidate_pairs(points[rows], sizes[rows], groups[rows], percent)
                add(rows[i], rows[j])
        i, j = np.divmod(np.unique(np.concatenate(found)), len(ids))
        block, low, high = (table.column(c).to_numpy() for c in ("block", "low", "high"))
        new = (block[i] != block[j]) | (low[i] == high[i])
        i, j = i[new], j[new]
        return pa.table({"a": pa.array(np.minimum(ids[i], ids[j])), "b": pa.array(np.maximum(ids[i], ids[j]))})
    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough."""
    side = lambda x: sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("members").alias(f"members_{x}"))
    both = F.size(F.array_intersect("members_a", "members_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").withColumn("both", both)
            .where(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b"))


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                          percent: int = 75) -> DataFrame:
    """Group documents that are linked by similar shingle sets.

    Two documents are linked when their sets of distinct ``words``-word
    shingles have a Jaccard similarity of ``percent`` / 100 or more. Returns
    one row per document: the id, ``n_shingles`` (the set's size) and
    ``component_id``, the smallest id reachable by links. A text with fewer
    words counts as one shingle. Null and empty texts, and those of white
    space, have no shingle, no link and their own id. Ids are whole numbers.
    """
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    sizes = stored(docs.mapInArrow(_sizes(words), "id long, n long, class long"))
    classes = sizes.where("n > 0").groupBy("class").agg(F.min("id").alias("id"), F.first("n").alias("n"))

    buckets = max(partitions, (sizes.agg(F.sum("n")).first()[0] or 0) // COUNTED)
    least = F.ceil(F.lit(percent) * F.col("n") / 100)
    shared = (docs.mapInArrow(_prefixes(words, percent, buckets), "bucket long, classes binary, lengths binary, hashes binary, known binary, times binary")
              .groupBy("bucket").applyInArrow(_shared(buckets), "part long, classes binary, times binary")
              .groupBy("part").applyInArrow(_summed, "class long, shared long"))
    left = classes.join(shared, "class").where(F.col("shared") >= F.ceil(least / 8)).select("id")
    sets = stored(docs.join(left, "id", "left_semi").mapInArrow(
        _points(words, percent), "id long, n long, members array<long>, keys array<long>, prefix array<long>, point binary"))

    keys = sets.select("id", F.explode("keys").alias("key"))
    pivots = keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last").drop("last")
    near = stored(_links(keys.join(pivots, "key").where("id > a").select("a", F.col("id").alias("b")).distinct(), sets, percent))
    groups = components(near, "a", "b")

    # Hashes travel without the points, which join them per document and bucket.
    group_of = sets.select("id", "n", "point").join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")
    entries = sets.select("id", F.explode("prefix").alias("hash")).join(group_of.select("id", "group"), "id")
    open_ = entries.groupBy("hash").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("hash")
    buckets = max(partitions, sets.count() // BLOCK)
    lists = stored(entries.join(open_, "hash").groupBy("id", F.pmod(F.xxhash64("hash"), F.lit(buckets)).alias("bucket"))
                   .agg(F.collect_list("hash").alias("hashes")))
    blocks = lists.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    pairs = (lists.join(F.broadcast(blocks), "bucket").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("id", "bucket", "hashes", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .join(group_of, "id").groupBy("bucket", "low", "high").applyInArrow(_meet(percent), "a long, b long").distinct())
    links = near.unionByName(_links(pairs, sets, percent))
    found = components(links, "a", "b").withColumnRenamed("id", "first_id")

    first = classes.select("class", F.col("id").alias("first_id")).join(found, "first_id", "left")
    return sizes.join(first, "class", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("component", "first_id")).otherwise(F.col("id")).alias("component_id"))
