"""Phrases whose words stand together more often than chance would have it.

A text is split into pieces at punctuation and pieces into words. Every word
opens one edge of a weighted de Bruijn graph: it leads from the node of this
word and the next to the node of the next and the one after. Where a piece
ends, the edge is shorter. So only edges are counted over the corpus: a node
occurs as often as edges leave it, and a word as often as edges begin with it.

Most runs of two or three words are rare. A sketch of all of them tells these
first. An edge is then cut short before the word that makes it rare, as if the
piece ended there: few edges are shuffled, and no frequent count changes. Edges
are dealt to parts by the node that they leave, and those of a part travel as
one sorted text, which compresses well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.llm.links import join_heavy, stored
from sparkledger.llm.sketch import Sketch
from sparkledger.llm.words import chunks, mix, span_hashes

_BREAK = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\v\f\r", np.uint8))
_GAP = _BREAK | np.isin(np.arange(256), [9, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of text read at once, and different edges that a task holds before it puts them out.
STEP_BYTES, HELD_EDGES = 500_000, 1_000_000
#: A word or node with more than this share of all words is joined by broadcast; there are at most three times its inverse.
_HEAVY = 1e-3


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, the text each is in, and whether the next word follows in the same piece."""
    gap, edge = _GAP[data], np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = np.r_[False, ~gap, False]
    starts, ends = np.flatnonzero(inside[1:] & (~inside[:-1] | edge)), np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    breaks = np.cumsum(_BREAK[data] | edge[:-1])[starts]
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1, np.r_[breaks[1:] == breaks[:-1], False][:len(starts)]


def _parsed(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Words of a batch in steps, with hashes of each word and its language, with the next, and with the next two."""
    langs = batch.column("lang").dictionary_encode()
    codes = langs.indices.to_numpy(zero_copy_only=False)
    # batches number their languages differently, so hashes take the name
    names = np.concatenate([span_hashes(data, offsets[:-1], offsets[1:], exact=True) for *_, data, offsets in chunks(langs.dictionary)] or [np.zeros(0, np.uint64)])
    for row, end, data, offsets in chunks(batch.column("text"), STEP_BYTES):
        starts, ends, text, follows = _words(data, offsets)
        with np.errstate(over="ignore"):
            words = span_hashes(data, starts, ends) * np.uint64(3) + names[codes[row:end][text]]
            pairs = mix(words * np.uint64(5) + np.roll(words, -1))
            triples = mix(pairs * np.uint64(7) + np.roll(words, -2))
        yield data, starts, ends, codes[row:end][text], follows, words, pairs, triples, langs.dictionary


def _after(flags: np.ndarray) -> np.ndarray:
    """The flag of the next word."""
    return np.r_[flags[1:], False][:len(flags)]


def _run_hashes(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    for *_, follows, _, pairs, triples, _ in _parsed(batch):
        yield (np.concatenate([pairs[follows], triples[follows & _after(follows)]]),)


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases in lower case, words joined by one space: the bytes of all, and where each ends."""
    words = np.repeat(first - np.r_[0, np.cumsum(sizes)[:-1]], sizes) + np.arange(sizes.sum())
    lengths = ends[words] - starts[words] + 1  # with the space or, after the last word, a byte that is cut off again
    stops = np.cumsum(lengths)
    take = np.repeat(starts[words] - (stops - lengths), lengths) + np.arange(stops[-1] if len(stops) else 0)
    out = _LOWER[np.r_[data, np.uint8(32)][take]]
    out[stops - 1] = 32
    last = np.cumsum(sizes) - 1
    keep = np.ones(len(out), bool)
    keep[stops[last] - 1] = False
    return out[keep], stops[last] - np.arange(1, len(last) + 1)


def _edges(sketch: Sketch, parts: int):
    """Edges in lines, one row for those of the same part and language that a task has met ``n`` times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, pa.Array]] = []

        def merge() -> None:
            keys, first, own = np.unique(np.concatenate([h[0] for h in held]), return_index=True, return_inverse=True)
            times = np.bincount(own, np.concatenate([h[1] for h in held])).astype(np.int64)
            part = np.concatenate([h[2] for h in held])[first]
            langs, phrases = (pa.concat_arrays([h[k] for h in held]).take(pa.array(first)) for k in (3, 4))
            held[:] = [(keys, times, part, langs, phrases)]

        def put_out() -> pa.RecordBatch:
            _, times, part, langs, phrases = held.pop()
            order = pc.array_sort_indices(phrases).to_numpy()
            groups = np.stack([times, langs.dictionary_encode().indices.to_numpy(), part])[:, order]
            within = np.lexsort(groups)
            order, groups = order[within], groups[:, within]
            first = np.flatnonzero(np.r_[True, (groups[:, 1:] != groups[:, :-1]).any(axis=0)])
            lines = pa.ListArray.from_arrays(pa.array(np.r_[first, len(order)], pa.int32()), phrases.take(pa.array(order)))
            return pa.RecordBatch.from_arrays([pa.array(groups[2, first]), langs.take(pa.array(order[first])), pc.binary_join(lines, "\n"), pa.array(groups[0, first])],
                                              ["part", "lang", "edges", "n"])

        for batch in batches:
            for data, starts, ends, codes, follows, words, pairs, triples, langs in _parsed(batch):
                if not len(starts):
                    continue
                two = follows & sketch.often((pairs,))
                three = two & _after(two) & sketch.often((triples,))  # frequent only if both its nodes are
                nodes = np.where(two, pairs, mix(words))
                keys, part = np.where(three, triples, nodes), (nodes % np.uint64(parts)).astype(np.int64)
                keys, first, times = np.unique(keys, return_index=True, return_counts=True)
                text, stops = _joined(data, starts, ends, first, 1 + two[first].astype(np.int64) + three[first])
                phrases = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(np.r_[0, stops].astype(np.int32)), pa.py_buffer(text)])
                held.append((keys, times, part[first], langs.take(pa.array(codes[first])), phrases))
                if sum(len(h[0]) for h in held) > HELD_EDGES:
                    merge()
                    if len(held[0][0]) > 0.8 * HELD_EDGES:
                        yield put_out()
        if held:
            merge()
            yield put_out()
    return run


def phrase_graph(documents: DataFrame, at_least: int = 10) -> DataFrame:
    """The graph's nodes: lang, w1, w2, n, how often they occur, and ``edges``, the words ``w3`` that follow ``n`` times.

    Only edges that occur ``at_least`` times are listed. Without ``w2``, the word
    ends a piece or stands before one with which it would occur less often. The
    language of a document without one is ``und``. Null texts are empty.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    characters = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    sketch = Sketch(texts, _run_hashes, 1, at_least, characters // 6)
    parts = 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = (texts.mapInArrow(_edges(sketch, parts), "part long, lang string, edges string, n long").repartition("part")
             .select("part", "lang", F.explode(F.split("edges", "\n")).alias("edge"), "n")
             .groupBy("part", "lang", F.substring_index("edge", " ", 2).alias("node"), "edge").agg(F.sum("n").alias("n")))
    listed = F.when((F.col("edge") != F.col("node")) & (F.col("n") >= at_least), F.struct(F.substring_index("edge", " ", -1).alias("w3"), "n"))
    words = F.split("node", " ")
    return (edges.groupBy("part", "lang", "node").agg(F.sum("n").alias("n"), F.collect_list(listed).alias("edges"))
            .select("lang", F.get(words, 0).alias("w1"), F.get(words, 1).alias("w2"), "n", "edges"))


def compact_paths(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join edges that always follow each other into paths: lang, words (three or more) and n.

    ``edges`` has lang, w1, w2, w3 and n, ``nodes`` lang, w1, w2 and n. Two edges
    join where the node between them occurs as often as each of them, so that
    the whole path does. Each pass doubles the stretch that an edge sees, so
    passes grow with the logarithm of the longest path. Edges on a circle have
    no first one and stay single.
    """
    edge = F.struct("w1", "w2", "w3")
    inner = (nodes.join(edges.select("lang", F.col("w2").alias("w1"), F.col("w3").alias("w2"), "n", edge.alias("before")), ["lang", "w1", "w2", "n"])
             .join(edges.select("lang", "w1", "w2", "n", edge.alias("after")), ["lang", "w1", "w2", "n"]).where("before <> after"))
    steps = stored(edges.select("lang", "n", edge.alias("edge")).join(inner.select("lang", F.col("after").alias("edge"), F.col("before").alias("seen")), ["lang", "edge"], "left")
                   .withColumn("far", F.col("seen").isNotNull().cast("long")))
    # ``seen`` is the edge ``far`` steps before; an edge whose ``seen`` has nothing before it knows its path
    open_edges = -1
    while True:
        earlier = steps.where("seen is not null").select("lang", F.col("edge").alias("seen"), F.col("seen").alias("further"), F.col("far").alias("more"))
        count = steps.join(earlier.select("lang", "seen"), ["lang", "seen"], "left_semi").count()
        if count in (0, open_edges):
            break
        open_edges = count
        steps = stored(steps.join(earlier, ["lang", "seen"], "left").select(
            "lang", "n", "edge", F.coalesce("further", "seen").alias("seen"), (F.col("far") + F.coalesce("more", F.lit(0))).alias("far")))
    circle = steps.join(earlier.select("lang", "seen", F.lit(True).alias("circle")), ["lang", "seen"], "left")
    path = F.when(F.col("circle"), F.col("edge")).otherwise(F.coalesce("seen", "edge"))
    rest = F.transform(F.array_sort(F.collect_list(F.struct("far", "edge.w3"))), lambda x: x["w3"])
    return (circle.withColumn("path", path).groupBy("lang", "path", "n").agg(rest.alias("rest"))
            .select("lang", F.concat(F.array("path.w1", "path.w2"), "rest").alias("words"), "n"))


def collocations(documents: DataFrame, at_least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language whose words most attract each other.

    A phrase that occurs ``a`` times, in two parts that occur ``l`` and ``r``
    times, scores a * a / (l * r) in millionths, rounded down, at its weakest
    cut. Phrases that occur fewer than ``at_least`` times are left out, and so
    are those that mostly occur within one longer phrase: its words contain
    theirs, and it occurs at least half as often. Ties go to the more frequent
    phrase, then by its text. Columns: lang, rank, phrase, a, l, r, n (words of
    the language) and score.
    """
    graph = stored(phrase_graph(documents, at_least))
    total = graph.groupBy("lang").agg(F.sum("n").alias("n"))
    often = F.col("n") >= at_least
    single = stored(graph.groupBy("lang", "w1").agg(F.sum("n").alias("n")).where(often))
    nodes = graph.where("w2 is not null").where(often).select("lang", "w1", "w2", "n")
    paths = stored(compact_paths(graph.select("lang", "w1", "w2", F.inline("edges")), nodes))

    # counts of three words, read from the paths; the nodes within a path occur in it alone
    at = F.sequence(F.lit(0), F.size("words") - 3)
    triples = stored(paths.select("lang", "n", F.explode(F.transform(at, lambda k: F.struct(
        F.get("words", k).alias("w1"), F.get("words", k + 1).alias("w2"), F.get("words", k + 2).alias("w3")))).alias("t")).select("lang", "t.*", "n"))
    ends = paths.select("lang", F.col("n").alias("longer"), F.explode(F.array(
        F.struct(F.get("words", F.lit(0)).alias("w1"), F.get("words", F.lit(1)).alias("w2")),
        F.struct(F.get("words", F.size("words") - 2).alias("w1"), F.get("words", F.size("words") - 1).alias("w2")))).alias("t")).select("lang", "t.*", "longer")
    within = (paths.where("size(words) > 3").select("lang", "n", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - 3), lambda k: F.struct(
        F.get("words", k).alias("w1"), F.get("words", k + 1).alias("w2")))).alias("t")).select("lang", "t.*", F.col("n").alias("longer")))
    longest = ends.unionByName(within).groupBy("lang", "w1", "w2").agg(F.max("longer").alias("longer"))
    pairs = nodes.join(longest, ["lang", "w1", "w2"], "left").where("longer is null or 100 * longer < 50 * n").drop("longer")

    def with_count(rows: DataFrame, table: DataFrame, name: str, *keys: str) -> DataFrame:
        """Add how often some of the phrase's words occur, one after the other."""
        named = table.withColumnsRenamed(dict(zip(("w1", "w2"), (f"_{k}" for k in keys))))
        copied = rows.withColumns({f"_{k}": F.col(k) for k in keys})
        found = join_heavy(copied, named.withColumnRenamed("n", name), ["lang", *(f"_{k}" for k in keys)], F.col(name) > limit)
        return found.drop(*(f"_{k}" for k in keys))

    limit = _HEAVY * (total.agg(F.sum("n")).first()[0] or 0)
    pairs = with_count(with_count(pairs.withColumnRenamed("n", "a"), single, "l1", "w1"), single, "r1", "w2")
    triples = with_count(with_count(triples.withColumnRenamed("n", "a"), single, "l1", "w1"), nodes, "r1", "w2", "w3")
    triples = with_count(with_count(triples, nodes, "l2", "w1", "w2"), single, "r2", "w3")

    def cut(k: int) -> F.Column:
        score = F.expr(f"cast(a as decimal(19,0)) * a * 1000000 div (cast(l{k} as decimal(19,0)) * r{k})")
        return F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))

    scored = (pairs.select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "a", cut(1).alias("cut"))
              .unionByName(triples.select("lang", F.concat_ws(" ", "w1", "w2", "w3").alias("phrase"), "a", F.least(cut(1), cut(2)).alias("cut")))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(F.broadcast(total), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
