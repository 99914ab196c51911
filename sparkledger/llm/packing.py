"""Documents packed into training sequences of a fixed number of tokens, almost without padding.

A document's full windows are sequences of their own. What remains of it is
shorter than a window, so the remainders of a corpus of any size fall into one
small histogram of lengths. Combinations of few lengths that fill a window
exactly are enumerated, non-negative least squares finds how often to repeat
each so that together they use up the histogram, and the rounded numbers tell
every remainder its sequence. Remainders left over follow each other and are
cut where a window ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.llm.links import new_folder, stored
from sparkledger.llm.token_files import encode_documents, encoder, read_definition

#: Rows of a side table, about 40 MB, up to which it is sent to all tasks instead of being joined by a shuffle.
BROADCAST_ROWS = 250_000
#: Sequences that one task may number.
_PER_BLOCK = 1 << 40


def fillings(lengths: np.ndarray, window: int) -> np.ndarray:
    """Ways to fill a window with up to three pieces, or with repeats of one length and one more piece.

    ``lengths`` are the lengths at hand, ascending. Each row has two or three
    lengths and how often each stands: l1, l2, l3, n1, n2, n3, unused ones 0.
    """
    have = np.zeros(window + 1, bool)
    have[lengths] = True
    one, two = np.meshgrid(lengths, lengths, indexing="ij")
    three = window - one - two
    fits = (one <= two) & (three >= two)
    fits[fits] = have[three[fits]]
    one, two, three = one[fits], two[fits], three[fits]
    triples = np.stack([one, two, three], 1)
    pairs = lengths[(lengths <= window // 2) & have[window - np.minimum(lengths, window)]]
    rows = [np.c_[triples, np.ones_like(triples)], np.c_[pairs, window - pairs, 0 * pairs, 0 * pairs + 1, 0 * pairs + 1, 0 * pairs]]
    for length in lengths:
        times = np.arange(1, window // length + 1)
        rest = window - times * length
        ok = (have[rest] | (rest == 0)) & (times + (rest > 0) > 3)
        rows.append(np.c_[0 * rest + length, rest, 0 * rest, times, rest > 0, 0 * rest][ok])
    return np.concatenate(rows).astype(np.int64)


def solve_repeats(ways: np.ndarray, histogram: np.ndarray, rounds: int = 40, step: int = 64) -> np.ndarray:
    """Non-negative least squares: how often to use each filling so that they come nearest to a histogram.

    An active-set method: fillings that would lower the error most join in
    groups, the system is solved for those in use, and negative ones leave.
    Few fillings are in use in the end, no more than there are lengths.
    """
    which, times = ways[:, :3], ways[:, 3:].astype(float)
    norm = np.sqrt((times ** 2).sum(1))
    used, x = np.zeros(0, np.int64), np.zeros(0)
    error = histogram.astype(float)
    for _ in range(rounds):
        gain = (error[which] * times).sum(1) / norm
        gain[used] = 0
        taken, fresh = np.zeros(len(histogram), bool), []
        for k in np.argsort(-gain, kind="stable")[:8 * step]:
            own = which[k][times[k] > 0]
            if gain[k] <= 0.5 or len(fresh) == step:
                break
            if not taken[own].any():
                taken[own] = True
                fresh.append(k)
        if not fresh:
            break
        used = np.r_[used, fresh].astype(np.int64)
        while len(used):
            matrix = np.zeros((len(histogram), len(used)))
            for c in range(3):
                np.add.at(matrix, (which[used, c], np.arange(len(used))), times[used, c])
            x = np.linalg.solve(matrix.T @ matrix + 1e-6 * np.eye(len(used)), matrix.T @ histogram)
            if (x > 0).all():
                break
            used = used[x > 0]
        error = histogram - (matrix @ x if len(used) else 0)
    out = np.zeros(len(ways))
    out[used] = x
    return out


def plan_sequences(histogram: np.ndarray, window: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where remainders go, given how many there are of each length (index) below a window.

    Rows are (length, first, end, sequence, offset, times): of the remainders
    of that length, number ``first`` up to ``end`` fill sequences from
    ``sequence`` on, ``times`` in each, from ``offset`` on. Where ``times`` is 0
    they were left over and follow each other from the place ``offset`` in one
    stream, which begins with the given sequence.
    """
    left, rows, sequence = histogram.copy(), [], 0
    lengths = np.flatnonzero(left)
    done = np.zeros_like(left)
    ways = fillings(lengths, window) if len(lengths) else np.zeros((0, 6), np.int64)
    repeats = solve_repeats(ways, histogram) if len(ways) else np.zeros(0)
    order = np.argsort(-repeats, kind="stable")
    # the solved numbers first, then whatever still fills a window
    for way, most in [*((ways[k], round(repeats[k])) for k in order[:np.count_nonzero(repeats >= 0.5)]), *((way, None) for way in ways)]:
        parts = [(length, times) for length, times in zip(way[:3].tolist(), way[3:].tolist()) if times]
        need: dict[int, int] = {}
        for length, times in parts:
            need[length] = need.get(length, 0) + times
        count = min(int(left[length]) // times for length, times in need.items())
        count = count if most is None else min(count, most)
        if count:
            offset = 0
            for length, times in need.items():
                rows.append((length, int(done[length]), int(done[length]) + count * times, sequence, offset, times))
                done[length] += count * times
                left[length] -= count * times
                offset += length * times
            sequence += count
    place = 0
    for length in np.flatnonzero(left).tolist():
        rows.append((length, int(done[length]), int(histogram[length]), sequence, place, 0))
        place += length * int(left[length])
    return rows


def _encoded(definition: str, end_id: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, block = encoder(definition), TaskContext.get().partitionId()
        met, windows = np.zeros(window, np.int64), 0
        for batch in batches:
            for row, end, ids, counts in encode_documents(encode, batch.column("text"), end_id):
                rest = counts % window
                order = np.argsort(rest, kind="stable")
                runs = np.r_[0, np.flatnonzero(np.diff(rest[order])) + 1]
                place = np.empty(len(rest), np.int64)
                place[order] = np.arange(len(rest)) - np.repeat(runs, np.diff(np.r_[runs, len(rest)]))
                place += met[rest]
                met += np.bincount(rest, minlength=window)
                before = windows + np.cumsum(counts // window) - counts // window
                windows += int((counts // window).sum())
                ends = (4 * np.r_[0, np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[row:end], "doc_tokens": pa.array(counts), "rest": pa.array(rest), "block": pa.array(np.full(len(rest), block)),
                    "place": pa.array(place), "windows": pa.array(before),
                    "ids": pa.Array.from_buffers(pa.binary(), len(rest), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])})
    return run


def _cut_places(total: int, window: int) -> list[int]:
    """Where the end of a stream is cut: what is no full window goes to sequences of a power of two, which need no padding."""
    at, out = total - total % window, []
    for k in reversed(range(window.bit_length())):
        if (total - at) >> k:
            out.append(at)
            at += 1 << k
    return out


def pack(documents: DataFrame, tokenizer_file: str | None = None, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Encode all documents and place every token in a sequence of at most ``window`` tokens.

    One row per piece: doc_id, start (the document's ids before it), length,
    ids (little-endian 32-bit numbers), doc_tokens, sequence_id, offset (in the
    sequence). Each document ends with ``end_id``, which is all that a null or
    empty text has. Sequences are full, but for a last few whose lengths are
    different powers of two. Most remainders stay whole. A document may have up
    to 500 million tokens. Planning takes time and memory by the square of the
    window, so windows of more than some thousand tokens are slow to plan.
    Repeated rows are packed as often as they occur.
    """
    spark = documents.sparkSession
    definition = read_definition(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    folder = new_folder(spark, "packing")
    schema = "doc_id long, doc_tokens long, rest long, block long, place long, windows long, ids binary"
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .mapInArrow(_encoded(definition, end_id, window), schema).write.option("compression", "zstd").parquet(folder))
    docs = spark.read.schema(schema).parquet(folder)

    # remainders of one length are numbered through all blocks
    counts = stored(docs.where("rest > 0").groupBy("block", "rest").count())
    earlier = Window.partitionBy("rest").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("block", "rest", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    first = F.broadcast(first) if counts.count() <= BROADCAST_ROWS else first
    histogram = np.zeros(window + 1, np.int64)
    for row in counts.groupBy("rest").agg(F.sum("count").alias("n")).collect():  # fewer rows than a window has tokens
        histogram[row["rest"]] = row["n"]
    rows = plan_sequences(histogram, window)
    total = max([at + length * (end - start) for length, start, end, _, at, times in rows if not times], default=0)
    plan = F.broadcast(spark.createDataFrame(rows, "rest long, from long, to long, sequence long, at long, times long"))

    number = F.col("place") + F.col("first")
    placed = docs.join(first, ["block", "rest"], "left").withColumn("number", number)
    placed = placed.join(plan.withColumnRenamed("rest", "planned"), (F.col("rest") == F.col("planned")) & (number >= F.col("from")) & (number < F.col("to")), "left")

    def piece(start, length, sequence, offset):
        return F.struct(start.cast("long").alias("start"), length.cast("long").alias("length"), sequence.cast("long").alias("sequence_id"),
                        offset.cast("long").alias("offset"))

    whole, k = F.col("doc_tokens") - F.col("rest"), F.col("number") - F.col("from")
    full = F.transform(F.sequence(F.lit(1), F.floor(F.col("doc_tokens") / window)), lambda i: piece(
        (i - 1) * window, F.lit(window), (F.col("block") + 1) * _PER_BLOCK + F.col("windows") + i - 1, F.lit(0)))
    full = F.when(F.col("doc_tokens") >= window, full).otherwise(F.array().cast("array<struct<start:long,length:long,sequence_id:long,offset:long>>"))
    planned = F.array(piece(whole, F.col("rest"), F.col("sequence") + F.floor(k / F.col("times")), F.col("at") + k % F.col("times") * F.col("rest")))
    # left over: the remainder's place in the stream, and the cuts within it
    begin = F.col("at") + k * F.col("rest")
    end, last = begin + F.col("rest"), F.array(*map(F.lit, _cut_places(total, window))).cast("array<long>")
    cuts = F.array_distinct(F.concat(F.array(begin, F.floor(end / window) * window), last))
    cuts = F.array_sort(F.filter(cuts, lambda c: (c >= begin) & (c < end)))
    tail = total - total % window

    def left_over(c, i):
        until = F.coalesce(F.get(cuts, i + 1), end)
        opened = F.array_max(F.filter(last, lambda x: x <= c))
        return piece(whole + c - begin, until - c,
                     F.col("sequence") + F.when(c < tail, F.floor(c / window)).otherwise(tail // window + F.array_position(last, opened) - 1),
                     F.when(c < tail, c % window).otherwise(c - opened))

    pieces = F.concat(full, F.when(F.col("rest") == 0, F.array().cast("array<struct<start:long,length:long,sequence_id:long,offset:long>>"))
                      .when(F.col("times") > 0, planned).otherwise(F.transform(cuts, left_over)))
    cut = F.transform(pieces, lambda p: F.struct(p["start"].alias("start"), p["length"].alias("length"), F.substring(
        "ids", (4 * p["start"] + 1).cast("int"), (4 * p["length"]).cast("int")).alias("ids"), p["sequence_id"].alias("sequence_id"), p["offset"].alias("offset")))
    return (placed.select("doc_id", "doc_tokens", F.inline(cut))
            .select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"))


def sequences(pieces: DataFrame) -> DataFrame:
    """The token ids of each sequence, from its pieces: sequence_id and ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.aggregate(parts, F.lit(b""), lambda done, p: F.concat(done, p["ids"])).alias("ids"))
