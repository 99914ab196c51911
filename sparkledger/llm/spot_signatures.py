"""Document fingerprints from spot signatures.

A signature starts at a very common word and holds the next two content words.
Menus and other boilerplate have few common words, running text has many, so
the set of signatures follows the text proper. Where no common word is near, as
in other languages, every word starts a signature. A fingerprint is the whole
set, so that likeness can be taken from two fingerprints alone.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.words import bare, chunks, mix, span_hashes, word_bounds

#: Common words that signatures start at, in English, German, French and Spanish.
ANCHORS = ("the a an of and to in is was are be for on with that this it as at by from or not "
           "der die das und ist ein eine den dem des von zu mit im für auf nicht sich als "
           "le la les de du un une et est en que qui dans pour par sur pas au "
           "el los las y es con por para se lo su una del").split()
#: Words before and after that must hold no common one for a word to start a signature itself.
NEAR = 6

_U = np.uint64


def _anchor_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(ANCHORS).encode(), np.uint8)
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
    return np.unique(span_hashes(data, starts, ends))


def signatures(texts: list[str]) -> list[np.ndarray]:
    """Distinct signature hashes of each text, ascending.

    Marks around words do not count. A text too short for a full signature has
    one over all its words, and none if it has no words.
    """
    anchors, out = _anchor_hashes(), []
    for row, end, data, offsets in chunks(pa.array(texts, pa.large_string())):
        starts, ends, first = word_bounds(data, offsets)
        words = span_hashes(data, *bare(data, starts, ends))
        common = np.isin(words, anchors)
        content = np.r_[np.flatnonzero(~common), len(words), len(words)]
        rank = np.r_[0, np.cumsum(~common)]
        own = np.repeat(np.arange(end - row), np.diff(first))
        seen, place = np.r_[0, np.cumsum(common)], np.arange(len(words))
        near = seen[np.minimum(place + NEAR + 1, first[own + 1])] - seen[np.maximum(place - NEAR, first[own])]
        at = np.flatnonzero(common | (near == 0))
        one, two = content[rank[at + 1]], content[np.minimum(rank[at + 1] + 1, len(content) - 1)]
        whole = two < first[own[at] + 1]
        at, one, two = at[whole], one[whole], two[whole]
        with np.errstate(over="ignore"):
            marks = mix(words[at] + words[one] * _U(3) + words[two] * _U(0x9E3779B97F4A7C15)) >> _U(32)
            cuts = np.searchsorted(own[at], np.arange(end - row + 1))
            for k in range(end - row):
                found = np.unique(marks[cuts[k]:cuts[k + 1]])
                if not len(found) and first[k] < first[k + 1]:
                    mine = words[first[k]:first[k + 1]]
                    found = mix((mine * mix(np.arange(1, len(mine) + 1, dtype=np.uint64))).sum(keepdims=True)) >> _U(32)
                out.append(found)
    return out


def fingerprint(found: np.ndarray) -> str:
    """A signature set as text: its 32-bit hashes, ascending."""
    return base64.b64encode(found.astype("<u4").tobytes()).decode()


def read_fingerprint(written: str) -> np.ndarray:
    """The signature set of a fingerprint."""
    return np.frombuffer(base64.b64decode(written), "<u4").astype(_U)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two whole signature sets; two empty sets are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order; each document is finished when the next one is known."""
    held: list[tuple[int, str, bool, int]] = []

    def finish(rows: list[tuple[int, str, bool, int]]) -> pa.RecordBatch:
        pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[2] and a[3] == b[3]]
        edited = [t[:len(t) - len(t) // 2] + after[:len(t) // 2] for (_, t, _, _), (_, after, _, _) in pairs]
        own, new = signatures([a[1] for a, _ in pairs]), signatures(edited)
        after = signatures([b[1] for _, b in pairs[-1:]])
        follow = [own[k + 1] if k + 1 < len(own) and pairs[k + 1][0] is pairs[k][1] else None for k in range(len(own))]
        missing = [k for k, f in enumerate(follow) if f is None and k + 1 < len(own)]
        for k, found in zip(missing, signatures([pairs[k][1][1] for k in missing])):
            follow[k] = found
        if own:
            follow[-1] = after[0]
        return pa.RecordBatch.from_pydict({
            "id": pa.array([a[0] for a, _ in pairs], pa.int64()), "n_chars": pa.array([len(a[1]) for a, _ in pairs], pa.int64()),
            "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            "fingerprint": pa.array(map(fingerprint, own), pa.string()), "edited_fingerprint": pa.array(map(fingerprint, new), pa.string()),
            "near_edited": pa.array(map(likeness, own, new), pa.float64()), "near_next": pa.array(map(likeness, own, follow), pa.float64())})

    for batch in batches:
        ids, ahead, block = (batch.column(c).to_pylist() for c in ("id", "ahead", "block"))
        for start in range(0, len(ids), 500):
            texts = batch.column("text").slice(start, 500).to_pylist()
            held += zip(ids[start:start + 500], texts, ahead[start:start + 500], block[start:start + 500])
            yield finish(held)
            held = held[-1:]


def edit_fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text, and the same text with its second half replaced.

    The last half of the code points (rounded down) gives way to the first as
    many of the next document by id; the last document is followed by the
    first. Returns one row per document: the id, ``n_chars``,
    ``edited_sha256``, both fingerprints, and the likeness of the first to
    the edited text's (``near_edited``) and to the next document's
    (``near_next``), 0 to 1. Null counts as empty. Ids are whole numbers.

    Documents move once, to blocks of neighbouring ids; the first of each
    block also goes to the end of the block before.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    low, inner = docs.agg(F.min("id"), F.percentile_approx("id", [k / blocks for k in range(1, blocks)] or [0.5], 10 * blocks)).first()
    firsts = np.unique(np.array([low or 0, *(inner or [])], np.int64))
    if blocks == 1:
        firsts = firsts[:1]

    @F.pandas_udf("array<int>")
    def places(ids):
        import pandas as pd

        block = np.searchsorted(firsts, ids.to_numpy(), "right") - 1
        leads = firsts[block] == ids.to_numpy()
        return pd.Series([[2 * b, 2 * ((b - 1) % len(firsts)) + 1] if lead else [2 * b] for b, lead in zip(block.tolist(), leads.tolist())])

    return (docs.withColumn("place", F.explode(places("id")))
            .select("id", "text", F.floor(F.col("place") / 2).cast("int").alias("block"), (F.col("place") % 2 == 1).alias("ahead"))
            .repartitionById(len(firsts), F.col("block")).sortWithinPartitions("block", "ahead", "id")
            .mapInArrow(_compare, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                                  "near_edited double, near_next double").withColumnRenamed("id", id_col))
