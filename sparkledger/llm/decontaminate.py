"""Benchmark questions inside documents, also when their numbers and names were changed.

A text becomes a template: numbers, names and units give way to typed
placeholders. Windows of a question's template are looked up in those of the
documents by hash. Where a document matches, its names and units must stand for
the question's consistently: one of the question never for two different ones.
Numbers need not, as two quantities may be equal by chance. Windows of plain words are compared as well, so a copied passage is
found whatever its case and punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.links import stored
from sparkledger.llm.words import chunks, mix, span_hashes, word_bounds

#: Words in a window.
WINDOW = 8
#: Distinct windows of questions that one pass over the documents looks for.
BLOCK_WINDOWS = 2_000_000
UNITS = ("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres mg g kg lb lbs oz ounce "
         "ounces pound pounds gram grams ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour "
         "hours day days week weeks month months year years cent cents dollar dollars euro euros percent degree degrees mph kmh").split()

_U = np.uint64
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_SCHEMA = "id long, place long, hash long, words int, slots array<long>, total long"


def _hash_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends, _ = word_bounds(data, np.array([0, len(data)]))
    return np.sort(span_hashes(data, starts, ends))


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, type (0 word, 1 number, 2 name, 3 unit) and text of each word, without the marks around it."""
    starts, ends, first = word_bounds(data, offsets)
    own = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    letters = np.flatnonzero(_LETTER[data])
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum(_LETTER[data], out=before[1:])
    some = before[starts] < before[ends]
    starts, ends, own = letters[before[starts[some]]], letters[before[ends[some]] - 1] + 1, own[some]
    hashes = span_hashes(data, starts, ends)
    head, second = data[starts], np.r_[data, np.uint8(0)][starts + 1]
    kind = np.zeros(len(starts), np.uint8)
    kind[(head >= 65) & (head <= 90) & (ends - starts > 1) & ((second >= 97) & (second <= 122) | (second >= 128))] = 2
    kind[(head >= 48) & (head <= 57)] = 1
    after = np.r_[False, (kind[:-1] == 1) & (own[:-1] == own[1:])] if len(kind) else kind.astype(bool)
    near = np.flatnonzero(after & (kind == 0))
    kind[near[np.isin(hashes[near], _hash_words(UNITS))]] = 3
    return hashes, kind, own


def _windows(data: np.ndarray, offsets: np.ndarray):
    """Hashes of all windows, plain then as templates; -1 marks the templates that add nothing or say too little."""
    hashes, kind, own = _tokens(data, offsets)
    n = len(hashes) - WINDOW + 1
    if n < 1:
        return None
    inside = own[:n] == own[WINDOW - 1:]
    typed = np.where(kind > 0, mix(kind.astype(np.uint64)), hashes)
    out = []
    with np.errstate(over="ignore"):
        for words, salt in ((hashes, 1), (typed, 2)):
            h = np.full(n, _U(salt))
            for k in range(WINDOW):
                h = h * _U(0xD6E8FEB86659FD93) + words[k:k + n]
            out.append(mix(h))
    slots = np.convolve(kind > 0, np.ones(WINDOW, int), "valid")
    return hashes, kind, own, out, (inside, inside & (slots > 0) & (2 * slots <= WINDOW))


def _find(wanted: np.ndarray | None):
    """Windows of each text, all of them or those whose hash is wanted."""
    if wanted is not None:
        maybe = np.zeros(1 << 22, bool)
        maybe[wanted.view(np.uint64) & _U((1 << 22) - 1)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for row, _, data, offsets in chunks(batch.column("text")):
                if (found := _windows(data, offsets)) is None:
                    continue
                hashes, kind, own, forms, valid = found
                first = np.searchsorted(own, np.arange(len(offsets)))
                for salt, (h, ok) in enumerate(zip(forms, valid)):
                    at = np.flatnonzero(ok if wanted is None else ok & maybe[h & _U((1 << 22) - 1)])
                    if wanted is not None:
                        at = at[np.isin(h[at].view(np.int64), wanted)]
                    if not len(at):
                        continue
                    slots = [hashes[a:a + WINDOW][kind[a:a + WINDOW] > 1].view(np.int64) if salt else () for a in at]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(ids[row + own[at]]), pa.array(at - first[own[at]]), pa.array(h[at].view(np.int64)),
                        pa.array(np.full(len(at), salt, np.int32)), pa.array(slots, pa.list_(pa.int64())),
                        pa.array(np.maximum(np.diff(first)[own[at]] - WINDOW + 1, 1))],
                        ["id", "place", "hash", "words", "slots", "total"])
    return run


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", least_share: float = 0.5) -> DataFrame:
    """Questions found in documents: one row per document and question.

    ``share`` is the part of the question's windows found, 1.0 for all of
    them; ``exact_share`` counts plain words only, without templates.
    Questions and documents of fewer than eight words, null and empty texts
    never match. The questions' windows are looked up in blocks of a fixed
    size, each in one pass over the documents, so a large benchmark takes
    more passes, not more memory.
    """
    rename = lambda df, a, b: df.select(F.col(a).cast("long").alias("id"), F.col(b).alias("text"))
    items = stored(rename(benchmark, item_col, item_text_col).mapInArrow(_find(None), _SCHEMA))
    hashes = items.select("hash").distinct()
    blocks = max(1, -(-hashes.count() // BLOCK_WINDOWS))
    hits = None
    for k in range(blocks):
        wanted = np.array([r[0] for r in hashes.where(F.pmod("hash", F.lit(blocks)) == k).collect()], np.int64)
        found = rename(documents, id_col, text_col).mapInArrow(_find(wanted), _SCHEMA)
        hits = found if hits is None else hits.unionByName(found)

    both = (hits.drop("total", "words").withColumnsRenamed({"id": "doc", "place": "doc_place", "slots": "doc_slots"})
            .join(items.withColumnRenamed("id", "item"), "hash").withColumn("shift", F.col("doc_place") - F.col("place")))
    values = (both.where("words = 1").select("doc", "item", "shift", F.explode(F.arrays_zip("slots", "doc_slots")).alias("v"))
              .groupBy("doc", "item", "shift", "v.slots").agg(F.min("v.doc_slots").alias("a"), F.max("v.doc_slots").alias("b")))
    clash = values.where("a <> b").select("doc", "item", "shift", F.lit(1).alias("words")).distinct()
    return (both.join(clash, ["doc", "item", "shift", "words"], "left_anti").groupBy("doc", "item", "place")
            .agg(F.min("words").alias("words"), F.first("total").alias("total"))
            .groupBy(F.col("doc").alias(id_col), F.col("item").alias(item_col))
            .agg((F.count("*") / F.first("total")).alias("share"), (F.count_if(F.col("words") == 0) / F.first("total")).alias("exact_share"))
            .where(F.col("share") >= least_share))
