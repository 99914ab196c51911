"""A count-min sketch of a whole table, which proves that a value occurs fewer than some number of times."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SLICE = 1 << 16
Hashes = Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, ...]]]


def _cells(hashes: tuple[np.ndarray, ...], width: int) -> list[np.ndarray]:
    """The cell of each value in each of the sketch's rows, one row a hash."""
    return [(h & np.uint64(width - 1)).astype(np.int64) + k * width for k, h in enumerate(hashes)]


def _compress(data: np.ndarray) -> bytes:
    """Compressed without a search for repeats, as hashes leave none."""
    to = zlib.compressobj(1, strategy=zlib.Z_HUFFMAN_ONLY)
    return to.compress(data.tobytes()) + to.flush()


def _pack(counts: np.ndarray) -> tuple[bytes, bytes]:
    """Which cells have a count, a bit each, and the counts of these: most cells are empty."""
    some = counts > 0
    return _compress(np.packbits(some)), _compress(counts[some])


def _unpack(cells: bytes, packed: bytes) -> np.ndarray:
    counts = np.unpackbits(np.frombuffer(zlib.decompress(cells), np.uint8))
    counts[counts > 0] = np.frombuffer(zlib.decompress(packed), np.uint8)
    return counts


def _count(hashes: Hashes, rows: int, times: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(rows * width, np.uint8)  # up to ``times``
        for batch in batches:
            for step in hashes(batch):
                cells, met = np.unique(np.concatenate(_cells(step, width)), return_counts=True)
                counts[cells] = np.minimum(counts[cells] + np.minimum(met, times), times)
        for k in range(0, len(counts), _SLICE):
            part = counts[k:k + _SLICE]
            if part.any():
                cells, packed = _pack(part)
                yield pa.RecordBatch.from_pydict({"slice": [k // _SLICE], "cells": [cells], "counts": [packed]})
    return run


def _add_up(times: int):
    """Sum the counts of each slice, whose rows follow each other, and keep which cells reach ``times``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"slice": [at], "bits": [np.packbits(total >= times).tobytes()]})

        for batch in batches:
            for k, cells, packed in zip(*(batch.column(c).to_pylist() for c in ("slice", "cells", "counts"))):
                part = _unpack(cells, packed)
                if k == at:
                    total = np.minimum(total + part, times)
                    continue
                if at is not None:
                    yield done()
                at, total = k, part
        if at is not None:
            yield done()
    return run


class Sketch:
    """Which values of a table may occur at least ``times`` times, at most 100.

    ``hashes`` gives the hashes of a batch's values in steps, ``rows`` arrays of
    64-bit numbers each. ``values`` is about how many there are and sizes the
    sketch, up to ``most_cells`` in all, a byte each in a task and a bit each on
    the driver. A fuller sketch proves less, and never anything wrong.
    """

    def __init__(self, table: DataFrame, hashes: Hashes, rows: int, times: int, values: int, most_cells: int = 1 << 26):
        self.width = max(_SLICE, min(1 << (most_cells // rows).bit_length() - 1, 1 << int(values).bit_length()))
        slices = (table.mapInArrow(_count(hashes, rows, times, self.width), "slice long, cells binary, counts binary")
                  .repartition("slice").sortWithinPartitions("slice").mapInArrow(_add_up(times), "slice long, bits binary"))
        bits = np.zeros(rows * self.width // 8, np.uint8)
        for row in slices.collect():
            bits[row["slice"] * _SLICE // 8:][:_SLICE // 8] = np.frombuffer(row["bits"], np.uint8)
        self.bits = table.sparkSession.sparkContext.broadcast(bits)

    def often(self, hashes: tuple[np.ndarray, ...]) -> np.ndarray:
        """For each value, whether it may occur that often; False is certain."""
        out = np.ones(len(hashes[0]), bool)
        for c in _cells(hashes, self.width):
            out &= (self.bits.value[c >> 3] >> (7 - (c & 7)).astype(np.uint8)) & 1 == 1
        return out
