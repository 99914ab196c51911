"""Vectorized word and shingle hashing over batches of texts.

The functions work on the bytes of many texts at once with numpy, inside
tasks that Spark schedules. A word is a run of bytes other than space and
the ASCII controls 9 to 13; A-Z count as a-z. Hashes have 64 bits and are
the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once. Bounds a task's memory; a longer text is hashed alone.
CHUNK_BYTES = 250_000

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15 | 1)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_INNER = np.zeros(256, bool)
_INNER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
        return x ^ (x >> _U(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_EXACT = _CODES.copy()
_CODES[65:91] = _CODES[97:123]
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of a number, kept between calls."""
    if int(base) not in _POWERS or len(_POWERS[int(base)]) < n:
        steps = np.full(max(n, CHUNK_BYTES), base)
        steps[0] = _U(1)
        _POWERS[int(base)] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS[int(base)][:n]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a text column into runs of rows of at most ``size`` bytes.

    Yields (first row, end row, bytes, offsets of the rows in the bytes).
    Nulls count as empty texts.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def bare(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words in UTF-8 without the marks around them; words of marks alone stay whole."""
    inner = _INNER[data]
    two = np.flatnonzero(data == 0xC2)  # signs such as guillemets and inverted question marks
    three = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))  # dashes and quotation marks
    for k, at in ((2, two), (3, three)):
        for step in range(k):
            inner[at + step] = False
    letters, before = np.flatnonzero(inner), np.r_[0, np.cumsum(inner)]
    some = before[starts] < before[ends]
    starts, ends = starts.copy(), ends.copy()
    low, high = before[starts[some]], before[ends[some]] - 1
    starts[some], ends[some] = letters[low], letters[high] + 1
    return starts, ends


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, exact: bool = False) -> np.ndarray:
    """A hash of each span of bytes; letters A-Z count as a-z unless ``exact``."""
    with np.errstate(over="ignore"):
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_EXACT if exact else _CODES)[data] * _powers(_BASE, len(data)), out=sums[1:])
        # the inverse power takes out where in the data the span starts
        return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Distinct hashes, ascending, of a text's runs of ``n`` words.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    if not len(words):
        return words
    size = min(n, len(words))
    with np.errstate(over="ignore"):
        out = np.full(len(words) - size + 1, _U(size))
        for k in range(size):
            out = out * _BASE + words[k:k + len(out)]
    out = mix(out)
    out.sort()
    return out[np.r_[True, out[1:] != out[:-1]]]


def shingle_sets(texts: pa.Array, n: int = 5) -> Iterator[np.ndarray]:
    """The shingle hashes of each text, in row order."""
    for row, end, data, offsets in chunks(texts):
        starts, ends, first = word_bounds(data, offsets)
        words = span_hashes(data, starts, ends)
        for k in range(end - row):
            yield shingle_hashes(words[first[k]:first[k + 1]], n)
