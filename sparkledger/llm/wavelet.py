"""A wavelet matrix: a sequence of whole numbers as succinct bit-planes.

The highest bits of all values form the first plane. The values are then put
in order by that bit, zeros first, and their next bits form the next plane,
and so on. Counts of ones before every 512th bit give rank queries in constant
time, and with them the value at a place, the number of times a value occurs
and where, without unpacking the sequence.

Bytes, little-endian: ``WM01``, the length (8 bytes), the number of planes (4
bytes), and the size of the rest (4 bytes), which is zstd-compressed and holds
for each plane its packed bits, then its counts as 32-bit numbers.
"""

from __future__ import annotations

import struct

import numpy as np
import zstandard

_BLOCK = 512
_HEAD = struct.Struct("<4sQII")


class WaveletMatrix:
    """Random access, counting and search over a stored sequence."""

    def __init__(self, length: int, planes: list[tuple[np.ndarray, np.ndarray]]):
        self.length = length
        self._planes = planes
        self._zeros = [length - int(ones[-1]) for _, ones in planes]

    @classmethod
    def build(cls, values: np.ndarray, width: int) -> WaveletMatrix:
        """Index values below ``2 ** width``."""
        planes, left = [], np.asarray(values)
        for level in range(width - 1, -1, -1):
            bits = (left >> left.dtype.type(level)) & left.dtype.type(1) == 1
            packed = np.packbits(bits, bitorder="little")
            packed = np.r_[packed, np.zeros(-len(packed) % (_BLOCK // 8), np.uint8)]
            ones = np.bitwise_count(packed.view(np.uint64)).reshape(-1, _BLOCK // 64).sum(axis=1)
            planes.append((packed, np.r_[0, np.cumsum(ones)].astype("<u4")))
            left = np.concatenate([left[~bits], left[bits]])
        return cls(len(values), planes)

    def to_bytes(self) -> bytes:
        body = zstandard.compress(b"".join(x.tobytes() for plane in self._planes for x in plane), 1)
        return _HEAD.pack(b"WM01", self.length, len(self._planes), len(body)) + body

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, length, width, size = _HEAD.unpack_from(data)
        if magic != b"WM01" or len(data) != _HEAD.size + size:
            raise ValueError("not a whole wavelet matrix")
        body = zstandard.decompress(data[_HEAD.size:])
        blocks = -(-length // _BLOCK)
        step = blocks * _BLOCK // 8 + 4 * (blocks + 1)
        return cls(length, [(np.frombuffer(body, np.uint8, blocks * _BLOCK // 8, k * step),
                             np.frombuffer(body, "<u4", blocks + 1, k * step + blocks * _BLOCK // 8)) for k in range(width)])

    def _ones(self, level: int, place: int) -> int:
        packed, ones = self._planes[level]
        block = place // _BLOCK
        bits = np.unpackbits(packed[block * _BLOCK // 8:-(-place // 8)], bitorder="little")
        return int(ones[block]) + int(bits[:place - block * _BLOCK].sum())

    def _down(self, level: int, place: int, bit: int) -> int:
        ones = self._ones(level, place)
        return self._zeros[level] + ones if bit else place - ones

    def __getitem__(self, place: int) -> int:
        """The value at a place, counted from 0."""
        if not 0 <= place < self.length:
            raise IndexError(place)
        value = 0
        for level, (packed, _) in enumerate(self._planes):
            bit = int(packed[place // 8]) >> place % 8 & 1
            place = self._down(level, place, bit)
            value = value * 2 + bit
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        if value < 0 or value >> len(self._planes):
            return 0, 0
        start = 0
        for level in range(len(self._planes)):
            bit = value >> len(self._planes) - 1 - level & 1
            start, end = self._down(level, start, bit), self._down(level, end, bit)
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often a value occurs before ``end`` (default: in all)."""
        start, stop = self._range(value, self.length if end is None else end)
        return stop - start

    def find(self, value: int, nth: int = 0) -> int:
        """The place of a value's ``nth`` occurrence, counted from 0; -1 if there are fewer."""
        start, stop = self._range(value, self.length)
        if not 0 <= nth < stop - start:
            return -1
        place = start + nth
        for level in range(len(self._planes) - 1, -1, -1):
            bit = value >> len(self._planes) - 1 - level & 1
            target = place - self._zeros[level] * bit
            low, high = 0, self.length - 1
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                low, high = (low, middle) if (ones if bit else middle + 1 - ones) > target else (middle + 1, high)
            place = low
        return place

    def to_array(self) -> np.ndarray:
        """The whole sequence."""
        values = np.zeros(self.length, np.uint32)
        for level in range(len(self._planes) - 1, -1, -1):
            bits = np.unpackbits(self._planes[level][0], count=self.length, bitorder="little").view(bool)
            above = np.empty_like(values)
            above[~bits] = values[:self._zeros[level]]
            above[bits] = values[self._zeros[level]:] | np.uint32(1 << len(self._planes) - 1 - level)
            values = above
        return values
