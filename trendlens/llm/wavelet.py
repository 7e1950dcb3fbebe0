"""A wavelet matrix over token ids: one bit-plane for each bit, from the highest down.

Each plane holds one bit of every token, in an order in which the tokens with
a zero in the plane above come first. Counts of ones before every 512th bit
make rank a table look-up and a few bytes, and so give access to any token,
counts of a token in any range, and the place of its n-th occurrence, without
decoding the rest.
"""

from __future__ import annotations

import struct

import numpy as np
import zstandard

MAGIC = b"WVMX"
BLOCK = 512
HEADER = "<4sBQ"


class WaveletMatrix:
    def __init__(self, planes: list[np.ndarray], size: int) -> None:
        """``planes``: packed bits, least significant first in each byte."""
        self.size, self.planes = size, planes
        self.blocks = [_ones_before(p) for p in planes]
        self.zeros = [size - self._rank(i, size) for i in range(len(planes))]

    @classmethod
    def of(cls, ids: np.ndarray, width: int) -> WaveletMatrix:
        ids, planes = ids.astype(np.uint16 if width <= 16 else np.uint32), []
        for level in range(width):
            ones = (ids >> (width - 1 - level) & 1).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            ids = np.concatenate([ids.take(np.flatnonzero(~ones)), ids.take(np.flatnonzero(ones))])
        return cls(planes, len(ids))

    def to_bytes(self) -> bytes:
        packed = [zstandard.ZstdCompressor(level=1).compress(p.tobytes()) for p in self.planes]
        sizes = struct.pack(f"<{len(packed)}Q", *map(len, packed))
        return struct.pack(HEADER, MAGIC, len(packed), self.size) + sizes + b"".join(packed)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, width, size = struct.unpack_from(HEADER, data)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        at, planes = struct.calcsize(HEADER) + 8 * width, []
        for length in struct.unpack_from(f"<{width}Q", data, struct.calcsize(HEADER)):
            planes.append(np.frombuffer(zstandard.ZstdDecompressor().decompress(data[at : at + length]), np.uint8))
            at += length
        return cls(planes, size)

    def ids(self) -> np.ndarray:
        """All tokens in their order."""
        values = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.size, bitorder="little").astype(bool)
            above = np.empty_like(values)
            above[np.flatnonzero(~ones)] = values[: self.zeros[level]]
            above[np.flatnonzero(ones)] = values[self.zeros[level] :] | values.dtype.type(1 << (len(self.planes) - 1 - level))
            values = above
        return values

    def _rank(self, level: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block = i // BLOCK
        rest = self.planes[level][block * BLOCK // 8 : (i + 7) // 8]
        return int(self.blocks[level][block]) + int(np.unpackbits(rest, count=i - block * BLOCK, bitorder="little").sum())

    def _bit(self, level: int, i: int) -> int:
        return int(self.planes[level][i // 8]) >> (i % 8) & 1

    def access(self, i: int) -> int:
        """The token at place ``i``."""
        token = 0
        for level in range(len(self.planes)):
            bit, ones = self._bit(level, i), self._rank(level, i)
            i = self.zeros[level] + ones if bit else i - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, begin: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` in a range lie below the last plane."""
        for level in range(len(self.planes)):
            a, b = self._rank(level, begin), self._rank(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                begin, end = self.zeros[level] + a, self.zeros[level] + b
            else:
                begin, end = begin - a, end - b
        return begin, end

    def count(self, token: int, begin: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs from ``begin`` up to ``end``."""
        low, high = self._range(token, begin, self.size if end is None else end)
        return high - low

    def select(self, token: int, n: int) -> int:
        """The place of occurrence number ``n`` (from 0) of ``token``."""
        low, high = self._range(token, 0, self.size)
        if not 0 <= n < high - low:
            raise IndexError(n)
        i = low + n
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            i = self._nth(level, bit, i - self.zeros[level] if bit else i)
        return i

    def _nth(self, level: int, bit: int, n: int) -> int:
        """The place of zero or one number ``n`` (from 0) in a plane."""
        ones = self.blocks[level]
        before = ones if bit else np.arange(len(ones)) * BLOCK - ones
        block = int(np.searchsorted(before, n, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[n - int(before[block])])


def _ones_before(plane: np.ndarray) -> np.ndarray:
    """Ones before each block of a plane, and in all of it."""
    padded = np.zeros((len(plane) // (BLOCK // 8) + 1) * (BLOCK // 8), np.uint8)
    padded[: len(plane)] = plane
    counts = np.bitwise_count(padded.view(np.uint64)).reshape(-1, BLOCK // 64).sum(axis=1, dtype=np.int64)
    return np.concatenate([[0], np.cumsum(counts)])
