"""Words and lines of many texts at once, as numpy arrays over their UTF-8 bytes.

Texts are joined with a byte that UTF-8 never uses, in pieces of half a
megabyte (a longer text makes a piece of its own), so a batch needs a few
array operations whatever its number of texts. Words and lines get 64-bit
polynomial keys; two different words share a key with a chance of about
2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SEPARATOR = 0xFF
PIECE_BYTES = 1 << 19
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
PLAIN = bytes(32 if b < 128 and not chr(b).isalnum() else LOWER[b] for b in range(256))

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


class Texts(NamedTuple):
    """Some texts' bytes, each followed by a separator, and where each begins."""

    data: np.ndarray
    begin: np.ndarray


class Words(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    key: np.ndarray


def pieces(texts: pa.Array, table: bytes | None = None) -> Iterator[tuple[int, Texts]]:
    """The texts (null: empty) in pieces, each with the index of its first text."""
    values = [v or b"" for v in texts.cast(pa.large_binary()).to_pylist()]
    first = size = 0
    for i, value in enumerate(values):
        if i > first and size + len(value) > PIECE_BYTES:
            yield first, _joined(values[first:i], table)
            first, size = i, 0
        size += len(value) + 1
    if first < len(values):
        yield first, _joined(values[first:], table)


def _joined(values: list[bytes], table: bytes | None) -> Texts:
    lengths = np.fromiter((len(v) + 1 for v in values), np.int64, len(values))
    data = b"\xff".join(values) + b"\xff"
    return Texts(np.frombuffer(data.translate(table) if table else data, np.uint8), np.cumsum(lengths) - lengths)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread differences in any bits of 64-bit keys over all bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return keys ^ (keys >> np.uint64(32))


def span_keys(data: np.ndarray, start: np.ndarray, ignored: bytes) -> np.ndarray:
    """A 64-bit key for each span from one start to the next, over its bytes that aren't ignored."""
    if not len(start):
        return np.zeros(0, np.uint64)
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))
    values[np.frombuffer(ignored + bytes([SEPARATOR]), np.uint8)] = 0
    up, down = np.full(len(data), _STEP, np.uint64), np.full(len(data), _STEP_INVERSE, np.uint64)
    up[0] = down[0] = 1
    terms = values[data] * np.cumprod(up)
    return mixed(np.add.reduceat(terms, start) * np.cumprod(down)[start])


def words(texts: Texts) -> Words:
    """All runs of bytes other than ASCII white space, in order."""
    is_word = np.ones(256, bool)
    is_word[np.frombuffer(WHITE_SPACE + bytes([SEPARATOR]), np.uint8)] = False
    inside = np.concatenate([[False], is_word[texts.data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    return Words(
        start, end, np.searchsorted(texts.begin, start, "right") - 1, span_keys(texts.data, start, WHITE_SPACE)
    )


def shingle_keys(found: Words, size: int) -> np.ndarray:
    """A key for ``size`` successive words from each word on; only those within one text mean anything."""
    n = max(0, len(found.key) - size + 1)
    keys = np.zeros(n, np.uint64)
    for i in range(size):
        keys = keys * np.uint64(_STEP) + found.key[i : i + n]
    return mixed(keys)


def per_text(values: np.ndarray, texts: Texts) -> np.ndarray:
    """Sum over each text of a value for each byte."""
    return np.add.reduceat(values, texts.begin, dtype=np.int64)
