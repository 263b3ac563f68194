"""Words and other byte spans of a text column, found and hashed with NumPy on Arrow buffers.

Texts are handled as UTF-8 bytes, a whole column at a time, so that tasks spend a few
nanoseconds per byte. A word of a text is a maximal run of bytes that are not separators.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
SHORT = 64
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20240229)
_LETTERS = _random.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _LETTERS.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    steps = np.full(BLOCK, base % 2**64, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA24BAED4963EE407)
    x ^= x >> np.uint64(32)
    return x


class Texts(NamedTuple):
    """The bytes of several texts, one after another; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


def text_bytes(column: pa.Array) -> Texts:
    """The UTF-8 bytes of a string column without copying them; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    if len(column) == 0 or data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset :][: len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return Texts(data, offsets.astype(np.int64) - int(offsets[0]))


def release_memory() -> None:
    """Give the system back what freed arrays held: Python workers stay when their tasks have ended,
    and the stages after them need the memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def pieces(texts: Texts, size: int = 4 * BLOCK) -> Iterator[tuple[int, int, Texts]]:
    """Runs of whole texts of about ``size`` bytes, each with its first and last row.

    After the last one, unused memory is released.
    """
    first, n = 0, len(texts.offsets) - 1
    while first < n:
        last = int(np.searchsorted(texts.offsets, texts.offsets[first] + size, "right")) - 1
        last = min(n, max(last, first + 1))
        start = texts.offsets[first]
        yield first, last, Texts(
            texts.data[start : texts.offsets[last]], texts.offsets[first : last + 1] - start
        )
        first = last
    release_memory()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool) -> np.ndarray:
    """A 64-bit hash of each span; ``fold`` makes A-Z equal to a-z. Spans are in order and disjoint.

    Short spans have a polynomial of their bytes. Modulo a power of two, some long spans would share
    one, whatever its base, so spans beyond ``SHORT`` bytes have a cryptographic hash.
    """
    if not _POWERS:
        _POWERS.extend((_powers(_BASE), _powers(pow(_BASE, -1, 2**64))))
    power, inverse = _POWERS
    letters = _FOLDED if fold else _LETTERS
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = int(np.searchsorted(ends, base + BLOCK - 1, "right"))
        if j <= i:  # a span as long as a block; it gets its hash below
            i += 1
            continue
        sums = np.zeros(int(ends[j - 1]) - base + 1, np.uint64)
        values = letters[data[base : ends[j - 1]]]
        values *= power[: len(values)]
        np.cumsum(values, out=sums[1:])
        at = starts[i:j] - base
        out[i:j] = (sums[ends[i:j] - base] - sums[at]) * inverse[at]
        i = j
    for i in np.flatnonzero(ends - starts > SHORT):
        whole = data[starts[i] : ends[i]].tobytes()
        whole = whole.lower() if fold else whole
        out[i] = int.from_bytes(hashlib.blake2b(whole, digest_size=8).digest(), "little")
    return mix(out)


class Words(NamedTuple):
    """Words of several texts: text i has words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def words(texts: Texts, separators: np.ndarray = WHITE_SPACE, fold: bool = True) -> Words:
    """All words; ``separators`` says of each byte whether it ends one, and ``fold`` makes A-Z equal to a-z."""
    inside = np.zeros(len(texts.data) + 2, bool)
    np.logical_not(separators[texts.data], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]
    finishes = inside[:-1] & ~inside[1:]
    joints = texts.offsets[1:-1]
    joints = joints[inside[joints + 1] & inside[joints]]  # a word on either side of a text's end
    begins[joints] = True
    finishes[joints] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes)
    return Words(
        span_hashes(texts.data, starts, ends, fold),
        starts,
        ends,
        np.searchsorted(starts, texts.offsets),
    )


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed 64-bit integers that Spark stores."""
    return x.view(np.int64)
