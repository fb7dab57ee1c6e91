"""Words of many texts as 64-bit hashes, computed on whole Arrow buffers.

Lower-casing, splitting and hashing run as numpy passes over the UTF-8 bytes of
a batch, so no Python string is made per word.  A word's hash is a polynomial in
random byte values, so two different words agree with a chance of about 2^-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa


SLICE_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _byte_values(separators: bytes, fold: bool = True) -> np.ndarray:
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if fold:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(separators)] = 0
    return values


ALPHANUMERIC = _byte_values(bytes(b for b in range(128) if not chr(b).isalnum()))
NOT_SPACE = _byte_values(b"\x20\x09\x0a\x0b\x0c\x0d")
AS_WRITTEN = _byte_values(b"\x20\x0a", fold=False)

LETTERS = bytes(b for b in range(128) if chr(b).isalnum())


@lru_cache
def is_one_of(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) runs of about `size` bytes of text; a longer text is a run of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, texts.slice(first, last - first)
        first = last


def hash_words(texts: pa.Array, values: np.ndarray = ALPHANUMERIC) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a run of large_string texts, and for each text where its words begin.

    The second array has one entry more than there are texts.  values maps each
    byte to its value, 0 for bytes between words.
    """
    return locate_words(texts, values)[:2]


def locate_words(texts: pa.Array, values: np.ndarray, part: bytes = b"") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As hash_words, with the byte at which each word begins, counted from the first text's start.

    A byte of `part` between an ASCII letter or digit and a word's end is a word of its own.
    """
    none = np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64), np.empty(0, np.int64)
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if ends[0] == ends[-1]:
        return none
    raw = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[ends[0] : ends[-1]]
    data = values[raw]
    ends = ends - ends[0]
    inside = data != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = ends[:-1][ends[:-1] < len(data)]
    begins[at] = inside[at]
    if part:
        last = np.append(~inside[1:] | begins[1:], True)
        begins[1:] |= is_one_of(part)[raw[1:]] & is_one_of(LETTERS)[raw[:-1]] & last[1:] & ~begins[1:]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return none
    data *= _powers_of(BASE, len(data))
    hashes = np.add.reduceat(data, starts) * _powers_of(INVERSE, len(data))[starts]
    return mix(hashes), np.searchsorted(starts, ends), starts


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
