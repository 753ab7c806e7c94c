"""Words, shingles and their hashes over Arrow string arrays, without a Python loop per word.

A word is a run of ASCII letters, digits and non-ASCII characters; ASCII and
Latin-1 capitals count as small letters. Null texts count as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_WORD = _LETTER.copy()
_WORD[48:58] = True
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def pieces(texts: pa.Array, max_bytes: int = 1 << 18, max_rows: int = 4096) -> Iterator[pa.Array]:
    """Slices of whole texts, each of about max_bytes or one longer text, so that work arrays stay small."""
    texts = texts.cast(pa.large_string())
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = int(np.searchsorted(ends, before + max_bytes, side="right"))
        to = min(max(to, at + 1), at + max_rows, len(texts))
        yield texts.slice(at, to - at)
        at = to


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (and the last one ends)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8, int(at[-1] - at[0]), int(at[0])), at - at[0]


def lowered(data: np.ndarray) -> np.ndarray:
    """Bytes with ASCII and Latin-1 capitals turned into small letters."""
    low = _LOWER[data]
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    after = after[(data[after] >= 0x80) & (data[after] <= 0x9E) & (data[after] != 0x97)]
    low[after] += 32
    return low


@dataclass
class Words:
    """Words of a slice of texts: hash, byte range in the slice, and text index; first[i]: text i's first word."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def per_text(self) -> np.ndarray:
        return np.diff(self.first)


def words(texts: pa.Array, spaces: bool = False) -> Words:
    """All words of the texts, in order; with spaces, they are split at ASCII white space only."""
    data, offsets = raw(texts)
    n = len(data)
    low = _LOWER[data] if spaces else lowered(data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~_SPACE[data] if spaces else _WORD[data]
    opens, closes = inside[:n].copy(), inside[:n].copy()
    opens[1:] &= ~inside[: n - 1]
    closes &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < n]
    opens[edges] = inside[edges]
    edges = edges[edges > 0] - 1
    closes[edges] = inside[edges]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _powers(1 << max(18, int(n).bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[low] * up[:n], out=sums[1:])
    hashed = mix((sums[end] - sums[start]) * down[start])
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(hashed, start, end, text, first, low, offsets)


def shingles(found: Words, k: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of k consecutive words and the index of each one's first word.

    A text of fewer words has one shingle of all its words.
    """
    n = len(found.hash)
    total = np.zeros(n, np.uint64)
    factor = _BASE
    for j in range(min(k, n)):
        part = found.hash[j:] * np.uint64(factor)
        if j:
            part[found.text[j:] != found.text[: n - j]] = 0
        total[: n - j] += part
        factor = factor * 0xD6E8FEB86659FD93 % 2**64 | 1
    whole = np.zeros(n, bool)
    if n >= k:
        whole[: n - k + 1] = found.text[k - 1 :] == found.text[: n - k + 1]
    counts = found.per_text()
    whole[found.first[:-1][(counts > 0) & (counts < k)]] = True
    at = np.flatnonzero(whole)
    return mix(total[at]), at
