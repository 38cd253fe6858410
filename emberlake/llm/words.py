"""Words of many texts at once, as 64-bit hashes.

A word is a longest run of bytes other than the space and 0x09-0x0D, with A-Z lowered.
Texts arrive as Arrow binary arrays. The functions below work on the joined bytes of a
whole batch with NumPy, in blocks, so memory stays near the size of the batch however
long a single text is. Two different words share a hash with probability about 2^-64.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACES = [0x20, *range(0x09, 0x0E)]
_CODE = np.arange(1, 257, dtype=np.uint16)
_CODE[65:91] += 32
_CODE[_SPACES] = 0
_IS_WORD = _CODE > 0
_BASE = np.uint64(0x9E3779B97F4A7C55)
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary array (null: empty) and the offsets of its texts."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]: at[-1]], at - at[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a text's edge also ends a word."""
    inside = _IS_WORD[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and for each text the index of its first word
    (with the total number of words at the end)."""
    data, offsets = joined_bytes(texts)
    starts, ends = word_spans(data, offsets)
    firsts = np.searchsorted(starts, offsets)
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK_BYTES, side="right")))
        low, high = starts[i], ends[j - 1]
        at = starts[i:j] - low
        place = np.arange(high - low) - np.repeat(at, np.diff(np.append(at, high - low)))
        longest = int((ends[i:j] - starts[i:j]).max())
        powers = np.cumprod(np.full(longest, _BASE))
        np.minimum(place, longest - 1, out=place)
        out[i:j] = np.add.reduceat(powers[place] * _CODE[data[low:high]].astype(np.uint64), at)
        i = j
    return mix(out), firsts


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``k`` words; the whole text when it has
    fewer, nothing when it has none."""
    if not len(words):
        return np.zeros(0, np.uint64)
    k = min(k, len(words))
    runs = words[: len(words) - k + 1].copy()
    for i in range(1, k):
        runs = mix(runs * np.uint64(3) + words[i: len(words) - k + 1 + i])
    return np.unique(runs)
