"""Word-shingle sets of texts, computed on whole Arrow batches at a time.

Words are runs of characters between white space after lower-casing A-Z.  A text's set holds
its distinct five-word shingles; a text with fewer words has its whole word sequence as one
shingle, and a text without words has none.  Shingles are 64-bit hashes.  Texts are hashed in
blocks of bounded size, a long text in several that share the words around each cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORDS = 5
BYTES_AT_ONCE = 1 << 18  # hashing takes about 60 times as much memory
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse among 64-bit numbers
_STEP = np.uint64(0xD6E8FEB86659FD93)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text bound the number of words before it."""
    size = len(data)
    inside = np.zeros(size + 1, dtype=bool)
    inside[:size] = ~_SPACE[data]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    cuts = bounds[(bounds > 0) & (bounds < size)]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    last = inside[:-1] & ~inside[1:]
    last[cuts - 1] = inside[cuts - 1]
    stops = np.flatnonzero(last) + 1
    up, down = _powers(1 << max(size - 1, 1 << 16).bit_length())
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * up[:size], out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * down[starts]), np.searchsorted(starts, bounds)


def _rolled(words: np.ndarray) -> np.ndarray:
    """The hash of the shingle that starts at each word, where there is a full one."""
    full = max(0, len(words) - WORDS + 1)
    grams = np.zeros(full, dtype=np.uint64)
    for k in range(WORDS if full else 0):
        grams = grams * _STEP + words[k:k + full]
    return mixed(grams)


def _distinct(grams: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The set of a text from its full shingles or, without any, its few words."""
    if len(grams):
        found = np.sort(grams)
        return found[np.r_[True, found[1:] != found[:-1]]]
    whole = np.uint64(len(words))
    for word in words:
        whole = _joined(whole, word)
    return np.array([whole] if len(words) else [], dtype=np.uint64)


def _long_text(text: np.ndarray) -> np.ndarray:
    """The shingle set of one text of any length; blocks end between words."""
    found, words, at = [np.zeros(0, dtype=np.uint64)], np.zeros(0, dtype=np.uint64), 0
    while at < len(text):
        end = min(at + BYTES_AT_ONCE, len(text))
        while end < len(text) and not _SPACE[text[end]]:
            end += 1
        new, _ = _word_hashes(text[at:end], np.array([0, end - at]))
        words = np.concatenate([words[1 - WORDS:], new])
        found.append(np.unique(_rolled(words)))
        at = end
    return _distinct(np.concatenate(found), words)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text in turn; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + BYTES_AT_ONCE, side="right")) - 1
        if end <= at:
            yield _long_text(data[offsets[at]:offsets[at + 1]])
            at += 1
            continue
        words, number = _word_hashes(data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        grams = _rolled(words)
        for a, b in zip(number[:-1].tolist(), number[1:].tolist()):
            yield _distinct(grams[a:max(a, b - WORDS + 1)], words[a:b])
        at = end


def _joined(whole: np.uint64, word: np.uint64) -> np.uint64:
    return np.uint64((int(whole) * int(_STEP) + int(word)) & 0xFFFFFFFFFFFFFFFF)


def set_id(tokens: np.ndarray) -> int:
    """A signed 64-bit fingerprint of a whole set."""
    return int(mixed(mixed(tokens + np.uint64(1)).sum(keepdims=True) + np.uint64(len(tokens))).view(np.int64)[0])
