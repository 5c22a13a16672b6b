"""64-bit hashes of all words of many texts at once, straight from their Arrow buffers.

A word's hash is a polynomial of its bytes, taken as the difference of two running sums,
so a batch costs a few passes over its bytes whatever its words look like.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BLOCK = 1 << 18  # bytes of texts that are hashed together, unless one text is longer


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other (splitmix64's last steps)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def byte_values(letters_only: bool) -> np.ndarray:
    """Value of each byte, with A-Z as a-z; 0 for those that part words.

    These are white space, or all but letters, digits and non-ASCII bytes.
    """
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    parting = [0x20, *range(0x09, 0x0E)]
    if letters_only:
        parting = [b for b in range(128) if not chr(b).isalnum()]
    values[parting] = 0
    return values


def powers(base: int, n: int, _kept: dict = {}) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64; the first BLOCK of them are kept."""
    size = max(n, BLOCK)
    if base not in _kept or len(_kept[base]) < size:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        made = np.cumprod(steps)
        if size > BLOCK:
            return made[:n]
        _kept[base] = made
    return _kept[base][:n]


def word_hashes(texts: pa.Array, letters_only: bool = False):
    """Yield (first row, words, ends) for blocks of rows: all word hashes, and where each row's end.

    Null texts have no words.  A text is never split over blocks.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
    values, row = byte_values(letters_only), 0
    while row < len(texts):
        end = max(int(np.searchsorted(offsets, offsets[row] + BLOCK, side="right")) - 1, row + 1)
        bounds = offsets[row : end + 1] - offsets[row]
        block = values[data[offsets[row] : offsets[end]]]
        inside = block != 0
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        edges = bounds[:-1][bounds[:-1] < bounds[1:]]
        starts[edges] = inside[edges]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:]
        stops[edges[1:] - 1] = inside[edges[1:] - 1]
        first, last = np.flatnonzero(starts), np.flatnonzero(stops)
        sums = np.cumsum(block * powers(BASE, len(block)))
        before = np.where(first > 0, sums[first - 1], np.uint64(0)) if len(first) else sums[:0]
        words = mix((sums[last] - before) * powers(BASE_INVERSE, len(block))[first])
        yield row, words, np.searchsorted(first, bounds[1:])
        row = end


def shingles(words: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words of each row, and where each row's end.

    A row with fewer words has one run: the whole of it.
    """
    counts = np.diff(ends, prepend=0)
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    rows = np.repeat(np.arange(len(ends)), runs)
    run_ends = np.cumsum(runs)
    first = np.arange(len(rows)) - (run_ends - runs)[rows] + (ends - counts)[rows]
    joined = np.zeros(len(rows), dtype=np.uint64)
    for i in range(width):
        salted = mix(words + np.uint64((i + 1) * BASE % (1 << 64)))
        at = first + i
        inside = at < ends[rows]
        joined[inside] += salted[at[inside]]
    return mix(joined), run_ends
