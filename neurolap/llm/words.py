"""Words and word n-grams of many texts at once, as 64-bit hashes in numpy arrays.

A word is a longest run of bytes other than space and 0x09-0x0D, with A-Z lower-cased. All
functions work on a whole batch of texts laid end to end, so the cost per byte is a few
array operations and a batch of any mix of short and very long texts is treated alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from neurolap.llm.workers import forget_kept, return_memory

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; a one-to-one map."""
    h = h.astype(np.uint64)
    h = (h ^ (h >> np.uint64(30))) * _MIX_1
    h = (h ^ (h >> np.uint64(27))) * _MIX_2
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(max(n - 1, 0), _STEP | np.uint64(1))], dtype=np.uint64)


def lay_out(texts) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts (None: empty) end to end, and where each text starts, with the end."""
    raw = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([0, *map(len, raw)])
    return np.frombuffer(b"".join(raw), dtype=np.uint8), ends


def word_hashes(texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words start, with the end."""
    data, ends = lay_out(texts)
    none = np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    if not len(data):
        return none
    blank = _SPACE[data]
    first = ~blank
    first[1:] &= blank[:-1]
    inner = ends[:-1][ends[:-1] < len(data)]
    first[inner] = ~blank[inner]
    starts = np.flatnonzero(first)
    if not len(starts):
        return none
    codes = _BYTE_CODES[_LOWER[data]]
    codes[blank] = 0
    place = np.arange(len(data), dtype=np.int64)
    place[: starts[0]] = 0
    place[starts[0] :] -= np.repeat(starts, np.diff(np.r_[starts, len(data)]))
    place[blank] = 0
    codes *= _powers(int(place.max()) + 1)[place]
    return mix(np.add.reduceat(codes, starts)), np.searchsorted(starts, ends)


def ngram_sets(texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct word n-grams as ascending hashes end to end, and where each set starts, with the end.

    A text of fewer than ``n`` words has its whole word sequence as its only member; a text
    without words (or None) has the empty set.
    """
    words, at = word_hashes(texts)
    counts = np.diff(at)
    grams = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for k in range(n):
        grams = grams * (_STEP | np.uint64(1)) + words[k : k + len(grams)]
    grams = mix(grams)
    owner = np.repeat(np.arange(len(counts)), counts)
    whole = owner[: len(grams)] == owner[n - 1 :] if len(grams) else np.zeros(0, bool)
    grams, owner = grams[whole], owner[: len(grams)][whole]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        alone = np.zeros(len(short), np.uint64)
        for k in range(n - 1):
            there = counts[short] > k
            alone[there] = alone[there] * _STEP + words[at[:-1][short[there]] + k]
        grams, owner = np.r_[grams, mix(alone + counts[short].astype(np.uint64))], np.r_[owner, short]
        by_owner = np.argsort(owner, kind="stable")
        grams, owner = grams[by_owner], owner[by_owner]
    bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
    sets = [np.unique(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return (np.concatenate(sets) if sets else grams), np.cumsum([0, *map(len, sets)])


def by_size(batches, column: int, most_bytes: int = 1 << 20):
    """Arrow batches cut so that the texts of ``column`` hold about ``most_bytes`` each, or one longer text.

    Array work on a batch needs many times its bytes; this bounds it whatever the texts' lengths. Caches that
    earlier jobs left in the worker make room for it, and what the work itself has freed goes back at its end.
    """
    forget_kept()
    return_memory()
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most_bytes, side="right")))
            yield batch.slice(at, end - at)
            at = end
    return_memory()
