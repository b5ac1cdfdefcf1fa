"""Runs of one to three consecutive words, interned in an open-addressed table of numpy arrays.

A word is a longest run of digits, letters a-z (A-Z are lower-cased first) and characters beyond
ASCII. The words of a stretch of text are numbered exactly, so an n-gram is a fixed record of 16
bytes: up to three word numbers. Records are hashed with xxhash64 and placed in the table; where two
meet in a slot, their bytes decide whether they are the same n-gram. Each slot counts its n-gram and
holds its bucket, so everything that follows is done once per distinct n-gram, and an occurrence
finds its value through its slot.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from neurolap.llm.words import lay_out

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_INSIDE = np.zeros(256, dtype=bool)
_INSIDE[np.r_[48:58, 97:123, 128:256]] = True

# The five primes of xxhash64.
_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261)
)


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def xxhash64(records: np.ndarray) -> np.ndarray:
    """The xxhash64 (seed 0) of every row of a table of two 64-bit integers, that is of 16 bytes."""
    h = np.full(len(records), _P5 + np.uint64(16))
    for lane in records.T:
        h ^= _turned(lane * _P2, 31) * _P1
        h = _turned(h, 27) * _P1 + _P4
    h = (h ^ h >> np.uint64(33)) * _P2
    h = (h ^ h >> np.uint64(29)) * _P3
    return h ^ h >> np.uint64(32)


def _through(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]


def _zero_tables() -> list[np.ndarray]:
    """For 1, 2, 4, .. zero bytes behind a text: what each byte of its crc32 turns into."""
    byte = np.arange(256, dtype=np.uint32)
    last = byte
    for _ in range(8):
        last = last >> 1 ^ (last & 1) * np.uint32(0xEDB88320)
    tables = [np.stack([last, byte, byte << 8, byte << 16])]
    while len(tables) < 31:
        tables.append(_through(tables[-1], tables[-1]))
    return tables


_ZEROS = _zero_tables()


def joined_crc32(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The crc32 of texts put together, from the crc32 of both parts and the second one's length in bytes."""
    crc = first.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        longer = np.flatnonzero(length >> k & 1)
        crc[longer] = _through(_ZEROS[k], crc[longer])
    return crc ^ second


def intern(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place 16-byte records in an open-addressed table that is at most half full.

    Returns each record's slot, equal for equal records only, and for each slot of the table the
    row of the record that holds it, or -1.
    """
    size = 1 << (2 * len(records)).bit_length()
    keys, holders = xxhash64(records), np.full(size, -1)
    slots = (keys & np.uint64(size - 1)).astype(np.int64)
    waiting = np.arange(len(records))
    while len(waiting):
        wanted = slots[waiting]
        free = holders[wanted] < 0
        holders[wanted[free]] = waiting[free]  # of several that want a slot, the last one gets it
        there = holders[wanted]
        same = (keys[there] == keys[waiting]) & (records[there] == records[waiting]).all(axis=1)
        waiting = waiting[~same]
        slots[waiting] = slots[waiting] + 1 & size - 1
    return slots, holders


class Words(NamedTuple):
    """The words of several texts in order."""

    number: np.ndarray  # which distinct word it is
    text: np.ndarray  # the text it stands in
    crc: np.ndarray  # crc32 of each distinct word
    spaced_crc: np.ndarray  # crc32 of a space and the word
    length: np.ndarray  # bytes of each distinct word


def words_of(texts) -> Words:
    data, ends = lay_out(texts)
    data = _LOWER[data]
    inside = _INSIDE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    borders = ends[1:-1][ends[1:-1] < len(data)]
    first[borders] = inside[borders]
    letters = np.r_[np.flatnonzero(first[inside]), np.count_nonzero(inside)]
    buffers = [None, pa.py_buffer(letters.astype(np.int64)), pa.py_buffer(data[inside])]
    found = pa.Array.from_buffers(pa.large_binary(), len(letters) - 1, buffers).dictionary_encode()
    distinct = found.dictionary.to_pylist()
    return Words(
        found.indices.to_numpy().astype(np.int64),
        np.searchsorted(ends, np.flatnonzero(first), side="right") - 1,
        np.array([zlib.crc32(w) for w in distinct], np.uint32),
        np.array([zlib.crc32(b" " + w) for w in distinct], np.uint32),
        np.array([len(w) for w in distinct], np.int64),
    )


class Grams(NamedTuple):
    """The n-grams of a stretch of words: a slot for each occurrence, and what the slots hold."""

    slot: np.ndarray  # of each occurrence
    text: np.ndarray  # the text each occurrence stands in
    bucket: np.ndarray  # of each slot; 0 where it is empty
    count: np.ndarray  # occurrences of each slot's n-gram


def grams_of(texts, buckets: int, stretch: int = 100_000):
    """All runs of one to three words of the texts, interned anew for every ``stretch`` of words, so that the
    table's size doesn't depend on the texts' lengths. A bucket is the crc32 of the n-gram's words, joined by
    one space, modulo ``buckets``."""
    words = words_of(texts)
    for start in range(0, len(words.number), stretch):
        records, owners = [], []
        for n in (1, 2, 3):
            last = np.arange(start + n - 1, min(start + stretch, len(words.number) - n + 1) + n - 1)
            last = last[words.text[last] == words.text[last - n + 1]]
            parts = [words.number[last - n + 1 + k] + 1 if k < n else np.zeros(len(last), np.int64) for k in range(3)]
            records.append(np.stack([parts[0] | parts[1] << 32, parts[2]], axis=1))
            owners.append(words.text[last])
        records = np.concatenate(records).astype(np.uint64)
        slots, holders = intern(records)
        used = np.flatnonzero(holders >= 0)
        held = records[holders[used]].astype(np.int64)
        crc = words.crc[(held[:, 0] & 0xFFFFFFFF) - 1]
        for more in (held[:, 0] >> 32, held[:, 1]):
            longer = np.flatnonzero(more)
            word = more[longer] - 1
            crc[longer] = joined_crc32(crc[longer], words.spaced_crc[word], words.length[word] + 1)
        bucket = np.zeros(len(holders), np.int64)
        bucket[used] = crc % np.uint32(buckets)
        yield Grams(slots, np.concatenate(owners), bucket, np.bincount(slots, minlength=len(holders)))
