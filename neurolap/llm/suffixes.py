"""Suffix and common-prefix arrays by induced sorting with queues that live on disk.

The suffixes that begin a rise after a fall are sorted first; scanning them in order yields, by one
step to the left, all suffixes that begin a fall, and scanning those backwards yields the rest.
Both scans take suffixes from a priority queue that always gives the smallest (or largest) next.
Since what a scan adds never sorts before what it has taken, the queue is one first-in-first-out
list per first byte. Each entry carries its suffix and its common prefix with the entry before it.
"""

from __future__ import annotations

import tempfile

import numpy as np


def range_min(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Smallest of ``values[first..last]`` for each pair of places, by minima over powers of two."""
    span = np.frexp(last - first + 1)[1] - 1
    out, table = np.empty(len(first), values.dtype), values
    for k in range(int(span.max(initial=0)) + 1):
        some = np.flatnonzero(span == k)
        out[some] = np.minimum(table[first[some]], table[last[some] + 1 - (1 << k)])
        table = np.minimum(table[: -(1 << k)], table[1 << k :])
    return out


class Queues:
    """One first-in-first-out list of (suffix, common prefix) per first byte; full pieces go to disk.

    The file is a scratch file of the running task, gone when the task ends; nothing else reads it.
    """

    def __init__(self, piece: int):
        self.file, self.piece, self.end = tempfile.TemporaryFile(), piece, 0
        self.lists: list[list] = [[] for _ in range(256)]

    def push(self, byte: int, suffixes: np.ndarray, common: np.ndarray) -> None:
        self.lists[byte].append(self.stored(suffixes, common))

    def stored(self, suffixes: np.ndarray, common: np.ndarray) -> tuple:
        if 2 * len(suffixes) < self.piece:
            return suffixes, common
        self.file.seek(self.end)
        self.file.write(suffixes.tobytes() + common.tobytes())
        self.end += 5 * len(suffixes)
        return self.end - 5 * len(suffixes), len(suffixes)

    def take(self, byte: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Entry ``k`` of a list, joined with those behind it while they fit into one piece."""
        entries, end, total = self.lists[byte], k, 0
        while end < len(entries):
            total += entries[end][1] if isinstance(entries[end][0], int) else len(entries[end][0])
            if end > k and total > self.piece:
                break
            end += 1
        if end == k + 1:
            return self.get(byte, k)
        joined = tuple(map(np.concatenate, zip(*(self.get(byte, i) for i in range(k, end)))))
        entries[k:end] = [self.stored(*joined)]
        return joined

    def get(self, byte: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        entry = self.lists[byte][k]
        if isinstance(entry[0], np.ndarray):
            return entry
        self.file.seek(entry[0])
        data = self.file.read(5 * entry[1])
        return np.frombuffer(data, np.uint32, entry[1]), np.frombuffer(data, np.uint8, offset=4 * entry[1])


class InducedSort:
    """Sorts the suffixes of a byte string; common prefixes are known up to ``cap`` (under 255) bytes."""

    def __init__(self, text: np.ndarray, cap: int, piece: int = 1 << 20):
        self.text, self.cap, self.piece = text, cap, piece
        n = len(text)
        step = np.flatnonzero(np.r_[text[1:] != text[:-1], True])
        after = step[np.searchsorted(step, np.arange(n))]  # where the run of equal bytes ends
        self.rises = np.r_[text, np.uint8(0)][after] < np.r_[text, np.uint8(0)][np.minimum(after + 1, n)]
        self.rises[after == n - 1] = False

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common prefixes of pairs of suffixes, up to the cap."""
        n, found = len(self.text), np.zeros(len(a), np.uint8)
        live = np.arange(len(a))
        for k in range(self.cap):
            x, y = a[live].astype(np.int64) + k, b[live].astype(np.int64) + k
            inside = np.maximum(x, y) < n
            live, x, y = live[inside], x[inside], y[inside]
            live = live[self.text[x] == self.text[y]]
            if not len(live):
                break
            found[live] += 1
        return found

    def seeds(self) -> np.ndarray:
        """The suffixes that begin a rise after a fall, in order.

        The substrings between them are named by rank; then pairs of neighbours in the string of
        names are named again, each time covering twice as much, until all names differ or cover
        the cap.
        """
        places = np.flatnonzero(self.rises[1:] & ~self.rises[:-1]) + 1
        if not len(places):
            return places
        padded = np.r_[self.text.astype(np.uint64) + np.uint64(1), np.zeros(8, np.uint64)]
        # The first seven bytes name a substring; a longer one continues in names of its next bytes.
        names = np.zeros(len(self.text) + 1, np.uint64)
        for k in range(7):
            names = names * np.uint64(257) + padded[k : k + len(names)]
        live, name, covered = places, np.zeros(len(places), np.int64), 0
        where = np.arange(len(places))
        while len(where) and covered < self.cap:
            at = np.minimum(live[where] + covered, len(self.text))
            order = np.lexsort((names[at], name[where]))
            group, key = name[where][order], names[at][order]
            new = np.r_[True, (group[1:] != group[:-1]) | (key[1:] != key[:-1])]
            begins = np.r_[True, group[1:] != group[:-1]]
            start = np.maximum.accumulate(np.where(begins, np.arange(len(order)), 0))
            rank = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0)) - start
            name[where[order]] = group + rank
            size = np.diff(np.r_[np.flatnonzero(new), len(order)])
            where = where[order][np.repeat(size > 1, size)]
            covered += 7
        return places[np.argsort(name, kind="stable")]

    def _scan(self, source, into: Queues, rising: bool, since: np.ndarray) -> None:
        """Step left from a stretch of sorted suffixes; queue those that rise (or fall).

        ``since`` holds, per first byte, the smallest common prefix met since its last entry.
        """
        suffixes, common = source
        if not len(suffixes):
            return
        ok = suffixes > 0
        left = np.where(ok, suffixes - np.uint32(1), 0).astype(np.uint32)
        ok &= self.rises[left] == rising
        if rising:
            ok &= self.text[left] <= self.text[suffixes]
        places = np.flatnonzero(ok)
        lowest = int(common.min())
        if not len(places):
            np.minimum(since, lowest, out=since)
            return
        heads = self.text[left[places]]
        order = np.argsort(heads, kind="stable")
        places, heads = places[order], heads[order]
        starts = np.flatnonzero(np.r_[True, heads[1:] != heads[:-1]])
        ends = np.r_[starts[1:], len(places)]
        before = np.r_[0, places[:-1] + 1]
        before[starts] = 0
        shared = range_min(common, before, places)
        shared[starts] = np.minimum(shared[starts], since[heads[starts]])
        shared = np.minimum(shared.astype(np.int64) + 1, self.cap).astype(np.uint8)
        rest = np.full(len(starts), self.cap, np.uint8)
        last = places[ends - 1]
        more = last + 1 < len(common)
        rest[more] = range_min(common, last[more] + 1, np.full(more.sum(), len(common) - 1))
        np.minimum(since, lowest, out=since)
        since[heads[starts]] = rest
        for a, b in zip(starts, ends):
            into.push(int(heads[a]), left[places[a:b]], shared[a:b])

    def run(self):
        """Yields all suffixes in order, in stretches of (suffixes, common prefix with the one before)."""
        n = len(self.text)
        if not n:
            return
        falls, climbs = Queues(self.piece), Queues(self.piece)
        seeds = self.seeds().astype(np.uint32)
        shared = np.r_[np.uint8(0), self.common(seeds[:-1], seeds[1:])] if len(seeds) else np.zeros(0, np.uint8)
        cuts = np.searchsorted(self.text[seeds], np.arange(257))
        # `since` starts at -1 in effect: a first entry shares nothing with what stands before its bucket.
        since = np.zeros(256, np.uint8)
        falls.push(int(self.text[n - 1]), np.array([n - 1], np.uint32), np.zeros(1, np.uint8))
        last = None
        for byte in range(256):
            k = 0
            while k < len(falls.lists[byte]):
                suffixes, common = falls.take(byte, k)
                if k == 0:
                    common = np.r_[np.uint8(0), common[1:]]
                self._scan((suffixes, common), falls, False, since)
                last, k = suffixes[-1:], k + 1
            a, b = cuts[byte], cuts[byte + 1]
            if a < b:
                first = self.common(last, seeds[a : a + 1]) if last is not None else np.zeros(1, np.uint8)
                self._scan((seeds[a:b], np.r_[first, shared[a + 1 : b]]), falls, False, since)
                last = seeds[b - 1 : b]
        since[:], last = 0, None
        for byte in range(255, -1, -1):
            k = 0
            while k < len(climbs.lists[byte]):
                suffixes, common = climbs.take(byte, k)
                if k == 0:
                    common = np.r_[np.uint8(0), common[1:]]
                self._scan((suffixes, common), climbs, True, since)
                last, k = suffixes[-1:], k + 1
            after = None
            for k in range(len(falls.lists[byte]) - 1, -1, -1):
                suffixes, common = falls.get(byte, k)
                if after is None:
                    after = self.common(last, suffixes[-1:])[0] if last is not None else np.uint8(0)
                self._scan((suffixes[::-1], np.r_[after, common[:0:-1]]), climbs, True, since)
                after, last = common[0], suffixes[:1]
        last = None
        for byte in range(256):
            for k in range(len(falls.lists[byte])):
                suffixes, common = falls.get(byte, k)
                yield suffixes, common if k else np.r_[np.uint8(0), common[1:]]
                last = suffixes[-1:]
            after = None
            for k in range(len(climbs.lists[byte]) - 1, -1, -1):
                suffixes, common = climbs.get(byte, k)
                if after is None:
                    after = self.common(last, suffixes[-1:])[0] if last is not None else np.uint8(0)
                yield suffixes[::-1], np.r_[after, common[:0:-1]]
                after, last = common[0], suffixes[:1]
