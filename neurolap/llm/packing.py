"""Packing of token sequences into context windows of several lengths.

Documents are cut into full long windows and a rest. The rests are routed to tiers by length
(each tier a power of two) and packed tier by tier, longest first: a rest opens a window of
its tier, whose gap is filled with rests of shorter tiers, the last of them cut to fit. So no
window is padded until rests run out, and what remains then is cut at powers of two.

Packing works on a bounded stretch of tokens within each input partition, so the job only maps
over the documents: nothing is shuffled, and no step sees a whole source or the whole corpus.
"""

from __future__ import annotations

import unicodedata
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurolap.llm.workers import Memo, byte_signs, kept, load_tokenizer, return_memory, tokenizer_spec, word_parts
from neurolap.sources.tables import read_table

PIECES = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, window int, step_group long"
)


class WordEncoder:
    """Ids of texts under a tokenizer that never joins text across white space; each word is encoded once."""

    def __init__(self, spec: str, cache_bytes: int):
        self.tokenizer = load_tokenizer(spec)
        self.model = self.tokenizer.model
        # Both hold up to twice their share.
        self.words = Memo(self.word, cache_bytes * 3 // 10)
        self.parts = Memo(self.part, cache_bytes * 2 // 10)

    def part(self, part: str) -> bytes:
        if not part.isascii():
            if max(part) >= "\u0100":
                return self.plain(part)
            part = byte_signs(part)
        # Lower case already, and a single run: the model's own input.
        return array("I", [t.id for t in self.model.tokenize(part)]).tobytes()

    def plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def word(self, word: str) -> bytes:
        parts = word_parts(word)
        if not parts:
            return self.plain(word)
        before, letters, behind = parts
        if letters.isascii() or max(letters) < "\u0100":  # Latin-1 letters are composed, and so are their lower cases
            letters = letters.lower()
        elif not unicodedata.normalize("NFC", letters.lower()).isalpha():
            return self.plain(word)  # the tokenizer sees marks among the letters, and splits there
        ids = self.parts[letters] + self.parts[behind] if behind else self.parts[letters]
        return self.parts[before] + ids if before else ids

    def encode(self, text: str) -> bytes:
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to str.split, text to the tokenizer
            return self.plain(text)
        return b"".join(map(self.words.__getitem__, text.split()))


def pack(lengths: list[int], window: int, shortest: int) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Pack documents of the given token counts into windows.

    Returns the windows, each a list of (document, start, length) filling a power of two of at
    least ``shortest`` and at most ``window`` tokens, and the pieces left over, which hold fewer
    than ``shortest`` tokens in all.
    """
    windows = [[(d, at, window)] for d, n in enumerate(lengths) for at in range(0, n - window + 1, window)]
    tiers = defaultdict(list)
    for d, n in sorted(enumerate(lengths), key=lambda x: x[1] % window):
        if n % window:
            tiers[(n % window - 1).bit_length()].append((d, n - n % window, n % window))
    for tier in range(window.bit_length() - 1, -1, -1):
        while tiers[tier]:
            size, filled = max(1 << tier, shortest), []
            gap = size
            while gap:
                fit = next((t for t in range(min(tier, gap.bit_length()), -1, -1) if tiers[t] and tiers[t][0][2] <= gap), None)
                if fit is None:  # nothing fits whole: cut the next rest, from the shortest tier that has one
                    fit = next((t for t in range(tier + 1) if tiers[t]), None)
                    if fit is None:
                        break
                rest = tiers[fit]
                # Longest first while it fits; a tier is in ascending order of length.
                d, start, n = rest.pop() if rest[-1][2] <= gap else rest.pop(0)
                take = min(n, gap)
                filled.append((d, start, take))
                gap -= take
                if take < n:
                    left = (n - take - 1).bit_length()
                    tiers[left].insert(0 if left == fit else len(tiers[left]), (d, start + take, n - take))
                    tiers[left].sort(key=lambda x: x[2])
            if not gap:
                windows.append(filled)
                continue
            size = sum(x[2] for x in filled)
            while size >= shortest:  # the last rests: windows of the powers of two in their sum
                part, room = [], 1 << (size.bit_length() - 1)
                size -= room
                while room:
                    d, start, n = filled.pop(0)
                    part.append((d, start, min(n, room)))
                    if n > room:
                        filled.insert(0, (d, start + room, n - room))
                    room -= part[-1][2]
                windows.append(part)
            return windows, filled
    return windows, []


def pack_documents(
    docs: DataFrame,
    spec: str,
    end_id: int,
    window: int = 4096,
    shortest: int = 256,
    stretch_tokens: int = 4_000_000,
    step_tokens: int = 1 << 18,
    cache_bytes: int = 500 << 20,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Encode every text, add ``end_id`` and pack the ids into windows of at most ``window`` tokens.

    One row per piece: ``key``; ``start`` and ``length`` in the document's ids; ``ids_crc32`` of
    its ids as little-endian 32-bit integers; ``doc_tokens``; ``sequence_id`` and ``offset``, the
    piece's place; ``window``, the tokens in its sequence, always a power of two; ``step_group``,
    which gathers sequences of one length to ``step_tokens`` tokens for a training step. Every id
    lies in exactly one piece. A null or empty text is packed as ``end_id`` alone; repeated rows
    and null keys are packed as documents of their own; other columns are left out. ``cache_bytes`` bounds the
    words and their ids that a worker remembers; they stay in memory for its later tasks.
    """

    def run(batches):
        return_memory()  # of earlier jobs and tasks, before the cache grows
        encoder = kept("word_encoder_%d_%d" % (cache_bytes, hash(spec)), lambda: WordEncoder(spec, cache_bytes))
        end = np.array([end_id], "<u4").tobytes()
        base = TaskContext.get().partitionId() << 33
        waiting, held, made, steps = [], 0, 0, defaultdict(int)

        def emit(windows):
            nonlocal made
            rows = []
            for pieces in windows:
                offset, size = 0, sum(x[2] for x in pieces)
                steps[size] += 1
                group = base + (size.bit_length() << 26) + (steps[size] - 1) * size // step_tokens
                for d, start, n in pieces:
                    doc, skipped, ids, total = waiting[d]
                    crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + n)])
                    rows.append((doc, skipped + start, n, crc, total, base + made, offset, size, group))
                    offset += n
                made += 1
            columns = list(zip(*rows)) or [()] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            schema = pa.schema([("key", batch.schema.field(0).type), *((c, pa.int64()) for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")), ("window", pa.int32()), ("step_group", pa.int64())])
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(value.as_py() or "") + end
                waiting.append((doc, 0, ids, len(ids) // 4))
                held += len(ids) // 4
                if held >= stretch_tokens:
                    windows, left = pack([len(x[2]) // 4 for x in waiting], window, shortest)
                    yield emit(windows)
                    waiting = [(waiting[d][0], waiting[d][1] + a, waiting[d][2][4 * a : 4 * (a + n)], waiting[d][3]) for d, a, n in left]
                    held = sum(len(x[2]) // 4 for x in waiting)
        if waiting:
            windows, left = pack([len(x[2]) // 4 for x in waiting], window, shortest)
            yield emit(windows)
            waiting = [(waiting[d][0], waiting[d][1] + a, waiting[d][2][4 * a : 4 * (a + n)], waiting[d][3]) for d, a, n in left]
            yield emit(pack([len(x[2]) // 4 for x in waiting], window, 1)[0])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"key {kind}, {PIECES}").withColumnRenamed("key", key)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of at most 4096 tokens, each ended by id 2."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_spec("word_bpe_49k.json"), end_id=2)
