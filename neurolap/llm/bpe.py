"""Byte-level BPE encoding and decoding that reuses content-defined chunks.

Texts are cut where a rolling hash of the last bytes says so, so copies and shared passages
fall into the same chunks wherever they stand. A worker keeps the results of its latest chunks
and words and uses them again; copies that other workers meet, or that come much later, are
encoded anew. Where two chunks meet, the words on both sides are
encoded again as one string; if that gives other ids, both chunks are encoded as one, and the
join to the next chunk is tested in turn, until all joins agree with the plain encoding.

The job only maps over the documents: nothing is shuffled, and any lost task can run again.
"""

from __future__ import annotations

import re
from array import array
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurolap.llm.workers import Memo, byte_signs, kept, load_tokenizer, token_bytes, tokenizer_spec, word_parts
from neurolap.sources.tables import read_table

_CODES = np.random.default_rng(11).integers(1, 1 << 32, 256, dtype=np.uint32)
_SPACE = byte_signs(" ")
_AFTER_BLANK = re.compile(r"\s ")
_CUTS = re.compile(r"(?<=\S)(?= )")


def chunk_ends(raw: bytes, mean_bytes: int = 2048) -> list[int]:
    """Where the chunks of ``raw`` end: before the first space after a printable ASCII byte at
    or behind each place whose rolling hash of 16 bytes is a multiple of ``mean_bytes``."""
    if len(raw) <= mean_bytes // 2:
        return [len(raw)]
    data = np.frombuffer(raw, dtype=np.uint8)
    rolling, factor = _CODES[data], 0x9E3779B1
    for step in (1, 2, 4, 8):
        shifted = rolling[:-step] * np.uint32(factor)
        rolling = rolling.copy()
        rolling[step:] += shifted
        factor = factor * factor % (1 << 32)
    hits = np.flatnonzero(rolling >> np.uint32(7) & np.uint32(mean_bytes - 1) == 0)
    places = np.flatnonzero((data[1:] == 32) & (data[:-1] > 32) & (data[:-1] < 127)) + 1
    ends = places[np.unique(np.searchsorted(places, hits[hits < (places[-1] if len(places) else 0)]))]
    return [*ends.tolist(), len(raw)]


class ChunkEncoder:
    """Encodes and decodes texts as the given tokenizer does, through chunks and words seen before."""

    def __init__(self, spec: str):
        self.tokenizer = load_tokenizer(spec)
        self.model = self.tokenizer.model
        tokens = {k: token_bytes(token) for token, k in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.lengths = np.array([len(tokens.get(k, b"")) for k in range(max(tokens, default=-1) + 1)], np.int32)
        self.starts = np.cumsum(self.lengths, dtype=np.int32) - self.lengths
        self.bytes = np.frombuffer(b"".join([tokens[k] for k in sorted(tokens)]), np.uint8)  # of all tokens by id
        self.line_end = self.plain("\n")
        # All caches of a worker together hold up to twice the sum of these: 370 MB.
        self.first = Memo(self.word, 5 << 20)  # words at the start of a text or line
        self.spaced = Memo(partial(self.word, space=" "), 100 << 20)  # words after a space
        self.parts = Memo(self.part, 50 << 20)
        self.chunks = Memo(self.chunk, 20 << 20)
        self.agrees = Memo(self.same_ids, 10 << 20)

    def plain(self, text: str) -> bytes:
        """Ids as little-endian 32-bit integers."""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<i4").tobytes()

    def part(self, part: str) -> bytes:
        """Ids of a run of letters or of other signs, which the tokenizer never splits before it applies the model."""
        # The only ASCII character of a run that is not written as itself is the space in front.
        signs = part.replace(" ", _SPACE) if part.isascii() else byte_signs(part)
        return array("i", [t.id for t in self.model.tokenize(signs)]).tobytes()

    def word(self, word: str, space: str = "") -> bytes:
        parts = word_parts(word)
        if parts:
            before, letters, behind = parts
            if before:
                return self.parts[space + before] + self.parts[letters] + (self.parts[behind] if behind else b"")
            return self.parts[space + letters] + self.parts[behind] if behind else self.parts[space + letters]
        lines = word.split("\n")
        if len(lines) > 1 and word.split() == lines:  # single line ends between words
            return self.line_end.join([self.spaced[lines[0]] if space else self.first[lines[0]], *map(self.first.__getitem__, lines[1:])])
        return self.plain(space + word)

    def chunk(self, text: str) -> tuple[bytes, str, str]:
        """A chunk's ids, with its first and last word."""
        spaced = text[:1] == " "
        if _AFTER_BLANK.search(text, 1):  # a cut inside white space could change the ids around it
            words = [words[1:] if k or spaced else words for k, words in enumerate(_CUTS.split(text))]
        else:
            words = text[spaced:].split(" ")
        first = words[0] if not spaced else " " + words[0]
        found = map(self.spaced.__getitem__, words) if spaced else [self.first[words[0]], *map(self.spaced.__getitem__, words[1:])]
        return b"".join(found), first, " " + words[-1] if len(words) > 1 else first

    def side(self, word: str) -> bytes:
        return self.spaced[word[1:]] if word[:1] == " " else self.first[word]

    def same_ids(self, sides: tuple[str, str]) -> bool:
        left, right = sides
        return self.plain(left + right) == self.side(left) + self.side(right)

    def decode(self, ids: bytes) -> str:
        """The text of the ids, from the bytes of their tokens."""
        ids, out = np.frombuffer(ids, "<i4"), []
        for at in range(0, len(ids), 1 << 16):  # in parts, so that long texts need little memory besides
            part = ids[at : at + (1 << 16)]
            n = self.lengths[part]
            ends = np.cumsum(n, dtype=np.int32)
            places = np.repeat(self.starts[part] - ends + n, n)
            places += np.arange(len(places), dtype=np.int32)
            out.append(self.bytes[places].tobytes())
        return b"".join(out).decode("utf-8", "replace")

    def encode(self, text: str) -> tuple[bytes, str]:
        """Ids as little-endian 32-bit integers, and what they decode to."""
        raw, start, texts, done = text.encode("utf-8"), 0, [], []
        for end in chunk_ends(raw):
            part = raw[start:end].decode("utf-8")
            start, encoded = end, self.chunks[part]
            while done and not self.agrees[done[-1][2], encoded[1]]:
                part = texts.pop() + part
                done.pop()
                encoded = (self.plain(part), part, part)
            texts.append(part)
            done.append(encoded)
        ids = b"".join([x[0] for x in done])
        return ids, self.decode(ids)


def encode_documents(docs: DataFrame, spec: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Token ids of every text and the text they decode to.

    Returns ``key``, ``ids`` (array of int) and ``decoded``, one row per input row in any
    order. A null or empty text has no ids and decodes to the empty text; repeated rows and
    null keys come back as they are; other columns are left out.
    """

    def encode(batches):
        encoder = kept("chunk_encoder_%d" % hash(spec), lambda: ChunkEncoder(spec))
        for batch in batches:
            ids, decoded = [], []
            for value in batch.column(1):
                a, b = encoder.encode(value.as_py() or "")
                ids.append(a)
                decoded.append(b)
            ends = np.cumsum([0, *map(len, ids)]) // 4
            values = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values), pa.array(decoded, pa.string())],
                names=["key", "ids", "decoded"],
            )

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(encode, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)


def encoded_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded text of every document.

    ``ids_sha256`` hashes the decimal ids joined by commas, ``decoded_sha256`` the decoded
    text in UTF-8; both make two encodings comparable without keeping the ids.
    """
    encoded = encode_documents(read_table(spark, folder, "documents"), tokenizer_spec("byte_bpe_50k.json"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
