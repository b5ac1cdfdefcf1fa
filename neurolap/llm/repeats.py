"""Removal of long byte strings that occur earlier in the corpus, by suffix sorting in shards.

Every string of ``length`` bytes has an anchor: its gram with the smallest hash. Equal strings have
equal anchors, so strings are dealt to shards by anchor, neighbouring strings with one anchor as one
segment. At first only digests travel: equal segments are settled by their first copy, and segments
whose anchor occurs in no other segment need nothing more. The text of the rest is sent to its shard,
where the suffixes are sorted by induction with queues on disk; runs with a common prefix of ``length``
bytes give all strings that also start earlier.

A shard's text has to fit in memory, so an anchor that very many different segments share, such as part
of a line found in most documents, does not hold them together: each of its strings is a segment with its
own hash as key, and the digests settle it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurolap.llm.keys import gathered, run_starts, runs, to_buckets
from neurolap.llm.suffixes import InducedSort
from neurolap.llm.words import by_size, lay_out, mix
from neurolap.session import run_dir
from neurolap.sources.tables import read_table

_CODES = mix(np.arange(1000, 1256, dtype=np.uint64))
_LOW = np.uint64(0xFFFFFFFF)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_NONE = np.zeros(0, np.uint64)


def _powers(x: np.uint64, most: int) -> np.ndarray:
    powers = np.full(most + 1, x)
    powers[0] = 1
    return np.cumprod(powers, out=powers)


def segments(texts, length: int, gram: int = 32, common: np.ndarray = _NONE) -> dict[str, np.ndarray]:
    """The segments of all texts: hash of the anchor (``key``) and of all bytes (``digest``), ``text``
    number, ``start`` in the text and ``size`` in bytes. ``gram`` is a power of two. Strings whose anchor
    is in ``common`` (ascending) are segments of their own, with their digest as key."""
    data, ends = lay_out(texts)
    if len(data) < length:
        return {c: np.zeros(0, np.uint64 if c in ("key", "digest") else np.int64) for c in ("key", "digest", "text", "start", "size")}
    hashes, factor, span = _CODES[data], 0x9E3779B97F4A7C15, 1
    while span < gram:
        hashes = hashes[:-span] * np.uint64(factor) + hashes[span:]
        factor, span = factor * factor % (1 << 64), 2 * span
    hashes = mix(hashes)
    # Smallest hash in each string, the last of equal ones; the place is kept in the lower half.
    least = hashes & ~_LOW
    least |= _LOW - np.arange(len(hashes), dtype=np.uint64)
    wide, span = length - gram + 1, 1
    while 2 * span <= wide:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (wide - span)], least[wide - span :])
    anchor = (_LOW - (least & _LOW)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(ends))[: len(anchor)]
    whole = np.arange(len(anchor)) + length <= ends[text + 1]
    key, single = hashes[anchor], np.zeros(len(anchor), bool)
    if len(common):
        single = common[np.minimum(np.searchsorted(common, key), len(common) - 1)] == key
        anchor = np.where(single, -1 - np.arange(len(anchor)), anchor)
    first = whole & np.r_[True, (anchor[1:] != anchor[:-1]) | ~whole[:-1] | (text[1:] != text[:-1])]
    at = np.flatnonzero(first)
    size = (np.add.reduceat(whole, at, dtype=np.int64) if len(at) else at) + length - 1
    key, single, text = key[at], single[at], text[at]
    del hashes, least, anchor, whole, first  # each is as long as the texts
    # Digests from sums over all bytes before a place, each byte times its power of an odd number.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(_CODES[data], _powers(_ODD, len(data))[:-1], out=sums[1:])
    np.cumsum(sums, out=sums)
    digest = mix((sums[at + size] - sums[at]) * _powers(_INVERSE, len(data))[at] + size.astype(np.uint64))
    return {"key": np.where(single, digest, key), "digest": digest, "text": text, "start": at - ends[text], "size": size}


def repeated_strings(contents: list[bytes], length: int) -> np.ndarray:
    """For segments in corpus order, laid end to end with one byte between them: which places begin a
    string of ``length`` bytes that also begins at an earlier place."""
    data = np.frombuffer(b"\xff".join(contents) + b"\xff", np.uint8)  # no UTF-8 text holds this byte
    later, held = np.zeros(len(data), bool), np.zeros(0, np.uint32)
    for suffixes, common in InducedSort(data, cap=length).run():
        # The first place of a run that may go on is carried over.
        suffixes, common = np.r_[held, suffixes], np.r_[np.zeros(len(held), np.uint8), common]
        starts = np.flatnonzero(np.r_[True, common[1:] < length])
        first = np.minimum.reduceat(suffixes, starts)
        later[suffixes] = True
        later[first] = False
        held = first[-1:]
    sizes = np.array([len(c) for c in contents])
    begins = np.cumsum(np.r_[0, sizes[:-1] + 1])
    whole = np.zeros(len(data) + 1, np.int64)
    np.add.at(whole, begins, 1)
    np.add.at(whole, begins + sizes - length + 1, -1)
    return later & (np.cumsum(whole[:-1]) > 0)


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return (starts.astype(np.int64) << 32) | sizes.astype(np.int64)


def common_anchors(docs: DataFrame, length: int, most: int, part: int) -> np.ndarray:
    """Anchors, in order, that more than about ``most`` different segments share, judged by one of ``part``
    documents. They only decide how strings are dealt, not which are found."""

    def find(batches):
        for batch in by_size(batches, 0):
            found = segments(batch.column(0).to_pylist(), length)
            yield pa.RecordBatch.from_arrays([pa.array(found[c].view(np.int64)) for c in ("key", "digest")], names=["key", "digest"])

    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(part)) == 0).select("text")
    number = some.mapInArrow(find, "key long, digest long").distinct().groupBy("key").count()
    return np.sort(number.where(F.col("count") * part > most).toPandas()["key"].to_numpy(np.int64).view(np.uint64))


def _settled_by_digest(docs: DataFrame, length: int, shards: int, common: np.ndarray) -> DataFrame:
    """(``doc_id``, ``span``, ``shard``): segments that repeat an earlier one (``shard`` null), and the first
    copies of segments that share their anchor with others, with the shard they belong to."""
    names = ["shard", "digests", "keys", "owners", "spans", "doc_id", "span"]

    def deal(batches):
        for batch in by_size(batches, 1):
            found = segments(batch.column(1).to_pylist(), length, common=common)
            owners, spans = batch.column(0).to_numpy()[found["text"]], _spans(found["start"], found["size"])
            order = np.lexsort((spans, owners, found["digest"]))
            first = np.zeros(len(order), bool)
            first[run_starts(found["digest"][order])] = True
            later, order = np.sort(order[~first]), order[first]
            # Later copies that follow each other in a text are one span.
            joined = run_starts(owners[later], found["text"][later], np.cumsum(np.r_[1, np.diff(later) != 1][: len(later)]))
            last = later[np.r_[joined[1:], len(later)] - 1] if len(later) else later
            begins = found["start"][later[joined]]
            gone = pa.nulls(len(joined), pa.int64()), *[pa.nulls(len(joined), pa.binary())] * 4
            yield pa.RecordBatch.from_arrays([*gone, pa.array(owners[later[joined]]), pa.array(_spans(begins, found["start"][last] + found["size"][last] - begins))], names=names)
            keys = found["key"][order]
            sent = to_buckets((keys % np.uint64(shards)).astype(np.int64), found["digest"][order], (keys >> np.uint64(32)).astype("<u4"), owners[order], spans[order])
            yield pa.RecordBatch.from_arrays([*sent, *[pa.nulls(len(sent[0]), pa.int64())] * 2], names=names)

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        if pd.isna(rows["shard"].iat[0]):
            return rows[["doc_id", "span", "shard"]].astype("Int64")
        digests, keys, owners, spans = gathered(rows, digests="<u8", keys="<u4", owners="<i8", spans="<i8")
        order = np.lexsort((spans, owners, digests))
        first = np.zeros(len(order), bool)
        first[run_starts(digests[order])] = True
        later, single = order[~first], order[first]
        group, _, lengths = runs(keys[single])
        open_ones = single[group[np.repeat(lengths > 1, lengths)]]
        both = np.r_[later, open_ones]
        shard = pd.array([pd.NA] * len(later) + [rows["shard"].iat[0]] * len(open_ones), dtype="Int64")
        return pd.DataFrame({"doc_id": owners[both], "span": spans[both], "shard": shard})

    dealt = docs.mapInArrow(deal, "shard long, digests binary, keys binary, owners binary, spans binary, doc_id long, span long")
    task = F.coalesce("shard", -1 - F.pmod(F.xxhash64("doc_id"), F.lit(shards)))
    return dealt.withColumn("task", task).groupBy("task").applyInPandas(settle, "doc_id long, span long, shard long")


def repeated_spans(docs: DataFrame, folder: str, length: int = 100, docs_per_shard: int = 2000, most: int = 16_000, part: int = 64) -> DataFrame:
    """(``doc_id``, ``span``) for every stretch of repeated strings found, start * 2**32 + size; they may
    overlap. ``folder`` is a new shared folder for what the digests settle. Anchors of more than about
    ``most`` different segments, judged by one of ``part`` documents, do not hold these together."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))
    common = common_anchors(docs, length, most, part)
    _settled_by_digest(docs, length, max(16, docs.count() // docs_per_shard), common).write.option("compression", "zstd").parquet(folder)
    settled = docs.sparkSession.read.parquet(folder)
    asked = settled.where("shard is not null").groupBy("doc_id").agg(F.collect_list("span").alias("spans"), F.collect_list("shard").alias("shards"))

    def cut(batches):
        for batch in batches:
            for doc, text, spans, shards in zip(*(c.to_pylist() for c in batch.columns)):
                raw = text.encode("utf-8")
                content = [raw[s >> 32 : (s >> 32) + (s & 0xFFFFFFFF)] for s in spans]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shards, pa.int64()), pa.array([doc] * len(spans), pa.int64()), pa.array([s >> 32 for s in spans], pa.int64()), pa.array(content, pa.binary())],
                    names=["shard", "doc_id", "start", "content"],
                )

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["doc_id", "start"])
        ids, starts, contents = shard["doc_id"].to_numpy(), shard["start"].to_numpy(), shard["content"].tolist()
        edges = np.flatnonzero(np.diff(np.r_[False, repeated_strings(contents, length), False]))
        begins = np.cumsum([0, *(len(c) + 1 for c in contents)])
        mine = np.searchsorted(begins, edges[::2], side="right") - 1
        return pd.DataFrame({"doc_id": ids[mine], "span": _spans(starts[mine] + edges[::2] - begins[mine], edges[1::2] - edges[::2] + length - 1)})

    cuts = docs.join(asked, "doc_id").mapInArrow(cut, "shard long, doc_id long, start long, content binary")
    compared = cuts.groupBy("shard").applyInPandas(compare, "doc_id long, span long")
    return settled.where("shard is null").select("doc_id", "span").unionByName(compared)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller place in the same one.
    Strings are judged on the input, may overlap and never cross documents. Returns all columns of
    ``docs`` with ``kept`` (binary: the remaining UTF-8 bytes end to end) and ``removed`` (array of
    long: start * 2**32 + length of each maximal removed run, ascending), replacing columns of those
    names. A null text counts as empty; rows with a null doc_id are kept whole and repeat nothing;
    rows with one id count as one document.
    """
    docs = docs.drop("kept", "removed", "spans")
    found = repeated_spans(docs, run_dir(docs.sparkSession, "repeats"), length).groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    names = docs.columns
    joined = docs.join(found.withColumnRenamed("doc_id", "found_id"), F.col("doc_id") == F.col("found_id"), "left").select(*names, "spans")

    def remove(batches):
        for batch in batches:
            kept, removed = [], []
            for text, spans in zip(batch.column(names.index("text")), batch.column(len(names))):
                raw = (text.as_py() or "").encode("utf-8")
                spans = np.sort(spans.values.to_numpy()) if spans.is_valid else np.zeros(0, np.int64)
                starts, ends = spans >> 32, np.minimum((spans >> 32) + (spans & 0xFFFFFFFF), len(raw))
                reach = np.maximum.accumulate(ends) if len(ends) else ends
                new = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]]) if len(ends) else ends
                starts, ends = starts[new], reach[np.r_[new[1:] - 1, len(reach) - 1]] if len(new) else ends
                kept.append(b"".join(raw[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(raw)])))
                removed.append(_spans(starts, ends - starts))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(names)], pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.int64()))], names=[*names, "kept", "removed"]
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(remove, f"{schema}, kept binary, removed array<long>")


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without strings of 100 bytes that occur earlier in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.expr("aggregate(removed, 0L, (total, span) -> total + (span & 4294967295L))").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def remaining_text(cleaned: DataFrame) -> DataFrame:
    """The result of ``remove_repeats`` with ``text`` replaced by what was kept; a character cut in two
    goes altogether. Null texts stay null, and ``kept`` and ``removed`` are dropped."""
    names = [c for c in cleaned.columns if c not in ("kept", "removed")]

    def decode(batches):
        for batch in batches:
            texts = [
                None if old is None else kept.decode("utf-8", "ignore")
                for old, kept in zip(batch.column(names.index("text")).to_pylist(), batch.column(len(names)).to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == "text" else batch.column(k) for k, c in enumerate(names)], names=names)

    schema = ", ".join(f"`{c}` {cleaned.schema[c].dataType.simpleString()}" for c in names)
    return cleaned.select(*names, "kept").mapInArrow(decode, schema)
