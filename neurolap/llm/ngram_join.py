"""Near-duplicate documents by an exact Jaccard join of their word n-gram sets, through a trie.

Three steps keep the exact join to the documents that can have a partner:

1. A document with a partner has most of its first n-grams, in the order of their hashes, in common
   with another one. Counting which n-grams repeat in that part of all sets clears nearly all other
   documents.
2. Those left are grouped by size and by common first n-grams, now with the rarest first: pages of one
   template begin with what is their own, and so part. Partners always share a group.
3. Within each group the sets are stored in a trie. A set walks down all branches at once, shares
   the overlap found so far between all sets below a node, and leaves a branch as soon as the
   n-grams that remain cannot reach the threshold.

A group too large for one task is compared in blocks that hold a few members in common, which connects
the copies of one text; only what is still unconnected then meets all other blocks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from neurolap.llm.components import Forest, connected_components
from neurolap.llm.keys import REPEATED, gathered, runs, to_buckets
from neurolap.llm.words import by_size, mix, ngram_sets
from neurolap.sources.tables import read_table


class Trie:
    """Ascending sets in a trie with one level per range of hashes; equal beginnings share nodes."""

    def __init__(self, sets: list[np.ndarray], levels: int = 8):
        self.sizes = np.array([len(s) for s in sets])
        self.bounds = (np.arange(1, levels, dtype=np.uint64) * np.uint64((1 << 64) // levels)).astype(np.uint64)
        cuts = np.array([[0, *np.searchsorted(s, self.bounds), len(s)] for s in sets])
        path = np.zeros(len(sets), np.uint64)
        self.levels = []
        for d in range(levels):
            parts = [s[a:b] for s, a, b in zip(sets, cuts[:, d], cuts[:, d + 1])]
            path = path * np.uint64(0x9E3779B97F4A7C15) + np.array([p.sum(dtype=np.uint64) + np.uint64(len(p)) for p in parts], np.uint64)
            _, first, node = np.unique(path, return_index=True, return_inverse=True)
            kept = [parts[i] for i in first]
            self.levels.append((node, np.concatenate(kept), np.cumsum([0, *map(len, kept)]), self.sizes - cuts[:, d + 1]))

    def partners(self, own: np.ndarray, among: np.ndarray, percent: int) -> np.ndarray:
        """Those of the sets ``among`` whose Jaccard similarity with ``own`` is at least ``percent``."""
        needed = -(-percent * (len(own) + self.sizes[among]) // (100 + percent))
        overlap = np.zeros(len(among), np.int64)
        cuts = [0, *np.searchsorted(own, self.bounds), len(own)]
        for d, (node, grams, starts, left) in enumerate(self.levels):
            possible = overlap + np.minimum(len(own) - cuts[d], left[among] + starts[node[among] + 1] - starts[node[among]]) >= needed
            among, needed, overlap = among[possible], needed[possible], overlap[possible]
            if not len(among):
                return among
            nodes, back = np.unique(node[among], return_inverse=True)
            part = own[cuts[d] : cuts[d + 1]]
            lengths = starts[nodes + 1] - starts[nodes]
            ends = np.cumsum(lengths)
            if len(part) and ends[-1]:
                met = grams[np.arange(ends[-1]) + np.repeat(starts[nodes] - ends + lengths, lengths)]
                found = np.r_[0, np.cumsum(part[np.minimum(np.searchsorted(part, met), len(part) - 1)] == met)]
                overlap = overlap + (found[ends] - found[ends - lengths])[back]
        return among[overlap >= needed]


def trie_links(
    sets: list[np.ndarray], percent: int, side: np.ndarray | None = None, label: np.ndarray | None = None
) -> list[tuple[int, int]]:
    """Links that connect all sets connected by similar pairs. With ``side``, only pairs of sets
    from different sides are compared. Sets already connected, which is what equal ``label``s say of
    them at the start, are not compared again."""
    trie, forest = Trie(sets), Forest(len(sets))
    label = np.arange(len(sets)) if label is None else label.copy()
    sizes = trie.sizes
    for x, own in enumerate(sets):
        near = (label != label[x]) & (100 * np.minimum(sizes, len(own)) >= percent * np.maximum(sizes, len(own)))
        near &= side != side[x] if side is not None else np.arange(len(sets)) > x
        for y in trie.partners(own, np.flatnonzero(near), percent):
            if forest.join(x, int(y)):
                label[label == label[y]] = label[x]
    return forest.links


def _first_grams(rows: DataFrame, n: int, percent: int, extra: int, buckets: int) -> DataFrame:
    """(``doc_id``, ``spare``, ``digest``) where ``spare`` sums to 0 or more for every document that can have a partner.

    A document may miss at most (100 - percent) % of its n-grams in a partner. Of that many first
    n-grams and ``extra`` % more, at least the extra ones are therefore repeated in the corpus.
    One row of each document has the digest of its set; the others have null.
    """
    names = ["bucket", "keys", "owners", "doc_id", "spare", "digest"]

    def deal(batches):
        for batch in by_size(batches, 1):
            grams, at = ngram_sets(batch.column(1).to_pylist(), n)
            docs, sizes = batch.column(0).to_numpy(zero_copy_only=False), np.diff(at)
            asked = np.maximum(sizes * extra // 100, 1)
            taken = np.minimum(sizes * (100 - percent) // 100 + asked, sizes)
            asked = asked - (sizes * (100 - percent) // 100 + asked - taken)
            place = np.arange(len(grams)) - np.repeat(at[:-1], sizes)
            keep = place < np.repeat(taken, sizes)
            keys, owner = grams[keep], np.repeat(np.arange(len(docs)), taken)
            order, starts, lengths = runs(keys)
            repeated = np.repeat(lengths > 1, lengths)
            spare = np.bincount(owner[order[repeated]], minlength=len(docs)) - np.maximum(asked, 1)
            some = sizes > 0
            digests = pa.array([hashlib.blake2b(grams[at[k] : at[k + 1]].tobytes(), digest_size=16).digest() for k in np.flatnonzero(some)], pa.binary())
            none = [pa.nulls(some.sum(), pa.int64()), *[pa.nulls(some.sum(), pa.binary())] * 2]
            yield pa.RecordBatch.from_arrays([*none, pa.array(docs[some]), pa.array(spare[some]), digests], names=names)
            first = order[starts]
            owners = np.where(lengths > 1, REPEATED, docs[owner[first]]) if len(first) else np.zeros(0, np.int64)
            sent = to_buckets((keys[first] % np.uint64(buckets)).astype(np.int64), keys[first], owners)
            yield pa.RecordBatch.from_arrays([*sent, *[pa.nulls(len(sent[0]), pa.int64())] * 2, pa.nulls(len(sent[0]), pa.binary())], names=names)

    def count(group: pd.DataFrame) -> pd.DataFrame:
        if pd.isna(group["bucket"].iat[0]):
            return group[["doc_id", "spare", "digest"]].astype({"doc_id": "int64", "spare": "int64"})
        keys, owners = gathered(group, keys="<u8", owners="<i8")
        order, _, lengths = runs(keys)
        repeated = owners[order[np.repeat(lengths > 1, lengths)]]
        docs, spare = np.unique(repeated[repeated != REPEATED], return_counts=True)
        return pd.DataFrame({"doc_id": docs, "spare": spare, "digest": None})

    dealt = rows.mapInArrow(deal, "bucket long, keys binary, owners binary, doc_id long, spare long, digest binary")
    task = F.coalesce("bucket", -1 - F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    return dealt.withColumn("task", task).groupBy("task").applyInPandas(count, "doc_id long, spare long, digest binary")


def _size_windows(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Two windows per document, by size: partners, whose sizes differ by the threshold at most, share one."""
    band = np.log(np.maximum(sizes, 1)) / (np.log(100 / percent) * (1 + 1e-9)) if percent < 100 else sizes
    return np.floor(band).astype(np.int64)[:, None] + np.array([0, 1])


def _node(docs: np.ndarray, window: np.ndarray) -> np.ndarray:
    """One number for a document in a window of sizes."""
    return mix(mix(docs.astype(np.uint64)) + window.astype(np.uint64)).view(np.int64)


def _frequency_classes(sets: DataFrame, buckets: int, log_slots: int = 24) -> np.ndarray:
    """How common n-grams are: the binary logarithm of their number of sets, by the first bits of their hash.

    The table has the same 16 MB however large the corpus is. It has room for the most common n-grams of
    each range of hashes, half as many as slots; all others count as rare. N-grams that share a slot get
    the higher class. Any such table gives all sets one order, so it decides only how much is compared.
    """
    slots = 1 << log_slots

    def deal(batches):
        for batch in by_size(batches, 0, 8 << 20):
            keys, counts = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64) >> np.uint64(32), return_counts=True)
            bucket = ((keys >> np.uint64(32 - log_slots)) * np.uint64(buckets) >> np.uint64(log_slots)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(to_buckets(bucket, keys.astype("<u4"), counts.astype("<u2")), names=["bucket", "keys", "counts"])

    def classes(group: pd.DataFrame) -> pd.DataFrame:
        keys, counts = gathered(group, keys="<u4", counts="<u2")
        first, end = (-(-(int(group["bucket"].iat[0]) + k) * slots // buckets) for k in (0, 1))
        order, starts, _ = runs(keys)
        total, slot = np.add.reduceat(counts[order].astype(np.int64), starts), (keys[order][starts] >> (32 - log_slots)).astype(np.int64) - first
        most = np.argsort(-total, kind="stable")[: (end - first + 1) // 2]
        table = np.zeros(end - first, np.uint8)
        np.maximum.at(table, slot[most], np.log2(total[most]).astype(np.uint8))
        return pd.DataFrame({"first": [first], "classes": [table.tobytes()]})

    table = np.zeros(slots, np.uint8)
    dealt = sets.select("grams").mapInArrow(deal, "bucket long, keys binary, counts binary")
    for part in dealt.groupBy("bucket").applyInPandas(classes, "first long, classes binary").collect():  # one byte per slot in all
        table[part["first"] : part["first"] + len(part["classes"])] = np.frombuffer(part["classes"], np.uint8)
    return table


def _candidate_groups(sets: DataFrame, percent: int, buckets: int) -> DataFrame:
    """(``component``, ``doc_id``, ``size``): groups of documents of similar size, connected by common first n-grams.

    Partners share one of the first (100 - percent) % of their n-grams in any order common to all
    sets, and so a group; here the rarest come first. A document is grouped once in each of its two
    windows of sizes, lest a passage found in texts of all lengths ties them together.
    """
    common = sets.sparkSession.sparkContext.broadcast(_frequency_classes(sets, buckets))

    def deal(batches):
        for batch in by_size(batches, 1, 8 << 20):
            grams = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64)
            sizes = pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64) // 8
            owner, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(grams)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            rarest = np.argsort(owner * 256 + common.value[grams >> np.uint64(40)], kind="stable")
            window, number = _size_windows(sizes, percent), sizes * (100 - percent) // 100 + 1
            keys = grams[rarest[place < np.repeat(number, sizes)]]
            for k in (0, 1):
                mine = mix(keys + np.repeat(window[:, k], number).astype(np.uint64))
                owners = np.repeat(_node(batch.column(0).to_numpy(), window[:, k]), number)
                yield pa.RecordBatch.from_arrays(to_buckets((mine % np.uint64(buckets)).astype(np.int64), mine, owners), names=["bucket", "keys", "owners"])

    def link(group: pd.DataFrame) -> pd.DataFrame:
        keys, owners = gathered(group, keys="<u8", owners="<i8")
        nodes, owner = np.unique(owners, return_inverse=True)
        order, starts, lengths = runs(keys)
        pairs = np.unique(np.repeat(owner[order[starts]], lengths) * len(nodes) + owner[order])
        forest = Forest(len(nodes))
        for a, b in zip((pairs // len(nodes)).tolist(), (pairs % len(nodes)).tolist()):
            forest.join(a, b)
        first, other = forest.stars()
        return pd.DataFrame({"a": nodes[first], "b": nodes[other]})

    def nodes(batches):
        for batch in batches:
            docs, window = batch.column(0).to_numpy(), _size_windows(batch.column(1).to_numpy(), percent)
            for k in (0, 1):
                yield pa.RecordBatch.from_arrays([pa.array(_node(docs, window[:, k])), *batch.columns], names=["node", "doc_id", "size"])

    dealt = sets.select("doc_id", "grams").mapInArrow(deal, "bucket long, keys binary, owners binary")
    groups = connected_components(dealt.groupBy("bucket").applyInPandas(link, "a long, b long"))
    named = sets.select("doc_id", (F.octet_length("grams") / 8).cast("long")).mapInArrow(nodes, "node long, doc_id long, size long")
    return groups.join(named, "node").groupBy("component", "doc_id").agg(F.max("size").alias("size"))


def _place(column: str, blocks: Column, seed: int = 0) -> Column:
    """A member's block, from 0."""
    return F.pmod(F.xxhash64(column, F.lit(seed)), blocks).cast("int")


def _compared(placed: DataFrame, stored: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between similar sets that share a ``task`` and ``component``, from different sides where ``side`` is not null."""

    def compare(task: pd.DataFrame) -> pd.DataFrame:
        links, ids = [], task["doc_id"].to_numpy()
        for places in task.groupby("component").indices.values():
            sets = [np.frombuffer(s, np.uint64) for s in task["grams"].iloc[places]]
            side = None if task["side"].isna().iat[0] else task["side"].to_numpy(np.int64)[places]
            links += [(ids[places[a]], ids[places[b]]) for a, b in trie_links(sets, percent, side, task["label"].to_numpy()[places])]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    rows = placed.select("task", "component", "doc_id", "label", "side").join(stored.select("doc_id", "grams"), "doc_id")
    return rows.groupBy("task").applyInPandas(compare, "a long, b long")


def _links_in_groups(members: DataFrame, stored: DataFrame, percent: int, guides: int = 32) -> DataFrame:
    """Links that connect all similar members of each group.

    ``members`` has ``component``, ``doc_id`` and ``share``, the part of a task that its set fills.
    Small groups share tasks. A larger one is cut into blocks, each with the same ``guides`` or so from the
    whole group besides, so that copies of one text are connected over all blocks. Members outside the
    largest connected part are then compared with all blocks.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.sum("share")).cast("int").alias("blocks"), F.count("*").alias("n"))
    tasks = max(1, int(members.agg(F.sum("share")).first()[0] or 0))
    sized = members.join(sizes, "component")
    guide = (F.col("blocks") > 1) & (_place("doc_id", F.greatest(F.lit(1), F.expr(f"n div {guides}")), 1) == 0)
    at = F.explode(F.when(guide, F.expr("sequence(0, blocks - 1)")).otherwise(F.array(_place("doc_id", F.col("blocks")))))
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(F.xxhash64("component", "at"))
    own = sized.withColumn("at", at).select("component", "doc_id", task.alias("task"), F.col("doc_id").alias("label"), F.lit(None).cast("int").alias("side"))
    links = _compared(own, stored, percent).checkpoint()
    large = sized.where("blocks > 1")
    if large.isEmpty():
        return links

    parts = connected_components(links).toDF("doc_id", "label")
    large = large.join(parts, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id")).checkpoint()
    by_part = large.groupBy("component", "label").agg(F.sum("share").alias("share"))
    main = by_part.groupBy("component").agg(F.max(F.struct("share", "label"))["label"].alias("main"))
    others = by_part.join(main, "component").where("label != main").groupBy("component", "main").agg(F.ceil(F.sum("share")).cast("int").alias("rest_blocks"))
    open_groups = large.join(others, "component")
    everyone = open_groups.withColumn("j", _place("doc_id", F.col("blocks"))).withColumn("i", F.explode(F.expr("sequence(0, rest_blocks - 1)")))
    rest = open_groups.where("label != main").withColumn("i", _place("doc_id", F.col("rest_blocks"), 2)).withColumn("j", F.explode(F.expr("sequence(0, blocks - 1)")))
    both = everyone.withColumn("side", F.lit(0)).unionByName(rest.withColumn("side", F.lit(1)))
    return links.unionByName(_compared(both.withColumn("task", F.xxhash64("component", "i", "j")), stored, percent))


def near_duplicate_documents(
    docs: DataFrame, n: int = 4, percent: int = 85, extra: int = 8, block: int = 2048, docs_per_bucket: int = 2000, block_bytes: int = 64 << 20
) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Takes ``doc_id`` (long) and ``text``; a document's set holds its distinct ``n``-word shingles,
    or its whole word sequence if that is shorter. Returns one row per input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links. Null texts and texts
    without words have empty sets and link with nothing; rows with one id count as one document;
    a null id has no component. Other columns are left out. The join is exact up to collisions of
    64-bit hashes. A task compares about ``block`` sets or ``block_bytes`` of them, or twice that
    between two blocks of a large group.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = rows.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    buckets = max(16, known.count() // docs_per_bucket)
    spare = _first_grams(known, n, percent, extra, buckets)
    possible = spare.groupBy("doc_id").agg(F.sum("spare").alias("spare"), F.collect_set("digest").alias("digests")).where("spare >= 0")
    possible = possible.select("doc_id", F.explode("digests").alias("digest")).checkpoint()
    # Documents with equal sets are linked to the first of them, which stands for all from here on.
    first = possible.groupBy("digest").agg(F.min("doc_id").alias("first"))
    twins = possible.join(first, "digest").select("doc_id", "first").distinct().checkpoint()

    def store(batches):
        for batch in by_size(batches, 1):
            grams, at = ngram_sets(batch.column(1).to_pylist(), n)
            sets = [grams[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["doc_id", "grams"])

    stored = known.join(twins.where("doc_id = first"), "doc_id", "left_semi").mapInArrow(store, "doc_id long, grams binary")
    stored = stored.where(F.octet_length("grams") > 0).checkpoint()
    share = F.lit(1 / block) + F.col("size") * F.lit(8 / block_bytes)
    members = _candidate_groups(stored, percent, buckets).select("component", "doc_id", share.alias("share")).checkpoint()
    links = _links_in_groups(members, stored, percent)
    found = connected_components(links.unionByName(twins.toDF("b", "a"))).withColumnRenamed("node", "doc_id")

    def count(batches):
        for batch in by_size(batches, 1):
            sizes = np.diff(ngram_sets(batch.column(1).to_pylist(), n)[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())], names=["doc_id", "n_shingles"])

    sized = rows.mapInArrow(count, "doc_id long, n_shingles long")
    return sized.join(found, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, Jaccard similarity of 0.85."""
    return near_duplicate_documents(read_table(spark, folder, "documents"))
