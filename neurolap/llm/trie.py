"""The trie of conversation prefixes: which openings are shared, and what sharing them saves.

Every distinct sequence of first turns is a node below the node without its last turn. A node is named
after its smallest conversation and its depth, so no table of names is needed. Sums over subtrees come
from centroid decomposition: a part of the forest is split at its centroid, the node below which no
subtree holds more than half of the part; the sum of what lies below it in the part is added to all nodes
from there to the part's top, and the pieces are split in turn. Each node lies in at most log2(n) parts, whatever the
depth of the conversations and however many follow one opening.

Tasks get whole subtrees of a bounded number of nodes. What lies above them is a smaller forest, whose
nodes take on the totals of the subtrees cut off below, and goes through the same steps.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMS = ["n_leaves", "saved_tokens"]


def subtree_totals(parent: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The sum of each column of ``values`` over every node's subtree, by centroid decomposition.

    ``parent`` holds each node's parent, -1 for tops; parents stand before their children.
    """
    size, children = [1] * len(parent), [set() for _ in parent]
    for node in range(len(parent) - 1, -1, -1):
        if parent[node] >= 0:
            size[parent[node]] += size[node]
            children[parent[node]].add(node)
    totals = np.zeros_like(values)  # until a node is a centroid: what was cut off below it
    parts = np.flatnonzero(parent < 0).tolist()
    while parts:
        top = parts.pop()
        centroid, line = top, []
        while heavy := next((c for c in children[centroid] if 2 * size[c] > size[top]), None):
            line.append(centroid)
            centroid = heavy
        below = [centroid]
        for node in below:
            below.extend(children[node])
        totals[[centroid, *line]] += values[below].sum(axis=0)
        if line:
            children[line[-1]].remove(centroid)
            for node in line:
                size[node] -= size[centroid]
            parts.append(top)
        parts.extend(children[centroid])
        children[centroid] = set()
    return totals


def _openings(turns: DataFrame, key: str) -> DataFrame:
    """(conv, depth, opening, words) of every turn: a digest of the conversation up to it, and its own words.

    Only digests of the turns are shuffled, not their texts. They are dealt by a hash of the key: over a union of
    tables that are dealt by the key itself, Spark 4.1 may leave the shuffle out although their partitions differ."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = turns.where(F.col(key).isNotNull()).select(F.col(key).alias("conv"), "turn", said.alias("said"), words.alias("words"))
    rows = rows.repartition(F.xxhash64("conv")).sortWithinPartitions("conv", F.asc_nulls_first("turn"), "said")

    def chain(batches):
        current, depth, opening = None, 0, b""
        for batch in batches:
            depths, openings = [], []
            for conv, said in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if conv != current:
                    current, depth, opening = conv, 0, b""
                depth, opening = depth + 1, hashlib.md5(opening + said).digest()
                depths.append(depth)
                openings.append(opening)
            columns = [batch.column(0), pa.array(depths, pa.int64()), pa.array(openings, pa.binary()), batch.column(2)]
            yield pa.RecordBatch.from_arrays(columns, names=["conv", "depth", "opening", "words"])

    return rows.select("conv", "said", "words").mapInArrow(chain, "conv long, depth long, opening binary, words long")


def _paths(turns: DataFrame, key: str) -> DataFrame:
    """(conv, depth, node, parent, last, words, n_convs) of every turn. ``node`` and ``parent`` are the smallest
    conversations that begin with the same turns, up to this one and up to the one before."""
    steps = _openings(turns, key).checkpoint()
    nodes = steps.groupBy("opening").agg(F.min("conv").alias("node"), F.count("*").alias("n_convs"))
    back = Window.partitionBy("conv").orderBy(F.desc("depth"))
    return steps.join(nodes, "opening").select(
        "conv",
        "depth",
        "node",
        F.lead("node").over(back).alias("parent"),
        (F.row_number().over(back) == 1).alias("last"),
        "words",
        "n_convs",
    )


def _sized(paths: DataFrame) -> DataFrame:
    """Adds ``size``, the number of nodes in the subtree of each row's node.

    A node counts for the conversation it is named after, so every member of a subtree adds its own
    nodes from there on."""
    back = Window.partitionBy("conv").orderBy(F.desc("depth"))
    own = paths.withColumn("own", F.count_if(F.col("node") == F.col("conv")).over(back)).where("own > 0")
    sizes = own.groupBy("node", "depth").agg(F.sum("own").alias("size"))
    return paths.join(sizes, ["node", "depth"])


def _roll_up(paths: DataFrame, nodes: DataFrame, most_nodes: int) -> DataFrame:
    """(node, depth, *SUMS): the sums of the nodes' values over their subtrees."""

    def totals(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("depth", ignore_index=True)
        place = {name: k for k, name in enumerate(zip(part["node"], part["depth"]))}
        parent = [place.get(name, -1) for name in zip(part["parent"], part["depth"] - 1)]
        part[SUMS] = subtree_totals(np.array(parent), part[SUMS].to_numpy())
        part["is_top"] = np.array(parent) < 0
        return part[["node", "depth", "parent", "is_top", *SUMS]]

    schema = "node long, depth long, parent long, is_top boolean, n_leaves long, saved_tokens long"
    done = None
    while True:
        sized = _sized(paths).checkpoint()
        # The largest subtree within the bound that a conversation passes through holds the rest of it.
        small = sized.where(F.col("size") <= most_nodes).groupBy("conv").agg(F.min_by("node", "depth").alias("top"), F.min("depth").alias("top_depth"))
        inside = nodes.join(small, (F.col("node") == F.col("conv")) & (F.col("depth") >= F.col("top_depth")))
        tasks = nodes.count() // most_nodes + 1
        dealt = inside.withColumn("task", F.pmod(F.xxhash64("top", "top_depth"), F.lit(tasks)))
        found = dealt.select("task", *nodes.columns).groupBy("task").applyInPandas(totals, schema).checkpoint()
        done = found if done is None else done.unionByName(found)
        paths = sized.where(F.col("size") > most_nodes).drop("size")
        if paths.isEmpty():
            return done.select("node", "depth", *SUMS)
        cut = found.where("is_top").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(*(F.sum(c).alias(f"cut_{c}") for c in SUMS))
        left = nodes.join(paths.where("node = conv").select("node", "depth"), ["node", "depth"]).join(cut, ["node", "depth"], "left")
        values = [(F.col(c) + F.coalesce(f"cut_{c}", F.lit(0))).alias(c) for c in SUMS]
        nodes = left.select("node", "depth", "parent", *values).checkpoint()


def _member_digests(ends: DataFrame) -> DataFrame:
    """(node, depth, ends_sha256): the digest of the conversations that end at each node, in ascending order.

    Ids stream through the task in order, so a node where very many end takes no memory."""

    def digest(batches):
        current, state = None, None

        def row():
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in (*current, state.hexdigest())], names=["node", "depth", "ends_sha256"])

        for batch in batches:
            for node, depth, conv in zip(*(c.to_pylist() for c in batch.columns)):
                if (node, depth) == current:
                    state.update(b",%d" % conv)
                else:
                    if state:
                        yield row()
                    current, state = (node, depth), hashlib.sha256(b"%d" % conv)
        if state:
            yield row()

    rows = ends.repartition(F.xxhash64("node", "depth")).sortWithinPartitions("node", "depth", "conv").select("node", "depth", "conv")
    return rows.mapInArrow(digest, "node long, depth long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", most_nodes: int = 200_000) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one (depth 0) included.

    ``turns``: ``key`` (long), turn, role, text; ``conversations``: the ids of all members, also of those without turns
    (by default those that have some).
    Returns conv_id (the smallest member), depth, parent_conv_id (null for the root), n_convs,
    n_children, n_leaves and saved_tokens (over the subtree: childless nodes, and the words that need not be
    computed again if every node is computed once for all members), and ends_sha256 (the ids of those that end
    here, ascending and joined by commas).

    Turns are ordered by turn, null first, equal ones by a digest. A null role or text counts as an empty one,
    repeated rows as turns of their own; rows with a null key are left out, as are other columns. Without
    conversations there is no node. ``most_nodes`` bounds the subtrees that a task holds.
    """
    ids = (turns if conversations is None else conversations).select(F.col(key).alias("conv")).where("conv is not null").distinct()
    paths = _paths(turns, key).checkpoint()
    children = paths.where("node = conv and depth > 1").groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = paths.where("node = conv").join(children, ["node", "depth"], "left").fillna(0, ["n_children"])
    nodes = nodes.select(
        "node",
        "depth",
        "parent",
        "n_convs",
        "n_children",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    ).checkpoint()
    totals = _roll_up(paths.select("conv", "depth", "node"), nodes.select("node", "depth", "parent", *SUMS), most_nodes)
    below = nodes.drop(*SUMS).join(totals, ["node", "depth"])

    smallest = ids.agg(F.min("conv")).scalar()
    first = below.where("depth = 1").agg(F.count("*").alias("n_children"), *(F.sum(c).alias(c) for c in SUMS))
    root = ids.agg(F.min("conv").alias("node"), F.count("*").alias("n_convs")).where("n_convs > 0").crossJoin(first)  # one row each
    root = root.select(
        "node",
        F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent"),
        "n_convs",
        "n_children",
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"),
    )
    turnless = ids.join(turns.select(F.col(key).alias("conv")), "conv", "left_anti")
    ends = paths.where("last").select("node", "depth", "conv").unionByName(
        turnless.select(smallest.alias("node"), F.lit(0).cast("long").alias("depth"), "conv")
    )
    below = below.withColumn("parent", F.when(F.col("depth") == 1, smallest).otherwise(F.col("parent")))
    return below.unionByName(root).join(_member_digests(ends), ["node", "depth"], "left").select(
        F.col("node").alias("conv_id"),
        "depth",
        F.col("parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        *SUMS,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
