"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, most_rounds: int = 60) -> DataFrame:
    """(``node``, ``component``) for every node that has an edge; the component is named after its smallest node.

    ``edges`` has two long columns. Alternates the two star operations: every node first hangs its
    larger neighbours, then its smaller ones, on the smallest node it knows, which halves distances
    and leaves one star per component. A round only joins edges with one minimum per node, so
    nothing is gathered per component, and its result is checkpointed. The edges are few: callers
    send spanning trees, not all pairs. Loops, repeated edges and edges with a null end are ignored.
    """
    a, b = (F.col(c) for c in edges.columns)
    stars = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull() & (a != b))
    stars = stars.distinct().checkpoint()
    before = None
    for _ in range(most_rounds):
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u and v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = small.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")


class Forest:
    """Union-find over 0..n-1 within one task; remembers the links that joined two trees."""

    def __init__(self, n: int):
        self.parent = list(range(n))
        self.links: list[tuple[int, int]] = []

    def root(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def stars(self) -> tuple[np.ndarray, np.ndarray]:
        """Every item that is not the first of its tree, with that first one."""
        roots = np.array([self.root(x) for x in range(len(self.parent))], dtype=np.int64)
        items = np.flatnonzero(roots != np.arange(len(roots)))
        return roots[items], items

    def join(self, a: int, b: int) -> bool:
        """Link two items; False if they were connected already."""
        x, y = self.root(a), self.root(b)
        if x == y:
            return False
        self.parent[max(x, y)] = min(x, y)
        self.links.append((a, b))
        return True


def in_blocks(members: DataFrame, group: str, key: str, block: int) -> DataFrame:
    """Deal the members of groups to tasks so that every two members of a group meet in some task.

    Adds ``task``, ``i`` and ``j``, which together name the task, and ``mine``, the member's own
    block. A group of more than about ``block`` members is cut into blocks of which every two meet
    in a task of their own (i = j: within one block); smaller groups share tasks of about that size.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    tasks = max(1, members.count() // block)
    placed = members.join(sizes, group).withColumn("mine", F.pmod(F.xxhash64(key), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    small = F.pmod(F.xxhash64(group), F.lit(tasks))
    return placed.withColumns(
        {
            "task": F.when(F.col("blocks") == 1, small).otherwise(F.xxhash64(group)),
            "i": F.least("mine", "other"),
            "j": F.greatest("mine", "other"),
        }
    ).drop("blocks", "other")
