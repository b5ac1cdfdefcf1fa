"""Exact top-k inner products by the threshold algorithm over sorted lists.

The vectors are dealt into blocks; each block keeps one list per dimension, sorted by that
component. A query reads its lists from the end that can add most, scores every vector it meets in
full, and stops once no unseen vector is left or can reach its kth best score: the bound is the sum
of the products at the current depth of all lists. The best k of all blocks are then ranked per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from neurolap.sources.tables import read_table


class SortedLists:
    """Integer vectors with one list of row numbers per dimension, in ascending order of the component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.ascontiguousarray(np.argsort(self.vectors, axis=0, kind="stable").T)
        self.largest = int(np.abs(self.vectors).max(initial=0))
        self.floats = self.vectors.astype(np.float64)

    def products(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Inner products of some rows with the query; in floating point, which is faster, where that is exact."""
        if self.largest * int(np.abs(query).sum()) < 1 << 53:
            return (self.floats[rows] @ query.astype(np.float64)).astype(np.int64)
        return self.vectors[rows] @ query

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows but those with id ``own``, ties to smaller ids."""
        used = np.flatnonzero(query)
        weights, n = query[used], len(self.ids)
        if not len(used):
            rows = np.flatnonzero(self.ids != own)[:k]
            return self.ids[rows], np.zeros(len(rows), np.int64)
        rising, falling = used[weights > 0], used[weights < 0]
        unseen = self.ids != own
        rows, scores, depth, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 8
        while depth < n and unseen.any():
            upto = min(depth + step, n)
            met = np.zeros(n, bool)
            met[self.lists[rising, n - upto : n - depth]] = True
            met[self.lists[falling, depth:upto]] = True
            new = np.flatnonzero(met & unseen)
            unseen[new] = False
            rows, scores = np.r_[rows, new], np.r_[scores, self.products(new, query)]
            if len(rows) > k:
                high = scores >= np.partition(scores, -k)[-k]
                rows, scores = rows[high], scores[high]
            keep = np.lexsort((rows, -scores))[:k]  # rows are in order of id
            rows, scores = rows[keep], scores[keep]
            last = np.r_[self.lists[rising, n - upto], self.lists[falling, upto - 1]]
            places = np.r_[rising, falling]
            if len(rows) == k and scores[-1] > self.vectors[last, places] @ query[places]:
                break
            depth, step = upto, step * 2
        return self.ids[rows], scores


def top_inner_products(
    vectors: DataFrame, queries: DataFrame, k: int, vector_block: int = 8192, query_block: int = 1024
) -> DataFrame:
    """The ``k`` highest inner products of every query with all vectors but its own.

    Both tables have ``vec_id`` (long) and ``vector`` (array of long); components over 2**24 would
    overflow the scores. Rows with a null id or vector, or a vector with null components, take no
    part; rows repeated in full count once; missing components of shorter vectors count as 0.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, ties to the smaller
    ``vec_id``; fewer rows if there are fewer vectors.

    Every block of queries meets every block of vectors once, so the work is that of the query set
    times the table, and a task holds one block of each.
    """

    def usable(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "vector").where(
            F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
        ).distinct()

    vectors, queries = usable(vectors), usable(queries)
    blocks, groups = (max(1, -(-df.count() // size)) for df, size in ((vectors, vector_block), (queries, query_block)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("vec_id", "vector", own(groups).alias("g"), every(blocks).alias("b"))
    right = vectors.select("vec_id", "vector", own(blocks).alias("b"), every(groups).alias("g"))

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(rows):
            width = max(map(len, [*asked["vector"], *rows["vector"]]))
            flat = lambda column: np.array([np.pad(np.asarray(v, np.int64), (0, width - len(v))) for v in column]).reshape(-1, width)
            lists = SortedLists(rows["vec_id"].to_numpy(), flat(rows["vector"]))
            for place, (own_id, query) in enumerate(zip(asked["vec_id"], flat(asked["vector"]))):
                ids, scores = lists.best(query, own_id, k)
                found.append(pd.DataFrame({"query_id": own_id, "query": hash(query.tobytes()), "vec_id": ids, "score": scores}))
        empty = pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query_id", "query", "vec_id", "score")})
        return pd.concat(found) if found else empty

    best = left.groupBy("g", "b").cogroup(right.groupBy("g", "b")).applyInPandas(search, "query_id long, query long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, the 5 others with the highest inner product of components in 256ths."""
    rows = read_table(spark, folder, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = rows.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long")).alias("vector")
    )
    return top_inner_products(whole, whole.where("vec_id % 50 = 0"), k=5)
