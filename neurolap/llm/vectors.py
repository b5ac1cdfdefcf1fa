"""Near-duplicate vectors by sorted projection passes.

In each pass every vector gets the signs of its products with that pass's random directions,
written one behind the other as one number. Vectors are sorted by that number within their label
and compared with a bounded window of neighbours; similar vectors agree in most signs and come to
lie close in some pass. Pairs that hold on verification are united over all passes. The links
within each group found are then counted exactly, in blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurolap.llm.components import Forest, connected_components, in_blocks
from neurolap.sources.tables import read_table


def _unit(vectors) -> np.ndarray:
    x = np.array([np.asarray(v, np.float64) for v in vectors])
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _projected_links(rows: DataFrame, least: float, passes: int, window: int, bits: int) -> DataFrame:
    """Verified pairs that connect neighbours in any pass; a spanning forest per task, not all pairs."""

    def signs(batches):
        for batch in batches:
            vectors = batch.column(2).to_pylist()
            width = np.array([len(v) for v in vectors])
            for p in range(passes):
                keys = np.zeros(len(vectors), np.int64)
                for w in np.unique(width):
                    planes = np.random.default_rng([p, int(w)]).normal(size=(int(w), bits))
                    some = np.flatnonzero(width == w)
                    keys[some] = (np.array([vectors[i] for i in some]) @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64)[::-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), p, np.int32)), pa.array(width.astype(np.int32)), pa.array(keys), *batch.columns],
                    names=["pass", "width", "signs", "vec_id", "label", "embedding"],
                )

    def compare(batches):
        held = None
        for batch in batches:
            new = batch.to_pandas()
            held = new if held is None else pd.concat([held, new], ignore_index=True)
            groups = held.groupby(["pass", "label", "width"], sort=False).indices.values()
            for places in groups:
                ids, x = held["vec_id"].to_numpy()[places], _unit(held["embedding"].to_numpy()[places])
                forest = Forest(len(ids))
                for at in range(0, len(ids), window):
                    near = x[at : at + window] @ x[at : at + 2 * window].T >= least
                    for i, j in zip(*np.nonzero(np.triu(near, 1))):
                        forest.join(at + i, at + j)
                if forest.links:
                    a, b = np.array(forest.links).T
                    yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])
            held = held.iloc[-window:]  # the next batch's first neighbours

    kind = rows.schema["embedding"].dataType.simpleString()
    keyed = rows.mapInArrow(signs, f"pass int, width int, signs long, vec_id long, label int, embedding {kind}")
    order = ["pass", "label", "width", "signs", "vec_id"]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, "a long, b long")


def _links_within(members: DataFrame, least: float, block: int) -> DataFrame:
    """(``vec_id``, ``links``): how many other members of its group each vector is similar to.

    Large groups are cut into blocks and every two blocks meet in a task of their own; small ones
    share tasks. Only counts leave a task.
    """
    placed = in_blocks(members, "component", "vec_id", block)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        links = np.zeros(len(rows), np.int64)
        i, j = rows["i"].iat[0], rows["j"].iat[0]
        for places in rows.groupby("component").indices.values():
            mine = rows["mine"].to_numpy()[places]
            x = _unit(rows["embedding"].to_numpy()[places])
            if i == j:
                links[places] = (x @ x.T >= least).sum(axis=1) - 1
            else:
                near = x[mine == i] @ x[mine == j].T >= least
                links[places[mine == i]], links[places[mine == j]] = near.sum(axis=1), near.sum(axis=0)
        return pd.DataFrame({"vec_id": rows["vec_id"], "links": links})

    counted = placed.groupBy("task", "i", "j").applyInPandas(count, "vec_id long, links long")
    return counted.groupBy("vec_id").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.93, passes: int = 24, window: int = 256, bits: int = 40, block: int = 2048
) -> DataFrame:
    """Groups of vectors of one label whose cosine is at least ``least``.

    Takes ``vec_id`` (long, unique), ``embedding`` and ``label`` (int). Returns per row ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest id reachable by links)
    and ``kept`` (the row is that one). Rows without a label, and vectors that are null, empty,
    zero or hold null or non-finite components, link with nothing, nor do vectors of different
    length. A row without an id is returned with no link and no component. Rows repeated in full
    are compared once and returned as often as they occur.

    Every pass is one sort of the vectors; no window depends on how large a group is.
    """
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)
    usable = usable.select("vec_id", F.col("label").cast("int").alias("label"), "embedding").dropDuplicates(["vec_id"])
    groups = connected_components(_projected_links(usable, least, passes, window, bits))
    members = usable.join(groups.withColumnRenamed("node", "vec_id"), "vec_id").select("vec_id", "component", "embedding").checkpoint()
    found = groups.withColumnRenamed("node", "vec_id").join(_links_within(members, least, block), "vec_id")
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of one label at a cosine of 0.93."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
