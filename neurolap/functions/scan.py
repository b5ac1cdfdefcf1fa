"""Blocked prefix scans: running aggregates over a key that may hold a large share of rows.

A window partitioned by the key alone would put all of a hot key's rows in one task. Here
each key's rows are cut into blocks; a small table of one row per (key, block) carries the
aggregate of all earlier blocks, and the running aggregate inside a block is a window over
(key, block).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max_blocked(
    df: DataFrame,
    keys: Sequence[str],
    block: str,
    order: Sequence[Column],
    value: Column,
    out: str,
) -> DataFrame:
    """Adds ``out``: max of ``value`` over the key's rows up to and including each row.

    ``block`` must not decrease along ``order`` within a key (for example a time bucket).
    """
    rows = df.withColumn("_v", value)
    blocks = rows.groupBy(*keys, block).agg(F.max("_v").alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.withColumn("_carry", F.max("_bmax").over(earlier)).select(*keys, block, "_carry")
    inside = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.join(carry, [*keys, block])
        .withColumn(out, F.greatest(F.col("_carry"), F.max("_v").over(inside)))
        .drop("_carry", "_v")
    )
