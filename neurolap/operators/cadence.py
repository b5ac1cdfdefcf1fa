"""Sample stream checks of the raw layer: gaps, disorder and repeats per player and race."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_cadence_check(samples: DataFrame, gap_ms: int = 2000) -> DataFrame:
    """Per (session_id, player): samples, largest gap and gaps above ``gap_ms`` in time order,
    samples older than an earlier-appended one, and repeated (time, scores, level) rows."""
    rows = samples.filter(F.col("player").isNotNull() & F.col("timeStamp").isNotNull())
    key = ("session_id", "player")
    by_time = Window.partitionBy(*key).orderBy("timeStamp", "seq")
    by_seq = Window.partitionBy(*key).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    gaps = rows.withColumn("_gap", F.col("timeStamp") - F.lag("timeStamp").over(by_time)).withColumn(
        "_late", F.col("timeStamp") < F.max("timeStamp").over(by_seq)
    )
    return gaps.groupBy(*key).agg(
        F.count(F.lit(1)).alias("samples"),
        F.max("_gap").alias("max_gap_ms"),
        F.count_if(F.col("_gap") > gap_ms).alias("gaps_over_2s"),
        F.count_if(F.coalesce("_late", F.lit(False))).alias("out_of_order"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct("timeStamp", "attention", "meditation", "poorSignalLevel"))).alias(
            "repeated"
        ),
    )
