"""Live per-player attention statistics of the dashboard, as batch aggregates.

Streams are the eSense messages of seats 1 and 2 per rig, in seq order, not split by race.
The recent values come from ``row_number() <= n`` per stream, which Spark cuts to n rows per
stream before the shuffle, so a busy stream costs no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from neurolap import params
from neurolap.functions.ranking import bucketed_rank
from neurolap.sources.bus import esense_messages

STREAM = ("rig_id", "player")


def live_messages(bus: DataFrame) -> DataFrame:
    """Distinct parsable eSense messages of seats 1 and 2."""
    return esense_messages(bus).filter(F.col("player").isin(1, 2))


def live_stats(
    messages: DataFrame,
    mean_length: int = params.LIVE_MEAN_LENGTH,
    series_length: int = params.LIVE_SERIES_LENGTH,
) -> DataFrame:
    """Per stream: readings, rolling mean of the last ``mean_length`` attention values (NULL
    as 0), peak from 0, the last message's attention, status and level, and the last
    ``series_length`` values oldest first."""
    last = F.max_by(F.struct("attention", "status", "poorSignalLevel"), "seq")
    totals = messages.groupBy(*STREAM).agg(
        F.count(F.lit(1)).alias("readings"),
        F.greatest(F.lit(0), F.max("attention")).alias("peak"),
        last.alias("last"),
    )
    back = Window.partitionBy(*STREAM).orderBy(F.col("seq").desc())
    tail = messages.withColumn("_back", F.row_number().over(back)).filter(F.col("_back") <= max(mean_length, series_length))
    recent = tail.groupBy(*STREAM).agg(
        F.avg(F.when(F.col("_back") <= mean_length, F.coalesce(F.col("attention"), F.lit(0)))).alias("rolling_mean"),
        F.sort_array(F.collect_list(F.when(F.col("_back") <= series_length, F.struct("seq", "attention")))).alias("_s"),
    )
    status = F.col("last.status")
    return totals.join(recent, list(STREAM)).select(
        *STREAM,
        "readings",
        "rolling_mean",
        F.col("peak").cast("int").alias("peak"),
        F.col("last.attention").alias("last_attention"),
        F.when(status.isNull() | (status == ""), F.lit("unknown")).otherwise(status).alias("last_status"),
        F.col("last.poorSignalLevel").alias("last_poor_signal_level"),
        F.transform("_s", lambda e: e["attention"]).alias("recent"),
    )


def rolling_attention(
    messages: DataFrame, mean_length: int = params.LIVE_MEAN_LENGTH, chunk: int = params.SEQ_BLOCK
) -> DataFrame:
    """Per message: the mean attention of its last ``mean_length`` readings (NULL as 0), also as the whole
    number the dashboard shows (half up), and the peak so far.

    A busy stream is cut into chunks of ``chunk`` readings. Each chunk also gets the readings
    just before it, for its first means, and the peak of all chunks before it.
    """
    place = F.col("_n") - 1
    ranked = bucketed_rank(
        messages.select(*STREAM, "seq", "attention"), [F.col("seq")], F.floor(F.col("seq") / F.lit(chunk)), keys=list(STREAM), rank_col="_n"
    ).withColumn("_chunk", F.floor(place / F.lit(chunk)))
    last_needed = F.floor((place + mean_length - 1) / F.lit(chunk))
    rows = ranked.withColumn("_in", F.explode(F.sequence("_chunk", last_needed)))
    w = Window.partitionBy(*STREAM, "_in").orderBy("_n")
    peaks = ranked.groupBy(*STREAM, "_chunk").agg(F.max("attention").alias("_top"))
    before = Window.partitionBy(*STREAM).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    peaks = peaks.select(*STREAM, "_chunk", F.max("_top").over(before).alias("_before"))
    return (
        rows.withColumn("rolling_mean", F.avg(F.coalesce("attention", F.lit(0))).over(w.rowsBetween(1 - mean_length, 0)))
        .withColumn("_top", F.max("attention").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .filter(F.col("_in") == F.col("_chunk"))
        .join(peaks, [*STREAM, "_chunk"])
        .select(
            "rig_id",
            "seq",
            "player",
            "attention",
            "rolling_mean",
            F.greatest(F.lit(0), F.col("_top"), F.col("_before")).alias("peak"),
            F.floor(F.col("rolling_mean") + 0.5).cast("int").alias("shown_mean"),
        )
    )
