"""Installation-level metrics from the bus log: usage, signal quality, clock lag, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from neurolap.functions import signal_status
from neurolap.sources.bus import esense_messages, parse_payloads


def utc_day(ms: F.Column) -> F.Column:
    """UTC calendar date of an epoch-millisecond instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(ms / 86400000).cast("int"))


def rig_daily_usage(bus: DataFrame) -> DataFrame:
    """Per rig and UTC day: messages, samples, races started, end signals, unparsable payloads.

    Payloads are parsed where they are read; copies are dropped on the typed columns.
    """
    parsed = parse_payloads(bus)
    session = F.col("g.sessionId")
    started = F.when(
        F.col("parse_ok")
        & (F.col("channel") == "gameEvent")
        & (F.col("g.eventType") == "raceStarted")
        & session.isNotNull()
        & (session != ""),
        session,
    )
    messages = parsed.select(
        "rig_id", "seq", "recv_ms", "channel", "parse_ok", started.alias("started")
    ).dropDuplicates(["rig_id", "seq"])
    return messages.groupBy("rig_id", utc_day(F.col("recv_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("channel") == "eSense").alias("samples"),
        F.count_distinct("started").alias("races_started"),
        F.count_if(F.col("channel") == "hasFinished").alias("end_signals"),
        F.count_if(~F.col("parse_ok")).alias("unparsable"),
    )


def signal_quality_by_rig(bus: DataFrame) -> DataFrame:
    """Per rig: shares of perfect, poor, absent and unknown signal, and status mismatches."""
    level = F.col("poorSignalLevel")
    implied = signal_status(level)
    status_missing = F.col("status").isNull() | (F.col("status") == "")
    mismatch = F.when(status_missing, level.isNotNull()).otherwise(F.col("status") != implied)
    n = F.count(F.lit(1))
    return esense_messages(bus).groupBy("rig_id").agg(
        n.alias("samples"),
        (F.count_if(level <= 0) / n).alias("ok_share"),
        (F.count_if((level >= 1) & (level <= 199)) / n).alias("poor_share"),
        (F.count_if(level >= 200) / n).alias("no_signal_share"),
        (F.count_if(level.isNull()) / n).alias("unknown_share"),
        F.count_if(mismatch).alias("status_mismatch"),
    )


def clock_lag_by_rig(bus: DataFrame, late_ms: int = 1000) -> DataFrame:
    """Per rig: arrival lag of samples behind their headset time (mean, max, count above late_ms)."""
    rows = esense_messages(bus).filter(F.col("timeStamp").isNotNull())
    lag = F.col("recv_ms") - F.col("timeStamp")
    return rows.groupBy("rig_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg(lag).alias("mean_lag_ms"),
        F.max(lag).alias("max_lag_ms"),
        F.count_if(lag > late_ms).alias("late_count"),
    )


def attention_percentiles_by_rig(bus: DataFrame) -> DataFrame:
    """Exact interpolated median and 90th percentile of sample attention per rig.

    Attention is 0-100, so the partial aggregate of ``percentile`` (value -> count) is tiny.
    """
    rows = esense_messages(bus).filter(F.col("attention").isNotNull())
    return rows.groupBy("rig_id").agg(
        F.count(F.lit(1)).alias("samples"), F.percentile("attention", [0.5, 0.9]).alias("_p")
    ).select("rig_id", "samples", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"))


def approx_attention_quantiles_by_rig(bus: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Attention quartiles and 90th percentile per rig from a quantile sketch (rank error ~1/accuracy)."""
    rows = esense_messages(bus).filter(F.col("attention").isNotNull())
    agg = rows.groupBy("rig_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("attention", [0.25, 0.5, 0.75, 0.9], accuracy).alias("_q"),
    )
    return agg.select("rig_id", "samples", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("q25", "q50", "q75", "q90"))])


def approx_distinct_players_daily(bus: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct roster emails of race starts per UTC day.

    A DataSketches HLL sketch (relative error about 1.04 / sqrt(2^lg_config_k), 0.8% by
    default) is merged map-side, so only one small sketch per day is shuffled. A day whose
    starts name no user has 0 players.
    """
    # Copies of a message name the same emails, and a distinct count ignores repeats, so the
    # log is not de-duplicated first.
    starts = parse_payloads(bus.filter(F.col("channel") == "gameEvent")).filter(
        F.col("parse_ok") & (F.col("g.eventType") == "raceStarted")
    )
    emails = starts.select(utc_day(F.col("recv_ms")).alias("day"), F.explode_outer("g.users").alias("u")).select(
        "day", F.nullif(F.col("u.email"), F.lit("")).alias("email")
    )
    players = F.hll_sketch_estimate(F.hll_sketch_agg("email", lg_config_k))
    return emails.groupBy("day").agg(F.coalesce(players, F.lit(0)).cast("long").alias("players"))


def approx_top_rigs(bus: DataFrame, top: int = 10, lg_config_k: int = 18) -> DataFrame:
    """The ``top`` rigs by approximate distinct message count.

    An HLL sketch of seq per rig (relative error about 0.2% by default) replaces the shuffle
    of an exact distinct count; copies of a message hash alike, so they are not counted twice.
    """
    counts = bus.groupBy("rig_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("seq", lg_config_k)).alias("messages"))
    best = counts.orderBy(F.col("messages").desc(), F.col("rig_id")).limit(top)
    return best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("rig_id"))).cast("int")
    ).select("rank", "rig_id", "messages")


__all__ = [
    "approx_attention_quantiles_by_rig",
    "approx_distinct_players_daily",
    "approx_top_rigs",
    "attention_percentiles_by_rig",
    "clock_lag_by_rig",
    "rig_daily_usage",
    "signal_quality_by_rig",
    "utc_day",
]
