"""Headset status reports: alerts, daily battery summaries and disconnection episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurolap.functions.scan import running_max_blocked
from neurolap.operators.bus_metrics import utc_day


def device_health_alerts(status: DataFrame, weak_below: int = 2) -> DataFrame:
    """'disconnected' when connected is false, else 'weak_signal' when signal quality is low."""
    alert = F.when(F.col("connected") == F.lit(False), F.lit("disconnected")).when(
        F.col("signalQuality") < weak_below, F.lit("weak_signal")
    )
    return status.select(
        "device_id", "ts_ms", alert.alias("alert"), F.col("batteryLevel").alias("battery_level")
    ).filter(F.col("alert").isNotNull())


def device_battery_daily(status: DataFrame) -> DataFrame:
    """Per device and UTC day: reports, lowest and mean battery, share of connected reports."""
    return status.groupBy("device_id", utc_day(F.col("ts_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("batteryLevel").alias("min_battery"),
        F.avg("batteryLevel").alias("mean_battery"),
        F.try_divide(F.count_if(F.col("connected")), F.count("connected")).alias("connected_share"),
    )


def device_disconnect_episodes(status: DataFrame, block_ms: int = 3_600_000) -> DataFrame:
    """Maximal runs of consecutive 'connected = false' reports per device.

    Reports are ordered by time; at equal times NULL, then true, then false. An episode is
    named by the last report before it that was not false, found with a blocked running
    maximum (blocks of ``block_ms``), so a device that sends most reports is still split
    over many tasks. Episodes are then plain aggregates.
    """
    rank = F.when(F.col("connected").isNull(), 0).when(F.col("connected"), 1).otherwise(2)
    rows = status.distinct().withColumn("_rank", rank).withColumn("_block", F.floor(F.col("ts_ms") / block_ms))
    breaker = F.when(F.col("_rank") < 2, F.struct(F.col("ts_ms"), F.col("_rank")))
    scanned = running_max_blocked(rows, ["device_id"], "_block", [F.col("ts_ms"), F.col("_rank")], breaker, "_episode")
    return (
        scanned.filter(F.col("_rank") == 2)
        .groupBy("device_id", "_episode")
        .agg(F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.count(F.lit(1)).alias("reports"))
        .select("device_id", "start_ms", "end_ms", "reports")
    )
