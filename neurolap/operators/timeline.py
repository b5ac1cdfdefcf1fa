"""Trusted timeline: a race's headset samples and game events merged into one table.

The timeline is the input of every per-race analysis. Samples and events stay separate
rows; ``is_signal_valid`` marks samples with a perfect signal (level 0) and is false on
events. Only races that have at least one sample get a timeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from neurolap.functions import is_signal_valid
from neurolap.schemas import BAND_NAMES

KEY = ("session_id", "player")

TIMELINE_COLUMNS = (
    "session_id",
    "seq",
    "ts",
    "player",
    "attention",
    "meditation",
    "poorSignalLevel",
    "is_signal_valid",
    "game_event_type",
    *BAND_NAMES,
)


def _sample_rows(samples: DataFrame) -> DataFrame:
    return samples.select(
        "session_id",
        "seq",
        F.timestamp_millis("timeStamp").alias("ts"),
        "player",
        "attention",
        "meditation",
        "poorSignalLevel",
        F.lit(None).cast("string").alias("game_event_type"),
        *[F.col(f"eegPower.{b}").alias(b) for b in BAND_NAMES],
    )


def _event_rows(events: DataFrame) -> DataFrame:
    return events.select(
        "session_id",
        "seq",
        F.timestamp_millis("timestamp").alias("ts"),
        "player",
        F.lit(None).cast("int").alias("attention"),
        F.lit(None).cast("int").alias("meditation"),
        F.lit(None).cast("int").alias("poorSignalLevel"),
        F.col("eventType").alias("game_event_type"),
        *[F.lit(None).cast("bigint").alias(b) for b in BAND_NAMES],
    )


def races_with_samples(samples: DataFrame) -> DataFrame:
    """Distinct race ids that have at least one sample (pre-aggregated before the shuffle)."""
    return samples.select("session_id").distinct()


def trusted_timeline(samples: DataFrame, events: DataFrame, sampled: DataFrame | None = None) -> DataFrame:
    """Union of samples and the events of races that have samples, with the validity flag.

    ``sampled``: a small table that names every race with samples and no other, where there is one; without
    it, the samples are read a second time to find these races.
    """
    races = races_with_samples(samples if sampled is None else sampled)
    kept_events = events.join(races, "session_id", "left_semi")
    merged = _sample_rows(samples).unionByName(_event_rows(kept_events))
    return merged.withColumn("is_signal_valid", is_signal_valid(F.col("poorSignalLevel"))).select(*TIMELINE_COLUMNS)


def skipped_races(samples: DataFrame, events: DataFrame) -> DataFrame:
    """Races that have events but no sample, so get no timeline."""
    return events.select("session_id").distinct().join(races_with_samples(samples), "session_id", "left_anti")


def with_ts_ms(timeline: DataFrame) -> DataFrame:
    """Adds ``ts_ms``, the timeline instant as epoch milliseconds."""
    return timeline.withColumn("ts_ms", F.unix_millis("ts"))


def preview_timeline(timeline: DataFrame, rows: int = 10) -> DataFrame:
    """The first ``rows`` rows of each race by (ts, seq), NULL times last, ranked from 1."""
    w = Window.partitionBy("session_id").orderBy(F.col("ts").asc_nulls_last(), F.col("seq").asc())
    return (
        timeline.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= rows)
        .select(
            "session_id", "rank", "seq", "ts", "player", "attention", "meditation", "poorSignalLevel",
            "is_signal_valid", "game_event_type",
        )
    )


def attention_by_player(timeline: DataFrame) -> DataFrame:
    """Mean attention and count of valid rows per race and player (NULL player is a group)."""
    return (
        timeline.filter("is_signal_valid")
        .groupBy("session_id", "player")
        .agg(F.avg("attention").alias("avg_attention"), F.count(F.lit(1)).alias("total_readings"))
    )


def attention_history(timeline: DataFrame) -> DataFrame:
    """Every sample's attention with its UTC 'HH:mm' label, independent of the session zone."""
    ms = F.unix_millis("ts")
    label = F.format_string(
        "%02d:%02d", F.pmod(F.floor(ms / 3600000), F.lit(24)), F.pmod(F.floor(ms / 60000), F.lit(60))
    )
    return timeline.filter(F.col("game_event_type").isNull()).select(
        "session_id", "seq", "player", F.when(F.col("ts").isNotNull(), label).alias("time_label"), "attention"
    )


def race_overview(timeline: DataFrame) -> DataFrame:
    """One row per race: time span, sample and event counts, valid samples and players."""
    is_sample = F.col("game_event_type").isNull()
    return (
        timeline.groupBy("session_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_if(is_sample).alias("samples"),
            F.count_if(~is_sample).alias("events"),
            F.count_if("is_signal_valid").alias("valid_samples"),
            F.size(F.collect_set(F.when(is_sample, F.col("player")))).cast("bigint").alias("players"),
        )
        .withColumn("duration_seconds", (F.unix_millis("last_ts") - F.unix_millis("first_ts")) / 1000.0)
        .select("session_id", "first_ts", "last_ts", "duration_seconds", "samples", "events", "valid_samples", "players")
    )


def race_end_times(timeline: DataFrame) -> DataFrame:
    """(session_id, race_end_ts): the latest timeline instant of each race; orders races in time."""
    return timeline.groupBy("session_id").agg(F.max("ts").alias("race_end_ts"))
