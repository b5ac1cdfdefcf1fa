"""Streaming queries: builders that take a streaming DataFrame and sink/checkpoint paths.

Every sink is append-only or replay-safe, and every query resumes from its checkpoint:
restarting after a stop neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from neurolap.operators import devices, gestures
from neurolap.sources import captures
from neurolap.sources.bus import parse_payloads
from neurolap.streaming import state
from neurolap.streaming.bus_gate import GatedBus
from neurolap.streaming.finished import FinishedRaces


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its source; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def _append(df: DataFrame, sink: str, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start()


def headset_packets(captures_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stateless ingest of capture bodies into typed samples, appended to Parquet."""
    return _append(captures.ingest_headset_captures(captures_stream), sink, checkpoint, "headset_packets", available_now)


def device_alerts(status_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stateless health alerts of status reports, appended to Parquet."""
    return _append(devices.device_health_alerts(status_stream), sink, checkpoint, "device_alerts", available_now)


def _per_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str, available_now: bool
) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def session_gate(bus_stream: DataFrame, gated: GatedBus, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """The race gate: kept messages appended to ``gated.rows`` and to the raw layer as JSON lines."""
    return _per_batch(bus_stream, gated, checkpoint, "session_gate", available_now)


def live_stats(bus_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per-seat dashboard statistics, one updated row per stream and batch."""
    parsed = parse_payloads(bus_stream.filter(F.col("channel") == "eSense")).filter("parse_ok")
    msgs = parsed.select("rig_id", "seq", "s.*").filter(F.col("player").isin(1, 2))
    msgs = msgs.select("rig_id", "player", "seq", "attention", "status", "poorSignalLevel")
    stats = msgs.groupBy("rig_id", "player").applyInPandasWithState(
        state.live_stats, state.LIVE_OUTPUT, state.LIVE_STATE, "append", "NoTimeout"
    )
    return _append(stats, sink, checkpoint, "live_stats", available_now)


def latest_live_stats(spark: SparkSession, sink: str) -> DataFrame:
    """Current statistics per stream: the row with the largest seq taken."""
    rows = spark.read.parquet(sink)
    best = rows.groupBy("rig_id", "player").agg(F.max_by(F.struct(*[c for c in rows.columns]), "last_seq").alias("r"))
    return best.select("r.*").drop("last_seq")


def gesture_events(frames_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Debounced fist gestures, appended as they are detected."""
    frames = frames_stream.select(
        "rig_id", "player", "seq", "ts_ms", gestures.is_closed(F.col("landmarks")).alias("closed")
    )
    events = frames.groupBy("rig_id", "player").applyInPandasWithState(
        state.gestures, state.GESTURE_OUTPUT, state.GESTURE_STATE, "append", "NoTimeout"
    )
    return _append(events, sink, checkpoint, "gesture_events", available_now)


def finished_races(
    bus_stream: DataFrame, processor: FinishedRaces, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Process every race whose end signal arrives: raw layer, trusted timeline, KPIs,
    global statistics, profiles and race documents, in ``foreachBatch``."""
    return _per_batch(bus_stream, processor, checkpoint, "finished_races", available_now)
