"""Runs of the streaming queries over the tables of a folder.

Each run reads its table as a file stream, drains it with an ``availableNow`` trigger into
a new folder under the session's shared checkpoint folder (sink and checkpoint side by
side), and returns the sink read back. The same builders run continuously with
``available_now=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from neurolap.operators import kpis, population
from neurolap.session import run_dir
from neurolap.sources.tables import read_table, stream_table
from neurolap.streaming import jobs
from neurolap.streaming.bus_gate import GatedBus
from neurolap.streaming.finished import ALL_OUTPUTS, FinishedRaces


def stream_headset_packets(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted eSense packets of the capture stream."""
    root = run_dir(spark, "headset_packets")
    jobs.run_to_end(jobs.headset_packets(stream_table(spark, folder, "headset_captures"), f"{root}/out", f"{root}/ckpt"))
    return spark.read.parquet(f"{root}/out")


def stream_device_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Health alerts of the status report stream."""
    root = run_dir(spark, "device_alerts")
    jobs.run_to_end(jobs.device_alerts(stream_table(spark, folder, "device_status"), f"{root}/out", f"{root}/ckpt"))
    return spark.read.parquet(f"{root}/out")


def stream_session_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept by the race gate run over the bus stream."""
    root = run_dir(spark, "session_gate")
    gated = GatedBus(spark, f"{root}/tables")
    jobs.run_to_end(jobs.session_gate(stream_table(spark, folder, "bus_log"), gated, f"{root}/ckpt"))
    return gated.rows.read().filter("kind != 'trigger'").select("rig_id", "seq", "session_id", "kind", "player", "payload")


def stream_live_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Current dashboard statistics per (rig, seat) after the whole bus stream."""
    root = run_dir(spark, "live_stats")
    jobs.run_to_end(jobs.live_stats(stream_table(spark, folder, "bus_log"), f"{root}/out", f"{root}/ckpt"))
    return jobs.latest_live_stats(spark, f"{root}/out")


def stream_gesture_events(spark: SparkSession, folder: str) -> DataFrame:
    """Debounced fist gestures of the hand frame stream."""
    root = run_dir(spark, "gesture_events")
    jobs.run_to_end(jobs.gesture_events(stream_table(spark, folder, "hand_frames"), f"{root}/out", f"{root}/ckpt"))
    return spark.read.parquet(f"{root}/out")


def finished_races_run(spark: SparkSession, folder: str, outputs: frozenset[str] = ALL_OUTPUTS) -> FinishedRaces:
    """Process every race finished on the bus stream; returns the processor and its tables."""
    root = run_dir(spark, "finished_races")
    processor = FinishedRaces(spark, f"{root}/tables", read_table(spark, folder, "player_accounts"), outputs)
    jobs.run_to_end(jobs.finished_races(stream_table(spark, folder, "bus_log"), processor, f"{root}/ckpt"))
    processor.release()
    return processor


def process_finished_races(spark: SparkSession, folder: str) -> DataFrame:
    """KPI rows of every race triggered by an end signal on the bus stream."""
    facts = finished_races_run(spark, folder, frozenset()).kpis()
    return (facts if facts is not None else FinishedRaces.empty_kpis(spark)).select(*kpis.KPI_COLUMNS)


def stream_global_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Population statistics after the last finished race of the bus stream."""
    stats = finished_races_run(spark, folder, frozenset({"stats"})).stats.read()
    return stats if stats is not None else population.global_stats(FinishedRaces.empty_kpis(spark))


def stream_user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """User profiles after the last finished race of the bus stream."""
    run = finished_races_run(spark, folder, frozenset({"profiles"}))
    profiles = run.profiles()
    return profiles if profiles is not None else run.empty_profiles()


def stream_refined_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Tiers and feedback of each finished race, ranked against the races finished before it."""
    run = finished_races_run(spark, folder, frozenset({"refined"}))
    refined = run.refined.read()
    return refined if refined is not None else run.empty_refined()
