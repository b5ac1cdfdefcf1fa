"""End-to-end batch run from the raw race layer to the serving layer.

The trusted timeline and the KPI facts are written to the shared folder and read back, so
everything after them starts from a short lineage: a lost executor recomputes from those
files, not from the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurolap.operators import coaching, kpis, population, profiles, results, timeline
from neurolap.session import run_dir
from neurolap.sources.sinks import SnapshotTable, race_documents, read_documents, read_trusted, write_documents, write_trusted
from neurolap.sources.tables import read_table


def build_serving_layer(spark: SparkSession, folder: str, root: str) -> dict[str, DataFrame]:
    """Write trusted timeline, KPI facts, global statistics, race documents and user profiles
    under ``root``; returns each written table read back."""
    events = read_table(spark, folder, "race_events")
    tl = timeline.trusted_timeline(read_table(spark, folder, "eeg_samples"), events)
    write_trusted(tl, f"{root}/trusted")
    trusted = read_trusted(spark, f"{root}/trusted")

    kpis.session_kpis(trusted).write.mode("overwrite").parquet(f"{root}/kpis")
    facts = spark.read.parquet(f"{root}/kpis")

    population.global_stats(facts).write.mode("overwrite").parquet(f"{root}/global_stats")

    race_order = timeline.race_end_times(trusted).withColumnRenamed("race_end_ts", "race_ts")
    refined = coaching.refined_as_of(facts, race_order.withColumnRenamed("race_ts", "order_key"))
    write_documents(race_documents(refined, facts), f"{root}/documents")

    seats = results.rosters(events)
    races = profiles.user_races(facts, seats, results.race_results(events), race_order)
    users = profiles.user_profiles(races, read_table(spark, folder, "player_accounts"), seats.select("email"))
    users.write.mode("overwrite").parquet(f"{root}/profiles")

    documents = read_documents(spark, f"{root}/documents")
    return {
        "trusted": trusted,
        "kpis": facts,
        "global_stats": spark.read.parquet(f"{root}/global_stats"),
        "documents": documents,
        "profiles": spark.read.parquet(f"{root}/profiles"),
    }


def raw_to_serving_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole batch into a new folder; returns the race documents (one per race)."""
    return build_serving_layer(spark, folder, run_dir(spark, "serving_batch"))["documents"]


def serving_records(layer: dict[str, DataFrame]) -> DataFrame:
    """(table, key, record): the three serving tables as whole JSON records by key."""
    sessions = layer["documents"].select(
        F.lit("sessions").alias("table"), F.col("session_id").alias("key"), F.col("document").alias("record")
    )
    users = layer["profiles"].select(
        F.lit("users").alias("table"), F.col("email").alias("key"), F.to_json(F.struct("*")).alias("record")
    )
    stats = layer["global_stats"].select(
        F.lit("global_stats").alias("table"), F.lit("global").alias("key"), F.to_json(F.struct("*")).alias("record")
    )
    return sessions.unionByName(users).unionByName(stats)


def upsert_serving_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace whole serving records by (table, key) in the store at ``root``.

    Records computed from the tables replace the stored record of the same key; other stored
    records stay. Each upsert writes a new version next to the old one. With no ``root``, a
    new store is started.
    """
    root = root or run_dir(spark, "serving_tables")
    layer = build_serving_layer(spark, folder, f"{root}/build")
    store = SnapshotTable(spark, f"{root}/records")
    version = (store.versions() or [0])[-1] + 1
    return store.upsert(serving_records(layer), ["table", "key"], version)
