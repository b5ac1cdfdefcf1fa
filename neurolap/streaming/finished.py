"""Processing of finished races on the live bus, one micro-batch at a time.

Each batch of bus messages:

1. goes through the race gate, which appends the kept messages and the raw JSON lines;
2. finds the races to process: those with an end signal so far that got new messages, or their
   first end signal, in this batch. An end signal may come before its race, and a race may go on
   in later batches: the race is then processed again from all of its messages;
3. replaces these races' trusted timelines and KPI rows, and brings the global statistics and the
   profiles of their users up to date.

Race documents rank a race among all races that finished before it and are never revised, so they
wait until no earlier finish can arrive any more: see ``FinishedRaces.release``.

Tables are written per batch id, so a replayed batch rewrites its own rows from the same inputs. A
batch that fails is replayed whole; damaged payloads give null fields and make no race fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurolap import schemas
from neurolap.operators import coaching, kpis, population, profiles, results, timeline
from neurolap.sources.sinks import BatchTable, SnapshotTable, race_documents, write_documents
from neurolap.streaming.bus_gate import GatedBus


def gated_samples(gated: DataFrame) -> DataFrame:
    """Kept sample rows in the shape of the raw sample table (seq is the bus seq)."""
    p = F.from_json("payload", schemas.ESENSE_PAYLOAD)
    rows = gated.filter(F.col("kind") == "sample").withColumn("p", p)
    return rows.select("session_id", "seq", *[F.col(f"p.{f.name}").alias(f.name) for f in schemas.ESENSE_PAYLOAD.fields])


def gated_events(gated: DataFrame) -> DataFrame:
    """Kept game-event rows in the shape of the raw event table."""
    p = F.from_json("payload", schemas.GAME_EVENT_PAYLOAD)
    rows = gated.filter(F.col("kind") == "event").withColumn("p", p)
    return rows.select("session_id", "seq", *[F.col(f"p.{f.name}").alias(f.name) for f in schemas.GAME_EVENT_PAYLOAD.fields])


ALL_OUTPUTS = frozenset({"stats", "profiles", "refined"})


class FinishedRaces:
    """``foreachBatch`` handler; ``root`` is a shared folder holding all of its tables.

    The raw layer, trusted timeline and KPI facts are always kept; ``outputs`` chooses which of the
    global statistics, user profiles and race documents are kept too. With ``hold_ms``, each batch
    releases the documents of races that finished that long before its newest message.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        accounts: DataFrame,
        outputs: frozenset[str] = ALL_OUTPUTS,
        hold_ms: int | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial_accounts = accounts.select("user_id", "email", "created_at")
        self.outputs = frozenset(outputs)
        self.hold_ms = hold_ms
        self.bus = GatedBus(spark, self.root)
        self.new_accounts = BatchTable(spark, f"{self.root}/accounts")
        # Per batch and race: whether it got messages, and its first end signal in the batch.
        self.activity = BatchTable(spark, f"{self.root}/activity")
        # Races processed per batch; their rows of that batch replace those of earlier ones.
        self.processed = BatchTable(spark, f"{self.root}/processed")
        self.trusted = BatchTable(spark, f"{self.root}/trusted")
        self.kpi_log = BatchTable(spark, f"{self.root}/kpis")
        self.user_race_log = BatchTable(spark, f"{self.root}/user_races")
        self.profile_log = BatchTable(spark, f"{self.root}/profiles")
        self.stats = SnapshotTable(spark, f"{self.root}/global_stats")
        self.histogram = SnapshotTable(spark, f"{self.root}/value_histogram")
        self.refined = BatchTable(spark, f"{self.root}/refined")

    # -- tables -------------------------------------------------------------------------------
    def _current(self, log: BatchTable, before: int | None = None) -> DataFrame | None:
        """Rows of every race as its newest processing wrote them."""
        rows = log.read(before, with_batch=True)
        if rows is None:
            return None
        newest = self.processed.read(before, with_batch=True).groupBy("session_id").agg(F.max("batch").alias("batch"))
        return rows.join(newest, ["session_id", "batch"]).drop("batch")

    def timelines(self) -> DataFrame | None:
        """Trusted timelines of all finished races; None before the first one."""
        return self._current(self.trusted)

    def kpis(self) -> DataFrame | None:
        """KPI rows of all finished races; None before the first one."""
        return self._current(self.kpi_log)

    def profiles(self) -> DataFrame | None:
        """Profiles of all users with finished races: the newest record of every email."""
        newest = self.profile_log.latest(["email"])
        return None if newest is None else newest.join(self._current(self.user_race_log), "email", "left_semi")

    def accounts(self, before: int | None = None) -> DataFrame:
        """The account store: the initial accounts plus those created by earlier batches."""
        created = self.new_accounts.read(before)
        return self.initial_accounts if created is None else self.initial_accounts.unionByName(created)

    def first_ends(self, before: int | None = None) -> DataFrame:
        """(session_id, first_end_ms) of every race with an end signal."""
        log = self.activity.read(before)
        if log is None:
            return self.spark.createDataFrame([], "session_id string, first_end_ms long")
        ends = log.filter(F.col("first_end_ms").isNotNull())
        return ends.groupBy("session_id").agg(F.min("first_end_ms").alias("first_end_ms"))

    # -- per batch ------------------------------------------------------------------------------
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.bus(batch, batch_id)
        is_end = F.col("kind") == "trigger"
        seen = self.bus.rows.of_batch(batch_id).groupBy("session_id").agg(
            F.max(~is_end).alias("has_rows"), F.min(F.when(is_end, F.col("recv_ms"))).alias("first_end_ms")
        )
        self.activity.write(seen, batch_id)
        self.processed.write(self._due(batch_id), batch_id)
        due = self.processed.of_batch(batch_id)
        if not due.isEmpty():
            self._process(due, batch_id)
        if self.hold_ms is not None:
            newest = self.bus.rows.of_batch(batch_id).agg(F.max("recv_ms")).first()[0]
            if newest is not None:
                self.release(newest - self.hold_ms)

    def _due(self, batch_id: int) -> DataFrame:
        known = self.first_ends(before=batch_id).withColumnRenamed("first_end_ms", "known_ms")
        rows = self.activity.of_batch(batch_id).join(known, "session_id", "left")
        ended = F.coalesce("known_ms", "first_end_ms").isNotNull()
        earlier_end = F.col("first_end_ms").isNotNull() & (
            F.col("known_ms").isNull() | (F.col("first_end_ms") < F.col("known_ms"))
        )
        return rows.filter((F.col("has_rows") & ended) | earlier_end).select("session_id")

    def _rows_of(self, due: DataFrame) -> DataFrame:
        """All kept messages of the races, read from only those batches that hold some."""
        holding = self.activity.read(with_batch=True).filter("has_rows").join(due, "session_id", "left_semi")
        batches = [r.batch for r in holding.select("batch").distinct().collect()]
        rows = self.bus.rows.read(with_batch=True).filter(F.col("batch").isin(batches))
        return rows.drop("batch").join(due, "session_id", "left_semi")

    def _process(self, due: DataFrame, batch_id: int) -> None:
        gated = self._rows_of(due)
        events = gated_events(gated)
        merged = timeline.trusted_timeline(gated_samples(gated), events)
        # Clustered by race, so reading a few races skips most row groups; no folder per race.
        by_race = merged.repartition("session_id").sortWithinPartitions("session_id", F.col("ts").asc_nulls_last(), "seq")
        self.trusted.write(by_race, batch_id)
        self.kpi_log.write(kpis.session_kpis(self.trusted.of_batch(batch_id)), batch_id)
        if "stats" in self.outputs:
            self._stats(due, batch_id)
        if "profiles" in self.outputs:
            self._profiles(due, events, batch_id)

    def _stats(self, due: DataFrame, batch_id: int) -> None:
        """Global statistics from the cumulative value histogram: that of the last batch, plus the new
        rows of this batch's races, less the rows they replace."""
        parts = [population.value_histogram(self.kpi_log.of_batch(batch_id))]
        earlier, replaced = self.histogram.read(before=batch_id), self._current(self.kpi_log, before=batch_id)
        if earlier is not None:
            parts.append(earlier)
        if replaced is not None:
            old = population.value_histogram(replaced.join(due, "session_id", "left_semi"))
            parts.append(old.withColumn("n", -F.col("n")))
        self.histogram.write(population.merge_histograms(*parts), batch_id)
        self.stats.write(population.stats_from_histogram(self.histogram.read()), batch_id)

    def _profiles(self, due: DataFrame, events: DataFrame, batch_id: int) -> None:
        ends = self.first_ends().select("session_id", F.timestamp_millis("first_end_ms").alias("race_ts"))
        races = profiles.user_races(
            self.kpi_log.of_batch(batch_id), results.rosters(events), results.race_results(events), ends
        ).select("session_id", "player", "email", "race_ts", "race_time_seconds", "is_winner", "tzf_pct", "tzc_pct",
                 "fatigue_slope", "lfo_avg_seconds")
        self.user_race_log.write(races, batch_id)
        affected = self.user_race_log.of_batch(batch_id).select("email")
        replaced = self._current(self.user_race_log, before=batch_id)
        if replaced is not None:
            affected = affected.unionByName(replaced.join(due, "session_id", "left_semi").select("email"))
        affected = affected.distinct()
        accounts = self._register(affected, ends.join(due, "session_id", "left_semi"), batch_id)
        changed = self._current(self.user_race_log).join(affected, "email", "left_semi")
        self.profile_log.write(profiles.user_profiles(changed, accounts), batch_id)

    def _register(self, emails: DataFrame, ends: DataFrame, batch_id: int) -> DataFrame:
        """Account store after this batch: earlier accounts plus one per new email, created at
        the first end signal of the batch's races, so a replayed batch writes the same rows."""
        new = profiles.resolve_user_ids(emails, self.accounts(before=batch_id)).filter("is_new")
        self.new_accounts.write(profiles.new_accounts(new, ends.agg(F.min("race_ts")).scalar()), batch_id)
        return self.accounts()

    # -- race documents -------------------------------------------------------------------------
    def release(self, before_ms: int | None = None) -> None:
        """Rank the races that first ended before ``before_ms`` (all, if None) and write the documents of
        those that have none yet.

        Call it without a limit once the source is drained. On a running stream, the limit must lie so
        far back that every rig has delivered its messages up to it.
        """
        facts = self.kpis()
        if facts is None or "refined" not in self.outputs:
            return
        version = self.activity.batches()[-1]
        ends = self.first_ends().join(facts, "session_id", "left_semi")
        if before_ms is not None:
            ends = ends.filter(F.col("first_end_ms") < before_ms)
        ranked = coaching.refined_as_of(facts, ends.withColumnRenamed("first_end_ms", "order_key"))
        earlier = self.refined.read(before=version)
        if earlier is not None:
            ranked = ranked.join(earlier.select("session_id").distinct(), "session_id", "left_anti")
        self.refined.write(ranked, version)
        documents = race_documents(self.refined.of_batch(version), facts)
        write_documents(documents, f"{self.root}/documents/batch={version}")

    # -- results before any race has finished ------------------------------------------------------
    @staticmethod
    def empty_kpis(spark: SparkSession) -> DataFrame:
        """KPI rows of no race (the schema of the KPI table before any race has finished)."""
        samples = spark.createDataFrame([], schemas.EEG_SAMPLES)
        return kpis.session_kpis(timeline.trusted_timeline(samples, spark.createDataFrame([], schemas.RACE_EVENTS)))

    def empty_profiles(self) -> DataFrame:
        events = self.spark.createDataFrame([], schemas.RACE_EVENTS)
        order = self.spark.createDataFrame([], "session_id string, race_ts timestamp")
        races = profiles.user_races(self.empty_kpis(self.spark), results.rosters(events), results.race_results(events), order)
        return profiles.user_profiles(races, self.initial_accounts)

    def empty_refined(self) -> DataFrame:
        order = self.spark.createDataFrame([], "session_id string, order_key long")
        return coaching.refined_as_of(self.empty_kpis(self.spark), order)
