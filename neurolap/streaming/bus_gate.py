"""The race gate run on the live bus, one micro-batch at a time.

Between batches only one small row per rig is kept: its last sequence number and the race open
after it. A batch starts from these rows: each open race enters it as a start message in front of
the rig's new messages, and the batch then goes through the same blocked scan as a whole log. No
task holds all messages of a busy rig, and results do not depend on how the bus is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurolap.operators import gate
from neurolap.sources.sinks import BatchTable, SnapshotTable, write_raw_layer

GATED = ("rig_id", "seq", "recv_ms", "session_id", "kind", "player", "payload")


class GatedBus:
    """``foreachBatch`` handler that appends the kept messages under ``root``.

    ``rows`` holds samples and events with their race, and one 'trigger' row for every end signal that
    names a race, whether or not it closed it. The samples and events also go to the raw layer as
    JSON lines. Messages must arrive in ``seq`` order per rig from batch to batch; those at or below
    a rig's last number are copies and are dropped. A replayed batch rewrites its own rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.rows = BatchTable(spark, f"{self.root}/gated")
        self.rigs = SnapshotTable(spark, f"{self.root}/rigs")
        # With the limit, Spark knows that it is empty and drops the joins with it, which would shuffle the first batch.
        self.no_rigs = spark.createDataFrame([], "rig_id long, last_seq long, open_race string").limit(0)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rigs = self.rigs.read(before=batch_id)
        rigs = self.no_rigs if rigs is None else rigs
        fresh = (
            batch.join(rigs.select("rig_id", "last_seq"), "rig_id", "left")
            .filter(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq")))
            .drop("last_seq")
        )
        # The only messages without an arrival time are these made-up starts.
        carried = rigs.filter(F.col("open_race").isNotNull()).select(
            "rig_id",
            F.col("last_seq").alias("seq"),
            F.lit(None).cast("long").alias("recv_ms"),
            F.lit("gameEvent").alias("channel"),
            F.to_json(F.struct(F.lit("raceStarted").alias("eventType"), F.col("open_race").alias("sessionId"))).alias("payload"),
        )
        messages = fresh.select(*carried.columns).unionByName(carried)
        control = gate.control_messages(messages).checkpoint()
        carried = gate.carried_starts(messages, control).checkpoint()
        self.rows.write(self._kept(messages, control, carried), batch_id)
        kept = self.rows.of_batch(batch_id)
        write_raw_layer(kept.filter(F.col("kind") != "trigger"), f"{self.root}/raw", batch_id)
        self.rigs.write(self._next_rigs(rigs, messages, control, carried), batch_id)

    def _kept(self, messages: DataFrame, control: DataFrame, carried: DataFrame) -> DataFrame:
        is_trigger = (F.col("channel") == "hasFinished") & (F.col("msg_session") != "")
        states = gate.gate_states(messages, control=control, carried=carried).filter(F.col("recv_ms").isNotNull())
        rows = states.withColumn("kind", F.when(is_trigger, F.lit("trigger")).otherwise(F.col("kind"))).withColumn(
            "session_id", F.when(is_trigger, F.col("msg_session")).otherwise(F.col("open_session"))
        )
        # Sorted by kind and race, so reading the events alone, or a few races, skips most other rows.
        return rows.filter(F.col("kind").isNotNull()).select(*GATED).sortWithinPartitions("kind", "session_id", "seq")

    @staticmethod
    def _next_rigs(rigs: DataFrame, messages: DataFrame, control: DataFrame, carried: DataFrame) -> DataFrame:
        seen = carried.groupBy("rig_id").agg(F.max("last_seq").alias("last_seq"))
        still_open = F.when(F.col("close_seq").isNull(), F.col("session_id"))
        last = gate.race_openings(messages, control=control, carried=carried).groupBy("rig_id").agg(
            F.max_by(still_open, "opened_seq").alias("open_race")
        )
        return seen.join(last, "rig_id", "left").unionByName(rigs.join(seen, "rig_id", "left_anti"))
