"""KPIs of races whose samples partly reached the bus after the end signal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurolap import schemas
from neurolap.operators import gate, kpis, timeline

RESTATED_COLUMNS = ("session_id", "player", "late_samples", "published_tzf_pct", *kpis.KPI_COLUMNS[2:])


def race_messages(states: DataFrame, control: DataFrame) -> DataFrame:
    """(session_id, seq, player, kind, payload, is_late): kept messages of finished races with their late samples.

    ``states``: rows of ``gate.gate_states``; ``control``: the starts and end signals that they were made with. A race
    is finished once an end signal names it, whether or not the race was open then.
    """
    late = F.coalesce(gate.is_late(), F.lit(False))
    rows = states.where(F.col("kept") | late).select(
        F.when(late, F.col("race_session")).otherwise(F.col("open_session")).alias("session_id"),
        "seq",
        "player",
        F.when(late, F.lit("sample")).otherwise(F.col("kind")).alias("kind"),
        "payload",
        late.alias("is_late"),
    )
    ended = control.where(F.col("is_end") & (F.col("msg_session") != ""))
    return rows.join(ended.select(F.col("msg_session").alias("session_id")).distinct(), "session_id", "left_semi")


def sample_counts(messages: DataFrame) -> DataFrame:
    """(session_id, player, samples, late_samples): how many samples of each player came in time, and how many late."""
    return messages.where("kind = 'sample'").groupBy("session_id", "player").agg(
        F.count_if(~F.col("is_late")).alias("samples"), F.count_if("is_late").alias("late_samples")
    )


def messages_timeline(messages: DataFrame, sampled: DataFrame) -> DataFrame:
    """The trusted timeline of the given race messages; ``sampled`` names their races with samples."""

    def typed(kind: str, schema) -> DataFrame:
        rows = messages.where(F.col("kind") == kind).withColumn("p", F.from_json("payload", schema))
        return rows.select("session_id", "seq", *(F.col(f"p.{f.name}").alias(f.name) for f in schema.fields))

    samples, events = typed("sample", schemas.ESENSE_PAYLOAD), typed("event", schemas.GAME_EVENT_PAYLOAD)
    return timeline.trusted_timeline(samples, events, sampled)


def published_kpis(messages: DataFrame, counts: DataFrame) -> DataFrame:
    """The KPIs as they are without late samples. ``counts``: the messages' ``sample_counts``."""
    return kpis.session_kpis(messages_timeline(messages.where("not is_late"), counts.where("samples > 0")))


def restated_kpis(messages: DataFrame, late: DataFrame, published: DataFrame) -> DataFrame:
    """KPIs of every player of the races with late samples, each sample counted at its own time.

    ``late``: the rows of ``sample_counts`` with late samples. ``published``: the KPI rows given out so far; a player
    without one has a null ``published_tzf_pct``.
    """
    affected = messages.join(late, "session_id", "left_semi")
    counts = late.select("session_id", "player", "late_samples")
    before = published.select("session_id", "player", F.col("tzf_pct").alias("published_tzf_pct"))
    rows = kpis.session_kpis(messages_timeline(affected, late))
    rows = rows.join(counts, ["session_id", "player"], "left").join(before, ["session_id", "player"], "left")
    return rows.fillna(0, ["late_samples"]).select(*RESTATED_COLUMNS)
