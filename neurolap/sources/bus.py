"""The message bus log: de-duplication, payload parsing and routing by channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neurolap.functions import is_json_object

CHANNELS = ("eSense", "gameEvent", "hasFinished", "raceStarted", "blink", "handGesture")
TIMESTAMPED = ("eSense", "blink", "handGesture")

ROUTED_COLUMNS = (
    "rig_id", "seq", "recv_ms", "channel", "parse_ok", "session_id", "player", "event_type", "event_ms", "attention",
    "meditation", "poor_signal_level", "status", "source", "race_time_seconds", "blink", "roster_size",
)

# Fields read from every payload. The game and headset payloads are parsed separately because
# 'timestamp' and 'timeStamp' only differ in case.
_GAME_FIELDS = "sessionId string, eventType string, timestamp bigint, player int, raceTimeSeconds double, users array<struct<playerId:int,email:string>>, blink int"
_SAMPLE_FIELDS = "player int, attention int, meditation int, poorSignalLevel int, status string, source string, timeStamp bigint"


def dedupe_bus_log(bus: DataFrame) -> DataFrame:
    """One row per (rig_id, seq); copies are equal in every column, so any one is kept."""
    return bus.dropDuplicates(["rig_id", "seq"])


def parse_payloads(messages: DataFrame) -> DataFrame:
    """Adds ``parse_ok`` and the structs ``g`` (game fields) and ``s`` (sample fields)."""
    ok = is_json_object(F.col("payload"))
    return (
        messages.withColumn("parse_ok", ok)
        .withColumn("g", F.when(ok, F.from_json("payload", _GAME_FIELDS)))
        .withColumn("s", F.when(ok, F.from_json("payload", _SAMPLE_FIELDS)))
    )


def route_bus_channels(bus: DataFrame) -> DataFrame:
    """Typed records of the six known channels, one per distinct (rig_id, seq).

    Copies of a message are equal, so payloads are parsed where they are read and only the
    typed columns (not the payload text) are shuffled to drop the copies.
    """
    parsed = parse_payloads(bus.filter(F.col("channel").isin(*CHANNELS)))
    esense = F.col("channel") == "eSense"
    event_ms = (
        F.when(F.col("channel").isin(*TIMESTAMPED), F.col("s.timeStamp"))
        .when(F.col("channel") == "gameEvent", F.col("g.timestamp"))
    )
    return parsed.select(
        "rig_id",
        "seq",
        "recv_ms",
        "channel",
        "parse_ok",
        F.col("g.sessionId").alias("session_id"),
        F.col("g.player").alias("player"),
        F.col("g.eventType").alias("event_type"),
        event_ms.alias("event_ms"),
        F.when(esense, F.col("s.attention")).alias("attention"),
        F.when(esense, F.col("s.meditation")).alias("meditation"),
        F.when(esense, F.col("s.poorSignalLevel")).alias("poor_signal_level"),
        F.when(esense, F.col("s.status")).alias("status"),
        F.when(esense, F.col("s.source")).alias("source"),
        F.col("g.raceTimeSeconds").alias("race_time_seconds"),
        F.col("g.blink").alias("blink"),
        F.when(F.col("g.users").isNotNull(), F.size("g.users")).alias("roster_size"),
    ).dropDuplicates(["rig_id", "seq"])


def esense_messages(bus: DataFrame) -> DataFrame:
    """Distinct parsable eSense messages with their sample fields flattened (no payload text).

    Parsed before the copies are dropped, so the shuffle carries typed fields only.
    """
    parsed = parse_payloads(bus.filter(F.col("channel") == "eSense")).filter("parse_ok")
    return parsed.select("rig_id", "seq", "recv_ms", "s.*").dropDuplicates(["rig_id", "seq"])


def bus_data_quality(bus: DataFrame) -> DataFrame:
    """Per channel: rows, distinct messages, repeats, unparsable payloads, missing ids, bad seats.

    Each row is checked where it is read; only (rig_id, seq), the channel and three flags are
    shuffled to count copies, never the payload text.
    """
    parsed = parse_payloads(bus)
    session = F.col("g.sessionId")
    flags = parsed.select(
        "rig_id",
        "seq",
        "channel",
        F.col("parse_ok"),
        (F.col("parse_ok") & F.col("channel").isin("gameEvent", "hasFinished") & (session.isNull() | (session == "")))
        .alias("no_session"),
        (F.col("parse_ok") & (F.col("channel") == "eSense") & (F.col("s.player").isNull() | (F.col("s.player") == 0)))
        .alias("no_player"),
    )
    messages = flags.groupBy("rig_id", "seq").agg(
        F.first("channel").alias("channel"),
        F.first("parse_ok").alias("parse_ok"),
        F.first("no_session").alias("no_session"),
        F.first("no_player").alias("no_player"),
        F.count(F.lit(1)).alias("copies"),
    )
    missing_session = F.coalesce(F.col("no_session"), F.lit(False))
    bad_player = F.coalesce(F.col("no_player"), F.lit(False))
    return messages.groupBy("channel").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated"),
        F.count_if(~F.col("parse_ok")).alias("unparsable"),
        F.count_if(missing_session).alias("missing_session"),
        F.count_if(bad_player).alias("bad_player"),
    )


def unparsable_messages(bus: DataFrame) -> DataFrame:
    """Quarantine: distinct messages whose payload is not a JSON object."""
    return dedupe_bus_log(bus).filter(~is_json_object(F.col("payload")))


def write_channel_tables(routed: DataFrame, path: str) -> None:
    """One Parquet table per channel under ``path``/channel=<name>."""
    routed.write.mode("overwrite").partitionBy("channel").parquet(path)


def write_deduplicated(bus: DataFrame, path: str) -> None:
    """The de-duplicated log partitioned by rig, sorted by seq within each file.

    Range partitioning on (rig_id, seq) spreads a busy rig over many tasks and files.
    """
    rows = dedupe_bus_log(bus).repartitionByRange("rig_id", "seq").sortWithinPartitions("rig_id", "seq")
    rows.write.mode("overwrite").partitionBy("rig_id").parquet(path)


__all__ = [
    "CHANNELS",
    "bus_data_quality",
    "dedupe_bus_log",
    "esense_messages",
    "parse_payloads",
    "route_bus_channels",
    "unparsable_messages",
    "write_channel_tables",
    "write_deduplicated",
]
