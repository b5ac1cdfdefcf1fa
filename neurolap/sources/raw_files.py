"""Raw JSON-lines files of races (the collector's output), given as (path, line_no, line).

A file whose lines do not all parse as JSON objects is rejected whole, as the raw loader
has always done; the other files of the race load normally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from neurolap import schemas
from neurolap.functions import is_json_object
from neurolap.sources.tables import read_by_race

_FIELDS_EEG = "player int, attention int, meditation int, poorSignalLevel int, timeStamp bigint"
_FIELDS_EVENT = "player int, eventType string, timestamp bigint, raceTimeSeconds double"


def _with_file_checks(lines: DataFrame) -> DataFrame:
    name = F.element_at(F.split("path", "/"), -1)
    return (
        lines.withColumn("session_id", F.element_at(F.split("path", "/"), -2))
        .withColumn(
            "kind",
            F.when(name.rlike(r"^player_[0-9]+_eeg\.jsonl$"), F.lit("eeg")).when(name == "game_events.jsonl", F.lit("events")),
        )
        .withColumn("ok", is_json_object(F.col("line")))
        .withColumn(
            "first_bad_line", F.min(F.when(~F.col("ok"), F.col("line_no"))).over(Window.partitionBy("path"))
        )
    )


def parse_raw_files(lines: DataFrame) -> DataFrame:
    """Typed rows of every file without an unparsable line."""
    checked = _with_file_checks(lines).filter(F.col("first_bad_line").isNull())
    eeg = F.from_json("line", _FIELDS_EEG)
    event = F.from_json("line", _FIELDS_EVENT)
    is_eeg = F.col("kind") == "eeg"
    return checked.withColumn("e", eeg).withColumn("v", event).select(
        "path",
        "line_no",
        "session_id",
        "kind",
        F.col("e.player").alias("player"),
        F.col("e.attention").alias("attention"),
        F.col("e.meditation").alias("meditation"),
        F.col("e.poorSignalLevel").alias("poor_signal_level"),
        F.when(is_eeg, F.col("e.timeStamp")).when(F.col("kind") == "events", F.col("v.timestamp")).alias("time_ms"),
        F.col("v.eventType").alias("event_type"),
        F.col("v.raceTimeSeconds").alias("race_time_seconds"),
    )


def raw_races(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(samples, events) of all files without an unparsable line, with the columns of the ``eeg_samples`` and
    ``race_events`` tables, bands and rosters included. ``seq`` numbers a race's lines by file and line."""
    checked = _with_file_checks(lines).filter(F.col("first_bad_line").isNull() & F.col("kind").isNotNull())
    order = Window.partitionBy("session_id").orderBy("path", "line_no")
    rows = checked.withColumn("seq", F.row_number().over(order).cast("long"))

    def typed(kind: str, payload: StructType) -> DataFrame:
        parsed = rows.filter(F.col("kind") == kind).withColumn("p", F.from_json("line", payload))
        return parsed.select("session_id", "seq", *[F.col(f"p.{f.name}").alias(f.name) for f in payload.fields])

    return typed("eeg", schemas.ESENSE_PAYLOAD), typed("events", schemas.GAME_EVENT_PAYLOAD)


def rejected_raw_files(lines: DataFrame) -> DataFrame:
    """(path, session_id, kind, first_bad_line) of every rejected file."""
    checked = _with_file_checks(lines).filter(F.col("first_bad_line").isNotNull())
    return checked.groupBy("path", "session_id", "kind").agg(F.min("first_bad_line").alias("first_bad_line"))


def read_raw_layer(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a raw layer written by ``sinks.write_raw_layer``, as (path, line_no, line).

    ``path`` is ``<race>/<file>.jsonl``, with a ``batch=<id>/`` prefix for the batches of a stream, so
    ``parse_raw_files`` reads it like any other raw file. In a layer with a folder per race, each file is
    read whole (it holds one line per sample of a player, so it is small) and split into numbered lines.
    """
    files = read_by_race(spark, path, "text", wholetext="true")
    prefix = F.concat(F.lit("batch="), F.col("batch").cast("string"), F.lit("/")) if "batch" in files.columns else F.lit("")
    if "session_id" not in files.columns:
        lines = spark.read.schema("path string, line_no int, line string, batch long").json(path)
        return lines.select(F.concat(prefix, "path").alias("path"), "line_no", "line")
    named = files.select(
        F.concat(prefix, F.col("session_id"), F.lit("/"), F.col("file"), F.lit(".jsonl")).alias("path"),
        F.posexplode(F.split(F.col("value"), "\n")).alias("pos", "line"),
    )
    return named.filter(F.col("line") != "").select(
        "path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )
