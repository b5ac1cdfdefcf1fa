"""Races from raw files, duels and rolling means on rows with known answers."""

import os

from pyspark.sql import functions as F

from neurolap.operators import kpis, live
from neurolap.operators.kpis import KPI_COLUMNS
from neurolap.plans import race_jobs, race_sql
from neurolap.sources.tables import read_table
from tests.reference import differences, normalized


def _lines(table, name):
    """The rows of a raw table as lines of one JSON file per race and ``name``."""
    fields = [c for c in table.columns if c not in ("session_id", "seq")]
    path = F.concat(F.lit("raw_data/"), "session_id", F.lit("/"), name, F.lit(".jsonl"))
    return table.select(path.alias("path"), F.col("seq").cast("int").alias("line_no"), F.to_json(F.struct(*fields)).alias("line"))


def test_races_keep_their_kpis_through_raw_files(spark, data_dir, scratch):
    small = os.path.join(data_dir, "sf0.001")
    samples, events = read_table(spark, small, "eeg_samples"), read_table(spark, small, "race_events")
    seat = F.concat(F.lit("player_"), F.coalesce("player", F.lit(0)).cast("string"), F.lit("_eeg"))
    lines = _lines(samples, seat).unionByName(_lines(events, F.lit("game_events")))
    # A deliberately cut line: its file, and so the race, must not appear.
    broken = spark.createDataFrame([("raw_data/broken/player_1_eeg.jsonl", 1, '{"player": 1,')], "path string, line_no int, line string")
    lines.unionByName(broken).write.parquet(f"{scratch}/raw_lines.parquet")
    got = race_jobs.process_raw_race_files(spark, scratch)
    assert not differences(got.select(*KPI_COLUMNS), small, race_sql.SESSION_KPIS)
    winners = got.filter("is_winner").select("session_id", "player", "race_time_seconds")
    known = race_jobs.race_results(spark, small).filter("is_winner").join(got, ["session_id", "player"], "left_semi")
    assert normalized(winners.collect()) == normalized(known.select(winners.columns).collect())
    assert got.filter("email is not null").count() == race_jobs._user_races(spark, small).count()


def test_focus_duels(spark):
    # Made-up readings (second, player, attention): 1 leads for 2 s, level for 1 s, then 2 leads for 3 s.
    readings = [(0, 1, 50), (1, 2, 40), (3, 1, 40), (4, 2, 90), (7, 1, 95), (9, 2, 10)]
    rows = [("a", i, 1000 * s, p, v, True) for i, (s, p, v) in enumerate(readings)]
    rows += [("alone", 1, 0, 1, 50, True), ("alone", 2, 5000, 1, 60, True), ("a", 50, 2000, 2, 99, False)]
    timeline = spark.createDataFrame(
        rows, "session_id string, seq long, ms long, player int, attention int, is_signal_valid boolean"
    ).withColumn("ts", F.timestamp_millis("ms"))
    results = spark.createDataFrame([("a", 2, True), ("a", 1, False)], "session_id string, player int, is_winner boolean")
    assert [tuple(r) for r in kpis.focus_duels(timeline, results).collect()] == [("a", 2.0, 3.0, 1.0, 1, 2)]


def test_rolling_attention_does_not_depend_on_chunks(spark):
    values = [None, 10, 80, 3, None, 60, 20, 20, 90, 1, 0, 5]
    rows = [(1, 1, 10 * i, v) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "rig_id long, player int, seq long, attention int")
    want = []
    for i in range(len(values)):
        last = [v or 0 for v in values[max(0, i - 4) : i + 1]]
        want.append((10 * i, sum(last) / len(last), max(v or 0 for v in values[: i + 1])))
    for chunk in (2, 5, 100):
        got = live.rolling_attention(messages, mean_length=5, chunk=chunk).select("seq", "rolling_mean", "peak")
        assert normalized(got.collect()) == normalized(want)
