"""Streaming queries over several micro-batches and a restart equal their batch answers.

Each table is split into files by ranges of its order column (so every key's rows arrive in
order, as they do on a live bus); half of the files are streamed, the query stops, the rest
arrive and the query resumes from its checkpoint. The final output is compared with the
reference SQL over the whole table.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from neurolap.operators.kpis import KPI_COLUMNS
from neurolap.plans import bus_sql, device_sql
from neurolap.sources.tables import read_table, stream_table
from neurolap.streaming import jobs
from neurolap.streaming.bus_gate import GatedBus
from neurolap.streaming.finished import FinishedRaces
from tests.reference import differences, normalized

PARTS = 4


def _write_part(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def _split(spark, folder, scratch, name, column):
    """Ranges of ``column`` in order, each one written as its own file later by ``_release``."""
    table = read_table(spark, folder, name)
    lo, hi = table.agg(F.min(column), F.max(column)).first()
    step = (hi - lo) // PARTS + 1
    return [table.filter((F.col(column) >= lo + i * step) & (F.col(column) < lo + (i + 1) * step)) for i in range(PARTS)]


def _run_in_two_halves(spark, folder, scratch, name, column, start):
    """Stream the first half of the parts, stop, add the rest and resume from the checkpoint."""
    parts = _split(spark, folder, scratch, name, column)
    path = os.path.join(scratch, f"{name}.parquet")
    for part in parts[: PARTS // 2]:
        _write_part(part, path)
    jobs.run_to_end(start(stream_table(spark, scratch, name, max_files_per_trigger=1)))
    for part in parts[PARTS // 2 :]:
        _write_part(part, path)
    jobs.run_to_end(start(stream_table(spark, scratch, name, max_files_per_trigger=1)))


@pytest.fixture()
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_session_gate_across_batches(spark, small, scratch):
    gated, ckpt = GatedBus(spark, f"{scratch}/tables"), f"{scratch}/ckpt"
    _run_in_two_halves(spark, small, scratch, "bus_log", "seq", lambda s: jobs.session_gate(s, gated, ckpt))
    got = gated.rows.read().filter("kind != 'trigger'").select("rig_id", "seq", "session_id", "kind", "player", "payload")
    assert not differences(got, small, bus_sql.STREAM_SESSION_GATE)


def test_live_stats_across_batches(spark, small, scratch):
    sink, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _run_in_two_halves(spark, small, scratch, "bus_log", "seq", lambda s: jobs.live_stats(s, sink, ckpt))
    assert not differences(jobs.latest_live_stats(spark, sink), small, bus_sql.STREAM_LIVE_STATS)


def test_gestures_across_batches(spark, small, scratch):
    sink, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _run_in_two_halves(spark, small, scratch, "hand_frames", "seq", lambda s: jobs.gesture_events(s, sink, ckpt))
    assert not differences(spark.read.parquet(sink), small, device_sql.STREAM_GESTURE_EVENTS)


def test_headset_packets_across_batches(spark, small, scratch):
    sink, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _run_in_two_halves(
        spark, small, scratch, "headset_captures", "capture_id", lambda s: jobs.headset_packets(s, sink, ckpt)
    )
    assert not differences(spark.read.parquet(sink), small, device_sql.STREAM_HEADSET_PACKETS)


def test_device_alerts_across_batches(spark, small, scratch):
    sink, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    _run_in_two_halves(spark, small, scratch, "device_status", "ts_ms", lambda s: jobs.device_alerts(s, sink, ckpt))
    assert not differences(spark.read.parquet(sink), small, device_sql.STREAM_DEVICE_ALERTS)


def test_finished_races_across_batches(spark, small, scratch):
    processor = FinishedRaces(spark, f"{scratch}/tables", read_table(spark, small, "player_accounts"))
    ckpt = f"{scratch}/ckpt"
    _run_in_two_halves(spark, small, scratch, "bus_log", "seq", lambda s: jobs.finished_races(s, processor, ckpt))
    processor.release()
    assert not differences(processor.kpis().select(*KPI_COLUMNS), small, bus_sql.PROCESS_FINISHED_RACES)
    assert not differences(processor.stats.read(), small, bus_sql.STREAM_GLOBAL_STATS)
    assert not differences(processor.refined.read(), small, bus_sql.STREAM_REFINED_SUMMARIES)


def test_streamed_profiles_keep_ids_distinct(spark, small, scratch):
    accounts = read_table(spark, small, "player_accounts")
    processor = FinishedRaces(spark, f"{scratch}/tables", accounts, frozenset({"profiles"}))
    ckpt = f"{scratch}/ckpt"
    _run_in_two_halves(spark, small, scratch, "bus_log", "seq", lambda s: jobs.finished_races(s, processor, ckpt))
    rows = processor.profiles().select("email", "user_id").collect()
    assert rows
    assert len({r.user_id for r in rows}) == len(rows)
    known = {r.email: r.user_id for r in accounts.collect()}
    assert all(known.get(r.email, r.user_id) == r.user_id for r in rows)
    store = processor.accounts()
    assert store.count() == store.select("email").distinct().count()
    assert store.count() == store.select("user_id").distinct().count()


def test_replayed_batch_changes_nothing(spark, small, scratch):
    batch = read_table(spark, small, "bus_log")
    processor = FinishedRaces(spark, f"{scratch}/tables", read_table(spark, small, "player_accounts"))

    def tables():
        return [
            normalized(processor.kpis().collect()),
            normalized(processor.stats.read().collect()),
            normalized(processor.profiles().collect()),
            normalized(processor.refined.read().collect()),
        ]

    processor(batch, 0)
    processor.release()
    first = tables()
    processor(batch, 0)
    processor.release()
    assert tables() == first
    assert not differences(processor.kpis().select(*KPI_COLUMNS), small, bus_sql.PROCESS_FINISHED_RACES)


def _message(rig, seq, channel, **payload):
    return rig, seq, 1_770_000_000_000 + 1000 * seq, channel, json.dumps(payload)


def _race(rig, first, name, attention, email):
    """Made-up messages of one race: a start with its roster, twelve samples, a finish, an end signal."""
    at = 1_770_000_000_000 + 1000 * first
    roster = [{"playerId": 1, "email": email}]
    start = _message(rig, first, "gameEvent", sessionId=name, eventType="raceStarted", timestamp=at, users=roster)
    samples = [
        _message(rig, first + i, "eSense", player=1, attention=attention + i, meditation=50, poorSignalLevel=0,
                 timeStamp=at + 1000 * i, eegPower={"theta": 100 + i, "highBeta": 50})
        for i in range(1, 13)
    ]
    finish = _message(rig, first + 13, "gameEvent", sessionId=name, eventType="hasFinished", player=1,
                      timestamp=at + 13_000, raceTimeSeconds=13.0)
    return [start, *samples, finish, _message(rig, first + 14, "hasFinished", sessionId=name)]


def test_results_do_not_depend_on_batches(spark, scratch):
    """An end signal ahead of its race, a race over three batches, and an earlier finish that arrives last."""
    early = _message(3, 1, "hasFinished", sessionId="0042")
    long_race, late = _race(1, 100, "0042", 65, "ann@example.org"), _race(2, 20, "b", 60, "bob@example.org")
    accounts = spark.createDataFrame([], "user_id long, email string, created_at timestamp")

    def run(name, batches):
        processor = FinishedRaces(spark, f"{scratch}/{name}", accounts)
        for k, rows in enumerate(batches):
            processor(spark.createDataFrame(rows, "rig_id long, seq long, recv_ms long, channel string, payload string"), k)
        processor.release()
        profiles = processor.profiles().drop("user_id")
        tables = (processor.kpis(), processor.stats.read(), profiles, processor.refined.read())
        return [normalized(t.select(sorted(t.columns)).collect()) for t in tables]

    whole = run("whole", [[early, *long_race, *late]])
    assert [len(t) for t in whole] == [2, 1, 2, 2]
    assert run("cut", [[early], long_race[:5], long_race[5:9], long_race[9:], late]) == whole


def test_timelines_of_finished_races_share_files(spark, scratch):
    """Many made-up races that finish in one batch, one of which goes on in the next."""
    names = [f"{k:04d}" for k in range(60)]
    races = [_race(k % 3, 100 * k, name, 60, f"driver{k}@example.org") for k, name in enumerate(names)]
    schema = "rig_id long, seq long, recv_ms long, channel string, payload string"
    processor = FinishedRaces(spark, f"{scratch}/t", spark.createDataFrame([], "user_id long, email string, created_at timestamp"))
    processor(spark.createDataFrame([row for race in races for row in race[:-2]] + [race[-1] for race in races], schema), 0)
    for layer in ("raw", "trusted"):
        files = [f for _, _, found in os.walk(f"{scratch}/t/{layer}") for f in found if f.startswith("part-")]
        assert 0 < len(files) <= 8
    assert {(r.session_id, r["count"]) for r in processor.timelines().groupBy("session_id").count().collect()} == {
        (name, 13) for name in names
    }
    again = [_message(7, 1, "gameEvent", sessionId="0042", eventType="raceStarted", timestamp=1_770_000_000_000)]
    processor(spark.createDataFrame(again, schema), 1)
    counts = {r.session_id: r["count"] for r in processor.timelines().groupBy("session_id").count().collect()}
    assert counts == {name: 14 if name == "0042" else 13 for name in names}
