import glob
import json
import os

import pandas as pd
import pytest

from neurolap import schemas
from neurolap.operators.gate import collect_race_raw, gate_states, race_openings, unclosed_races
from neurolap.streaming.bus_gate import GatedBus
from tests import brute


def _bus(spark, rows):
    return spark.createDataFrame(rows, schemas.BUS_LOG)


def _sample(player=1):
    return json.dumps({"player": player, "attention": 50, "meditation": 50, "poorSignalLevel": 0, "timeStamp": 1})


def _start(sid):
    return json.dumps({"sessionId": sid, "eventType": "raceStarted", "timestamp": 1, "users": []})


def _event(sid):
    return json.dumps({"sessionId": sid, "eventType": "collision", "timestamp": 1, "player": 1})


def _end(sid):
    return json.dumps({"sessionId": sid})


def test_gate_table(spark):
    # sample, start X, sample, end Y, sample, start Z, event for X, sample, end Z, sample
    msgs = [
        ("eSense", _sample()), ("gameEvent", _start("X")), ("eSense", _sample()), ("hasFinished", _end("Y")),
        ("eSense", _sample()), ("gameEvent", _start("Z")), ("gameEvent", _event("X")), ("eSense", _sample()),
        ("hasFinished", _end("Z")), ("eSense", _sample()),
    ]
    rows = [(7, i + 1, 1000 + i, c, p) for i, (c, p) in enumerate(msgs)]
    for block in (2, 3, 1 << 16):
        got = collect_race_raw(_bus(spark, rows), block=block).orderBy("seq").collect()
        samples = [(r.seq, r.session_id) for r in got if r.kind == "sample"]
        events = [(r.seq, r.session_id) for r in got if r.kind == "event"]
        assert samples == [(3, "X"), (5, "X"), (8, "Z")], block
        assert events == [(2, "X"), (6, "Z")], block


def test_gate_ignores_bad_starts_and_copies(spark):
    rows = [
        (1, 1, 0, "gameEvent", _start("A")),
        (1, 2, 0, "gameEvent", json.dumps({"eventType": "raceStarted", "sessionId": ""})),
        (1, 3, 0, "eSense", _sample(0)),
        (1, 4, 0, "eSense", _sample(2)),
        (1, 4, 0, "eSense", _sample(2)),
        (1, 5, 0, "eSense", '{"player": 1, "attention"'),
        (1, 6, 0, "raceStarted", _start("B")),
        (1, 7, 0, "hasFinished", _end("A")),
        (1, 8, 0, "hasFinished", _end("A")),
        (2, 1, 0, "eSense", _sample()),
    ]
    got = collect_race_raw(_bus(spark, rows), block=2).orderBy("rig_id", "seq").collect()
    assert [(r.rig_id, r.seq, r.kind, r.session_id) for r in got] == [(1, 1, "event", "A"), (1, 4, "sample", "A")]
    openings = race_openings(_bus(spark, rows), block=2).collect()
    assert [(o.opened_seq, o.close_seq) for o in openings] == [(1, 7)]
    assert unclosed_races(_bus(spark, rows), block=2).count() == 0


def test_messages_carry_their_own_race_only(spark):
    """A block may hold many races; if each message held the closes of all, rows would grow with them."""
    rows, seq = [], 0
    for race in range(300):
        for channel, payload in (("gameEvent", _start(f"R{race}")), ("eSense", _sample()), ("hasFinished", _end(f"R{race}")), ("eSense", _sample())):
            seq += 1
            rows.append((1, seq, seq, channel, payload))
    states = gate_states(_bus(spark, rows))
    got = states.filter("kind = 'sample'").select("seq", "open_session", "opened_seq", "close_seq").orderBy("seq").collect()
    assert [tuple(r) for r in got] == [(4 * k + 2, f"R{k}", 4 * k + 1, 4 * k + 3) for k in range(300)]
    assert "map_from_entries" not in states._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_gate_matches_sequential_scan(spark, data_dir, table):
    path = os.path.join(data_dir, table, "bus_log.parquet")
    if not os.path.exists(path):
        pytest.skip(f"no {table} tables")
    pdf = pd.read_parquet(path)
    want_kept, want_open = brute.gate(pdf.itertuples(index=False, name=None))
    bus = spark.read.parquet(path)
    for block in (64, 1 << 16):
        got = collect_race_raw(bus, block=block).collect()
        assert sorted(tuple(r) for r in got) == sorted(want_kept), block
        openings = race_openings(bus, block=block).collect()
        assert sorted((o.rig_id, o.opened_seq, o.session_id, o.close_seq) for o in openings) == sorted(
            (o["rig_id"], o["opened_seq"], o["session_id"], o["close_seq"]) for o in want_open
        )


def test_a_batch_is_read_three_times(spark, scratch):
    """Once each for the control messages, the blocks of each rig, and the messages themselves."""
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(part.num_rows)
            yield part

    messages = [("gameEvent", _start("A")), ("eSense", _sample()), ("hasFinished", _end("A")), ("gameEvent", _start("B"))]
    gated = GatedBus(spark, scratch)
    for batch in range(2):  # the second one starts from the rigs' state after the first
        rows = [(rig, 4 * batch + k, k, *message) for rig in (1, 2) for k, message in enumerate(messages)]
        read.value = 0
        gated(_bus(spark, rows).mapInArrow(counted, schemas.BUS_LOG), batch)
        assert read.value == 3 * len(rows)
    rigs = gated.rigs.read().collect()
    assert sorted((r.rig_id, r.last_seq, r.open_race) for r in rigs) == [(1, 7, "B"), (2, 7, "B")]


def test_kept_messages_lie_by_kind_and_race(spark, scratch):
    """Reading only the events then skips the pages of samples, of which there are many more."""
    rows = []
    for race in ("B", "A", "C"):
        for channel, payload in (("gameEvent", _start(race)), ("eSense", _sample()), ("gameEvent", _event(race)), ("hasFinished", _end(race))):
            rows.append((1, len(rows), len(rows), channel, payload))
    gated = GatedBus(spark, scratch)
    gated(_bus(spark, rows), 0)
    files = [pd.read_parquet(f) for f in glob.glob(f"{scratch}/gated/batch=*/*.parquet")]
    places = [list(zip(f["kind"], f["session_id"], f["seq"])) for f in files]
    assert sum(map(len, places)) == len(rows) and all(p == sorted(p) for p in places)
