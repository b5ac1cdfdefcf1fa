"""KPIs of races with late samples, and how often their messages are read."""

import json

from neurolap import schemas
from neurolap.operators import gate, restate


def _start(race):
    return "gameEvent", json.dumps({"eventType": "raceStarted", "sessionId": race, "timestamp": 0})


def _end(race):
    return "hasFinished", json.dumps({"sessionId": race})


def _sample(player, ms, attention=80, level=0):
    values = {"player": player, "timeStamp": ms, "attention": attention, "meditation": 50, "poorSignalLevel": level}
    return "eSense", json.dumps(values)


def _bus(spark, rigs):
    """Message k of a rig has the number k and arrives at k seconds."""
    rows = [(rig, k, 1000 * k, *message) for rig, messages in rigs.items() for k, message in enumerate(messages, 1)]
    return spark.createDataFrame(rows, schemas.BUS_LOG)


def _made_up_log(spark):
    """Made-up messages: races with late samples of either player or of both, one without, one that never ends."""
    rigs = {
        1: [_start("both"), _sample(1, 1000), _sample(2, 1500), _end("both"), _sample(1, 2000, 10), _end("both")],
        2: [_start("only late"), _end("only late"), _sample(1, 1000), _sample(None, 1000), _sample(0, 1000)],
        3: [_start("new player"), _sample(1, 1000), _end("new player"), _sample(2, 1500), _sample(2, 9000)],
        4: [_start("in time"), _sample(1, 1000), _end("in time"), _end("")],
        5: [_start("no end"), _sample(1, 1000), _start("no signal"), _end("no signal"), _sample(1, 1000, level=200)],
    }
    log = _bus(spark, rigs)
    return log.unionByName(log.where("seq % 2 = 1"))  # with copies


def test_messages_go_through_the_gate_once(spark, scratch):
    """The finished races come from the small control table, and races with samples from their counts."""
    _made_up_log(spark).write.parquet(f"{scratch}/log")
    log = spark.read.parquet(f"{scratch}/log")
    control = gate.control_messages(log).checkpoint()
    rows = restate.race_messages(gate.gate_states(log, control=control), control)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("lag(") == 1

    rows.write.parquet(f"{scratch}/messages")
    messages = spark.read.parquet(f"{scratch}/messages")
    counts = restate.sample_counts(messages).checkpoint()
    plan = restate.messages_timeline(messages, counts)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation ") == 2  # samples and events
