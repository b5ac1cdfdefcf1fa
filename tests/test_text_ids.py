"""Race ids that look like numbers, and empty inputs. All rows are made up for the tests."""

import json

from neurolap import schemas
from neurolap.operators.bus_metrics import approx_distinct_players_daily
from neurolap.operators.kpis import event_windows
from neurolap.operators.timeline import trusted_timeline
from tests.test_edge_cases import _event, _sample


def _timeline(spark, samples, events):
    return trusted_timeline(spark.createDataFrame(samples, schemas.EEG_SAMPLES), spark.createDataFrame(events, schemas.RACE_EVENTS))


def test_recovery_search_on_a_long_race(spark):
    """20,000 samples in one seat, a collision early and focus regained at the very end."""
    samples = [_sample(k, 1000 * k, attention=90 if k in (1, 19_999) else 10) for k in range(1, 20_000)]
    rows = event_windows(_timeline(spark, samples, [_event(30_000, 1500, "collision")]))
    assert [r.recovery_seconds for r in rows.where("is_event").collect()] == [(19_999_000 - 1500) / 1000]


def test_day_whose_only_start_names_nobody(spark):
    start = {"eventType": "raceStarted", "sessionId": "x", "timestamp": 1, "users": []}
    bus = spark.createDataFrame([(1, 1, 86_400_000, "gameEvent", json.dumps(start))], schemas.BUS_LOG)
    assert [r.players for r in approx_distinct_players_daily(bus).collect()] == [0]
