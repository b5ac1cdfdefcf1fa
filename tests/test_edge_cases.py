"""Hand-worked boundary cases of the operators. Every row here is made up for the test."""

import json
import math

import pytest
from pyspark.sql import functions as F

from neurolap import schemas
from neurolap.operators import coaching, kpis, live, profiles, results
from neurolap.operators.gestures import gesture_events
from neurolap.operators.timeline import trusted_timeline

KPI_SCHEMA = (
    "session_id string, player int, valid_pct double, tzf_pct double, tzc_pct double, calm_focus_pct double, "
    "std_dev double, cvf_label string, fatigue_slope double, focus_variation map<string,double>, "
    "calm_variation map<string,double>, lfo_avg_seconds double"
)


def _sample(seq, ts, attention=50, meditation=50, level=0, player=1, theta=10, high_beta=10, race="R"):
    bands = (1, theta, 1, 1, 1, high_beta, 1, 1)
    return (race, seq, player, attention, meditation, bands, level, "ok", None, ts)


def _event(seq, ts, kind, player=1, race="R", time=None, users=None):
    return (race, seq, race, kind, ts, player, time, users)


def _kpis(spark, samples, events=()):
    s = spark.createDataFrame(list(samples), schemas.EEG_SAMPLES)
    e = spark.createDataFrame(list(events), schemas.RACE_EVENTS)
    return {(r.session_id, r.player): r for r in kpis.session_kpis(trusted_timeline(s, e)).collect()}


def _changes(spark, samples, events):
    s = spark.createDataFrame(list(samples), schemas.EEG_SAMPLES)
    e = spark.createDataFrame(list(events), schemas.RACE_EVENTS)
    tl = trusted_timeline(s, e)
    return kpis.event_focus_changes(tl).collect(), kpis.collision_recovery_times(tl).collect()


def test_zone_thresholds_are_strict(spark):
    rows = _kpis(spark, [_sample(1, 1000, 70, 60), _sample(2, 2000, 71, 60), _sample(3, 3000, 70, 61), _sample(4, 4000, 71, 61)])
    r = rows[("R", 1)]
    assert (r.tzf_pct, r.tzc_pct, r.calm_focus_pct) == (50.0, 50.0, 25.0)


def test_share_rounds_half_to_even(spark):
    samples = [_sample(i, 1000 * i, 80 if i == 0 else 10) for i in range(32)]
    assert _kpis(spark, samples)[("R", 1)].tzf_pct == 3.12


@pytest.mark.parametrize(
    "attention, label", [((40, 50, 60), "Estável"), ((35, 50, 65), "Oscilante"), ((25, 50, 75), "Muito Oscilante")]
)
def test_consistency_labels(spark, attention, label):
    samples = [_sample(i, 1000 * i, a) for i, a in enumerate(attention)]
    assert _kpis(spark, samples)[("R", 1)].cvf_label == label


def test_one_valid_sample(spark):
    r = _kpis(spark, [_sample(1, 1000), _sample(2, 2000, level=50)])[("R", 1)]
    assert r.std_dev is None and r.cvf_label == "Muito Oscilante" and r.fatigue_slope == 0.0
    assert r.valid_pct == 50.0


def test_slope_on_index_not_time(spark):
    samples = [
        _sample(1, 1000, theta=10, high_beta=10),
        _sample(2, 1500, level=80, theta=999, high_beta=1),
        _sample(3, 9000, theta=20, high_beta=10),
        _sample(4, 9100, theta=30, high_beta=10),
    ]
    assert _kpis(spark, samples)[("R", 1)].fatigue_slope == pytest.approx(1.0, abs=1e-5)


def test_player_with_only_invalid_rows_and_race_with_only_events(spark):
    samples = [_sample(1, 1000, level=10), _sample(2, 2000, player=2)]
    events = [_event(5, 1500, "collision", race="E")]
    rows = _kpis(spark, samples, events)
    assert set(rows) == {("R", 2)}


COLLISION_RACE = [
    _sample(1, 4999, 0), _sample(2, 5000, 80), _sample(3, 10000, 99), _sample(4, 15000, 20), _sample(5, 15001, 70),
    _sample(6, 18000, 71),
]


def test_collision_window_and_recovery(spark):
    changes, recoveries = _changes(spark, COLLISION_RACE, [_event(9, 10000, "collision")])
    assert len(changes) == 1 and changes[0].focus_change == pytest.approx(-60.0)
    assert len(recoveries) == 1 and recoveries[0].recovery_seconds == pytest.approx(8.0)
    assert _kpis(spark, COLLISION_RACE, [_event(9, 10000, "collision")])[("R", 1)].lfo_avg_seconds == 8.0


def test_overtake_has_no_recovery(spark):
    changes, recoveries = _changes(spark, COLLISION_RACE, [_event(9, 10000, "overtake")])
    assert changes[0].focus_change == pytest.approx(-60.0) and recoveries == []


def test_event_before_first_sample_is_dropped(spark):
    r = _kpis(spark, [_sample(2, 1000), _sample(3, 2000)], [_event(1, 500, "collision")])[("R", 1)]
    assert r.focus_variation == {} and r.calm_variation == {}
    assert r.valid_pct == pytest.approx(66.67)


def _kpi_rows(spark, rows):
    full = [(s, p, 100.0, tzf, 0.0, 0.0, None, "Muito Oscilante", 0.0, {}, {}, lfo) for s, p, tzf, lfo in rows]
    return spark.createDataFrame(full, KPI_SCHEMA)


@pytest.mark.parametrize("tzf, tiers", [((20.0, 40.0), ["default", "p90"]), ((40.0, 40.0), ["default", "default"])])
def test_first_race_tiers(spark, tzf, tiers):
    facts = _kpi_rows(spark, [("R", 1, tzf[0], None), ("R", 2, tzf[1], None)])
    order = spark.createDataFrame([("R", 1000)], "session_id string, order_key long")
    got = {r.player: r.focus_tier for r in coaching.refined_as_of(facts, order).collect()}
    assert [got[1], got[2]] == tiers


def test_resilience_best_tier_needs_a_lower_cut_point(spark):
    facts = _kpi_rows(spark, [("R", p, 10.0, float(p)) for p in (1, 2, 3, 4)])
    got = {r.player: r.resilience_tier for r in coaching.refined_latest(facts).collect()}
    assert got[1] == "p25" and got[4] == "default"


def test_winner_uses_last_time_and_first_finish(spark):
    events = spark.createDataFrame(
        [_event(1, 0, "hasFinished", 2, time=130.0), _event(2, 0, "hasFinished", 1, time=120.0),
         _event(3, 0, "hasFinished", 2, time=120.0)],
        schemas.RACE_EVENTS,
    )
    rows = {r.player: r for r in results.race_results(events).collect()}
    assert rows[1].race_time_seconds == rows[2].race_time_seconds == 120.0
    assert rows[2].is_winner and not rows[1].is_winner


def _user_races(spark, tzfs, times=None):
    rows = []
    for i, tzf in enumerate(tzfs):
        time = None if times is None else times[i]
        rows.append((f"race{i:02d}", 1, "u@example.com", i * 1000, tzf, 0.0, 0.0, None, time, False))
    schema = (
        "session_id string, player int, email string, race_ms long, tzf_pct double, tzc_pct double, "
        "fatigue_slope double, lfo_avg_seconds double, race_time_seconds double, is_winner boolean"
    )
    return spark.createDataFrame(rows, schema).withColumn("race_ts", F.timestamp_millis("race_ms"))


def _accounts(spark):
    return spark.createDataFrame([], schemas.PLAYER_ACCOUNTS)


def test_bests_ignore_zero(spark):
    p = profiles.user_profiles(_user_races(spark, [0.0], [0.0]), _accounts(spark)).first()
    assert p.best_time_seconds is None and p.best_tzf is None and p.total_races == 1


@pytest.mark.parametrize(
    "tzfs, verdict",
    [([10, 90], "insufficient"), ([10, 50, 90], "steady"), ([10, 20, 30, 40], "improving"),
     ([40, 30, 20, 10], "declining")],
)
def test_evolution(spark, tzfs, verdict):
    p = profiles.user_profiles(_user_races(spark, [float(t) for t in tzfs]), _accounts(spark)).first()
    assert p.evolution == verdict


def test_history_keeps_last_ten(spark):
    p = profiles.user_profiles(_user_races(spark, [0.0, 0.0] + [50.0] * 10), _accounts(spark)).first()
    assert p.total_races == 12 and len(p.history) == 10 and p.evolution == "steady"
    assert [h.session_id for h in p.history] == [f"race{i:02d}" for i in range(2, 12)]


def test_live_mean_and_peak(spark):
    rows = [(7, 1, 1, 100, "ok", 0)] + [(7, 1, i, 10, "ok", 0) for i in range(2, 302)]
    messages = spark.createDataFrame(rows, "rig_id long, player int, seq long, attention int, status string, poorSignalLevel int")
    r = live.live_stats(messages).first()
    assert r.rolling_mean == 10.0 and r.peak == 100 and r.readings == 301 and len(r.recent) == 100


def test_gesture_debounce(spark):
    closed = [{"x": 0.0, "y": 0.0, "z": 0.0}] * 21
    closed = [dict(p, y=float(i % 4 == 0 and i >= 8)) for i, p in enumerate(closed)]
    opened = [{"x": 0.0, "y": 0.0, "z": 0.0}] * 21
    pattern = ["c"] * 4 + ["o"] + ["c"] * 7 + ["n"] + ["c"] * 5
    frames = [
        (1, 1, i + 1, (i + 1) * 33, closed if f == "c" else (opened if f == "o" else None))
        for i, f in enumerate(pattern)
    ]
    events = gesture_events(spark.createDataFrame(frames, schemas.HAND_FRAMES), block=4).collect()
    assert sorted(r.seq for r in events) == [10, 18]
    assert not math.isnan(events[0].ts_ms)
