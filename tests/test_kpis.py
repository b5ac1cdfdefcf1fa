import math

import pytest

from neurolap import schemas
from neurolap.operators.kpis import session_kpis
from neurolap.operators.timeline import trusted_timeline
from tests import golden

EXPECTED = {
    ("A", 1): dict(valid_pct=78.95, tzf_pct=46.67, tzc_pct=40.0, calm_focus_pct=33.33, std_dev=32.55,
                   cvf_label="Muito Oscilante", fatigue_slope=0.54588,
                   focus_variation={"collision": -4.366667, "overtake": 12.225},
                   calm_variation={"collision": -1.066667, "overtake": -3.75}),
    ("A", 2): dict(valid_pct=100.0, tzf_pct=26.67, tzc_pct=53.33, calm_focus_pct=20.0, std_dev=33.26,
                   cvf_label="Muito Oscilante", fatigue_slope=0.96501, focus_variation={}, calm_variation={}),
    ("B", 1): dict(valid_pct=93.75, tzf_pct=26.67, tzc_pct=33.33, calm_focus_pct=6.67, std_dev=28.34,
                   cvf_label="Muito Oscilante", fatigue_slope=-0.86456,
                   focus_variation={"overtake": -24.4}, calm_variation={"overtake": -10.6}),
    ("B", 2): dict(valid_pct=100.0, tzf_pct=13.33, tzc_pct=26.67, calm_focus_pct=0.0, std_dev=24.31,
                   cvf_label="Oscilante", fatigue_slope=-0.52726, focus_variation={}, calm_variation={}),
}


@pytest.fixture(scope="module")
def golden_timeline(spark):
    samples = spark.createDataFrame(golden.sample_rows(), schemas.EEG_SAMPLES)
    events = spark.createDataFrame(golden.event_rows(), schemas.RACE_EVENTS)
    return trusted_timeline(samples, events)


def test_timeline_row_counts(golden_timeline):
    counts = {r.session_id: r["count"] for r in golden_timeline.groupBy("session_id").count().collect()}
    assert counts == {"A": 34, "B": 31}


def test_golden_kpis(golden_timeline):
    rows = {(r.session_id, r.player): r.asDict() for r in session_kpis(golden_timeline).collect()}
    assert set(rows) == set(EXPECTED)
    for key, want in EXPECTED.items():
        got = rows[key]
        for name, value in want.items():
            if isinstance(value, dict):
                assert set(got[name]) == set(value), (key, name)
                for k, v in value.items():
                    assert math.isclose(got[name][k], v, abs_tol=1e-6), (key, name, k)
            else:
                assert got[name] == value, (key, name, got[name])
        assert got["lfo_avg_seconds"] is None
