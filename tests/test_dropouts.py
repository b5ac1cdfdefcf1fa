"""Signal dropouts on a hand-built race (made up for the test)."""

from neurolap import schemas
from neurolap.operators.kpis import signal_dropouts
from neurolap.operators.timeline import trusted_timeline

BANDS = (1, 2, 3, 4, 5, 6, 7, 8)


def _sample(seq, ts, level, player=1):
    return ("R", seq, player, 50, 50, BANDS, level, "ok", None, ts)


def test_runs_of_invalid_samples(spark):
    samples = [
        _sample(1, 1000, 0),
        _sample(2, 2000, 26),
        _sample(3, 3000, 200),
        _sample(5, 5000, None),  # a missing level is not a perfect signal
        _sample(6, 6000, 0),
        _sample(8, 7000, 50),
        _sample(7, 7000, 0),  # same instant: seq 7 comes before seq 8
        _sample(9, 1000, 0, player=2),
    ]
    events = [("R", 4, "R", "collision", 4000, 1, None, None)]  # inside the run; does not break it
    timeline = trusted_timeline(
        spark.createDataFrame(samples, schemas.EEG_SAMPLES), spark.createDataFrame(events, schemas.RACE_EVENTS)
    )
    rows = {r.player: r.asDict() for r in signal_dropouts(timeline).collect()}
    assert rows[1] == dict(
        session_id="R", player=1, samples=7, dropouts=2, dropout_samples=4, longest_dropout=3, longest_dropout_ms=3000
    )
    assert rows[2] == dict(
        session_id="R", player=2, samples=1, dropouts=0, dropout_samples=0, longest_dropout=0, longest_dropout_ms=None
    )
