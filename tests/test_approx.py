"""Approximate queries against exact answers from DuckDB, within the error each one states."""

import os

import pytest

from neurolap.plans import bus_jobs, race_jobs, race_sql
from neurolap.plans.bus_sql import _ESENSE
from tests.reference import duckdb_rows


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _within_rank(values: list, reported, q: float, error: float = 0.01) -> bool:
    """True if ``reported`` is a value whose 1-based rank in ``values`` (ascending) lies within
    error * n of q * n. Below 100 values no rank may lie that close to q * n, so there the
    nearest ranks (one position either way) are accepted."""
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == reported]
    return any(abs(r - q * n) <= max(error * n, 1.0) for r in ranks)


def test_attention_quantiles_by_rig(spark, folder):
    _, exact = duckdb_rows(
        folder, _ESENSE + "SELECT rig_id, list(attention) FROM esense WHERE attention IS NOT NULL GROUP BY rig_id"
    )
    values = dict(exact)
    rows = bus_jobs.approx_attention_quantiles_by_rig(spark, folder).collect()
    assert {r.rig_id for r in rows} == set(values)
    for r in rows:
        assert r.samples == len(values[r.rig_id])
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            assert _within_rank(values[r.rig_id], r[name], q), (r.rig_id, name)


def test_tzf_percentiles(spark, folder):
    _, exact = duckdb_rows(folder, race_sql.SESSION_KPIS.replace("SELECT * FROM kpis", "SELECT tzf_pct FROM kpis"))
    values = [v for (v,) in exact]
    row = race_jobs.approx_tzf_percentiles(spark, folder).first()
    for q, name in ((0.25, "tzf_q25"), (0.5, "tzf_q50"), (0.75, "tzf_q75"), (0.9, "tzf_q90")):
        assert _within_rank(values, row[name], q), name


def test_distinct_players_daily(spark, folder):
    sql = """
    WITH starts AS (
        SELECT DISTINCT rig_id, seq, recv_ms, payload FROM bus_log
        WHERE channel = 'gameEvent' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    ),
    emails AS (
        SELECT CAST(epoch_ms(recv_ms) AS DATE) AS day,
               unnest(json_extract_string(payload, '$.users[*].email') || [NULL]) AS email
        FROM starts
        WHERE json_extract_string(payload, '$.eventType') = 'raceStarted'
    )
    SELECT day, count(DISTINCT nullif(email, '')) FROM emails GROUP BY day"""
    _, exact = duckdb_rows(folder, sql)
    expected = dict(exact)
    rows = {r.day: r.players for r in bus_jobs.approx_distinct_players_daily(spark, folder).collect()}
    assert set(rows) == set(expected)
    for day, players in rows.items():
        assert abs(players - expected[day]) <= 0.05 * expected[day], day


def test_top_rigs(spark, folder):
    _, exact = duckdb_rows(folder, "SELECT rig_id, count(DISTINCT seq) FROM bus_log GROUP BY rig_id")
    counts = dict(exact)
    rows = bus_jobs.approx_top_rigs(spark, folder).collect()
    assert [r["rank"] for r in rows] == list(range(1, min(10, len(counts)) + 1))
    assert [r.messages for r in rows] == sorted((r.messages for r in rows), reverse=True)
    for r in rows:
        assert abs(r.messages - counts[r.rig_id]) <= 0.01 * counts[r.rig_id]
    tenth = sorted(counts.values(), reverse=True)[: len(rows)][-1]
    reported = {r.rig_id for r in rows}
    assert all(rig in reported for rig, c in counts.items() if c > tenth * 1.02)
