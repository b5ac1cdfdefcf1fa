"""Jobs over tables without rows, raw files that are all rejected, and values far out of the usual range."""

import datetime as dt

import pytest

from neurolap import schemas
from neurolap.operators import population
from neurolap.plans import race_jobs, serving_jobs
from neurolap.sources.tables import TABLE_SCHEMAS, table_path


@pytest.fixture()
def no_rows(spark, scratch):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(scratch, name))
    return scratch


def test_serving_jobs_without_rows(spark, no_rows):
    assert race_jobs.process_raw_race_files(spark, no_rows).count() == 0
    assert serving_jobs.raw_to_serving_batch(spark, no_rows).count() == 0
    records = serving_jobs.upsert_serving_tables(spark, no_rows).collect()
    assert {r.table for r in records} == {"global_stats"}


def test_all_raw_files_rejected(spark, scratch):
    # Truncated on purpose: every file holds a line that cannot be parsed.
    lines = [(f"raw_data/r{k}/{name}.jsonl", 1, '{"player": 1, "atten') for k in range(3) for name in ("player_1_eeg", "game_events")]
    spark.createDataFrame(lines, schemas.RAW_LINES).write.parquet(table_path(scratch, "raw_lines"))
    assert race_jobs.process_raw_race_files(spark, scratch).count() == 0


def test_recovery_of_years_after_a_clock_jump(spark):
    years = 6 * 365 * 86400.0
    facts = [("a", 1, 50.0, 2.5), ("b", 1, 60.0, years), ("c", 1, 70.0, 4.5), ("c", 2, 80.0, None)]
    kpis = spark.createDataFrame(facts, "session_id string, player int, tzf_pct double, lfo_avg_seconds double")
    start = dt.datetime(2026, 2, 1)
    order = spark.createDataFrame([(r, start + dt.timedelta(hours=k)) for k, r in enumerate("abc")], "session_id string, order_key timestamp")
    for races_per_bucket in (20_000, 1):
        cuts = population.as_of_cut_points(kpis, order, lfo_quantiles=(0.25, 1.0), races_per_bucket=races_per_bucket)
        found = {r.session_id: (r.tzf_p50, r.lfo_p25, r.lfo_p100) for r in cuts.collect()}
        assert found == {"a": (50.0, 2.5, 2.5), "b": (55.0, 2.5 + (years - 2.5) * 0.25, years), "c": (65.0, 3.5, years)}
