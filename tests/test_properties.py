"""Properties of the indicator job: its plan, bounds between indicators, and independence from
partition counts and input order."""

import os

import pytest
from pyspark.sql import functions as F

from neurolap.operators import population
from neurolap.operators.kpis import session_kpis
from neurolap.operators.timeline import trusted_timeline
from neurolap.plans import race_jobs
from neurolap.sources.tables import read_table
from tests.reference import normalized


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_kpi_plan_has_no_python_cartesian_or_global_window(spark, folder):
    rows = trusted_timeline(read_table(spark, folder, "eeg_samples"), read_table(spark, folder, "race_events"))
    plan = session_kpis(rows)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node
    assert "Window" in plan
    # A window without a partition key would move every row to one task.
    assert "SinglePartition" not in plan


def test_calm_focus_never_exceeds_focus_or_calm(spark, folder):
    kpis = race_jobs.session_kpis(spark, folder)
    bad = kpis.filter((F.col("calm_focus_pct") > F.col("tzf_pct")) | (F.col("calm_focus_pct") > F.col("tzc_pct")))
    assert bad.count() == 0
    assert kpis.filter((F.col("valid_pct") <= 0) | (F.col("valid_pct") > 100)).count() == 0


def test_same_answer_for_other_partitions_and_row_order(spark, folder):
    expected = normalized(race_jobs.session_kpis(spark, folder).collect())
    samples = read_table(spark, folder, "eeg_samples")
    events = read_table(spark, folder, "race_events")
    shuffled_samples = samples.repartition(7).orderBy(F.rand(11))
    shuffled_events = events.repartition(3).orderBy(F.rand(5))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        got = normalized(session_kpis(trusted_timeline(shuffled_samples, shuffled_events)).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert got == expected


def test_statistics_from_histogram_equal_direct_statistics(spark, data_dir):
    for name in ("sf0.001", "sf0.01"):
        kpis = race_jobs.session_kpis(spark, os.path.join(data_dir, name))
        direct = normalized(population.global_stats(kpis).collect())
        merged = population.merge_histograms(
            population.value_histogram(kpis.filter(F.col("player") == 1)),
            population.value_histogram(kpis.filter(F.col("player") != 1)),
        )
        assert normalized(population.stats_from_histogram(merged).collect()) == direct, name
