"""Tables whose rows are replaced by key, and the jobs that keep their results in one."""

import os

from pyspark.sql.types import LongType, StringType, StructField, StructType
from neurolap.plans import race_jobs

SCHEMA = StructType([StructField("race", StringType()), StructField("player", LongType()), StructField("score", LongType())])


def _rows(table):
    return sorted(tuple(r) for r in table.read().collect())


def test_kpis_of_other_races_stay(spark, data_dir, scratch):
    first = race_jobs.session_kpis(spark, os.path.join(data_dir, "sf0.001"), f"{scratch}/kpis")
    before = {(r.session_id, r.player) for r in first.collect()}
    both = race_jobs.session_kpis(spark, os.path.join(data_dir, "sf0.01"), f"{scratch}/kpis").collect()
    after = {(r.session_id, r.player) for r in both}
    assert before <= after and len(both) == len(after)
