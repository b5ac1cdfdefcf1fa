"""Spark session settings and the shared folder for durable intermediate output."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: AQE re-plans joins and coalesces small shuffles at run
# time, and its broadcast threshold is the size check behind every small-side join.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def scale_conf(
    input_bytes: int, shuffle_partition_bytes: int = 1 << 30, split_bytes: int = 256 << 20, cores: int = 8
) -> dict[str, str]:
    """Settings sized for ``input_bytes`` of input.

    Shuffle partitions of about ``shuffle_partition_bytes`` (at least two per core), so a
    partition fits an executor's memory with room to sort; scan splits of ``split_bytes``;
    AQE's advisory size and skew threshold to match. AQE coalesces partitions that turn out
    small, and the largest shuffles (the timeline on (session_id, player), the gate on
    (rig, block)) carry less than the input, since only the columns a job reads are shuffled.
    For 100 TB this gives about 93,000 shuffle partitions.
    """
    shuffle_partitions = max(2 * cores, -(-input_bytes // shuffle_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(split_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(shuffle_partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "neurolap", **conf: str) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Durable intermediate tables, stream checkpoints and sinks of the registered jobs go under
    it, so they survive the loss of an executor. Raises if the session names none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/neurolap/{job}/{uuid.uuid4().hex}"
