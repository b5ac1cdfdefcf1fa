"""Reading the telemetry tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from neurolap import schemas

TABLE_SCHEMAS = {
    "bus_log": schemas.BUS_LOG,
    "eeg_samples": schemas.EEG_SAMPLES,
    "race_events": schemas.RACE_EVENTS,
    "raw_lines": schemas.RAW_LINES,
    "headset_captures": schemas.HEADSET_CAPTURES,
    "hand_frames": schemas.HAND_FRAMES,
    "device_status": schemas.DEVICE_STATUS,
    "player_accounts": schemas.PLAYER_ACCOUNTS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder`` (a Parquet file or folder named ``<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` with any rows: without, there is no data file to read."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(folder) and any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(folder))


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table back with the columns it was written with, also if it had no rows."""
    if not has_files(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_by_race(
    spark: SparkSession, path: str, source: str = "parquet", empty: StructType | None = None, **options: str
) -> DataFrame:
    """Read a layer with one folder per race; race ids stay text, also those that look like numbers.

    A layer without rows has no files; it is read as an empty frame of the schema ``empty``, if given.
    """
    if empty is not None and not has_files(spark, path):
        return spark.createDataFrame([], empty)
    reader = spark.read.format(source).options(**options)
    schema = reader.load(path).schema
    fields = [StructField(f.name, StringType() if f.name == "session_id" else f.dataType) for f in schema]
    return reader.schema(StructType(fields)).load(path)


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a file stream with its declared schema.

    A stream source needs a folder or a glob; a single file is given as a glob matching
    exactly that file.
    """
    path = table_path(folder, name)
    if os.path.isfile(path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
