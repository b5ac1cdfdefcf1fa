"""Which rows a classifier may learn from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str, parts: int, part: int) -> Column:
    """True for the rows set aside for evaluation: crc32 of the key as text leaves ``part`` modulo
    ``parts``. Null keys are hashed as the empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts == part


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, those whose keys have the smallest hashes; a broadcast of it is bounded."""
    return rows.orderBy(F.xxhash64(F.col(key)), F.col(key)).limit(most)
