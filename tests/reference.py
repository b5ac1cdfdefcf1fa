"""Compare a Spark job's rows with its reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = (
    "bus_log", "eeg_samples", "race_events", "raw_lines", "headset_captures", "hand_frames", "device_status",
    "player_accounts",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every table of ``folder`` registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, Row):
        return _norm(value.asDict(recursive=False), digits)
    if isinstance(value, dict):
        return tuple(sorted((str(k), _norm(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return None
        return float(f"{f:.{digits}g}") + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, int):
        return float(value) if abs(value) < 2**53 else value
    return value


def normalized(rows, digits: int = 9) -> Counter:
    return Counter(repr(_norm(tuple(r), digits)) for r in rows)


def differences(df: DataFrame, folder: str, sql: str, digits: int = 9, show: int = 5) -> str:
    """Empty when the job and the SQL give the same columns and the same multiset of rows."""
    names, expected = duckdb_rows(folder, sql)
    if list(df.columns) != names:
        return f"columns differ: spark {df.columns} sql {names}"
    got = normalized(df.collect(), digits)
    want = normalized(expected, digits)
    if got == want:
        return ""
    extra = list((got - want).elements())[:show]
    missing = list((want - got).elements())[:show]
    return (
        f"{sum(got.values())} rows vs {sum(want.values())} expected; "
        f"{sum((got - want).values())} unexpected, e.g. {extra}; {sum((want - got).values())} missing, e.g. {missing}"
    )
