"""Meeting places for hashed keys of the whole corpus, with packed arrays instead of a row per key.

A map task sorts the keys of a batch into buckets and sends each bucket's part of every array as one
value. Keys that repeat within the batch are sent once, so a very common key reaches its bucket once
per batch, not once per document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

REPEATED = np.iinfo(np.int64).min  # in the place of an owner: this key repeats within its batch


def runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A stable order of the keys, where each run of equal keys starts in it, and the runs' lengths."""
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return order, starts, np.diff(np.r_[starts, len(keys)])


def run_starts(*ordered: np.ndarray) -> np.ndarray:
    """Where runs of rows that agree in all the ordered columns start."""
    if not len(ordered[0]):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.r_[True, np.any([c[1:] != c[:-1] for c in ordered], axis=0)])


def to_buckets(bucket: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """The buckets that occur, and for each column the bytes of their parts."""
    order, starts, lengths = runs(bucket)
    spans = [slice(a, a + n) for a, n in zip(starts, lengths)]
    return [pa.array(bucket[order][starts].astype(np.int64)), *(pa.array([x[s].tobytes() for s in spans], pa.binary()) for x in (c[order] for c in columns))]


def gathered(rows: pd.DataFrame, **kinds: str) -> list[np.ndarray]:
    """The arrays of a bucket, put together again from all rows."""
    return [np.frombuffer(b"".join(rows[c]), kind) for c, kind in kinds.items()]
