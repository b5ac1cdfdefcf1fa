"""State functions of the keyed streams: vectorised pandas over one key's rows of a batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

from neurolap import params


def _fresh(pdfs: Iterator[pd.DataFrame], last_seq) -> pd.DataFrame:
    pdf = pd.concat(list(pdfs), ignore_index=True)
    pdf = pdf.sort_values("seq", kind="stable").drop_duplicates("seq")
    if last_seq is not None:
        pdf = pdf[pdf["seq"] > last_seq]
    return pdf.reset_index(drop=True)


LIVE_INPUT = "rig_id long, player int, seq long, attention int, status string, poorSignalLevel int"
LIVE_OUTPUT = (
    "rig_id long, player int, last_seq long, readings long, rolling_mean double, peak int, last_attention int, "
    "last_status string, last_poor_signal_level int, recent array<int>"
)
LIVE_STATE = (
    "last_seq long, readings long, peak int, window array<int>, last_attention int, last_status string, "
    "last_level int"
)


def live_stats(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Dashboard statistics of one (rig, seat) stream, emitted after every batch with news."""
    if state.exists:
        last_seq, readings, peak, window, last_att, last_status, last_level = state.get
        window = list(window)
    else:
        last_seq, readings, peak, window, last_att, last_status, last_level = None, 0, 0, [], None, None, None
    pdf = _fresh(pdfs, last_seq)
    if pdf.empty:
        return
    att = pdf["attention"]
    readings += len(pdf)
    if att.notna().any():
        peak = max(int(peak), int(att.max()))
    values = [None if pd.isna(v) else int(v) for v in att.tolist()]
    window = (window + values)[-params.LIVE_MEAN_LENGTH:]
    last = pdf.iloc[-1]
    last_att = None if pd.isna(last["attention"]) else int(last["attention"])
    last_status = last["status"] if isinstance(last["status"], str) and last["status"] != "" else "unknown"
    last_level = None if pd.isna(last["poorSignalLevel"]) else int(last["poorSignalLevel"])
    last_seq = int(last["seq"])
    state.update((last_seq, readings, peak, window, last_att, last_status, last_level))
    mean = float(np.mean([0 if v is None else v for v in window]))
    yield pd.DataFrame(
        [[key[0], key[1], last_seq, readings, mean, peak, last_att, last_status, last_level, window[-params.LIVE_SERIES_LENGTH:]]],
        columns=["rig_id", "player", "last_seq", "readings", "rolling_mean", "peak", "last_attention", "last_status",
                 "last_poor_signal_level", "recent"],
    )


GESTURE_INPUT = "rig_id long, player int, seq long, ts_ms long, closed boolean"
GESTURE_OUTPUT = "rig_id long, player int, seq long, ts_ms long"
GESTURE_STATE = "last_seq long, run long"


def gestures(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Debounced fist gestures of one camera stream. State: last seq and closed-run length.

    The held state turns true exactly at the frame that makes the closed run reach
    ``DEBOUNCE_FRAMES``, so the run length (capped there) is all the state needed.
    """
    held = params.DEBOUNCE_FRAMES
    last_seq, carry = state.get if state.exists else (None, 0)
    pdf = _fresh(pdfs, last_seq)
    if pdf.empty:
        return
    closed = pdf["closed"].fillna(False).to_numpy(bool)
    idx = np.arange(len(closed))
    last_open = np.maximum.accumulate(np.where(~closed, idx, -1))
    run = np.where(last_open >= 0, idx - last_open, idx + 1 + carry)
    run = np.where(closed, run, 0)
    events = pdf[closed & (run == held)]
    state.update((int(pdf["seq"].iloc[-1]), int(min(run[-1], held))))
    if not events.empty:
        yield events[["rig_id", "player", "seq", "ts_ms"]]
