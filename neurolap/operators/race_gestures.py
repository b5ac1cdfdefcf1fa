"""Hand gestures on the bus, related to the race they were made in and to the player's focus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neurolap import params, schemas
from neurolap.operators import gate

CHANNEL = "handGesture"


def gesture_focus_changes(
    bus: DataFrame, window_ms: int = params.EVENT_WINDOW_MS, control: DataFrame | None = None
) -> DataFrame:
    """(rig_id, seq, session_id, player, gesture_ts, focus_change, calm_change) of every seated gesture in a race.

    A change is the mean over the player's samples in the window after the gesture less that in the window
    before it, null if either has no score or the gesture no time. Samples count with a perfect signal and both
    bands of the fatigue ratio. Gestures and samples come out of one pass through the gate, and one window
    per race and player looks to both sides, so nothing is joined.
    """
    states = gate.gate_states(bus, control=control, channels=(*gate.GATED_CHANNELS, CHANNEL))
    is_gesture = F.col("channel") == CHANNEL
    made = is_gesture & F.col("open_session").isNotNull() & (F.col("player") != 0)
    sample = F.from_json("payload", schemas.ESENSE_PAYLOAD)
    rows = states.where(made | (F.col("kept") & (F.col("kind") == "sample"))).select(
        "rig_id", "seq", F.col("open_session").alias("session_id"), "player", "sample_ms", is_gesture.alias("is_gesture"), F.when(~is_gesture, sample).alias("s")
    )
    counts = (F.col("s.poorSignalLevel") == 0) & F.col("s.eegPower.theta").isNotNull() & F.col("s.eegPower.highBeta").isNotNull()
    rows = rows.withColumns({c: F.when(counts, F.col(f"s.{c}")) for c in ("attention", "meditation")})
    at = Window.partitionBy("session_id", "player").orderBy("sample_ms")

    def change(score: str) -> Column:
        after, before = (F.avg(score).over(at.rangeBetween(*span)) for span in ((1, window_ms), (-window_ms, -1)))
        return F.when(F.col("sample_ms").isNotNull(), after - before)

    found = rows.withColumns({"focus_change": change("attention"), "calm_change": change("meditation")})
    return found.where("is_gesture").select(
        "rig_id", "seq", "session_id", "player", F.timestamp_millis("sample_ms").alias("gesture_ts"), "focus_change", "calm_change"
    )
