"""Closed-fist gestures from hand landmarks, debounced over consecutive camera frames.

A frame is closed when all four fingertips lie below the joint two landmarks lower (image
y grows downwards). The held state of a frame is true when it and the ``frames - 1``
frames before it in the same camera stream are closed; a gesture is a frame where the held
state turns true.

Streams are long and a busy rig has many of their frames, so frames are cut into blocks of
seq. Each block gets, as a halo, the last ``frames`` frames before it (taken from the tails
of earlier blocks); then the debounce is a short window within (stream, block).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neurolap import params

STREAM = ("rig_id", "player")


def is_closed(landmarks: Column, fingertips: tuple[int, ...] = params.FINGERTIPS) -> Column:
    """True for a hand with at least 21 points whose fingertips are all below their joints."""
    folded = [F.get(landmarks, tip)["y"] > F.get(landmarks, tip - 2)["y"] for tip in fingertips]
    test = F.size(landmarks) >= 21
    for cond in folded:
        test = test & cond
    return F.coalesce(F.when(landmarks.isNotNull(), test), F.lit(False))


def classified_frames(frames: DataFrame) -> DataFrame:
    """One row per distinct (rig_id, player, seq): ts_ms, ``closed`` and ``no_hand``.

    Copies of a frame are equal, so each frame is classified where it is read and only these
    small columns, not the landmark arrays, are shuffled to drop the copies.
    """
    return frames.select(
        *STREAM,
        "seq",
        "ts_ms",
        is_closed(F.col("landmarks")).alias("closed"),
        F.col("landmarks").isNull().alias("no_hand"),
    ).dropDuplicates([*STREAM, "seq"])


def gesture_events(
    frames: DataFrame, frames_held: int = params.DEBOUNCE_FRAMES, block: int = 1 << 16
) -> DataFrame:
    """(rig_id, player, seq, ts_ms) of every frame where the held state turns true."""
    rows = classified_frames(frames).drop("no_hand").withColumn("block", F.floor(F.col("seq") / F.lit(block)))
    # Last frames of every block, at most ``frames_held`` of them (cut before the shuffle).
    tail_order = Window.partitionBy(*STREAM, "block").orderBy(F.col("seq").desc())
    tails = (
        rows.withColumn("_back", F.row_number().over(tail_order))
        .filter(F.col("_back") <= frames_held)
        .groupBy(*STREAM, "block")
        .agg(F.collect_list(F.struct("seq", "closed")).alias("tail"))
    )
    # The halo of a block: the last frames of the blocks before it (non-empty blocks hold at
    # least one frame each, so ``frames_held`` earlier blocks are enough).
    before = Window.partitionBy(*STREAM).orderBy("block").rowsBetween(-frames_held, -1)
    halo_sets = tails.withColumn("_prev", F.array_sort(F.flatten(F.collect_list("tail").over(before))))
    halo_sets = halo_sets.withColumn(
        "_halo", F.slice("_prev", F.greatest(F.size("_prev") - (frames_held - 1), F.lit(1)), frames_held)
    )
    halo = halo_sets.select(*STREAM, "block", F.explode("_halo").alias("h")).select(
        *STREAM, "block", F.col("h.seq").alias("seq"), F.lit(None).cast("bigint").alias("ts_ms"),
        F.col("h.closed").alias("closed"), F.lit(True).alias("is_halo"),
    )
    both = rows.withColumn("is_halo", F.lit(False)).unionByName(halo)
    w = Window.partitionBy(*STREAM, "block").orderBy("seq")
    last_n = w.rowsBetween(-(frames_held - 1), 0)
    held = (F.count(F.lit(1)).over(last_n) == frames_held) & (F.count_if("closed").over(last_n) == frames_held)
    states = both.withColumn("held", held).withColumn("_prev_held", F.lag("held", 1, False).over(w))
    return states.filter(~F.col("is_halo") & F.col("held") & ~F.col("_prev_held")).select(*STREAM, "seq", "ts_ms")


def gesture_summary_by_stream(frames: DataFrame, frames_held: int = params.DEBOUNCE_FRAMES) -> DataFrame:
    """Per camera stream: frames, frames without a hand, closed frames and gestures."""
    counts = classified_frames(frames).groupBy(*STREAM).agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if("no_hand").alias("no_hand"),
        F.count_if("closed").alias("closed"),
    )
    gestures = gesture_events(frames, frames_held).groupBy(*STREAM).agg(F.count(F.lit(1)).alias("gestures"))
    return counts.join(gestures, list(STREAM), "left").select(
        *STREAM, "frames", "no_hand", "closed", F.coalesce("gestures", F.lit(0)).alias("gestures")
    )
