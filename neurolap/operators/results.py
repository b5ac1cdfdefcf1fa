"""Race results and rosters from the raw game events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def race_results(events: DataFrame) -> DataFrame:
    """Finish time of every seat (its last finish by seq) and the race winner.

    The winner has the lowest time; a tie goes to the seat whose first finish came first.
    Finishes without a seat or a time are ignored.
    """
    finishes = events.filter(
        (F.col("eventType") == "hasFinished") & F.col("player").isNotNull() & F.col("raceTimeSeconds").isNotNull()
    )
    seats = finishes.groupBy("session_id", "player").agg(
        F.max_by("raceTimeSeconds", "seq").alias("race_time_seconds"),
        F.min("seq").alias("first_finish_seq"),
    )
    order = Window.partitionBy("session_id").orderBy("race_time_seconds", "first_finish_seq", "player")
    return seats.withColumn("is_winner", F.row_number().over(order) == 1)


def first_starts(events: DataFrame) -> DataFrame:
    """(session_id, start_seq, start_ms, users): each race's first 'raceStarted' event by seq."""
    starts = events.filter(F.col("eventType") == "raceStarted")
    first = starts.groupBy("session_id").agg(
        F.min_by(F.struct(F.col("seq"), F.col("timestamp"), F.col("users")), F.col("seq")).alias("s")
    )
    return first.select(
        "session_id",
        F.col("s.seq").alias("start_seq"),
        F.col("s.timestamp").alias("start_ms"),
        F.col("s.users").alias("users"),
    )


def rosters(events: DataFrame) -> DataFrame:
    """(session_id, player, email, start_ms): seat emails of each race's first start.

    A repeated seat takes its last entry; seats whose email is NULL or empty drop out.
    Emails are kept exactly as sent.
    """
    entries = first_starts(events).select(
        "session_id", "start_ms", F.posexplode("users").alias("pos", "entry")
    )
    seats = entries.filter(F.col("entry.playerId").isNotNull()).groupBy("session_id", F.col("entry.playerId").alias("player")).agg(
        F.max(F.struct(F.col("pos"), F.col("entry.email").alias("email"))).alias("last"),
        F.first("start_ms").alias("start_ms"),
    )
    return seats.select("session_id", "player", F.col("last.email").alias("email"), "start_ms").filter(
        F.col("email").isNotNull() & (F.length("email") > 0)
    )


def head_to_head_records(events: DataFrame) -> DataFrame:
    """Races and wins between every pair of users who sat in the same race.

    Pairs are formed within a race only, and a race has a handful of seats, so the self-join
    on the race id emits a bounded number of rows per race.
    """
    seats = rosters(events)
    winners = race_results(events).filter("is_winner").select("session_id", F.col("player").alias("winner"))
    a = seats.select("session_id", F.col("player").alias("seat_a"), F.col("email").alias("email_a"))
    b = seats.select("session_id", F.col("player").alias("seat_b"), F.col("email").alias("email_b"))
    pairs = a.join(b, "session_id").filter(F.col("email_a") < F.col("email_b"))
    pairs = pairs.join(winners, "session_id", "left")
    per_race = pairs.groupBy("session_id", "email_a", "email_b").agg(
        F.max(F.col("winner") == F.col("seat_a")).alias("won_a"),
        F.max(F.col("winner") == F.col("seat_b")).alias("won_b"),
    )
    return per_race.groupBy("email_a", "email_b").agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if(F.coalesce("won_a", F.lit(False))).alias("wins_a"),
        F.count_if(F.coalesce("won_b", F.lit(False))).alias("wins_b"),
    )


def lap_times(events: DataFrame) -> DataFrame:
    """Every completed lap with the seconds since the same player's lap before, and the fastest marked.

    Laps logged twice (same race, player and time) count once. A first lap has no gap, so a player with
    a single lap has no fastest one; of equal gaps the earlier lap is the fastest.
    """
    done = (F.col("eventType") == "lapCompleted") & F.col("player").isNotNull() & F.col("timestamp").isNotNull()
    laps = events.filter(done).select("session_id", "player", "timestamp").distinct()
    seat = Window.partitionBy("session_id", "player")
    order = seat.orderBy("timestamp")
    gap = (F.col("timestamp") - F.lag("timestamp").over(order)) / 1000.0
    timed = laps.withColumn("lap", F.row_number().over(order)).withColumn("gap_seconds", gap)
    best = F.min(F.when(F.col("gap_seconds").isNotNull(), F.struct("gap_seconds", "lap"))).over(seat)
    return timed.withColumn("_best", best).select(
        "session_id",
        "player",
        "lap",
        F.timestamp_millis("timestamp").alias("lap_ts"),
        "gap_seconds",
        F.coalesce(F.col("lap") == F.col("_best.lap"), F.lit(False)).alias("is_fastest"),
    )
