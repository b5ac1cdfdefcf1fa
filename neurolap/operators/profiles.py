"""Long-term user profiles built from user-races: a seat with an email and a KPI row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neurolap import params
from neurolap.functions.ranking import bucketed_rank, day_bucket, prefix_bucket

HISTORY_TYPE = (
    "array<struct<session_id:string,race_ts:timestamp,tzf:double,tzc:double,fatigue_slope:double,lfo_seconds:double>>"
)


def user_races(kpis: DataFrame, seats: DataFrame, results: DataFrame, race_order: DataFrame) -> DataFrame:
    """One row per seat with an email and KPIs, with its finish time, win flag and race order.

    ``seats``: (session_id, player, email); ``results``: race_results; ``race_order``:
    (session_id, race_ts) ordering races by (race_ts, session_id).
    """
    return (
        kpis.join(seats.select("session_id", "player", "email"), ["session_id", "player"])
        .join(results.select("session_id", "player", "race_time_seconds", "is_winner"), ["session_id", "player"], "left")
        .join(race_order.select("session_id", "race_ts"), "session_id")
        .withColumn("is_winner", F.coalesce("is_winner", F.lit(False)))
    )


def _mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr)


def evolution(history: Column, sample: int = params.EVOLUTION_SAMPLE) -> Column:
    """'insufficient' below ``sample`` races; else compares the mean TZF of both ends."""
    tzf = F.transform(history, lambda r: r["tzf"])
    first = _mean(F.slice(tzf, 1, sample))
    last = _mean(F.slice(tzf, -sample, sample))
    return (
        F.when(F.size(history) < sample, F.lit("insufficient"))
        .when(last > first * params.IMPROVING_FACTOR, F.lit("improving"))
        .when(last < first * params.DECLINING_FACTOR, F.lit("declining"))
        .otherwise(F.lit("steady"))
    )


# Race order of a user's races: race time, race id, and the seat when one email holds two.
def _race_order(descending: bool = False) -> list[Column]:
    if descending:
        return [F.col("race_ts").desc_nulls_last(), F.col("session_id").desc(), F.col("player").desc()]
    return [F.col("race_ts").asc_nulls_first(), F.col("session_id").asc(), F.col("player").asc()]


def last_races(races: DataFrame, n: int) -> DataFrame:
    """The last ``n`` user-races of each email in race order, with ``back`` = 1 for the latest.

    ``row_number() <= n`` lets Spark cut each email to n rows before the shuffle, so a
    frequent player costs no more than any other.
    """
    w = Window.partitionBy("email").orderBy(*_race_order(descending=True))
    return races.withColumn("back", F.row_number().over(w)).filter(F.col("back") <= n)


def resolve_user_ids(emails: DataFrame, accounts: DataFrame) -> DataFrame:
    """(email, user_id, is_new) for the distinct ``emails``: existing ids by exact email, and
    new ids above the largest existing one.

    A new id is the largest existing id plus the email's rank, in string order, among the
    new emails, so ids are distinct and the same for the same inputs. Pass every email that
    may need an id (the roster emails), so all jobs give an email the same new id.
    """
    known = emails.select("email").distinct().join(accounts.select("email", "user_id"), "email", "left")
    new = known.filter(F.col("user_id").isNull()).select("email")
    base = accounts.agg(F.coalesce(F.max("user_id"), F.lit(0))).scalar()
    ranked = bucketed_rank(new, [F.col("email")], prefix_bucket(F.col("email")), rank_col="_r").select(
        "email", (base + F.col("_r")).alias("user_id")
    )
    existing = known.filter(F.col("user_id").isNotNull()).select("email", "user_id")
    return existing.withColumn("is_new", F.lit(False)).unionByName(ranked.withColumn("is_new", F.lit(True)))


def user_totals(races: DataFrame) -> DataFrame:
    """Per email: races, wins, lowest non-zero time and highest focus-zone share above zero."""
    return races.groupBy("email").agg(
        F.count(F.lit(1)).alias("total_races"),
        F.count_if("is_winner").alias("total_wins"),
        F.min(F.when(F.col("race_time_seconds") != 0, F.col("race_time_seconds"))).alias("best_time_seconds"),
        F.max(F.when(F.col("tzf_pct") > 0, F.col("tzf_pct"))).alias("best_tzf"),
    )


def user_profiles(
    races: DataFrame,
    accounts: DataFrame,
    roster_emails: DataFrame | None = None,
    history_length: int = params.HISTORY_LENGTH,
) -> DataFrame:
    """Per email: races, wins, win fraction, bests, the last races oldest first, evolution.

    ``roster_emails`` (column ``email``) are the emails new ids are numbered among; by
    default the emails of ``races``.
    """
    totals = user_totals(races)
    entry = F.struct(
        F.col("back"),
        F.struct(
            F.col("session_id"),
            F.col("race_ts"),
            F.col("tzf_pct").alias("tzf"),
            F.col("tzc_pct").alias("tzc"),
            F.col("fatigue_slope"),
            F.col("lfo_avg_seconds").alias("lfo_seconds"),
        ).alias("race"),
    )
    history = (
        last_races(races, history_length)
        .groupBy("email")
        .agg(F.sort_array(F.collect_list(entry), asc=False).alias("_h"))
        .select("email", F.transform("_h", lambda e: e["race"]).cast(HISTORY_TYPE).alias("history"))
    )
    ids = resolve_user_ids(totals.select("email") if roster_emails is None else roster_emails, accounts)
    return (
        totals.join(history, "email")
        .join(ids.select("email", "user_id"), "email")
        .select(
            "email",
            "user_id",
            "total_races",
            "total_wins",
            (F.col("total_wins") / F.col("total_races")).alias("win_fraction"),
            "best_time_seconds",
            "best_tzf",
            "history",
            evolution(F.col("history")).alias("evolution"),
        )
    )


def register_new_players(seats: DataFrame, accounts: DataFrame) -> DataFrame:
    """Roster emails without an account, the first race naming them, and their new id.

    ``seats`` is the roster table (session_id, player, email, start_ms).
    """
    first = seats.groupBy("email").agg(F.min(F.struct("start_ms", "session_id")).alias("_f"))
    ids = resolve_user_ids(first.select("email"), accounts).filter("is_new")
    return first.join(ids, "email").select("email", F.col("_f.session_id").alias("first_session_id"), "user_id")


def new_accounts(registered: DataFrame, created_at: Column) -> DataFrame:
    """Rows to append to the account store for newly registered emails."""
    return registered.select("user_id", "email", created_at.cast("timestamp").alias("created_at"))


def recent_session_comparison(races: DataFrame, attention: DataFrame, sessions: int = 7) -> DataFrame:
    """Each email's last ``sessions`` races numbered from 1 (oldest), with TZF and mean attention.

    ``attention``: attention_by_player rows (session_id, player, avg_attention).
    """
    last = last_races(races, sessions)
    kept = Window.partitionBy("email")
    return (
        last.join(attention.select("session_id", "player", "avg_attention"), ["session_id", "player"], "left")
        .withColumn("session_number", (F.count(F.lit(1)).over(kept) - F.col("back") + 1).cast("int"))
        .select("email", "session_number", "session_id", F.col("tzf_pct").alias("score"), "avg_attention")
    )


def user_tzf_trend(races: DataFrame) -> DataFrame:
    """Per email over all its races: count, first and last TZF, and the slope on race position.

    Positions are ranked per email in day buckets of race time, so a user with a very large
    share of races is not funnelled through one window task.
    """
    ranked = bucketed_rank(
        races.select("email", "race_ts", "session_id", "player", "tzf_pct"),
        _race_order(),
        day_bucket(F.col("race_ts")),
        keys=["email"],
        rank_col="_r",
    )
    positioned = ranked.withColumn("pos", (F.col("_r") - 1).cast("double"))
    return positioned.groupBy("email").agg(
        F.count(F.lit(1)).alias("races"),
        F.min_by("tzf_pct", "pos").alias("first_tzf"),
        F.max_by("tzf_pct", "pos").alias("last_tzf"),
        F.coalesce(F.regr_slope("tzf_pct", "pos"), F.lit(0.0)).alias("tzf_slope"),
    )


def monday_of(ts: Column) -> Column:
    """UTC date of the Monday starting the week of ``ts``."""
    day = F.floor(F.unix_millis(ts) / 86400000)
    return F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))


def user_weekly_activity(races: DataFrame) -> DataFrame:
    """Races, wins and mean TZF of each email per UTC calendar week (weeks start on Monday)."""
    return races.groupBy("email", monday_of(F.col("race_ts")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("races"),
        F.count_if("is_winner").alias("wins"),
        F.avg("tzf_pct").alias("mean_tzf"),
    )


def user_focus_by_hour(races: DataFrame) -> DataFrame:
    """Races and mean TZF of each email per UTC hour of day; a race counts in the hour it ended."""
    hour = F.pmod(F.floor(F.unix_millis("race_ts") / 3600000), F.lit(24)).cast("int")
    return races.filter(F.col("race_ts").isNotNull()).groupBy("email", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("races"), F.avg("tzf_pct").alias("mean_tzf")
    )


def leaderboard_best_times(totals: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` emails by personal best time (ties by email), ranked from 1."""
    best = (
        totals.filter(F.col("best_time_seconds").isNotNull())
        .orderBy("best_time_seconds", "email")
        .limit(top)
        .select("email", "best_time_seconds", "total_races")
    )
    return best.withColumn(
        "rank", F.row_number().over(Window.orderBy("best_time_seconds", "email")).cast("int")
    ).select("rank", "email", "best_time_seconds", "total_races")
