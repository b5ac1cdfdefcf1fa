"""Per player and race indicators: focus, calm, consistency, fatigue, event effects, recovery.

All of them come from one pass over the trusted timeline: a single shuffle on
(session_id, player), the windows of the event study and of the sample index on that
partitioning, and one aggregation. No join and no Python code run in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neurolap import params
from neurolap.functions import consistency_label, fatigue_ratio, round_half_even
from neurolap.operators.timeline import KEY, with_ts_ms
from neurolap.schemas import BAND_NAMES

KPI_COLUMNS = (
    "session_id",
    "player",
    "valid_pct",
    "tzf_pct",
    "tzc_pct",
    "calm_focus_pct",
    "std_dev",
    "cvf_label",
    "fatigue_slope",
    "focus_variation",
    "calm_variation",
    "lfo_avg_seconds",
)


def _player_rows(timeline: DataFrame) -> DataFrame:
    """Rows of seated players with ``ts_ms``, the fatigue ratio and the eligibility flag.

    Eligible samples (valid signal and a fatigue ratio) are the ones the fatigue slope, the
    event windows and the recovery search look at.
    """
    ratio = fatigue_ratio(F.col("theta"), F.col("highBeta"))
    return (
        with_ts_ms(timeline)
        .filter(F.col("player").isNotNull())
        .withColumn("ratio", ratio)
        .withColumn("eligible", F.col("is_signal_valid") & ratio.isNotNull())
        .withColumn("is_event", F.col("game_event_type").isNotNull() & F.col("ts_ms").isNotNull())
    )


def event_windows(
    timeline: DataFrame,
    window_ms: int = params.EVENT_WINDOW_MS,
    focus_threshold: int = params.FOCUS_THRESHOLD,
) -> DataFrame:
    """Timeline rows of seated players with the event study columns filled in on every row.

    For a row at instant t: means and counts of eligible samples in [t - window, t) and
    (t, t + window], and ``next_focus_ms``, the first eligible sample after t whose attention
    exceeds the focus threshold anywhere later in the race.
    """
    rows = _player_rows(timeline)
    w = Window.partitionBy(*KEY).orderBy("ts_ms")
    before = w.rangeBetween(-window_ms, -1)
    after = w.rangeBetween(1, window_ms)
    # Later rows, read backwards: a growing frame keeps one running minimum per race.
    ahead = Window.partitionBy(*KEY).orderBy(F.desc("ts_ms")).rangeBetween(Window.unboundedPreceding, -1)
    eligible = F.col("eligible")
    attention = F.when(eligible, F.col("attention"))
    meditation = F.when(eligible, F.col("meditation"))
    one = F.when(eligible, F.lit(1))
    focused_at = F.when(eligible & (F.col("attention") > focus_threshold), F.col("ts_ms"))
    return (
        rows.withColumn("n_before", F.count(one).over(before))
        .withColumn("n_after", F.count(one).over(after))
        .withColumn("attention_before", F.avg(attention).over(before))
        .withColumn("attention_after", F.avg(attention).over(after))
        .withColumn("meditation_before", F.avg(meditation).over(before))
        .withColumn("meditation_after", F.avg(meditation).over(after))
        .withColumn("next_focus_ms", F.min(focused_at).over(ahead))
        .withColumn("focus_change", F.col("attention_after") - F.col("attention_before"))
        .withColumn("calm_change", F.col("meditation_after") - F.col("meditation_before"))
        .withColumn("measured", F.col("is_event") & (F.col("n_before") > 0) & (F.col("n_after") > 0))
        .withColumn(
            "lowered_focus",
            F.col("measured") & (F.col("game_event_type") == "collision") & (F.col("focus_change") < 0),
        )
        .withColumn(
            "recovery_seconds",
            F.when(F.col("lowered_focus"), (F.col("next_focus_ms") - F.col("ts_ms")) / 1000.0),
        )
    )


def event_focus_changes(timeline: DataFrame, window_ms: int = params.EVENT_WINDOW_MS) -> DataFrame:
    """Attention and meditation before and after every game event with samples on both sides."""
    return (
        event_windows(timeline, window_ms)
        .filter("measured")
        .select(
            "session_id",
            "seq",
            "player",
            F.col("game_event_type").alias("event_type"),
            F.col("ts").alias("event_ts"),
            "attention_before",
            "attention_after",
            "focus_change",
            "meditation_before",
            "meditation_after",
            "calm_change",
        )
    )


def collision_recovery_times(
    timeline: DataFrame,
    window_ms: int = params.EVENT_WINDOW_MS,
    focus_threshold: int = params.FOCUS_THRESHOLD,
) -> DataFrame:
    """Seconds from each focus-lowering collision to the next focused sample (NULL if none)."""
    return (
        event_windows(timeline, window_ms, focus_threshold)
        .filter("lowered_focus")
        .select("session_id", "seq", "player", F.col("ts").alias("event_ts"), "recovery_seconds")
    )


def _mean_by_type(events: str, value: str) -> Column:
    """Map event type -> mean of ``value`` over the collected event structs (NULLs skipped)."""
    return F.expr(
        f"""map_from_arrays(
              array_distinct(transform({events}, e -> e.event_type)),
              transform(array_distinct(transform({events}, e -> e.event_type)), t ->
                aggregate(filter({events}, e -> e.event_type = t AND e.{value} IS NOT NULL),
                          named_struct('s', CAST(0 AS DOUBLE), 'c', CAST(0 AS BIGINT)),
                          (acc, e) -> named_struct('s', acc.s + e.{value}, 'c', acc.c + 1),
                          acc -> IF(acc.c = 0, CAST(NULL AS DOUBLE), acc.s / acc.c))))"""
    )


def session_kpis(
    timeline: DataFrame,
    focus_threshold: int = params.FOCUS_THRESHOLD,
    calm_threshold: int = params.CALM_THRESHOLD,
    window_ms: int = params.EVENT_WINDOW_MS,
) -> DataFrame:
    """The ten indicators of every seated player with at least one valid sample in a race.

    Percentages are shares of the valid samples; the slope is the least-squares slope of the
    fatigue ratio on the 0-based index of eligible samples in (ts, seq) order. Percentages,
    deviation and recovery mean are rounded half to even to 2 decimals, the slope to 5.
    """
    rows = event_windows(timeline, window_ms, focus_threshold)
    index_order = Window.partitionBy(*KEY).orderBy(F.col("ts_ms").asc_nulls_last(), F.col("seq").asc())
    sample_index = F.count(F.when(F.col("eligible"), F.lit(1))).over(
        index_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.lit(1)
    rows = rows.withColumn("sample_index", F.when(F.col("eligible"), sample_index.cast("double")))

    valid = F.col("is_signal_valid")
    focused = valid & (F.col("attention") > focus_threshold)
    calm = valid & (F.col("meditation") > calm_threshold)
    measured_event = F.when(
        F.col("measured"),
        F.struct(
            F.col("game_event_type").alias("event_type"),
            F.col("seq"),
            F.col("focus_change"),
            F.col("calm_change"),
        ),
    )
    agg = rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid).alias("n"),
        F.count_if(focused).alias("focused"),
        F.count_if(calm).alias("calm"),
        F.count_if(focused & calm).alias("calm_focused"),
        F.stddev_samp(F.when(valid, F.col("attention"))).alias("std_raw"),
        F.regr_slope(F.when(F.col("eligible"), F.col("ratio")), F.col("sample_index")).alias("slope_raw"),
        F.array_sort(F.collect_list(measured_event)).alias("events"),
        F.avg("recovery_seconds").alias("lfo_raw"),
    )

    def pct(count: str, total: str) -> Column:
        return round_half_even(F.try_divide(F.col(count), F.col(total)) * F.lit(100.0), 2)

    return agg.filter(F.col("n") >= 1).select(
        *KEY,
        pct("n", "rows").alias("valid_pct"),
        pct("focused", "n").alias("tzf_pct"),
        pct("calm", "n").alias("tzc_pct"),
        pct("calm_focused", "n").alias("calm_focus_pct"),
        round_half_even(F.col("std_raw"), 2).alias("std_dev"),
        consistency_label(F.col("std_raw")).alias("cvf_label"),
        round_half_even(F.coalesce(F.col("slope_raw"), F.lit(0.0)), 5).alias("fatigue_slope"),
        _mean_by_type("events", "focus_change").alias("focus_variation"),
        _mean_by_type("events", "calm_change").alias("calm_variation"),
        round_half_even(F.col("lfo_raw"), 2).alias("lfo_avg_seconds"),
    )


def focus_streaks(timeline: DataFrame, focus_threshold: int = params.FOCUS_THRESHOLD) -> DataFrame:
    """Longest run of consecutive focused valid samples per player and race.

    Gaps and islands: among valid rows in (ts, seq) order, a run's id is the number of
    unfocused rows before it; runs are then counted by (player-race, run id).
    """
    rows = with_ts_ms(timeline).filter(F.col("player").isNotNull() & F.col("is_signal_valid"))
    focused = F.coalesce(F.col("attention") > focus_threshold, F.lit(False))
    order = Window.partitionBy(*KEY).orderBy(F.col("ts_ms").asc_nulls_last(), F.col("seq").asc())
    runs = rows.withColumn("focused", focused).withColumn(
        "run_id", F.count(F.when(~F.col("focused"), F.lit(1))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    per_run = runs.groupBy(*KEY, "run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("focused").alias("focused_rows")
    )
    return per_run.groupBy(*KEY).agg(
        F.max("focused_rows").cast("int").alias("longest_streak"),
        F.sum("focused_rows").cast("bigint").alias("focused_samples"),
    )


def band_power_summary(timeline: DataFrame) -> DataFrame:
    """Mean of each band over valid samples per player and race, and the mean fatigue ratio."""
    rows = timeline.filter(F.col("player").isNotNull() & F.col("is_signal_valid"))
    ratio = F.when(
        F.col("theta").isNotNull() & F.col("highBeta").isNotNull(), fatigue_ratio(F.col("theta"), F.col("highBeta"))
    )
    return rows.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("samples"),
        *[F.avg(b).alias(f"mean_{b}") for b in BAND_NAMES],
        F.avg(ratio).alias("theta_high_beta"),
    )


def signal_dropouts(timeline: DataFrame) -> DataFrame:
    """Runs of consecutive samples without a perfect signal, per player and race.

    Among a player's samples in (ts, seq) order, a dropout is a maximal run of samples whose
    signal is not valid; events do not break or extend a run. Gaps and islands: a run's id
    is the number of valid samples before it. One row per (session_id, player) with samples:
    samples, dropouts (runs), dropout_samples, longest_dropout (samples in the longest run)
    and longest_dropout_ms (first to last sample of the longest-lasting run; NULL if none).
    """
    rows = with_ts_ms(timeline).filter(F.col("player").isNotNull() & F.col("game_event_type").isNull())
    order = Window.partitionBy(*KEY).orderBy(F.col("ts_ms").asc_nulls_last(), F.col("seq").asc())
    runs = rows.withColumn(
        "run_id", F.count(F.when(F.col("is_signal_valid"), F.lit(1))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    per_run = (
        runs.filter(~F.col("is_signal_valid"))
        .groupBy(*KEY, "run_id")
        .agg(F.count(F.lit(1)).alias("run_samples"), (F.max("ts_ms") - F.min("ts_ms")).alias("run_ms"))
    )
    dropouts = per_run.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("dropouts"),
        F.sum("run_samples").alias("dropout_samples"),
        F.max("run_samples").cast("int").alias("longest_dropout"),
        F.max("run_ms").alias("longest_dropout_ms"),
    )
    samples = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("samples"))
    return samples.join(dropouts, list(KEY), "left").select(
        *KEY,
        "samples",
        F.coalesce("dropouts", F.lit(0)).alias("dropouts"),
        F.coalesce("dropout_samples", F.lit(0)).cast("bigint").alias("dropout_samples"),
        F.coalesce("longest_dropout", F.lit(0)).alias("longest_dropout"),
        "longest_dropout_ms",
    )


def focus_duels(timeline: DataFrame, results: DataFrame) -> DataFrame:
    """Per race of players 1 and 2: seconds each led in attention, seconds level, lead changes, winner.

    A reading holds until the player's next one. The duel runs from the first instant at which both
    have a reading to the earlier of their last ones; races without such a stretch have no row.
    """
    rows = with_ts_ms(timeline).filter(
        F.col("player").isin(1, 2) & F.col("is_signal_valid") & F.col("ts_ms").isNotNull() & F.col("attention").isNotNull()
    )
    race = Window.partitionBy("session_id")
    order = race.orderBy("ts_ms", "seq")

    def held(player: int) -> Column:
        return F.last(F.when(F.col("player") == player, F.col("attention")), ignorenulls=True).over(order)

    def last_reading(player: int) -> Column:
        return F.max(F.when(F.col("player") == player, F.col("ts_ms"))).over(race)

    # least() skips NULLs, but then one player has no reading and no stretch has a lead.
    until = F.least(F.lead("ts_ms").over(order), last_reading(1), last_reading(2))
    stretches = (
        rows.withColumn("lead", F.signum(held(1) - held(2)))
        .withColumn("seconds", (until - F.col("ts_ms")) / 1000.0)
        .filter(F.col("lead").isNotNull() & (F.col("seconds") > 0))
    )
    leader = F.when(F.col("lead") != 0, F.col("lead"))
    previous = F.last(leader, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))

    def seconds(lead: int) -> Column:
        return F.sum(F.when(F.col("lead") == lead, F.col("seconds")).otherwise(0.0))

    duels = stretches.withColumn("passed", leader != previous).groupBy("session_id").agg(
        seconds(1).alias("seconds_led_1"),
        seconds(-1).alias("seconds_led_2"),
        seconds(0).alias("seconds_level"),
        F.count_if("passed").alias("lead_changes"),
    )
    winners = results.filter("is_winner").select("session_id", F.col("player").alias("winner"))
    return duels.join(winners, "session_id", "left")


def boost_focus_effect(changes: DataFrame, seats: DataFrame) -> DataFrame:
    """Per email: boosts with samples on both sides, and how attention and meditation changed around them.

    ``changes``: event_focus_changes; ``seats``: the roster table (session_id, player, email).
    """
    boosts = changes.filter(F.col("event_type") == "boost").join(seats.select("session_id", "player", "email"), list(KEY))
    return boosts.groupBy("email").agg(
        F.count(F.lit(1)).alias("boosts"),
        F.avg("focus_change").alias("mean_focus_change"),
        F.avg("calm_change").alias("mean_calm_change"),
        F.count_if(F.col("focus_change") > 0).alias("focus_up"),
        F.count_if(F.col("focus_change") < 0).alias("focus_down"),
    )
