"""Focus and resilience tiers of each player-race against the population, with feedback text.

Two rankings: ``as_of`` ranks a race against all races up to and including it, so feedback
given when a race ends is never revised; ``latest`` ranks every race against all races.
Cut points are rounded to 6 decimals before the strict comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neurolap import params
from neurolap.functions import round_half_even
from neurolap.operators.population import as_of_cut_points, latest_cut_points

# Feedback wording per tier. Replace this table to localise or restyle the messages.
FOCUS_FEEDBACK = {
    "p90": "more time in the focus zone than nine races in ten.",
    "p75": "more time in the focus zone than three races in four.",
    "p50": "more time in the focus zone than half of all races.",
    "default": "less time in the focus zone than half of all races.",
}
RESILIENCE_FEEDBACK = {
    "p10": "attention returned after collisions within the shortest tenth of times.",
    "p25": "attention returned after collisions within the shortest quarter of times.",
    "default": "attention returned after collisions later than in a quarter of races.",
}
NO_RESILIENCE_FEEDBACK = "no collision with a later return to focus."


def focus_tier(tzf: Column, p50: Column, p75: Column, p90: Column) -> Column:
    """First of p90, p75, p50 whose cut point TZF strictly exceeds; a NULL cut point never matches."""
    return (
        F.when(tzf > p90, F.lit("p90"))
        .when(tzf > p75, F.lit("p75"))
        .when(tzf > p50, F.lit("p50"))
        .otherwise(F.lit("default"))
    )


def resilience_tier(lfo: Column, p25: Column, p10: Column | None = None) -> Column:
    """NULL without a recovery time; else the first cut point it is strictly below, else default."""
    tier = F.when(lfo.isNull(), F.lit(None).cast("string"))
    if p10 is not None:
        tier = tier.when(lfo < p10, F.lit("p10"))
    return tier.when(lfo < p25, F.lit("p25")).otherwise(F.lit("default"))


def _lookup(table: dict[str, str], key: Column) -> Column:
    return F.create_map(*[F.lit(x) for kv in table.items() for x in kv])[key]


def coach_feedback(focus: Column, resilience: Column) -> Column:
    """Feedback naming both tiers, e.g. 'Focus tier p75: ... Resilience tier default: ...'."""
    focus_part = F.concat(F.lit("Focus tier "), focus, F.lit(": "), _lookup(FOCUS_FEEDBACK, focus))
    resilience_part = F.when(
        resilience.isNull(), F.concat(F.lit("Resilience tier none: "), F.lit(NO_RESILIENCE_FEEDBACK))
    ).otherwise(F.concat(F.lit("Resilience tier "), resilience, F.lit(": "), _lookup(RESILIENCE_FEEDBACK, resilience)))
    return F.concat_ws(" ", focus_part, resilience_part)


def _with_tiers(df: DataFrame, cuts: dict[str, Column], decimals: int) -> DataFrame:
    r = {k: round_half_even(v, decimals) for k, v in cuts.items()}
    return (
        df.withColumn("focus_tier", focus_tier(F.col("tzf_pct"), r["tzf_p50"], r["tzf_p75"], r["tzf_p90"]))
        .withColumn("resilience_tier", resilience_tier(F.col("lfo_avg_seconds"), r["lfo_p25"]))
        .withColumn("coach_feedback", coach_feedback(F.col("focus_tier"), F.col("resilience_tier")))
    )


def refined_latest(kpis: DataFrame, decimals: int = params.CUT_POINT_DECIMALS) -> DataFrame:
    """Tiers of every player-race against the whole population."""
    return _with_tiers(kpis, latest_cut_points(kpis), decimals).select(
        "session_id", "player", "tzf_pct", "lfo_avg_seconds", "focus_tier", "resilience_tier", "coach_feedback"
    )


def refined_as_of(
    kpis: DataFrame,
    race_order: DataFrame,
    decimals: int = params.CUT_POINT_DECIMALS,
    races_per_bucket: int = 20000,
) -> DataFrame:
    """Tiers of every player-race against the races up to and including its own.

    ``race_order``: (session_id, order_key); races are ordered by (order_key, session_id).
    Only races with KPI rows are ranked, so ``race_rank`` counts the races scored so far.
    """
    scored = race_order.join(kpis.select("session_id"), "session_id", "left_semi")
    cuts = as_of_cut_points(kpis, scored, races_per_bucket=races_per_bucket)
    joined = kpis.join(cuts, "session_id")
    names = ("tzf_p50", "tzf_p75", "tzf_p90", "lfo_p25")
    return _with_tiers(joined, {n: F.col(n) for n in names}, decimals).select(
        "session_id", "player", "race_rank", "tzf_pct", "lfo_avg_seconds", "focus_tier", "resilience_tier",
        "coach_feedback",
    )


def focus_tier_distribution(refined: DataFrame) -> DataFrame:
    """Player-races per (focus tier, resilience tier); a missing resilience tier shows as 'none'."""
    return refined.groupBy(
        "focus_tier", F.coalesce(F.col("resilience_tier"), F.lit("none")).alias("resilience_tier")
    ).agg(F.count(F.lit(1)).alias("player_races"))
