"""Population statistics over all player-races and cut points as of each race.

Exact quantiles use Spark's ``percentile``, whose partial aggregate is a value -> count map:
KPIs are rounded to 2 decimals, so the map stays small whatever the number of races.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from neurolap import params

from neurolap.functions.ranking import bucketed_rank

STATS_COLUMNS = (
    "total_player_races",
    "average_tzf",
    "average_lfo_seconds",
    "tzf_p25",
    "tzf_p50",
    "tzf_p75",
    "tzf_p90",
    "lfo_p25",
    "lfo_p50",
    "lfo_p75",
    "lfo_p90",
)


def _label(q: float) -> str:
    return f"p{round(q * 100)}"


def global_stats(kpis: DataFrame, quantiles: tuple[float, ...] = params.QUANTILES) -> DataFrame:
    """One row: player-race count, mean TZF, mean recovery and exact interpolated quantiles."""
    qs = list(quantiles)
    agg = kpis.agg(
        F.count(F.lit(1)).alias("total_player_races"),
        F.avg("tzf_pct").alias("average_tzf"),
        F.avg("lfo_avg_seconds").alias("average_lfo_seconds"),
        F.percentile("tzf_pct", qs).alias("_tzf_q"),
        F.percentile("lfo_avg_seconds", qs).alias("_lfo_q"),
    )
    return agg.select(
        "total_player_races",
        "average_tzf",
        "average_lfo_seconds",
        *[F.col("_tzf_q")[i].alias(f"tzf_{_label(q)}") for i, q in enumerate(qs)],
        *[F.col("_lfo_q")[i].alias(f"lfo_{_label(q)}") for i, q in enumerate(qs)],
    )


def value_histogram(kpis: DataFrame) -> DataFrame:
    """(kind, cents, n): how many player-races have each focus-zone share (kind 0) and each
    recovery time (kind 1), in hundredths. Both are rounded to 2 decimals, so the table is
    bounded by the value grid, not by the number of races."""
    values = kpis.select(F.lit(_TZF).alias("kind"), F.rint(F.col("tzf_pct") * 100).cast("long").alias("cents")).unionByName(
        kpis.select(F.lit(_LFO).alias("kind"), F.rint(F.col("lfo_avg_seconds") * 100).cast("long").alias("cents"))
    )
    return values.filter(F.col("cents").isNotNull()).groupBy("kind", "cents").agg(F.count(F.lit(1)).alias("n"))


def merge_histograms(*hists: DataFrame) -> DataFrame:
    """Sum of value histograms; negative counts take values out."""
    merged = hists[0]
    for h in hists[1:]:
        merged = merged.unionByName(h)
    return merged.groupBy("kind", "cents").agg(F.sum("n").cast("long").alias("n")).filter("n != 0")


def stats_from_histogram(hist: DataFrame, quantiles: tuple[float, ...] = params.QUANTILES) -> DataFrame:
    """The global statistics row from a value histogram; equal to ``global_stats`` on the
    KPI rows it counts. Quantiles interpolate linearly at position q * (n - 1)."""
    total = Window.partitionBy("kind")
    upto = total.orderBy("cents").rowsBetween(Window.unboundedPreceding, 0)
    h = hist.withColumn("cum", F.sum("n").over(upto)).withColumn("total", F.sum("n").over(total))

    def quantile(kind: int, q: float) -> Column:
        pos = F.lit(q) * (F.col("total") - 1)
        lo = F.floor(pos)
        mine = F.col("kind") == kind
        low = F.min(F.when(mine & (F.col("cum") > lo), F.col("cents")))
        high = F.min(F.when(mine & (F.col("cum") > lo + 1), F.col("cents")))
        frac = F.max(F.when(mine, pos - lo))
        low_v, high_v = low / 100.0, F.coalesce(high, low) / 100.0
        return F.when(frac == 0, low_v).otherwise(low_v + (high_v - low_v) * frac)

    def tally(kind: int) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("n")))

    def mean(kind: int) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("n") * F.col("cents"))) / 100.0 / tally(kind)

    return h.agg(
        F.coalesce(tally(_TZF), F.lit(0)).cast("long").alias("total_player_races"),
        mean(_TZF).alias("average_tzf"),
        mean(_LFO).alias("average_lfo_seconds"),
        *[quantile(_TZF, q).alias(f"tzf_{_label(q)}") for q in quantiles],
        *[quantile(_LFO, q).alias(f"lfo_{_label(q)}") for q in quantiles],
    )


def approx_tzf_percentiles(
    kpis: DataFrame, quantiles: tuple[float, ...] = params.QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate TZF quantiles (Greenwald-Khanna sketch, rank error about 1/accuracy)."""
    qs = list(quantiles)
    agg = kpis.agg(F.percentile_approx("tzf_pct", qs, accuracy).alias("_q"))
    return agg.select(*[F.col("_q")[i].alias(f"tzf_q{round(q * 100)}") for i, q in enumerate(qs)])


# --- cut points as of each race -------------------------------------------------------------

_TZF, _LFO = 0, 1


class _Fenwick:
    """Counts of the values that occur, with order statistics in O(log n).

    ``cents`` holds every value that will be counted, in hundredths; ``counted`` says how often those in
    ``earlier`` have been. Size and cost depend on how many values there are, not on how large they are.
    """

    def __init__(self, cents: Iterable[float], earlier: Iterable[float] = (), counted: Iterable[int] = ()):
        self.cents = sorted({int(c) for c in cents} | {int(c) for c in earlier})
        self.place = {c: i for i, c in enumerate(self.cents)}
        counts = [0] * len(self.cents)
        for c, n in zip(earlier, counted):
            counts[self.place[int(c)]] += int(n)
        self.n = len(counts)
        self.tree = [0] + counts
        for i in range(1, self.n + 1):
            j = i + (i & -i)
            if j <= self.n:
                self.tree[j] += self.tree[i]
        self.total = sum(counts)
        self.top = 1 << max(self.n.bit_length() - 1, 0)

    def add(self, cents: int, count: int = 1) -> None:
        self.total += count
        i = self.place[cents] + 1
        while i <= self.n:
            self.tree[i] += count
            i += i & -i

    def kth(self, k: int) -> int:
        """The k-th smallest value in hundredths, counting from 0."""
        pos, rest, step = 0, k + 1, self.top
        while step:
            nxt = pos + step
            if nxt <= self.n and self.tree[nxt] < rest:
                pos = nxt
                rest -= self.tree[nxt]
            step >>= 1
        return self.cents[pos]

    def quantile(self, q: float) -> float | None:
        """Linear interpolation at position q * (n - 1)."""
        if self.total == 0:
            return None
        pos = q * (self.total - 1)
        lo = math.floor(pos)
        frac = pos - lo
        low = self.kth(lo) / 100.0
        if frac == 0:
            return low
        high = self.kth(lo + 1) / 100.0
        return low + (high - low) * frac


def _cut_point_schema(tzf_qs, lfo_qs) -> str:
    cols = ["session_id string", "race_rank long"]
    cols += [f"tzf_{_label(q)} double" for q in tzf_qs]
    cols += [f"lfo_{_label(q)} double" for q in lfo_qs]
    return ", ".join(cols)


def _walk_bucket(tzf_qs, lfo_qs):
    def walk(key, start: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out_cols = ["session_id", "race_rank"] + [f"tzf_{_label(q)}" for q in tzf_qs] + [f"lfo_{_label(q)}" for q in lfo_qs]
        if rows.empty:
            return pd.DataFrame(columns=out_cols)
        trees = {}
        for kind, values in ((_TZF, rows["tzf_c"]), (_LFO, rows["lfo_c"])):
            prior = start[start["kind"] == kind] if len(start) else pd.DataFrame({"value": [], "cnt": []})
            trees[kind] = _Fenwick(values.dropna().tolist(), prior["value"].tolist(), prior["cnt"].tolist())
        rows = rows.sort_values(["race_rank", "session_id"])
        races = zip(rows["race_rank"].tolist(), rows["session_id"].tolist(), rows["tzf_c"].tolist(), rows["lfo_c"].tolist())
        out = []
        for (rank, session), players in groupby(races, key=itemgetter(0, 1)):
            for _, _, tzf, lfo in players:
                for kind, value in ((_TZF, tzf), (_LFO, lfo)):
                    if value is not None and value == value:
                        trees[kind].add(int(value))
            out.append(
                [session, int(rank)]
                + [trees[_TZF].quantile(q) for q in tzf_qs]
                + [trees[_LFO].quantile(q) for q in lfo_qs]
            )
        return pd.DataFrame(out, columns=out_cols)

    return walk


def as_of_cut_points(
    kpis: DataFrame,
    race_order: DataFrame,
    tzf_quantiles: tuple[float, ...] = (0.5, 0.75, 0.9),
    lfo_quantiles: tuple[float, ...] = (0.25,),
    races_per_bucket: int = 20000,
) -> DataFrame:
    """Quantiles of TZF and recovery over all races up to and including each race.

    ``race_order`` has (session_id, order_key) with a total order on (order_key, session_id).
    ``order_key`` is a timestamp or epoch milliseconds. Races are ranked in parallel (in hour
    buckets of the order key) and cut into buckets of ``races_per_bucket``. Each bucket's
    task starts from the histogram of all earlier buckets (exact, on the 2-decimal grid the
    KPIs are rounded to) and walks its own races in order, adding every player of a race
    before scoring it. Returns (session_id, race_rank, tzf_p.., lfo_p..), unrounded.
    """
    key = F.col("order_key")
    ms = F.unix_millis(key) if isinstance(race_order.schema["order_key"].dataType, TimestampType) else key
    hour = F.coalesce(F.floor(ms / F.lit(3_600_000)), F.lit(-(2**62)))
    ranked = bucketed_rank(race_order, [key.asc_nulls_first(), F.col("session_id")], hour, rank_col="race_rank")
    ranked = ranked.withColumn("bucket", F.floor((F.col("race_rank") - 1) / F.lit(races_per_bucket)))
    facts = kpis.select(
        "session_id",
        F.rint(F.col("tzf_pct") * 100).cast("long").alias("tzf_c"),
        F.rint(F.col("lfo_avg_seconds") * 100).cast("long").alias("lfo_c"),
    ).join(ranked.select("session_id", "race_rank", "bucket"), "session_id")

    values = facts.select("bucket", F.lit(_TZF).alias("kind"), F.col("tzf_c").alias("value")).unionByName(
        facts.select("bucket", F.lit(_LFO).alias("kind"), F.col("lfo_c").alias("value"))
    )
    hist = values.filter(F.col("value").isNotNull()).groupBy("bucket", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    by_value = Window.partitionBy("kind", "value").orderBy("bucket")
    last_bucket = ranked.agg(F.max("bucket")).scalar()
    spans = (
        hist.withColumn("cnt", F.sum("n").over(by_value.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("until", F.coalesce(F.lead("bucket").over(by_value), last_bucket))
        .withColumn("from", F.col("bucket") + 1)
    )
    start = spans.filter(F.col("from") <= F.col("until")).select(
        F.explode(F.sequence("from", "until")).alias("bucket"), "kind", "value", "cnt"
    )
    return (
        start.groupBy("bucket")
        .cogroup(facts.groupBy("bucket"))
        .applyInPandas(_walk_bucket(tzf_quantiles, lfo_quantiles), _cut_point_schema(tzf_quantiles, lfo_quantiles))
    )


def latest_cut_points(kpis: DataFrame) -> dict[str, Column]:
    """Cut points over the whole population as scalar subqueries (computed once, no join)."""
    stats = global_stats(kpis)
    return {name: stats.select(name).scalar() for name in ("tzf_p50", "tzf_p75", "tzf_p90", "lfo_p25")}
