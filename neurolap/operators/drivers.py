"""Which indicators go with winning: a conditional logit model over the players of each race."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("valid_pct", "tzf_pct", "tzc_pct", "std_dev", "fatigue_slope")


def _races(kpis: DataFrame, results: DataFrame) -> DataFrame:
    """(players): the features of every player of a race, the winner's first. Races with at least two players
    with a deviation, one of them the winner."""
    winners = results.where("is_winner").select("session_id", "player", F.lit(True).alias("won"))
    players = kpis.where(F.col("std_dev").isNotNull()).join(winners, ["session_id", "player"], "left")
    entry = F.struct(F.col("won").isNull().alias("lost"), "player", F.array(*FEATURES).alias("x"))
    # A race has a handful of seats, so its players fit in one row.
    races = players.groupBy("session_id").agg(F.array_sort(F.collect_list(entry)).alias("p"))
    return races.where((F.size("p") >= 2) & ~F.col("p")[0]["lost"]).select(F.transform("p", lambda p: p["x"]).alias("players"))


def _sums(races: DataFrame, center: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood of the winners, its gradient and its curvature matrix, added up by the tasks."""
    k = len(weights)

    def add_up(batches):
        total = np.zeros(1 + k + k * k)
        for batch in batches:
            players = batch.column(0)
            starts = np.cumsum([0, *players.value_lengths().to_pylist()])[:-1]
            x = (players.flatten().flatten().to_numpy().reshape(-1, k) - center) * scale
            score = x @ weights
            race = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(x)]))
            share = np.exp(score - np.maximum.reduceat(score, starts)[race])
            share /= np.add.reduceat(share, starts)[race]
            mean = np.add.reduceat(share[:, None] * x, starts)
            total[0] += np.log(share[starts]).sum()
            total[1 : k + 1] += (x[starts] - mean).sum(axis=0)
            total[k + 1 :] += ((share[:, None] * x).T @ x - mean.T @ mean).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in total], names=names)

    names = [f"s{i}" for i in range(1 + k + k * k)]
    parts = races.mapInArrow(add_up, ", ".join(f"{n} double" for n in names))
    found = np.array(parts.agg(*(F.sum(n) for n in names)).first(), dtype=float)
    return found[0], found[1 : k + 1], found[k + 1 :].reshape(k, k)


def win_drivers(kpis: DataFrame, results: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """(feature, odds_ratio, races): how the odds of winning change with one standard deviation more.

    A player's score is the weighted sum of the standardised features, and their chance of winning is their
    share of the race's exponentiated scores. The weights are the most likely ones under a standard
    normal prior, found by Newton's method; each step is one pass over the races and brings
    31 sums to the driver. A feature that is the same everywhere, or no race at all, gives an odds ratio of 1.
    """
    races = _races(kpis, results).checkpoint()
    values = races.select(F.explode("players").alias("x"))
    stats = values.agg(*(f(F.col("x")[i]) for f in (F.avg, F.stddev_pop, F.min, F.max) for i in range(len(FEATURES)))).first()
    count, weights = races.count(), np.zeros(len(FEATURES))
    if count:
        mean, deviation, least, most = np.array(stats, dtype=float).reshape(4, -1)
        scale = np.where(least < most, 1 / np.where(deviation > 0, deviation, 1), 0)

        def at(weights):
            fit, gradient, curvature = _sums(races, mean, scale, weights)
            return fit - weights @ weights / 2, gradient - weights, curvature + np.eye(len(weights))

        fit, gradient, curvature = at(weights)
        while np.linalg.norm(gradient) > tolerance:
            step = np.linalg.solve(curvature, gradient)
            found = at(weights + step)
            while found[0] < fit - 1e-9 * abs(fit):  # too far: the objective is concave
                step /= 2
                found = at(weights + step)
            weights, (fit, gradient, curvature) = weights + step, found
    rows = [(f, float(np.exp(w)), count) for f, w in zip(FEATURES, weights)]
    return kpis.sparkSession.createDataFrame(rows, "feature string, odds_ratio double, races long")
