"""Racing strengths of all users from their head-to-head results.

Every user has a strength; the chance that one beats another is the logistic function of the
difference. The strengths are the most likely ones under a standard normal prior, which makes them
unique and comparable even between users who are linked only through a chain of opponents.

The fit is Newton's method, each step solved by conjugate gradients. Both need only sums over the
pairs of a user. The pairs are dealt once into blocks by the users on their two sides and stay in
place; a pass sends each user's current values to the blocks that hold some of their pairs and adds up
what comes back, so only per-user rows are shuffled, and a very busy user's pairs lie in many blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMS = ("pull", "curve", "flow", "fit")


def _block_sums(pairs: pd.DataFrame, users: pd.DataFrame) -> pd.DataFrame:
    """Per user of a block, over the block's pairs: the gradient of the log-likelihood, its curvature, the
    curvature matrix times ``direction``, and the log-likelihood itself (with the pair's first user)."""
    if pairs.empty:
        return pd.DataFrame({"user": pd.Series(dtype="int64"), **{c: pd.Series(dtype="float64") for c in SUMS}})
    users = users.sort_values("user")
    ids, s, v = (users[c].to_numpy() for c in ("user", "strength", "direction"))
    a, b = np.searchsorted(ids, pairs["a"]), np.searchsorted(ids, pairs["b"])
    won, lost = pairs["wins_a"].to_numpy(), pairs["wins_b"].to_numpy()
    gap = s[a] - s[b]
    chance = 0.5 * (1 + np.tanh(gap / 2))
    pull, curve = won - (won + lost) * chance, (won + lost) * chance * (1 - chance)
    flow, fit = curve * (v[a] - v[b]), -won * np.logaddexp(0, -gap) - lost * np.logaddexp(0, gap)

    def total(of_a, of_b):
        return np.bincount(a, of_a, len(ids)) + np.bincount(b, of_b, len(ids))

    sums = total(pull, -pull), total(curve, curve), total(flow, -flow), total(fit, 0 * fit)
    found = pd.DataFrame({"user": ids, **dict(zip(SUMS, sums))})
    return found[np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids)) > 0]


class _Pairs:
    """The decided pairs, dealt into ``sides`` x ``sides`` blocks and kept there."""

    def __init__(self, pairs: DataFrame, pairs_per_block: int):
        self.sides = sides = math.isqrt(pairs.count() // pairs_per_block) + 1
        block = F.pmod(F.xxhash64("a"), F.lit(sides)) * sides + F.pmod(F.xxhash64("b"), F.lit(sides))
        # With fewer partitions than other shuffles have, Spark would deal the pairs anew in every pass.
        partitions = max(sides * sides, int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        placed = pairs.withColumn("block", block).repartition(partitions, "block")
        self.blocks = placed.sortWithinPartitions("block").persist()
        self.blocks.count()  # only then is it known how the cached rows are dealt

    def sums(self, users: DataFrame) -> DataFrame:
        """Adds SUMS to users (user, strength, direction, ...)."""
        side, every = F.pmod(F.xxhash64("user"), F.lit(self.sides)), F.sequence(F.lit(0), F.lit(self.sides - 1))
        blocks = F.array_union(F.transform(every, lambda k: side * self.sides + k), F.transform(every, lambda k: k * self.sides + side))
        sent = users.select("user", "strength", "direction", F.explode(blocks).alias("block"))
        schema = "user long, " + ", ".join(f"{c} double" for c in SUMS)
        found = self.blocks.groupBy("block").cogroup(sent.groupBy("block")).applyInPandas(_block_sums, schema)
        return users.drop(*SUMS).join(found.groupBy("user").agg(*(F.sum(c).alias(c) for c in SUMS)), "user")


def _dot(rows: DataFrame, **products: F.Column) -> dict[str, float]:
    return rows.agg(*(F.sum(c).alias(name) for name, c in products.items())).first().asDict()


def _newton_step(pairs: _Pairs, users: DataFrame, most_passes: int) -> DataFrame:
    """Adds ``step``, the solution of curvature x step = gradient, by conjugate gradients with the
    diagonal as preconditioner; stops once the residual has shrunk to a hundredth."""
    scale = 1 + F.col("curve")
    users = users.withColumns({"step": F.lit(0.0), "rest": F.col("gradient"), "scale": scale, "direction": F.col("gradient") / scale})
    left = first = _dot(users, left=F.col("rest") ** 2 / F.col("scale"))["left"]
    for _ in range(most_passes):
        users = pairs.sums(users).withColumn("image", F.col("direction") + F.col("flow")).checkpoint()
        found = _dot(
            users,
            along=F.col("direction") * F.col("image"),
            mixed=F.col("rest") * F.col("image") / F.col("scale"),
            square=F.col("image") ** 2 / F.col("scale"),
        )
        size = left / found["along"]
        after = max(left - 2 * size * found["mixed"] + size * size * found["square"], 0.0)
        rest = F.col("rest") - size * F.col("image")
        users = users.withColumns(
            {"step": F.col("step") + size * F.col("direction"), "rest": rest, "direction": rest / F.col("scale") + after / left * F.col("direction")}
        )
        left = after
        if left <= 1e-4 * first:
            break
    return users


def skill_ratings(records: DataFrame, tolerance: float = 2e-4, pairs_per_block: int = 1_000_000, most_steps: int = 50) -> DataFrame:
    """(email, wins, losses, win_chance) of every user with a decided race against another.

    ``records``: email_a, email_b, wins_a, wins_b, one row per pair. ``win_chance`` is the chance against a
    player of strength 0. The fit stops when the gradient's length is within ``tolerance``; as the
    curvature is at least 1, no strength is then further than that from its exact value.
    """
    decided = records.where(F.col("wins_a") + F.col("wins_b") > 0).select("email_a", "email_b", "wins_a", "wins_b").checkpoint()
    sides = decided.select(F.col("email_a").alias("email"), F.col("wins_a").alias("wins"), F.col("wins_b").alias("losses")).unionByName(
        decided.select(F.col("email_b").alias("email"), F.col("wins_b").alias("wins"), F.col("wins_a").alias("losses"))
    )
    totals = sides.groupBy("email").agg(F.sum("wins").alias("wins"), F.sum("losses").alias("losses"))
    totals = totals.withColumn("user", F.monotonically_increasing_id()).checkpoint()
    names = totals.select("email", "user")
    pairs = _Pairs(
        decided.join(names.toDF("email_a", "a"), "email_a").join(names.toDF("email_b", "b"), "email_b").select("a", "b", "wins_a", "wins_b"),
        pairs_per_block,
    )

    def at(users: DataFrame) -> tuple[DataFrame, float, float]:
        """Gradient and curvature at the users' strengths, with the objective and the gradient's length."""
        users = pairs.sums(users.withColumn("direction", F.lit(0.0)))
        users = users.withColumn("gradient", F.col("pull") - F.col("strength")).checkpoint()
        found = _dot(users, fit=F.col("fit") - F.col("strength") ** 2 / 2, length=F.col("gradient") ** 2)
        return users, found["fit"] or 0.0, math.sqrt(found["length"] or 0.0)

    users, fit, length = at(totals.select("user", F.lit(0.0).alias("strength")))
    for _ in range(most_steps):
        if length <= tolerance:
            break
        stepped = _newton_step(pairs, users, most_passes=100)
        size = 1.0
        while True:
            moved = stepped.select("user", (F.col("strength") + size * F.col("step")).alias("strength"))
            users, better, length = at(moved)
            if better >= fit - 1e-9 * abs(fit) or size < 1e-6:
                break
            size /= 2  # too far: the objective is concave, so a shorter step improves it
        fit = better
    else:
        raise RuntimeError(f"strengths did not settle in {most_steps} steps")
    pairs.blocks.unpersist()
    chance = 1 / (1 + F.exp(-F.col("strength")))
    return totals.join(users, "user").select("email", "wins", "losses", chance.alias("win_chance"))
