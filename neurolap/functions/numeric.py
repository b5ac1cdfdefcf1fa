"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from neurolap import params


def round_half_even(col: Column, decimals: int) -> Column:
    """Round to ``decimals`` places the way NumPy does: scale, round half to even, unscale.

    Spark's ``round`` rounds half up and ``bround`` rounds the exact decimal value, so both
    differ from NumPy at ties such as 3.125. Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10**decimals)
    return F.rint(col * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def fatigue_ratio(theta: Column, high_beta: Column, epsilon: float = params.FATIGUE_EPSILON) -> Column:
    """theta / (highBeta + epsilon); NULL when either band is missing."""
    return theta.cast("double") / (high_beta.cast("double") + F.lit(epsilon))
