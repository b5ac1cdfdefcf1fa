"""Headset signal and consistency labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from neurolap import params


def signal_status(
    level: Column,
    threshold: int = params.POOR_SIGNAL_THRESHOLD,
    no_signal_level: int = params.NO_SIGNAL_LEVEL,
) -> Column:
    """Text status of a poorSignalLevel: unknown, no-signal, ok or poor, tested in that order."""
    return (
        F.when(level.isNull(), F.lit("unknown"))
        .when(level >= no_signal_level, F.lit("no-signal"))
        .when(level <= threshold, F.lit("ok"))
        .otherwise(F.lit("poor"))
    )


def is_signal_valid(level: Column) -> Column:
    """True exactly when the signal level is 0; never NULL."""
    return level.eqNullSafe(F.lit(0))


def consistency_label(
    std_dev: Column,
    stable_below: float = params.STABLE_BELOW,
    oscillating_below: float = params.OSCILLATING_BELOW,
) -> Column:
    """Label of the attention standard deviation; a NULL deviation is the least stable label."""
    return (
        F.when(std_dev < stable_below, F.lit("Estável"))
        .when(std_dev < oscillating_below, F.lit("Oscilante"))
        .otherwise(F.lit("Muito Oscilante"))
    )
