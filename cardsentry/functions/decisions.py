"""Scalar rules of the scoring path: hour of day, sigmoid, decision and risk band."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsentry.functions.numeric import is_finite, trunc_toward_zero

# Risk bands on the unrounded probability: LOW below 0.4, MEDIUM below 0.7, HIGH from 0.7.
RISK_MEDIUM_FROM = 0.4
RISK_HIGH_FROM = 0.7

SECONDS_PER_HOUR = 3600.0
HOURS_PER_DAY = 24.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_from_time(time: Column | str) -> Column:
    """``trunc(Time / 3600) mod 24`` in 0..23 as an INT; NULL for a NULL, NaN or infinite Time.

    The truncation goes toward zero and the modulo is non-negative, so Time -1 gives hour 0 and
    -3601 gives 23. ``pmod`` on doubles is exact, so huge times cannot overflow a cast.
    """
    t = _col(time)
    hour = F.pmod(trunc_toward_zero(t / F.lit(SECONDS_PER_HOUR)), F.lit(HOURS_PER_DAY))
    return F.when(is_finite(t), hour.cast("int"))


def sigmoid(z: Column | str) -> Column:
    """``1 / (1 + exp(-z))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(z)))


def is_flagged(p: Column | str, threshold: Column | float) -> Column:
    """Decision rule of scoring and tuning: flagged when ``p >= threshold`` (unrounded ``p``)."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return _col(p) >= t


def risk_level(p: Column | str) -> Column:
    """'LOW' if p < 0.4, 'MEDIUM' if p < 0.7, else 'HIGH', on the unrounded probability."""
    x = _col(p)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x < F.lit(RISK_MEDIUM_FROM), F.lit("LOW"))
        .when(x < F.lit(RISK_HIGH_FROM), F.lit("MEDIUM"))
        .otherwise(F.lit("HIGH"))
    )
