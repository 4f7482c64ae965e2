"""Column expressions shared by the operators.

Every helper returns a ``pyspark.sql.Column`` built from built-in functions only, so the
expressions stay inside whole-stage code generation and never leave the JVM.
"""

from cardsentry.functions.numeric import (
    hash_int,
    is_finite,
    r2,
    r4,
    ratio,
    trunc_toward_zero,
)
from cardsentry.functions.decisions import (
    RISK_HIGH_FROM,
    RISK_MEDIUM_FROM,
    hour_from_time,
    is_flagged,
    risk_level,
    sigmoid,
)

__all__ = [
    "RISK_HIGH_FROM",
    "RISK_MEDIUM_FROM",
    "hash_int",
    "hour_from_time",
    "is_finite",
    "is_flagged",
    "r2",
    "r4",
    "ratio",
    "risk_level",
    "sigmoid",
    "trunc_toward_zero",
]
