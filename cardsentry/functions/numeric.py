"""Numeric column helpers: rounding, safe ratios, finiteness and seeded hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r4(c: Column | str) -> Column:
    """Round half up to four decimals in doubles: ``floor(x * 10000 + 0.5) / 10000``.

    Python's ``round``, Spark's ``round``/``bround`` and DuckDB disagree on near-ties; this form
    is the same in every engine, and the model winners are picked on it.
    """
    x = _col(c)
    return F.floor(x * F.lit(10000.0) + F.lit(0.5)) / F.lit(10000.0)


def r2(c: Column | str) -> Column:
    """Round half up to cents: ``floor(x * 100 + 0.5) / 100``."""
    x = _col(c)
    return F.floor(x * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 (ANSI mode raises on 0/0)."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), F.lit(0.0))


def is_finite(c: Column | str) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite."""
    x = _col(c)
    return x.isNotNull() & ~F.isnan(x) & (x != F.lit(_INF)) & (x != F.lit(-_INF))


def trunc_toward_zero(c: Column | str) -> Column:
    """Drop the fraction of a double, rounding toward zero, without a cast that could overflow.

    ``x % 1.0`` keeps the sign of ``x`` and is exact in IEEE arithmetic, so ``x - x % 1.0`` is the
    integer part for every finite double.
    """
    x = _col(c)
    return x - (x % F.lit(1.0))


def hash_int(seed: int, tag: str, value: Column | str) -> Column:
    """Integer value of the first eight hex digits of ``md5('{seed}:{tag}:{value}')``.

    A deterministic, partitioning-independent uniform draw in ``[0, 2^32)``; the same text and
    digits give the same number in any engine that has md5.
    """
    text = F.concat(F.lit(f"{seed}:{tag}:"), _col(value).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
