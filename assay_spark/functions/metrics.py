"""Validation metrics as Column expressions.

Every ratio divides first and multiplies by 100 afterwards (``100 * (a / b)``),
so a mean of 11 at level 10 gives 110.00000000000001 exactly as a reader
doing the arithmetic by hand in that order would.  A ratio is null when an
input is null, the divisor is zero, or the result is not finite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from assay_spark.functions.text import finite_or_null


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_ratio_pct(a: Column | str, b: Column | str) -> Column:
    """``100 * (a / b)`` before the finiteness guard; null for null inputs or b = 0."""
    a, b = _col(a), _col(b)
    return F.lit(100.0) * F.try_divide(a, F.when(b != 0, b))


def ratio_pct(a: Column | str, b: Column | str) -> Column:
    """Guarded percentage ratio: null for zero divisors and non-finite results."""
    return finite_or_null(raw_ratio_pct(a, b))


def was_guarded(a: Column | str, b: Column | str) -> Column:
    """True when the ratio had both inputs but was set to null by the guard."""
    a, b = _col(a), _col(b)
    return a.isNotNull() & b.isNotNull() & ratio_pct(a, b).isNull()


def rsd_pct(sd: Column | str = "sd", mean: Column | str = "mean") -> Column:
    """Relative standard deviation in percent; the sign of the mean is kept."""
    return ratio_pct(sd, mean)


def recovery_pct(value: Column | str = "mean", level: Column | str = "level") -> Column:
    """A mean (or a single measurement) as a percentage of the spiked level."""
    return ratio_pct(value, level)


def bias(mean: Column | str = "mean", level: Column | str = "level") -> Column:
    return _col(mean) - _col(level)


def raw_expanded_uncertainty(
    sd: Column | str = "sd", mean: Column | str = "mean", level: Column | str = "level"
) -> Column:
    """``2 * sqrt(sd^2 + bias^2)`` (coverage factor 2) before the finiteness guard."""
    sd = _col(sd)
    b = bias(mean, level)
    return F.lit(2.0) * F.sqrt(sd * sd + b * b)


def expanded_uncertainty(
    sd: Column | str = "sd", mean: Column | str = "mean", level: Column | str = "level"
) -> Column:
    """Expanded uncertainty; null when sd is null or the result is not finite."""
    return finite_or_null(raw_expanded_uncertainty(sd, mean, level))


def relative_uncertainty_pct(uexp: Column | str = "uexp", level: Column | str = "level") -> Column:
    """Expanded uncertainty as a percentage of the level (not of the mean)."""
    return ratio_pct(uexp, level)
