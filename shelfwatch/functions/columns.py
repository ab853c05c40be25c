"""Column expressions shared by every report.

All helpers return built-in Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the series key: one item at one site.
SERIES_KEY = ["sku", "site"]

# Label for a series with no current segment.
UNSEGMENTED = "sem segmentacao"


def finite_or_null(c: Column | str) -> Column:
    """Turn NaN and infinite balances into NULL.

    NaN compares greater than every number in Spark, so a NaN balance would
    otherwise read as huge stock; the reports treat it as an unknown balance.
    """
    c = F.col(c) if isinstance(c, str) else c
    bad = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(bad, F.lit(None).cast("double")).otherwise(c)


def is_zero(c: Column | str) -> Column:
    """True only when the balance is exactly zero (negative zero included)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c == F.lit(0.0), F.lit(False))


def round_half_away(c: Column, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero.

    The value is scaled first and rounded to a whole number, which gives the
    same answer as other engines that round the scaled binary value; results
    can differ from rounding the decimal text only for values within about
    1e-9 of a midpoint.
    """
    scale = float(10**digits)
    return F.round(c * F.lit(scale)) / F.lit(scale)


def ratio(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double; NULL when ``whole`` is zero."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def whole_quotient(a: Column, b: Column) -> Column:
    """``a / b`` without its fraction, exact for whole numbers and decimals."""
    return ((a - a % b) / b).cast("double")


def share(part: Column, whole: Column, digits: int, unit: int = 1) -> Column:
    """``part * unit / whole`` for counts, rounded half away from zero; NULL when ``whole`` is zero.

    Works in whole numbers, so that a true half, such as 57 of 800 at four
    decimals, rounds up whatever double is nearest to it.
    """
    scale = 10**digits
    part, whole = part.cast("long"), whole.cast("long")
    return F.when(whole != 0, whole_quotient(part * (2 * unit * scale) + whole, whole * 2) / scale)


def pct(part: Column, whole: Column, digits: int = 2) -> Column:
    """``part`` of ``whole`` in percent, for counts; rounded as by ``share``."""
    return share(part, whole, digits, unit=100)


# Larger values, such as a barcode typed as a balance, do not fit exact decimal sums.
EXACT_LIMIT = 1e9


def exact_mean(c: Column) -> Column:
    """Mean of a double column summed exactly, as decimals with 18 places.

    A floating sum depends on the order rows arrive in; the decimal sum does
    not, so the mean (and any rounding of it) is the same on every run. A group with
    a value above ``EXACT_LIMIT`` is summed as doubles.
    """
    fits = F.abs(c) <= EXACT_LIMIT
    exact = F.avg(F.when(fits, c).cast("decimal(38,18)")).cast("double")
    return F.when(F.max(F.abs(c)) > EXACT_LIMIT, F.avg(c.cast("double"))).otherwise(exact)


def rounded_mean(c: Column, digits: int = 2) -> Column:
    """Mean of a column whose values have ``digits`` decimals or fewer, rounded half away from zero.

    Sum and count stay exact up to the rounding, so covers of 1.00 and 1.01 average 1.01.
    """
    c = c.cast("double")
    whole = F.sum(F.when(F.abs(c) <= EXACT_LIMIT, F.round(c * 10.0**digits)).cast("decimal(20,0)"))
    n = F.count(c).cast("decimal(15,0)")
    half_up = F.signum(whole) * whole_quotient(F.abs(whole).cast("decimal(30,0)") * 2 + n, n * 2) / 10.0**digits
    return F.when(F.max(F.abs(c)) > EXACT_LIMIT, round_half_away(F.avg(c), digits)).when(n > 0, half_up)


def recency_rank(col_name: str, dtype: str) -> Column:
    """An integer that grows with the version time, for dates or timestamps."""
    if dtype.startswith("timestamp"):
        return F.unix_micros(F.col(col_name))
    return F.unix_date(F.col(col_name).cast("date")).cast("long")


def lookup(c: Column, mapping: dict, default) -> Column:
    """``mapping[c]`` for each row as a CASE expression, ``default`` for any
    other value or NULL."""
    out = None
    for key, value in sorted(mapping.items()):
        cond = c == F.lit(key)
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))
