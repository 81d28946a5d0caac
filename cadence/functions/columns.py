"""Scalar and aggregate column expressions.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation; nothing calls back into
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Meteorological seasons of the northern hemisphere, in calendar order of
#: their first month within a year: Dec-Feb Winter, Mar-May Spring,
#: Jun-Aug Summer, Sep-Nov Autumn. Years are pooled.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")


def season_of_month(month: Column) -> Column:
    """Season name of a month number 1-12 (null stays null)."""
    return (F.when(month.isin(12, 1, 2), F.lit("Winter"))
            .when(month.isin(3, 4, 5), F.lit("Spring"))
            .when(month.isin(6, 7, 8), F.lit("Summer"))
            .when(month.isin(9, 10, 11), F.lit("Autumn")))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when ``den`` is 0 or null (never raises)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pearson_r(x: Column, y: Column) -> Column:
    """Aggregate: Pearson r over rows where both are non-null.

    Sample covariance over the product of sample standard deviations, each
    taken over the same complete pairs. A constant side gives null rather
    than a division-by-zero error (``corr`` raises under ANSI mode).
    """
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    den = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(den > 0, F.covar_samp(xs, ys) / den)


def half_even(col: Column, scale: int = 2) -> Column:
    """Round half-to-even to ``scale`` decimals and return a double."""
    return F.bround(col, scale).cast("double")


def money_sum(col: Column) -> Column:
    """Exact decimal sum of a money column (null when no non-null value)."""
    return F.sum(col.cast("decimal(38,4)"))


def exact_ratio(num: Column, den: Column) -> Column:
    """A struct that sorts and compares as the exact fraction of two whole numbers.

    Holds the whole part and 36 decimals by long division. Fractions whose denominators are
    below 10^18 differ earlier, so neither rounding nor the order of operations can make
    equal fractions differ or different ones tie. ``den`` must be positive, ``num`` not negative.
    """
    left, q = num.cast("decimal(19, 0)"), den.cast("decimal(19, 0)")
    parts = [F.call_function("div", left, q)]
    for _ in range(2):
        left = (left % q).cast("decimal(19, 0)") * F.lit(10 ** 18).cast("decimal(19, 0)")
        parts.append(F.call_function("div", left, q))
    return F.struct(*[part.alias(f"part{i}") for i, part in enumerate(parts)])
