"""Aggregate and row expressions shared by the features and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlake.functions._cols import as_col

# Sums run in this decimal type so that they do not depend on row order or
# partitioning. 18 fraction digits hold every two- or three-decimal amount and
# unrounded scores such as 0.8999999999999999 exactly; 20 integer digits bound
# the total.
EXACT_SUM_TYPE = T.DecimalType(38, 18)

HIGH_BAND = 0.8
MEDIUM_BAND = 0.4
EXTREME_SCORE = 0.9
HIGH_RISK_DAY_RATIO = 0.3

_INF = float("inf")


def is_finite(c) -> Column:
    c = as_col(c)
    return F.abs(c) < F.lit(_INF)


#: Larger values are summed as doubles: a decimal of this type holds the sum of 1e11 smaller ones.
EXACT_SUM_LIMIT = 1.0e9


def exact_sum(c) -> Column:
    """Sum of a double column computed exactly in decimal, then rounded once.

    Values of ``EXACT_SUM_LIMIT`` and more, infinite ones included, are added back as
    a plain double sum, so a +Infinity amount still makes the total +Infinity. NULL
    when the group has no non-NULL value.
    """
    c = as_col(c)
    finite = F.abs(c) < F.lit(EXACT_SUM_LIMIT)
    decimal_part = F.sum(F.when(finite, c.cast(EXACT_SUM_TYPE))).cast("double")
    non_finite_part = F.sum(F.when(c.isNotNull() & ~finite, c))
    return F.when(
        F.count(c) > 0,
        F.coalesce(decimal_part, F.lit(0.0)) + F.coalesce(non_finite_part, F.lit(0.0)),
    )


def exact_mean(c) -> Column:
    """Mean of the non-NULL values of a double column, from the exact sum."""
    return exact_sum(c) / F.count(as_col(c))


def count_label(c, value: int = 1) -> Column:
    """Rows whose label equals ``value`` exactly; NULL labels never count."""
    return F.count_if(F.coalesce(as_col(c) == F.lit(value), F.lit(False)))


def ratio_half_up(numerator, denominator, digits: int = 3) -> Column:
    """numerator / denominator rounded half up to ``digits`` decimals, in exact
    integer arithmetic (1/16 gives 0.063, 201/400 gives 0.503); NULL for a zero
    denominator. Neither may be negative."""
    scale = 10 ** digits
    n = as_col(numerator).cast("long")
    d = as_col(denominator).cast("long")
    # floor((2 * scale * n + d) / (2 * d)) is n / d * scale rounded half up.
    units = F.lit(2 * scale) * n + d
    step = F.lit(2) * d
    whole = F.try_divide(units - F.try_mod(units, step), step).cast("long")
    return whole.cast("double") / F.lit(float(scale))


def risk_level(score) -> Column:
    """'HIGH' at >= 0.8, 'MEDIUM' at >= 0.4, else 'LOW'; a NULL score is 'LOW'."""
    score = as_col(score)
    return (
        F.when(score >= F.lit(HIGH_BAND), F.lit("HIGH"))
        .when(score >= F.lit(MEDIUM_BAND), F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def flag(condition: Column) -> Column:
    """0/1 integer flag; a NULL condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))
