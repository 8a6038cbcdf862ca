"""Sums and means of doubles that do not depend on the order of the rows.

Adding doubles rounds at every step, so another partitioning can give another last digit,
and a rounded report may then flip. Here each value is rounded once, to a fixed number
of decimal places, and the sum of the rounded values is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values up to 10^19 keep nine decimal places; their sum has room for 10^10 times as much.
FIXED_POINT = "decimal(28,9)"


def exact_sum(value: Column) -> Column:
    """Aggregate: the sum of ``value`` as decimal(38,9); NULL without values.

    Values that are too large for fixed point are left to ``sum_of_rest``.
    """
    return F.sum(value.try_cast(FIXED_POINT))


def sum_of_rest(value: Column) -> Column:
    """Aggregate: the sum of the values that ``exact_sum`` leaves out; NULL without any."""
    return F.sum(F.when(value.try_cast(FIXED_POINT).isNull(), value))


def mean_of(total: Column, rest: Column, count: Column) -> Column:
    """The mean from both sums and the number of values; NULL without values."""
    whole = F.coalesce(total.cast("double"), F.lit(0.0)) + F.coalesce(rest, F.lit(0.0))
    return F.when(count > 0, whole / count)


def exact_mean(value: Column) -> Column:
    """Aggregate: the mean of ``value``, the same for any order of the rows."""
    return mean_of(exact_sum(value), sum_of_rest(value), F.count(value))
