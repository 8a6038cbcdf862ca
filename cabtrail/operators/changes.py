"""Row-level changes between two versions of a table without a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that occur more often in one version than in the other.

    ``change`` is ``added`` or ``withdrawn`` and ``copies`` by how many; the columns of
    ``before`` follow. Rows are equal if all columns are, NULL equal to NULL. Both versions
    are counted in one aggregation, which combines repeated rows before the shuffle; they
    are never joined.
    """
    columns = before.columns
    signed = before.select(*columns, F.lit(-1).alias("_n")).unionByName(after.select(*columns, F.lit(1).alias("_n")))
    moved = signed.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    change = F.when(F.col("_n") > 0, "added").otherwise("withdrawn")
    return moved.select(change.alias("change"), F.abs("_n").alias("copies"), *columns)


def changed_counts(counts: DataFrame, changes: DataFrame, by: Sequence[str], count_col: str = "trips") -> DataFrame:
    """Row counts per group brought up to date from the changes alone.

    ``counts`` has the columns ``by`` and ``count_col``. A group whose last row is
    withdrawn disappears, as it would in a new count.
    """
    sign = F.when(F.col("change") == "added", F.col("copies")).otherwise(-F.col("copies"))
    both = counts.select(*by, count_col).unionAll(changes.select(*by, sign.alias(count_col)))
    return both.groupBy(*by).agg(F.sum(count_col).alias(count_col)).where(F.col(count_col) != 0)
