"""Multiset comparison of two copies of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def copy_differences(left: DataFrame, right: DataFrame, by: Sequence[str], names: tuple[str, str]) -> DataFrame:
    """Per ``by`` group: rows in each copy and the sizes of both multiset differences.

    A row repeated k times on the left and j times on the right counts max(k − j, 0)
    towards the left-only size. Both copies are tagged, unioned and counted per whole
    row in one aggregation (NULLs group together), then summed per group; the two
    copies are never joined.
    """
    a, b = names
    cols = list(left.columns)
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_l").alias("_k"), F.sum("_r").alias("_j"))
    return per_row.groupBy(*by).agg(
        F.sum("_k").cast("bigint").alias(f"{a}_rows"),
        F.sum("_j").cast("bigint").alias(f"{b}_rows"),
        F.sum(F.greatest(F.col("_k") - F.col("_j"), F.lit(0))).cast("bigint").alias(f"only_in_{a}"),
        F.sum(F.greatest(F.col("_j") - F.col("_k"), F.lit(0))).cast("bigint").alias(f"only_in_{b}"),
    )
