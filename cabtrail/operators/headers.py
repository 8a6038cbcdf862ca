"""Header lines of landed files: split, grouped by layout, and compared with the spec.

A landing listing has one row per file (``file_name``, ``header_line``, ...), so these
operators scale with the number of files, not with their size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.feeds import Feed


def header_columns(header: Column | str) -> Column:
    """The header split at every comma, names kept exactly (no trimming)."""
    h = F.col(header) if isinstance(header, str) else header
    return F.split(h, ",", -1)


def header_columns_array(landed: DataFrame) -> DataFrame:
    with_header = landed.where(F.col("header_line").isNotNull())
    cols = header_columns("header_line")
    return with_header.select("file_name", cols.alias("columns"), F.size(cols).cast("int").alias("column_count"))


def feed_of_file(feeds: Iterable[Feed], exact_template: bool = False) -> Column:
    """The feed_name a file name belongs to, or NULL.

    With ``exact_template`` the name must match the feed's template for some year and
    month; otherwise it must start with ``<taxi_type>_tripdata_`` and end with ``.csv``.
    Feeds are configuration, so this is a plain CASE expression, not a join.
    """
    name = F.col("file_name")
    out = None
    for f in feeds:
        if exact_template:
            cond = name.rlike(f.file_pattern())
        else:
            cond = name.startswith(f"{f.taxi_type}_tripdata_") & name.endswith(".csv")
        out = F.when(cond, F.lit(f.feed_name)) if out is None else out.when(cond, F.lit(f.feed_name))
    if out is None:
        raise ValueError("no feeds configured")
    return out


def header_layout_groups(landed: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    files = landed.where(F.col("header_line").isNotNull()).withColumn("feed_name", feed_of_file(feeds))
    return (
        files.where(F.col("feed_name").isNotNull())
        .groupBy("feed_name", "header_line")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
    )


def header_spec_drift(landed: DataFrame, feed_columns: DataFrame, feeds: Iterable[Feed]) -> DataFrame:
    """Declared columns a file's header lacks ('missing') and header names the feed
    does not declare ('extra'). Order is not a difference."""
    files = (
        landed.where(F.col("header_line").isNotNull())
        .withColumn("feed_name", feed_of_file(feeds, exact_template=True))
        .where(F.col("feed_name").isNotNull())
    )
    names = files.select("file_name", "feed_name", F.explode(header_columns("header_line")).alias("column_name"))
    spec = feed_columns.select("feed_name", F.col("source_name").alias("column_name")).distinct()
    extra = names.join(spec, ["feed_name", "column_name"], "left_anti").withColumn("kind", F.lit("extra"))
    expected = files.select("file_name", "feed_name").join(spec, "feed_name")
    missing = expected.join(names, ["file_name", "feed_name", "column_name"], "left_anti").withColumn(
        "kind", F.lit("missing")
    )
    cols = ["file_name", "feed_name", "column_name", "kind"]
    return missing.select(*cols).unionByName(extra.select(*cols))
