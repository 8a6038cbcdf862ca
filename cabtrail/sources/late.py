"""Lines of monthly files that landed after the others, and of all files as they are now.

A late file replaces the landed file of its name as a whole. Its lines are a list of
fields each, which the file's own header names in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.feeds import Feed
from cabtrail.operators.retention import DEFAULT_ANCHOR, DEFAULT_MONTHS, window_file_names
from cabtrail.sources.tables import raw_field_columns, raw_trip_lines, read_table


def late_window_files(
    spark: SparkSession, tables_dir: str, feed: Feed, anchor: str = DEFAULT_ANCHOR, months: int = DEFAULT_MONTHS
) -> list[str]:
    """Names of the feed's window files that landed late; at most one a month."""
    late = read_table(spark, tables_dir, "late_files").where(F.col("file_name").isin(window_file_names(feed, anchor, months)))
    return sorted(r.file_name for r in late.select("file_name").distinct().collect())


def late_trip_lines(spark: SparkSession, tables_dir: str, taxi_type: str, names: Sequence[str]) -> DataFrame:
    """Lines of the named late files, with the columns of the fleet's raw lines.

    Columns are bound by header name; one that a header lacks is NULL. Lines with more or
    fewer fields than their header are left out.
    """
    files = read_table(spark, tables_dir, "late_files").select(F.col("file_name").alias("source_file"), "header_line", "delimiter")
    lines = read_table(spark, tables_dir, "late_lines").where(F.col("source_file").isin(list(names))).join(files, "source_file")
    header = F.split("header_line", F.concat(F.lit("\\Q"), "delimiter", F.lit("\\E")))
    bound = lines.where(F.size(header) == F.size("fields")).select("source_file", F.map_from_arrays(header, "fields").alias("bound"))
    columns = raw_field_columns(raw_trip_lines(spark, tables_dir, taxi_type))
    return bound.select("source_file", *[F.try_element_at("bound", F.lit(c)).alias(c) for c in columns], F.lit(taxi_type).alias("taxi_type"))


def latest_trip_lines(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    """Raw lines of one fleet, of each file as it landed last."""
    late = late_window_files(spark, tables_dir, feed)
    landed = raw_trip_lines(spark, tables_dir, feed.taxi_type).where(~F.col("source_file").isin(late))
    return landed.unionByName(late_trip_lines(spark, tables_dir, feed.taxi_type, late))
