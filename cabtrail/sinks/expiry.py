"""Removing the trips of monthly files that have left the retention window from a trip lake.

The window counts by the month that a file is named for, not by the pickup month, so a
folder can hold both trips that stay and trips that go. Such folders are written again
without the latter; folders that lose all trips are only moved aside, and the others aren't
touched. What was removed lies under ``_replaced`` for the lake's owner to delete. Landed
files are never touched.

A run that stops midway has removed the trips of some folders. The next run completes the
moves it left half done and removes the rest.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cabtrail.feeds import LAKE_PARTITION_COLUMNS, conformed_names
from cabtrail.operators.retention import DEFAULT_ANCHOR, DEFAULT_MONTHS, window_months
from cabtrail.sinks.compact import MOVING_THREADS, finish_moves, replace_leaves
from cabtrail.sinks.files import file_system
from cabtrail.sources.lake import read_lake

LEAF = list(LAKE_PARTITION_COLUMNS)


def in_window(anchor: str = DEFAULT_ANCHOR, months: int = DEFAULT_MONTHS) -> Column:
    """Whether a trip's file is for a month of the window, or may be: a NULL month alone is no reason to remove a trip."""
    window = window_months(anchor, months)
    (first_year, first_month), (last_year, last_month) = window[0], window[-1]
    year, month = F.col("source_year"), F.col("source_month")
    started = (year > first_year) | ((year == first_year) & (month >= first_month))
    ended = (year > last_year) | ((year == last_year) & (month > last_month))
    return F.coalesce(started & ~ended, F.lit(True))


def expire_trips(spark: SparkSession, root: str, anchor: str = DEFAULT_ANCHOR, months: int = DEFAULT_MONTHS, file_type: str = "parquet") -> int:
    """Remove all trips whose monthly file is outside the window; returns the folders changed.

    Appends must wait while it runs, as for a compaction.
    """
    root = root.rstrip("/")
    finish_moves(spark, root)
    fs, pattern = file_system(spark, f"{root}/taxi_type=*")
    if not fs.globStatus(pattern):
        return 0
    lake, stays = read_lake(spark, root, file_type), in_window(anchor, months)
    leaves = lake.groupBy(*LEAF).agg(F.count_if(stays).alias("stay"), F.count_if(~stays).alias("go")).where("go > 0")
    # At most one row for each folder of the lake, so that both steps below see the same ones.
    changed = spark.createDataFrame(leaves.collect(), leaves.schema)
    mixed = changed.where("stay > 0").select(*LEAF)
    kept = lake.where(stays).join(mixed, LEAF, "left_semi").hint("rebalance", *LEAF).select(*conformed_names())
    return replace_leaves(kept, root, file_type) + _set_aside(spark, root, [r[:-2] for r in changed.where("stay = 0").collect()])


def _set_aside(spark: SparkSession, root: str, leaves: list[tuple]) -> int:
    run = uuid.uuid4().hex
    fs, path = file_system(spark, root)[0], spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def move(values: tuple) -> None:
        leaf = "/".join(f"{c}={v}" for c, v in zip(LEAF, values, strict=True))
        old = path(f"{root}/_replaced/{run}/{leaf}")
        fs.mkdirs(old.getParent())
        if not fs.rename(path(f"{root}/{leaf}"), old):
            raise OSError(f"could not set {root}/{leaf} aside")

    with ThreadPoolExecutor(MOVING_THREADS) as pool:
        list(pool.map(move, leaves))
    return len(leaves)
