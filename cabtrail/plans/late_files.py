"""Trips after corrected and missing monthly files have landed late, and what they change."""

from __future__ import annotations

from collections.abc import Iterable
from re import match

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.feeds import DEFAULT_FEEDS, TRIP_COLUMNS, conformed_names
from cabtrail.operators.changes import row_changes
from cabtrail.operators.conform import normalize_feed, union_fleets
from cabtrail.operators.retention import DEFAULT_ANCHOR, DEFAULT_MONTHS, window_months
from cabtrail.plans.trips import CONFORMED_TRIPS_SQL
from cabtrail.session import work_dir
from cabtrail.sources.late import late_trip_lines, late_window_files, latest_trip_lines
from cabtrail.sources.tables import raw_trip_lines


def changed_fleet_years(spark: SparkSession, tables_dir: str) -> list[tuple[str, int]]:
    """Fleets and years that late window files touch; a file delivers pickups of its own year only."""
    return sorted(
        {(f.taxi_type, int(match(f.file_pattern(), n)[1])) for f in DEFAULT_FEEDS for n in late_window_files(spark, tables_dir, f)}
    )


def latest_trips(spark: SparkSession, tables_dir: str, fleet_years: Iterable[tuple[str, int]] | None = None) -> DataFrame:
    """Conformed trips of every window file as it landed last.

    With ``fleet_years``, only the files named for these fleets and years are read.
    """
    wanted = None if fleet_years is None else set(fleet_years)
    frames = []
    for feed in DEFAULT_FEEDS:
        lines = latest_trip_lines(spark, tables_dir, feed)
        if wanted is not None:
            months = window_months(DEFAULT_ANCHOR, DEFAULT_MONTHS)
            lines = lines.where(F.col("source_file").isin([feed.file_name(y, m) for y, m in months if (feed.taxi_type, y) in wanted]))
        frames.append(normalize_feed(lines, feed, keep=()))
    return union_fleets(frames).select(*conformed_names())


def late_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that each late file adds to the lake or withdraws from it, stored as a table.

    Only the late files and their earlier versions are read.
    """
    changes = []
    for feed in DEFAULT_FEEDS:
        late = late_window_files(spark, tables_dir, feed)
        earlier = raw_trip_lines(spark, tables_dir, feed.taxi_type).where(F.col("source_file").isin(late))
        later = late_trip_lines(spark, tables_dir, feed.taxi_type, late)
        changes.append(row_changes(*[normalize_feed(lines, feed, keep=()) for lines in (earlier, later)]))
    path = work_dir(spark, "trip-changes")
    union_fleets(changes).write.parquet(path)
    return spark.read.parquet(path)


# DuckDB: names of a late file's columns, and its lines.
_NAMES = "string_split(f.header_line, f.delimiter)"
_LATE_LINES = "late_lines l JOIN late_files f ON l.source_file = f.file_name"


def with_late_lines(sql: str, taxi_type: str, prefix: str, without: set[str], files: str) -> str:
    """A DuckDB statement over a fleet's raw lines, with late files' lines in place of the earlier ones.

    ``without`` are trip columns that the fleet's raw lines lack, and ``files`` is a LIKE
    pattern of the late files that count.
    """
    names = [n.replace("pep_", f"{prefix}_") for n, _ in TRIP_COLUMNS if n not in without]
    late = ", ".join(f"l.fields[list_position({_NAMES}, '{n}')]" for n in names)
    return sql.replace(
        f"FROM {taxi_type}_trips_raw",
        f"""FROM (SELECT source_file, {", ".join(names)} FROM {taxi_type}_trips_raw
          WHERE source_file NOT IN (SELECT file_name FROM late_files WHERE file_name LIKE '{files}')
        UNION ALL SELECT l.source_file, {late} FROM {_LATE_LINES}
          WHERE l.source_file LIKE '{files}' AND len(l.fields) = len({_NAMES}))""",
    )


def all_with_late_lines(sql: str) -> str:
    """The same for every late file of both fleets."""
    green = with_late_lines(sql, "green", "lpep", set(), "green_%")
    return with_late_lines(green, "yellow", "tpep", {"ehail_fee", "payment_type", "trip_type"}, "yellow_%")


LATEST_TRIPS_SQL = all_with_late_lines(CONFORMED_TRIPS_SQL)

_COLUMNS = ", ".join(conformed_names())
LATE_FILE_CHANGES_SQL = f"""
WITH late AS (SELECT file_name FROM late_files),
earlier AS (SELECT {_COLUMNS}, count(*) AS n FROM ({CONFORMED_TRIPS_SQL}) WHERE source_file IN (FROM late) GROUP BY ALL),
later AS (SELECT {_COLUMNS}, count(*) AS n FROM ({LATEST_TRIPS_SQL}) WHERE source_file IN (FROM late) GROUP BY ALL),
moved AS (
  SELECT {_COLUMNS}, sum(n) AS n FROM (SELECT * FROM later UNION ALL SELECT * REPLACE (-n AS n) FROM earlier) GROUP BY ALL
)
SELECT CASE WHEN n > 0 THEN 'added' ELSE 'withdrawn' END AS change, CAST(abs(n) AS BIGINT) AS copies, {_COLUMNS}
FROM moved WHERE n <> 0"""
