"""Conforming raw trip lines into the typed trip table.

The steps, each a DataFrame → DataFrame function usable with ``DataFrame.transform``:

1. ``window_lines``: keep lines of the feed's window files and tag them with the
   fleet and the year and month named by the file. The file-name test is an ``IN``
   list, which reaches the Parquet scan as a pushed filter.
2. ``type_lines``: rename the fleet's time columns to ``pep_*`` and type every trip
   column. Columns a file lacks become NULL.
3. ``keep_source_year``: keep rows whose pickup year equals the file's year. A file
   may deliver rows of another month; they stay and are filed under their own month.
4. ``add_calendar``: weekday, weekday name, year, month and hour of the pickup.

No step shuffles: the whole chain is one scan with projections and filters, so it
scales with the number of input splits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.feeds import (
    CONFORMED_COLUMNS,
    CONFORMED_TIME_PREFIX,
    TIME_SUFFIXES,
    TRIP_COLUMNS,
    WRONG_FIELD_COUNT,
    Feed,
)
from cabtrail.functions.calendar import calendar_columns
from cabtrail.functions.casts import typed
from cabtrail.operators.retention import DEFAULT_ANCHOR, DEFAULT_MONTHS, window_file_names


def tag_source(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add taxi_type, and source_year and source_month parsed from ``source_file``."""
    pattern = feed.file_pattern()
    return lines.withColumns(
        {
            "taxi_type": F.lit(feed.taxi_type),
            "source_year": F.regexp_extract("source_file", pattern, 1).try_cast("int"),
            "source_month": F.regexp_extract("source_file", pattern, 2).try_cast("int"),
        }
    )


def window_lines(
    lines: DataFrame, feed: Feed, anchor: str = DEFAULT_ANCHOR, months: int = DEFAULT_MONTHS
) -> DataFrame:
    """Lines of the feed's window files, tagged with fleet and file year and month."""
    names = window_file_names(feed, anchor, months)
    return tag_source(lines.where(F.col("source_file").isin(names)), feed)


def rename_time_columns(df: DataFrame, feed: Feed) -> DataFrame:
    """``<prefix>_pickup_datetime`` → ``pep_pickup_datetime``, likewise for drop-off.

    A column the frame lacks is ignored.
    """
    mapping = {
        feed.raw_time_column(s): f"{CONFORMED_TIME_PREFIX}_{s}"
        for s in TIME_SUFFIXES
        if feed.raw_time_column(s) in df.columns and feed.time_prefix != CONFORMED_TIME_PREFIX
    }
    return df.withColumnsRenamed(mapping) if mapping else df


def type_lines(lines: DataFrame, feed: Feed, keep: Iterable[str] = ("source_file",)) -> DataFrame:
    """Typed trip columns (``TRIP_COLUMNS``) of tagged lines.

    The result holds ``keep`` columns, the origin tags and every trip column in
    order; the pickup year check and calendar columns come later.
    """
    renamed = rename_time_columns(lines, feed)
    present = set(renamed.columns)
    cols = [F.col(k) for k in keep if k in present]
    cols += [F.col("taxi_type"), F.col("source_year"), F.col("source_month")]
    for name, type_name in TRIP_COLUMNS:
        if name in present:
            cols.append(typed(name, type_name).cast(type_name).alias(name))
        else:
            cols.append(F.lit(None).cast(type_name).alias(name))
    return renamed.select(*cols)


def well_formed(lines: DataFrame) -> DataFrame:
    """Lines with as many fields as their header, where the reader has compared them."""
    return lines.where(~F.col(WRONG_FIELD_COUNT)) if WRONG_FIELD_COUNT in lines.columns else lines


def keep_source_year(df: DataFrame) -> DataFrame:
    """Rows whose pickup year equals the year named by their file. NULL pickups drop."""
    return df.where(F.year("pep_pickup_datetime") == F.col("source_year"))


def add_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns(calendar_columns("pep_pickup_datetime"))


def conform(lines: DataFrame, feed: Feed, keep: Iterable[str] = ("source_file",)) -> DataFrame:
    """Tagged window lines → conformed trips (plus ``keep`` columns first)."""
    keep = list(keep)
    out = type_lines(well_formed(lines), feed, keep).transform(keep_source_year).transform(add_calendar)
    return out.select(*[k for k in keep if k in out.columns], *[n for n, _ in CONFORMED_COLUMNS])


def normalize_feed(
    lines: DataFrame,
    feed: Feed,
    anchor: str = DEFAULT_ANCHOR,
    months: int = DEFAULT_MONTHS,
    keep: Iterable[str] = ("source_file",),
) -> DataFrame:
    """Raw lines of one feed → conformed trips of its retention window."""
    return conform(window_lines(lines, feed, anchor, months), feed, keep)


def union_fleets(frames: Iterable[DataFrame]) -> DataFrame:
    """Concatenate fleets by column name; a column one fleet lacks is NULL there."""
    frames = list(frames)
    if not frames:
        raise ValueError("no frames to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def standard_steps(feed: Feed) -> list[Callable[[DataFrame], DataFrame]]:
    """The steps a load applies unless told otherwise: tagged lines to conformed trips."""
    return [lambda lines: conform(lines, feed, keep=())]


def possible_trips(trips: DataFrame) -> DataFrame:
    """Trips that end after they begin and cover some distance; NULL in either drops them."""
    return trips.where((F.col("pep_dropoff_datetime") > F.col("pep_pickup_datetime")) & (F.col("trip_distance") > 0))


def chain(df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Apply DataFrame → DataFrame steps in order (a pluggable transformer chain)."""
    steps = list(steps)
    if not steps:
        raise ValueError("a transformer chain needs at least one step")
    for s in steps:
        df = df.transform(s)
    return df
