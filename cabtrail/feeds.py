"""Feed descriptions and the conformed trip schema.

A feed is one fleet's stream of monthly CSV files. Its description is plain data
(the ``feed_specs`` and ``feed_columns`` tables hold the same fields), so one code
path serves every fleet: nothing here is a subclass per fleet.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Conformed trip columns and their engine types, in the order of the green feed's
# declared spec (a superset of the yellow one), then the undeclared surcharge column
# that newer files add and that is passed through as text.
TRIP_COLUMNS: tuple[tuple[str, str], ...] = (
    ("VendorID", "int"),
    ("pep_pickup_datetime", "timestamp_ntz"),
    ("pep_dropoff_datetime", "timestamp_ntz"),
    ("store_and_fwd_flag", "boolean"),
    ("RatecodeID", "int"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("fare_amount", "decimal(12,2)"),
    ("extra", "decimal(12,2)"),
    ("mta_tax", "decimal(12,2)"),
    ("tip_amount", "decimal(12,2)"),
    ("tolls_amount", "decimal(12,2)"),
    ("ehail_fee", "decimal(12,2)"),
    ("improvement_surcharge", "decimal(12,2)"),
    ("total_amount", "decimal(12,2)"),
    ("payment_type", "int"),
    ("trip_type", "int"),
    ("congestion_surcharge", "string"),
)

# Calendar columns derived from the pickup time, in the order they are added.
CALENDAR_COLUMNS: tuple[tuple[str, str], ...] = (
    ("day", "int"),
    ("day_name", "string"),
    ("year", "int"),
    ("month", "int"),
    ("hour", "int"),
)

# Columns that identify where a row came from.
ORIGIN_COLUMNS: tuple[tuple[str, str], ...] = (
    ("taxi_type", "string"),
    ("source_year", "int"),
    ("source_month", "int"),
)

# True on a line of a file that has more or fewer fields than the file's header.
WRONG_FIELD_COUNT = "wrong_field_count"

# Directory levels of the trip lake, outermost first.
LAKE_PARTITION_COLUMNS: tuple[str, ...] = ("taxi_type", "year", "month", "day", "hour")

# The two raw time columns of a feed are named <time_prefix>_<suffix>.
TIME_SUFFIXES: tuple[str, ...] = ("pickup_datetime", "dropoff_datetime")
CONFORMED_TIME_PREFIX = "pep"

CONFORMED_COLUMNS: tuple[tuple[str, str], ...] = ORIGIN_COLUMNS + TRIP_COLUMNS + CALENDAR_COLUMNS


def conformed_ddl() -> str:
    """DDL string of the conformed trip table, in column order."""
    return ", ".join(f"`{n}` {t}" for n, t in CONFORMED_COLUMNS)


def conformed_names() -> list[str]:
    return [n for n, _ in CONFORMED_COLUMNS]


@dataclass(frozen=True)
class Feed:
    """One configured feed: a fleet tag and how its monthly files are named."""

    feed_name: str
    taxi_type: str
    file_template: str
    time_prefix: str
    landing_dir: str = ""
    remote_dir: str = ""

    def file_name(self, year: int, month: int) -> str:
        """The feed's file name for one month (YEAR is 4 digits, MONTH zero-padded)."""
        return self.file_template.replace("YEAR", f"{year:04d}").replace("MONTH", f"{month:02d}")

    def file_pattern(self) -> str:
        """Regular expression matching this feed's monthly file names.

        Group 1 is the year and group 2 the month.
        """
        parts = re.split(r"(YEAR|MONTH)", self.file_template)
        out = []
        for p in parts:
            if p == "YEAR":
                out.append(r"(\d{4})")
            elif p == "MONTH":
                out.append(r"(\d{2})")
            else:
                out.append(re.escape(p))
        return "^" + "".join(out) + "$"

    def raw_time_column(self, suffix: str) -> str:
        return f"{self.time_prefix}_{suffix}"


# The two fleets the feeds describe, as their configuration declares them.
GREEN = Feed("green_tripdata", "green", "green_tripdata_YEAR-MONTH.csv", "lpep")
YELLOW = Feed("yellow_tripdata", "yellow", "yellow_tripdata_YEAR-MONTH.csv", "tpep")
DEFAULT_FEEDS: tuple[Feed, ...] = (GREEN, YELLOW)


def feeds_from_table(feed_specs: DataFrame) -> list[Feed]:
    """Read feed descriptions from a ``feed_specs`` table.

    The table holds one row per configured feed, so collecting it is bounded by the
    number of feeds, not by the data.
    """
    rows = feed_specs.select(
        "feed_name", "taxi_type", "file_template", "time_prefix", "landing_dir", "remote_dir"
    ).collect()
    return sorted(
        (Feed(r.feed_name, r.taxi_type, r.file_template, r.time_prefix, r.landing_dir, r.remote_dir) for r in rows),
        key=lambda f: f.feed_name,
    )


def feed_for(feeds: list[Feed] | tuple[Feed, ...], taxi_type: str) -> Feed:
    for f in feeds:
        if f.taxi_type == taxi_type:
            return f
    raise ValueError(f"no configured feed for taxi_type {taxi_type!r}")
