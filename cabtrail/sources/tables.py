"""Parquet tables of a data directory: feed configuration, landing listing, raw trip lines.

The raw trip tables hold the lines of the landed monthly files, one row per line,
every field still text and NULL where the field was empty, with ``source_file``
naming the file the line came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.feeds import WRONG_FIELD_COUNT

# Raw line table of each fleet, by taxi_type.
RAW_TRIP_TABLES = {"green": "green_trips_raw", "yellow": "yellow_trips_raw"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def raw_trip_lines(spark: SparkSession, tables_dir: str, taxi_type: str) -> DataFrame:
    """Raw lines of one fleet, tagged with its ``taxi_type``."""
    if taxi_type not in RAW_TRIP_TABLES:
        raise ValueError(f"no raw trip table for taxi_type {taxi_type!r}")
    return read_table(spark, tables_dir, RAW_TRIP_TABLES[taxi_type]).withColumn("taxi_type", F.lit(taxi_type))


def raw_field_columns(lines: DataFrame) -> list[str]:
    """The text fields of a raw line frame: every column but its provenance tags."""
    tags = {"source_file", "taxi_type", "source_year", "source_month", WRONG_FIELD_COUNT}
    return [c for c in lines.columns if c not in tags]
