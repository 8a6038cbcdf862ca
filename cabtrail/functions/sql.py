"""The library's trip functions for use in SQL text, and stored lakes as SQL tables.

They are SQL functions of the session, not Python ones: Spark puts their expressions into
the query's plan, so they run, and are optimized, like the DataFrame expressions of
``functions.calendar`` whose values they give.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cabtrail.sources.lake import read_lake

# An interval's parts are added up, as it does not depend on the session's time zone.
_PARTS = " + ".join(
    f"CAST(extract({part} FROM ended - started) AS DECIMAL(20,6)) * {seconds}"
    for part, seconds in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))
)

# Each function: its parameters, its type and what it returns.
TRIP_FUNCTIONS = {
    "elapsed_seconds": ("started TIMESTAMP_NTZ, ended TIMESTAMP_NTZ", "DOUBLE", f"CAST({_PARTS} AS DOUBLE)"),
    "trip_speed": (
        "distance DOUBLE, started TIMESTAMP_NTZ, ended TIMESTAMP_NTZ",
        "DOUBLE",
        "CASE WHEN ended <> started THEN 3600.0D * distance / elapsed_seconds(started, ended) END",
    ),
    "iso_weekday": ("moment TIMESTAMP_NTZ", "INT", "weekday(moment) + 1"),
    "weekday_name": ("moment TIMESTAMP_NTZ", "STRING", "date_format(moment, 'E')"),
}


def register_trip_functions(spark: SparkSession) -> None:
    """Make ``TRIP_FUNCTIONS`` callable in the session's SQL; repeating this changes nothing."""
    for name, (parameters, kind, value) in TRIP_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURNS {kind} RETURN {value}")


def register_lake(spark: SparkSession, root: str, table: str = "trips", file_type: str = "parquet") -> None:
    """Make a stored lake readable as a table; filters on fleet and time levels prune folders."""
    read_lake(spark, root, file_type).createOrReplaceTempView(table)
