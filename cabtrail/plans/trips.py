"""The conformed trip table of a data directory, shared by every report."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cabtrail.feeds import DEFAULT_FEEDS, Feed, conformed_names
from cabtrail.operators.conform import normalize_feed, union_fleets
from cabtrail.operators.retention import DEFAULT_ANCHOR, DEFAULT_MONTHS
from cabtrail.sources.tables import raw_trip_lines


def conformed_trips(
    spark: SparkSession,
    tables_dir: str,
    feeds: Iterable[Feed] = DEFAULT_FEEDS,
    anchor: str = DEFAULT_ANCHOR,
    months: int = DEFAULT_MONTHS,
    keep: Iterable[str] = ("source_file",),
) -> DataFrame:
    """Both fleets' window lines, conformed; ``keep`` columns (provenance) come first."""
    keep = list(keep)
    return union_fleets(
        normalize_feed(raw_trip_lines(spark, tables_dir, f.taxi_type), f, anchor, months, keep) for f in feeds
    )


def normalize_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform both fleets' raw lines of the default window into one typed table."""
    return conformed_trips(spark, tables_dir, keep=()).select(*conformed_names())


def _raw_side(taxi_type: str, table: str, prefix: str, own: set[str]) -> str:
    fields = []
    for name in (
        "VendorID", "pickup", "dropoff", "store_and_fwd_flag", "RatecodeID", "PULocationID",
        "DOLocationID", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax",
        "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
        "payment_type", "trip_type", "congestion_surcharge",
    ):
        if name in ("pickup", "dropoff"):
            fields.append(f"{prefix}_{name}_datetime AS {name}_text")
        elif name in own:
            fields.append(name)
        else:
            fields.append(f"CAST(NULL AS VARCHAR) AS {name}")
    pattern = rf"^{taxi_type}_tripdata_(\d{{4}})-(\d{{2}})\.csv$"
    return (
        f"SELECT '{taxi_type}' AS taxi_type, source_file, "
        f"CAST(regexp_extract(source_file, '{pattern}', 1) AS INTEGER) AS source_year, "
        f"CAST(regexp_extract(source_file, '{pattern}', 2) AS INTEGER) AS source_month, "
        + ", ".join(fields)
        + f" FROM {table} WHERE regexp_matches(source_file, '{pattern}')"
    )


_COMMON_RAW = {
    "VendorID", "store_and_fwd_flag", "RatecodeID", "PULocationID", "DOLocationID", "passenger_count",
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
}


def _ts(x: str) -> str:
    return (
        rf"CASE WHEN regexp_matches(trim({x}), '^\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}$') "
        f"THEN try_strptime(trim({x}), '%Y-%m-%d %H:%M:%S') END"
    )


def _int(x: str) -> str:
    whole = rf"regexp_extract(trim({x}), '^([+-]?\d*)', 1)"
    return (
        rf"CASE WHEN regexp_matches(trim({x}), '^[+-]?(\d+(\.\d*)?|\.\d+)$') "
        f"THEN TRY_CAST(CASE WHEN {whole} IN ('', '+', '-') THEN '0' ELSE {whole} END AS INTEGER) END"
    )


def _dbl(x: str) -> str:
    return (
        rf"CASE WHEN regexp_matches(trim({x}), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') "
        f"THEN TRY_CAST(trim({x}) AS DOUBLE) END"
    )


def _dec(x: str) -> str:
    return (
        rf"CASE WHEN regexp_matches(trim({x}), '^[+-]?(\d+(\.\d*)?|\.\d+)$') "
        f"THEN TRY_CAST(trim({x}) AS DECIMAL(12,2)) END"
    )


# DuckDB statement of the window lines of both fleets, all fields as text, the two
# time columns renamed pickup_text and dropoff_text.
WINDOW_LINES_SQL = f"""
SELECT * FROM (
  {_raw_side("yellow", "yellow_trips_raw", "tpep", _COMMON_RAW)}
  UNION ALL
  {_raw_side("green", "green_trips_raw", "lpep", _COMMON_RAW | {"ehail_fee", "payment_type", "trip_type"})}
) WHERE source_year * 100 + source_month BETWEEN 201801 AND 202012
"""


def timestamp_sql(x: str) -> str:
    """DuckDB expression typing text ``x`` to a naive timestamp, as the Spark job does."""
    return _ts(x)


# DuckDB statement of the conformed trip table over the raw line tables, used to
# check the Spark plan. It keeps source_file; select it away for the plain table.
CONFORMED_TRIPS_SQL = f"""
WITH raw AS ({WINDOW_LINES_SQL}), typed AS (
  SELECT source_file, taxi_type, source_year, source_month,
    {_int("VendorID")} AS VendorID,
    {_ts("pickup_text")} AS pep_pickup_datetime,
    {_ts("dropoff_text")} AS pep_dropoff_datetime,
    NOT (store_and_fwd_flag IS NOT DISTINCT FROM 'N') AS store_and_fwd_flag,
    {_int("RatecodeID")} AS RatecodeID,
    {_int("PULocationID")} AS PULocationID,
    {_int("DOLocationID")} AS DOLocationID,
    {_int("passenger_count")} AS passenger_count,
    {_dbl("trip_distance")} AS trip_distance,
    {_dec("fare_amount")} AS fare_amount,
    {_dec("extra")} AS extra,
    {_dec("mta_tax")} AS mta_tax,
    {_dec("tip_amount")} AS tip_amount,
    {_dec("tolls_amount")} AS tolls_amount,
    {_dec("ehail_fee")} AS ehail_fee,
    {_dec("improvement_surcharge")} AS improvement_surcharge,
    {_dec("total_amount")} AS total_amount,
    {_int("payment_type")} AS payment_type,
    {_int("trip_type")} AS trip_type,
    congestion_surcharge
  FROM raw
)
SELECT *, CAST(isodow(pep_pickup_datetime) AS INTEGER) AS day,
  strftime(pep_pickup_datetime, '%a') AS day_name,
  CAST(year(pep_pickup_datetime) AS INTEGER) AS year,
  CAST(month(pep_pickup_datetime) AS INTEGER) AS month,
  CAST(hour(pep_pickup_datetime) AS INTEGER) AS hour
FROM typed
WHERE year(pep_pickup_datetime) = source_year
"""

# The conformed table as a CTE named t, for report statements to build on.
TRIPS_CTE = f"WITH t AS ({CONFORMED_TRIPS_SQL})\n"

NORMALIZE_TRIPS_SQL = TRIPS_CTE + "SELECT * EXCLUDE (source_file) FROM t"


def typed_sql(x: str, type_name: str) -> str:
    """DuckDB expression typing text ``x`` to ``type_name`` by the Spark job's rules."""
    if type_name == "int":
        return _int(x)
    if type_name == "double":
        return _dbl(x)
    if type_name.startswith("decimal"):
        return _dec(x)
    if type_name == "timestamp_ntz":
        return _ts(x)
    return x
