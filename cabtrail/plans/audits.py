"""Audit jobs over the landing listing, the feed configuration and the raw lines.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; exact results are also
stated as DuckDB statements (``*_SQL``) over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtrail.feeds import DEFAULT_FEEDS, feeds_from_table
from cabtrail.operators import headers as H
from cabtrail.operators import quality as Q
from cabtrail.operators import retention as M
from cabtrail.operators.conform import union_fleets, window_lines
from cabtrail.operators.spec import apply_spec, check_headers, spec_from_table
from cabtrail.session import work_dir
from cabtrail.sinks.files import write_by_format
from cabtrail.feeds import TRIP_COLUMNS
from cabtrail.plans.trips import WINDOW_LINES_SQL, timestamp_sql, typed_sql
from cabtrail.sources.tables import raw_trip_lines, read_table

# DuckDB statement of the default retention manifest over feed_specs.
MANIFEST_SQL = """
SELECT feed_name, taxi_type, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
  replace(replace(file_template, 'YEAR', strftime(m, '%Y')), 'MONTH', strftime(m, '%m')) AS file_name
FROM feed_specs, unnest(generate_series(DATE '2018-01-01', DATE '2020-12-01', INTERVAL 1 MONTH)) AS g(m)
"""


def _manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.retention_manifest(read_table(spark, tables_dir, "feed_specs"))


def retention_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected monthly file names of every feed for the 36 months ending 2020-12."""
    return _manifest(spark, tables_dir)


RETENTION_MANIFEST_SQL = MANIFEST_SQL


def window_file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.window_file_status(_manifest(spark, tables_dir), read_table(spark, tables_dir, "landed_files"))


WINDOW_FILE_STATUS_SQL = f"""
WITH m AS ({MANIFEST_SQL})
SELECT m.feed_name, m.file_name,
  CASE WHEN l.file_name IS NULL THEN 'missing' WHEN l.size_bytes > 0 THEN 'landed' ELSE 'empty' END AS status,
  l.size_bytes, l.modified_at
FROM m LEFT JOIN landed_files l ON l.file_name = m.file_name
"""


def missing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected window files not in the landing listing; each is logged, none fetched."""
    missing = M.missing_files(_manifest(spark, tables_dir), read_table(spark, tables_dir, "landed_files"))
    M.log_missing(missing)
    return missing


MISSING_FILE_AUDIT_SQL = f"""
WITH m AS ({MANIFEST_SQL})
SELECT feed_name, file_name, year, month FROM m
WHERE file_name NOT IN (SELECT file_name FROM landed_files)
"""


def stale_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files in no configured feed's window. Reports only; deletes nothing."""
    return M.stale_files(read_table(spark, tables_dir, "landed_files"), _manifest(spark, tables_dir))


STALE_FILE_AUDIT_SQL = f"""
WITH m AS ({MANIFEST_SQL})
SELECT file_name, size_bytes, modified_at FROM landed_files
WHERE file_name NOT IN (SELECT file_name FROM m)
"""


def header_columns_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.header_columns_array(read_table(spark, tables_dir, "landed_files"))


HEADER_COLUMNS_ARRAY_SQL = """
SELECT file_name, string_split(header_line, ',') AS columns,
  CAST(len(string_split(header_line, ',')) AS INTEGER) AS column_count
FROM landed_files WHERE header_line IS NOT NULL
"""


def header_layout_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = feeds_from_table(read_table(spark, tables_dir, "feed_specs"))
    return H.header_layout_groups(read_table(spark, tables_dir, "landed_files"), feeds)


HEADER_LAYOUT_GROUPS_SQL = """
SELECT f.feed_name, l.header_line, count(*) AS files, min(l.file_name) AS first_file, max(l.file_name) AS last_file
FROM landed_files l JOIN feed_specs f
  ON starts_with(l.file_name, f.taxi_type || '_tripdata_') AND ends_with(l.file_name, '.csv')
WHERE l.header_line IS NOT NULL
GROUP BY f.feed_name, l.header_line
"""


def header_spec_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = feeds_from_table(read_table(spark, tables_dir, "feed_specs"))
    return H.header_spec_drift(
        read_table(spark, tables_dir, "landed_files"), read_table(spark, tables_dir, "feed_columns"), feeds
    )


HEADER_SPEC_DRIFT_SQL = r"""
WITH files AS (
  SELECT l.file_name, f.feed_name, string_split(l.header_line, ',') AS names
  FROM landed_files l JOIN feed_specs f
    ON regexp_full_match(l.file_name, f.taxi_type || '_tripdata_\d{4}-\d{2}\.csv')
  WHERE l.header_line IS NOT NULL),
spec AS (SELECT DISTINCT feed_name, source_name FROM feed_columns),
names AS (SELECT file_name, feed_name, unnest(names) AS column_name FROM files)
SELECT f.file_name, f.feed_name, s.source_name AS column_name, 'missing' AS kind
FROM files f JOIN spec s ON s.feed_name = f.feed_name
WHERE NOT list_contains(f.names, s.source_name)
UNION ALL
SELECT n.file_name, n.feed_name, n.column_name, 'extra' AS kind FROM names n
WHERE NOT EXISTS (SELECT 1 FROM spec s WHERE s.feed_name = n.feed_name AND s.source_name = n.column_name)
"""


def spec_projection(spark: SparkSession, tables_dir: str, feed_name: str = "yellow_tripdata") -> DataFrame:
    """Apply a feed's declared column spec to every line of its raw table.

    The headers of the files about to be read are checked against the spec first,
    so a file lacking a spec column fails the job before any row is read.
    """
    feeds = feeds_from_table(read_table(spark, tables_dir, "feed_specs"))
    feed = next(f for f in feeds if f.feed_name == feed_name)
    spec = spec_from_table(read_table(spark, tables_dir, "feed_columns"), feed_name)
    lines = raw_trip_lines(spark, tables_dir, feed.taxi_type)
    check_headers(read_table(spark, tables_dir, "landed_files"), spec, lines.select("source_file").distinct()
                  .withColumnRenamed("source_file", "file_name"))
    return apply_spec(lines, spec, keep=("source_file",))


def _window_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_fleets(window_lines(raw_trip_lines(spark, tables_dir, f.taxi_type), f) for f in DEFAULT_FEEDS)


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window lines the pickup-year check drops, with their reason."""
    return union_fleets(
        Q.rejected_lines(window_lines(raw_trip_lines(spark, tables_dir, f.taxi_type), f), f) for f in DEFAULT_FEEDS
    )


def wrong_year_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected window lines to a quarantine table and read it back."""
    path = work_dir(spark, "quarantine")
    write_by_format(rejected_lines(spark, tables_dir), path, "parquet", mode="errorifexists")
    return spark.read.parquet(path)


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_fleets(
        Q.file_quality(window_lines(raw_trip_lines(spark, tables_dir, f.taxi_type), f), f) for f in DEFAULT_FEEDS
    )


def exact_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_fleets(Q.exact_duplicate_lines(raw_trip_lines(spark, tables_dir, f.taxi_type)) for f in DEFAULT_FEEDS)


def cast_failure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty and untypeable fields per fleet and declared column (flag excluded)."""
    feeds = feeds_from_table(read_table(spark, tables_dir, "feed_specs"))
    columns = read_table(spark, tables_dir, "feed_columns")
    frames = []
    for feed in feeds:
        spec = [c for c in spec_from_table(columns, feed.feed_name) if c.source_name != "store_and_fwd_flag"]
        lines = window_lines(raw_trip_lines(spark, tables_dir, feed.taxi_type), feed)
        frames.append(Q.cast_failures(lines, feed.taxi_type, [(c.source_name, c.output_name, c.target_type) for c in spec]))
    return union_fleets(frames)


def flag_decode_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.flag_decode_profile(_window_lines(spark, tables_dir))



_PICKUP = timestamp_sql("pickup_text")

WRONG_YEAR_QUARANTINE_SQL = f"""
SELECT taxi_type, source_file, source_year, pickup_text AS raw_pickup,
  CAST(year(ts) AS INTEGER) AS pickup_year,
  CASE WHEN ts IS NULL THEN 'unparseable_pickup' ELSE 'wrong_year' END AS reason
FROM (SELECT *, {_PICKUP} AS ts FROM ({WINDOW_LINES_SQL}))
WHERE ts IS NULL OR year(ts) <> source_year
"""

FILE_QUALITY_REPORT_SQL = f"""
WITH g AS (SELECT *, count(*) AS n FROM ({WINDOW_LINES_SQL}) GROUP BY ALL),
c AS (SELECT *, {_PICKUP} AS ts FROM g)
SELECT taxi_type, source_file, sum(n) AS lines,
  coalesce(sum(n) FILTER (WHERE ts IS NOT NULL AND year(ts) = source_year), 0) AS kept,
  coalesce(sum(n) FILTER (WHERE ts IS NULL), 0) AS unparseable_pickup,
  coalesce(sum(n) FILTER (WHERE ts IS NOT NULL AND year(ts) <> source_year), 0) AS wrong_year,
  coalesce(sum(n) FILTER (WHERE ts IS NOT NULL AND year(ts) = source_year AND month(ts) <> source_month), 0)
    AS other_month,
  sum(n) - count(*) AS repeated_lines
FROM c GROUP BY taxi_type, source_file
"""

EXACT_DUPLICATE_LINES_SQL = """
SELECT 'yellow' AS taxi_type, source_file, sum(n) AS lines, count(*) AS distinct_lines,
  sum(n) - count(*) AS extra_copies
FROM (SELECT *, count(*) AS n FROM yellow_trips_raw GROUP BY ALL) GROUP BY source_file
UNION ALL
SELECT 'green', source_file, sum(n), count(*), sum(n) - count(*)
FROM (SELECT *, count(*) AS n FROM green_trips_raw GROUP BY ALL) GROUP BY source_file
"""

FLAG_DECODE_PROFILE_SQL = f"""
SELECT taxi_type, store_and_fwd_flag AS raw_flag, NOT (store_and_fwd_flag IS NOT DISTINCT FROM 'N') AS decoded,
  count(*) AS lines
FROM ({WINDOW_LINES_SQL}) GROUP BY ALL
"""


def _cast_failure_counts() -> str:
    parts = []
    for name, type_name in TRIP_COLUMNS:
        if name == "store_and_fwd_flag" or type_name == "string":
            continue
        text = {"pep_pickup_datetime": "pickup_text", "pep_dropoff_datetime": "dropoff_text"}.get(name, name)
        parts.append(
            f"SELECT taxi_type, '{name}' AS column_name, count(*) FILTER (WHERE {text} IS NULL) AS e, "
            f"count(*) FILTER (WHERE {text} IS NOT NULL AND ({typed_sql(text, type_name)}) IS NULL) AS f "
            f"FROM w GROUP BY taxi_type"
        )
    return "\nUNION ALL\n".join(parts)


CAST_FAILURE_PROFILE_SQL = f"""
WITH w AS ({WINDOW_LINES_SQL}), c AS ({_cast_failure_counts()}),
spec AS (SELECT DISTINCT feed_name, position, column_name, source_name FROM feed_columns)
SELECT s.taxi_type, spec.column_name, coalesce(c.e, 0) AS empty_values, coalesce(c.f, 0) AS invalid_values
FROM spec JOIN feed_specs s ON s.feed_name = spec.feed_name
LEFT JOIN c ON c.taxi_type = s.taxi_type AND c.column_name = spec.column_name
WHERE spec.source_name <> 'store_and_fwd_flag'
"""


def _yellow_spec_projection() -> str:
    cols = []
    for name, type_name in TRIP_COLUMNS:
        if name in ("ehail_fee", "payment_type", "trip_type", "congestion_surcharge"):
            continue
        text = name.replace("pep_", "tpep_") if name.startswith("pep_") else name
        if name == "store_and_fwd_flag":
            cols.append(f"NOT ({text} IS NOT DISTINCT FROM 'N') AS {name}")
        else:
            cols.append(f"{typed_sql(text, type_name)} AS {name}")
    return "SELECT source_file, " + ", ".join(cols) + " FROM yellow_trips_raw"


# The yellow feed's declared spec applied to every yellow line.
SPEC_PROJECTION_SQL = _yellow_spec_projection()
