"""Looking up trips in a stored lake that changes, and removing those past retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtrail.operators.retention import DEFAULT_ANCHOR
from cabtrail.plans.late_files import latest_trips, with_late_lines
from cabtrail.plans.trips import CONFORMED_TRIPS_SQL, TRIPS_CTE, normalize_trips
from cabtrail.session import work_dir
from cabtrail.sinks.expiry import expire_trips
from cabtrail.sinks.file_index import FileIndex
from cabtrail.sinks.lake import replace_fleet_year, write_both_formats, write_lake
from cabtrail.sources.lake import read_lake

ZONE_COLUMNS = ("PULocationID", "DOLocationID")


def zone_trip_lookup(spark: SparkSession, tables_dir: str, zone: int = 132) -> DataFrame:
    """All trips to or from a zone, found through the lake's file index.

    The lake is indexed as first loaded. Then green 2019 is reloaded from its files as they
    landed last, which the lookup has to notice.
    """
    base = work_dir(spark, "indexed-lake")
    write_lake(normalize_trips(spark, tables_dir), f"{base}/lake", mode="errorifexists")
    index = FileIndex(spark, f"{base}/lake", f"{base}/zones", ZONE_COLUMNS)
    index.files_with(zone)
    replace_fleet_year(latest_trips(spark, tables_dir, [("green", 2019)]), f"{base}/lake", "green", 2019)
    return index.rows_with(zone)


def retention_expiry(spark: SparkSession, tables_dir: str, months: int = 18) -> DataFrame:
    """Load both lakes with the default retention, cut it to ``months``, and read what is left."""
    base = work_dir(spark, "expiring-lake")
    roots = {"parquet": f"{base}/parquet", "avro": f"{base}/avro"}
    write_both_formats(normalize_trips(spark, tables_dir), *roots.values(), mode="errorifexists")
    for file_type, root in roots.items():
        expire_trips(spark, root, DEFAULT_ANCHOR, months, file_type)
    return read_lake(spark, roots["parquet"])


_RELOADED = with_late_lines(CONFORMED_TRIPS_SQL, "green", "lpep", set(), "green_tripdata_2019-%")
ZONE_TRIP_LOOKUP_SQL = f"SELECT * EXCLUDE (source_file) FROM ({_RELOADED}) WHERE PULocationID = 132 OR DOLocationID = 132"
RETENTION_EXPIRY_SQL = TRIPS_CTE + "SELECT * EXCLUDE (source_file) FROM t WHERE source_year * 100 + source_month BETWEEN 201907 AND 202012"
