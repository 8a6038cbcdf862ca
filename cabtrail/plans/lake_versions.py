"""Publishing loads of the trip lake as versions."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.plans.late_files import LATEST_TRIPS_SQL, changed_fleet_years, latest_trips
from cabtrail.plans.trips import CONFORMED_TRIPS_SQL, normalize_trips
from cabtrail.session import work_dir
from cabtrail.sinks.versions import FILE_TYPES, publish, read_version

log = logging.getLogger(__name__)


class LoadRefused(ValueError):
    """An audit found that a load must not be published."""


def no_file_shorter(spark: SparkSession, root: str) -> Callable[[DataFrame], None]:
    """An audit that refuses a load if a monthly file has fewer trips than in the latest version."""
    file = ["taxi_type", "source_year", "source_month"]

    def audit(stored: DataFrame) -> None:
        before = read_version(spark, root).groupBy(*file).agg(F.count(F.lit(1)).alias("before"))
        now = stored.groupBy(*file).agg(F.count(F.lit(1)).alias("now"))
        shorter = before.join(now, file, "left").where("coalesce(now, 0) < before").first()
        if shorter:
            raise LoadRefused(f"{shorter.taxi_type} {shorter.source_year}-{shorter.source_month:02d} had {shorter.before} trips, the load has {shorter.now or 0}")

    return audit


def version_totals(spark: SparkSession, root: str, version: int, file_type: str) -> DataFrame:
    """Trips and what they cost, per fleet and year of one copy of a version."""
    trips = read_version(spark, root, version, file_type)
    totals = trips.groupBy("taxi_type", "year").agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"))
    return totals.select(F.lit(version).alias("version"), F.lit(file_type).alias("format"), "*")


def lake_version_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the trips, then the fleet-years that late files correct; compare all copies.

    A third load, of the first trips again, would take the corrections back. Its audit
    refuses it between the two copies, so both stay at the second version.
    """
    root = work_dir(spark, "versioned-lake")
    trips, changed = normalize_trips(spark, tables_dir), changed_fleet_years(spark, tables_dir)
    versions = [publish(trips, root), publish(latest_trips(spark, tables_dir, changed), root, changed)]
    if changed:
        try:
            publish(read_version(spark, root, versions[0]), root, audit=no_file_shorter(spark, root))
        except LoadRefused as why:
            log.warning("not published: %s", why)
    return reduce(DataFrame.unionAll, [version_totals(spark, root, v, t) for v in versions for t in FILE_TYPES])


LAKE_VERSION_PUBLISH_SQL = f"""
SELECT version, format, taxi_type, year, count(*) AS trips, CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_amount
FROM (SELECT 1 AS version, * FROM ({CONFORMED_TRIPS_SQL}) UNION ALL SELECT 2, * FROM ({LATEST_TRIPS_SQL})),
  (VALUES ('parquet'), ('avro')) AS f(format)
GROUP BY ALL"""
