"""Saved reports that are brought up to date from partial results of each fleet-year.

A fleet-year's partial result has a row for each weekday and hour: at most 168 rows,
however many trips there are. When files of a fleet-year change, its partial result is
computed again from these files alone and takes the place of the old one. The reports are
then merged from all partial results, which never reads another trip.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.functions.exact import exact_sum, mean_of, sum_of_rest
from cabtrail.operators.reports import DEFAULT_REPORT_YEARS, ties_at_min, with_speed
from cabtrail.plans.late_files import LATEST_TRIPS_SQL, changed_fleet_years, latest_trips
from cabtrail.plans.trips import normalize_trips
from cabtrail.session import work_dir
from cabtrail.sinks.lake import replace_folder

PARTIALS_SCHEMA = (
    "taxi_type string, year int, day int, hour int, trips long, single_passenger_trips long, "
    "trips_with_speed long, speed decimal(38,9), large_speed double"
)


def partial_results(trips: DataFrame) -> DataFrame:
    """Counts and exact speed sums per fleet, pickup year, weekday and hour."""
    speed = F.col("average_velocity")
    return with_speed(trips).groupBy("taxi_type", "year", "day", "hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("passenger_count") == 1, 1)).alias("single_passenger_trips"),
        F.count(speed).alias("trips_with_speed"),
        exact_sum(speed).alias("speed"),
        sum_of_rest(speed).alias("large_speed"),
    )


def quietest_weekday(partials: DataFrame) -> DataFrame:
    counts = partials.where(F.col("year").isin(list(DEFAULT_REPORT_YEARS))).groupBy("year", "day")
    counts = counts.agg(F.sum("single_passenger_trips").alias("trips")).where("trips > 0")
    return ties_at_min(counts, ["year"], "trips")


def busiest_hours(partials: DataFrame, k: int = 3) -> DataFrame:
    return partials.groupBy("hour").agg(F.sum("trips").alias("trips")).orderBy(F.desc("trips"), "hour").limit(k)


def mean_speed_by_fleet(partials: DataFrame) -> DataFrame:
    n = F.sum("trips_with_speed")
    mean = mean_of(F.sum("speed"), F.sum("large_speed"), n)
    return partials.groupBy("taxi_type").agg(F.round(mean, 2).alias("average_velocity"), n.alias("trips"))


REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "quietest_weekday": quietest_weekday,
    "busiest_hours": busiest_hours,
    "mean_speed_by_fleet": mean_speed_by_fleet,
}


class ReportStore:
    """Partial results and saved reports under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.partials, self.reports = spark, f"{root.rstrip('/')}/partials", f"{root.rstrip('/')}/reports"

    def build(self, trips: DataFrame) -> None:
        """Start a new store from all trips."""
        partial_results(trips).coalesce(1).write.partitionBy("taxi_type", "year").parquet(self.partials)
        self.save_reports()

    def refresh(self, fleet_years: Iterable[tuple[str, int]], trips_of: Callable[[list[tuple[str, int]]], DataFrame]) -> None:
        """Bring the reports up to date after files of ``fleet_years`` have changed.

        ``trips_of`` gives all trips of the fleets and years it is asked for.
        """
        for taxi_type, year in sorted(set(fleet_years)):
            own = trips_of([(taxi_type, year)]).where((F.col("taxi_type") == taxi_type) & (F.col("year") == year))
            rows = partial_results(own).drop("taxi_type", "year").coalesce(1)
            replace_folder(rows, self.partials, f"taxi_type={taxi_type}/year={year}")
        self.save_reports()

    def save_reports(self) -> None:
        """Merge the partial results; each report replaces the saved one when it is complete."""
        partials = self.spark.read.schema(PARTIALS_SCHEMA).parquet(self.partials)
        for name, report in REPORTS.items():
            replace_folder(report(partials).coalesce(1), self.reports, name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.reports}/{name}")

    def read_all(self) -> DataFrame:
        """The rows of all reports, named by ``report``; columns that a report lacks are NULL."""
        empty = "report string, year int, day int, hour int, taxi_type string, average_velocity double, trips long"
        rows = self.spark.createDataFrame([], empty)
        for name in REPORTS:
            rows = rows.unionByName(self.read(name).withColumn("report", F.lit(name)), allowMissingColumns=True)
        return rows


def report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the reports, let late files land, and refresh the fleet-years that they touch."""
    store = ReportStore(spark, work_dir(spark, "reports"))
    store.build(normalize_trips(spark, tables_dir))
    store.refresh(changed_fleet_years(spark, tables_dir), lambda changed: latest_trips(spark, tables_dir, changed))
    return store.read_all()


_SECONDS = "epoch(pep_dropoff_datetime - pep_pickup_datetime)"
REPORT_REFRESH_SQL = f"""
WITH t AS ({LATEST_TRIPS_SQL}),
days AS (SELECT year, day, count(*) AS trips FROM t WHERE passenger_count = 1 AND year IN (2019, 2020) GROUP BY ALL),
speeds AS (SELECT taxi_type, 3600 * trip_distance / nullif({_SECONDS}, 0) AS v FROM t)
SELECT 'quietest_weekday' AS report, year, day, NULL AS hour, NULL AS taxi_type, NULL AS average_velocity, trips
FROM days QUALIFY rank() OVER (PARTITION BY year ORDER BY trips) = 1
UNION ALL
(SELECT 'busiest_hours', NULL, NULL, hour, NULL, NULL, count(*) AS n FROM t GROUP BY hour ORDER BY n DESC, hour LIMIT 3)
UNION ALL
SELECT 'mean_speed_by_fleet', NULL, NULL, NULL, taxi_type, round(avg(v), 2), count(v) FROM speeds GROUP BY taxi_type"""
