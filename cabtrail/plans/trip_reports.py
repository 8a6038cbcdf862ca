"""Report jobs over the conformed trips of a data directory.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. Where a report's
result is exact, a DuckDB statement over the same tables states it independently
(``*_SQL`` constants), built on the conformed-trip statement of ``plans.trips``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtrail.operators import reports as R
from cabtrail.plans.trips import TRIPS_CTE, conformed_trips

_SPEED = (
    "CASE WHEN epoch(pep_dropoff_datetime - pep_pickup_datetime) <> 0 THEN 3600 * trip_distance / "
    "epoch(pep_dropoff_datetime - pep_pickup_datetime) END"
)
_ELAPSED = "epoch(pep_dropoff_datetime - pep_pickup_datetime)"


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conformed_trips(spark, tables_dir)


def busiest_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three pickup hours with the most trips, both fleets, all years."""
    return R.busiest_hours(_trips(spark, tables_dir), 3)


BUSIEST_HOURS_SQL = TRIPS_CTE + "SELECT hour FROM t GROUP BY hour ORDER BY count(*) DESC, hour LIMIT 3"


def quietest_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For 2019 and 2020, the weekdays with the fewest single-passenger trips."""
    return R.quietest_weekday(_trips(spark, tables_dir), (2019, 2020), 1)


QUIETEST_WEEKDAY_SQL = TRIPS_CTE + """, c AS (
  SELECT year, day, count(*) AS n FROM t WHERE passenger_count = 1 AND year IN (2019, 2020) GROUP BY year, day)
SELECT year, day FROM c WHERE n = (SELECT min(n) FROM c c2 WHERE c2.year = c.year)"""


def mean_speed_by_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean per-trip speed of each fleet, rounded to two places."""
    return R.mean_speed_by_fleet(_trips(spark, tables_dir))


MEAN_SPEED_BY_FLEET_SQL = TRIPS_CTE + f"SELECT taxi_type, round(avg({_SPEED}), 2) AS average_velocity FROM t GROUP BY taxi_type"


def trip_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.trip_speed(_trips(spark, tables_dir))


TRIP_SPEED_SQL = TRIPS_CTE + (
    "SELECT taxi_type, pep_pickup_datetime, pep_dropoff_datetime, trip_distance, "
    f"{_ELAPSED} AS elapsed_seconds, {_SPEED} AS average_velocity FROM t"
)


def weekday_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.weekday_trip_counts(_trips(spark, tables_dir))


WEEKDAY_TRIP_COUNTS_SQL = TRIPS_CTE + "SELECT year, day, count(*) AS count FROM t WHERE passenger_count = 1 GROUP BY year, day"


def yearly_min_weekday_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.yearly_min_weekday_count(_trips(spark, tables_dir))


YEARLY_MIN_WEEKDAY_COUNT_SQL = TRIPS_CTE + (
    "SELECT year, min(n) AS min_count FROM (SELECT year, day, count(*) AS n FROM t "
    "WHERE passenger_count = 1 GROUP BY year, day) GROUP BY year"
)


def hourly_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hourly_trip_counts(_trips(spark, tables_dir))


HOURLY_TRIP_COUNTS_SQL = TRIPS_CTE + "SELECT hour, count(*) AS count FROM t GROUP BY hour"


def quietest_weekday_by_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.quietest_weekday_by_fleet(_trips(spark, tables_dir))


QUIETEST_WEEKDAY_BY_FLEET_SQL = TRIPS_CTE + """, c AS (
  SELECT taxi_type, year, day, count(*) AS trips FROM t WHERE passenger_count = 1 GROUP BY ALL)
SELECT taxi_type, year, day, trips FROM c
WHERE trips = (SELECT min(trips) FROM c c2 WHERE c2.taxi_type = c.taxi_type AND c2.year = c.year)"""


def busiest_hours_by_fleet_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.busiest_hours_by(_trips(spark, tables_dir), ["taxi_type", "year"], 3)


BUSIEST_HOURS_BY_FLEET_YEAR_SQL = TRIPS_CTE + """
SELECT taxi_type, year, rank, hour, trips FROM (
  SELECT taxi_type, year, hour, count(*) AS trips,
    CAST(row_number() OVER (PARTITION BY taxi_type, year ORDER BY count(*) DESC, hour) AS INTEGER) AS rank
  FROM t GROUP BY taxi_type, year, hour) WHERE rank <= 3"""


def busiest_hours_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.busiest_hours_by(_trips(spark, tables_dir), ["day"], 3)


BUSIEST_HOURS_BY_WEEKDAY_SQL = TRIPS_CTE + """
SELECT day, rank, hour, trips FROM (
  SELECT day, hour, count(*) AS trips,
    CAST(row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, hour) AS INTEGER) AS rank
  FROM t GROUP BY day, hour) WHERE rank <= 3"""


def weekday_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.weekday_hour_counts(_trips(spark, tables_dir))


WEEKDAY_HOUR_COUNTS_SQL = TRIPS_CTE + (
    "SELECT day, hour, count(*) AS trips, count(*) FILTER (WHERE passenger_count = 1) AS single_passenger_trips "
    "FROM t GROUP BY day, hour"
)


def mean_speed_by_fleet_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.mean_speed(_trips(spark, tables_dir), ["taxi_type", "year", "month"], with_count=True)


MEAN_SPEED_BY_FLEET_MONTH_SQL = TRIPS_CTE + (
    f"SELECT taxi_type, year, month, round(avg({_SPEED}), 2) AS average_velocity, "
    f"count({_SPEED}) AS trips_with_speed FROM t GROUP BY taxi_type, year, month"
)


def mean_speed_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.mean_speed(_trips(spark, tables_dir), ["taxi_type", "hour"], with_count=True)


MEAN_SPEED_BY_HOUR_SQL = TRIPS_CTE + (
    f"SELECT taxi_type, hour, round(avg({_SPEED}), 2) AS average_velocity, "
    f"count({_SPEED}) AS trips_with_speed FROM t GROUP BY taxi_type, hour"
)


def monthly_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.monthly_trip_counts(_trips(spark, tables_dir))


MONTHLY_TRIP_COUNTS_SQL = TRIPS_CTE + "SELECT taxi_type, year, month, count(*) AS trips FROM t GROUP BY ALL"


def daily_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_trip_counts(_trips(spark, tables_dir))


DAILY_TRIP_COUNTS_SQL = TRIPS_CTE + (
    "SELECT taxi_type, CAST(pep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips FROM t GROUP BY ALL"
)


def pickup_zone_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.pickup_zone_trip_counts(_trips(spark, tables_dir))


PICKUP_ZONE_TRIP_COUNTS_SQL = TRIPS_CTE + (
    "SELECT taxi_type, PULocationID, count(*) AS trips, "
    "count(*) / sum(count(*)) OVER (PARTITION BY taxi_type) AS share FROM t GROUP BY taxi_type, PULocationID"
)


def top_pickup_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_pickup_zones(_trips(spark, tables_dir), 10)


TOP_PICKUP_ZONES_SQL = TRIPS_CTE + """
SELECT taxi_type, rank, PULocationID, trips FROM (
  SELECT taxi_type, PULocationID, count(*) AS trips,
    CAST(row_number() OVER (PARTITION BY taxi_type ORDER BY count(*) DESC, PULocationID) AS INTEGER) AS rank
  FROM t WHERE PULocationID IS NOT NULL GROUP BY taxi_type, PULocationID) WHERE rank <= 10"""


def route_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.route_trip_counts(_trips(spark, tables_dir))


ROUTE_TRIP_COUNTS_SQL = TRIPS_CTE + (
    "SELECT taxi_type, PULocationID, DOLocationID, count(*) AS trips, avg(trip_distance) AS mean_distance "
    "FROM t GROUP BY ALL"
)


def approx_speed_quantiles_by_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_speed_quantiles(_trips(spark, tables_dir))


def approx_distinct_routes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_distinct_routes_by_month(_trips(spark, tables_dir))


def passenger_count_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.passenger_count_profile(_trips(spark, tables_dir))


PASSENGER_COUNT_PROFILE_SQL = TRIPS_CTE + "SELECT taxi_type, year, passenger_count, count(*) AS trips FROM t GROUP BY ALL"


def top_distance_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_distance_trips(_trips(spark, tables_dir), 10)


TOP_DISTANCE_TRIPS_SQL = TRIPS_CTE + """
SELECT taxi_type, rank, trip_distance, pep_pickup_datetime, pep_dropoff_datetime, source_file,
  PULocationID, DOLocationID FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY taxi_type ORDER BY trip_distance DESC,
    pep_pickup_datetime NULLS LAST, pep_dropoff_datetime NULLS LAST, source_file) AS INTEGER) AS rank
  FROM t WHERE trip_distance IS NOT NULL) WHERE rank <= 10"""


def nonpositive_duration_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.nonpositive_duration_trips(_trips(spark, tables_dir))


NONPOSITIVE_DURATION_TRIPS_SQL = TRIPS_CTE + (
    f"SELECT taxi_type, source_file, pep_pickup_datetime, pep_dropoff_datetime, trip_distance, "
    f"{_ELAPSED} AS elapsed_seconds FROM t WHERE pep_dropoff_datetime <= pep_pickup_datetime"
)


def late_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.late_rows_by_file(_trips(spark, tables_dir))


LATE_ROWS_BY_FILE_SQL = TRIPS_CTE + """
SELECT taxi_type, source_file, year, month,
  CAST((year * 12 + month) - (source_year * 12 + source_month) AS INTEGER) AS month_offset, count(*) AS trips
FROM t WHERE year * 12 + month <> source_year * 12 + source_month
GROUP BY taxi_type, source_file, year, month, source_year, source_month"""


def revenue_by_fleet_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revenue_by_month(_trips(spark, tables_dir))


REVENUE_BY_FLEET_MONTH_SQL = TRIPS_CTE + """
SELECT taxi_type, year, month, count(*) AS trips, sum(fare_amount) AS fare_amount, sum(tip_amount) AS tip_amount,
  sum(tolls_amount) AS tolls_amount, sum(total_amount) AS total_amount, count(*) FILTER (total_amount < 0) AS refunds
FROM t GROUP BY ALL"""
