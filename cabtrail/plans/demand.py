"""Jobs on how many trips and routes there are at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtrail.feeds import DEFAULT_FEEDS
from cabtrail.functions.sql import register_lake, register_trip_functions
from cabtrail.operators.retention import DEFAULT_ANCHOR, DEFAULT_MONTHS
from cabtrail.plans.trips import TRIPS_CTE, normalize_trips
from cabtrail.session import work_dir
from cabtrail.sinks.lake import write_lake

# Sketches of 2^14 registers: a standard error of 0.8 % at 16 kB, whatever they have seen.
SKETCH_BITS = 14


def _month(offset: int = 0):
    return F.add_months(F.to_date(F.lit(f"{DEFAULT_ANCHOR}-01")), offset)


def route_sketches(trips: DataFrame) -> DataFrame:
    """A mergeable sketch of the distinct routes of each fleet and pickup month.

    A route is a pair of pickup and drop-off zone; trips without either have none.
    """
    route = F.col("PULocationID").cast("long") * F.lit(1 << 32) + F.col("DOLocationID")
    month = F.make_date("year", "month", F.lit(1)).alias("month_start")
    return trips.groupBy("taxi_type", month).agg(F.hll_sketch_agg(route, F.lit(SKETCH_BITS)).alias("sketch"))


def routes_over_ranges(sketches: DataFrame, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Estimated distinct routes of each fleet over every range of the window's months.

    Ranges with the same first month share their work: each adds one month's sketch to
    the range before it.
    """
    starts = F.sequence(_month(1 - months), _month(), F.expr("INTERVAL 1 MONTH"))
    ranges = sketches.select("taxi_type").distinct().select("taxi_type", F.explode(starts).alias("from_month"))
    ranges = ranges.select("*", F.explode(F.sequence("from_month", _month(), F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    merged = F.hll_union_agg("sketch").over(Window.partitionBy("taxi_type", "from_month").orderBy("month_start"))
    routes = F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).cast("double")
    return ranges.join(sketches, ["taxi_type", "month_start"], "left").select(
        "taxi_type", "from_month", F.col("month_start").alias("to_month"), routes.alias("routes")
    )


def routes_over_month_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a sketch per fleet and month, and answer every range of months from these alone."""
    path = work_dir(spark, "route-sketches")
    route_sketches(normalize_trips(spark, tables_dir)).write.parquet(path)
    return routes_over_ranges(spark.read.parquet(path))


def peak_trips(trips: DataFrame, months: int = DEFAULT_MONTHS) -> DataFrame:
    """For each fleet and date of the window, the most trips under way at one moment, and since when.

    Every pickup adds one and every drop-off takes one away. A date is added up by itself,
    from the number of trips under way at its midnight, which the net changes of the dates
    before it give; so no task has more than one date's moments.
    """
    moving = trips.where(F.col("pep_dropoff_datetime") > F.col("pep_pickup_datetime"))
    ends = F.array(
        F.struct(F.col("pep_pickup_datetime").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("pep_dropoff_datetime").alias("moment"), F.lit(-1).alias("change")),
    )
    events = moving.select("taxi_type", F.inline(ends))
    fleets = [(f.taxi_type,) for f in DEFAULT_FEEDS]
    dates = F.sequence(_month(1 - months), F.last_day(_month()), F.expr("INTERVAL 1 DAY"))
    midnights = trips.sparkSession.createDataFrame(fleets, "taxi_type string").select(
        "taxi_type", F.explode(dates.cast("array<timestamp_ntz>")).alias("moment"), F.lit(0).alias("change")
    )
    changes = events.unionAll(midnights).groupBy("taxi_type", "moment").agg(F.sum("change").alias("change"))
    changes = changes.withColumn("date", F.to_date("moment"))

    earlier = Window.partitionBy("taxi_type").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    daily = changes.groupBy("taxi_type", "date").agg(F.sum("change").alias("net"))
    daily = daily.select("taxi_type", "date", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("at_midnight"))
    day = Window.partitionBy("taxi_type", "date")
    under_way = F.col("at_midnight") + F.sum("change").over(day.orderBy("moment"))
    counted = changes.join(daily, ["taxi_type", "date"]).select("taxi_type", "date", "moment", under_way.alias("peak_trips"))
    highest = counted.withColumn("_place", F.row_number().over(day.orderBy(F.desc("peak_trips"), "moment")))
    inside = F.col("date").between(_month(1 - months), F.last_day(_month()))
    return highest.where((F.col("_place") == 1) & (F.col("peak_trips") > 0) & inside).select(
        "taxi_type", "date", "peak_trips", F.col("moment").alias("peak_from")
    )


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cabs each fleet needed on each date."""
    return peak_trips(normalize_trips(spark, tables_dir))


WEEKDAY_SPEEDS = """
SELECT taxi_type, iso_weekday(pep_pickup_datetime) AS day, weekday_name(pep_pickup_datetime) AS day_name,
  count(*) AS trips, avg(elapsed_seconds(pep_pickup_datetime, pep_dropoff_datetime)) AS mean_seconds,
  avg(trip_speed(trip_distance, pep_pickup_datetime, pep_dropoff_datetime)) AS mean_speed
FROM trips GROUP BY ALL"""


def sql_trip_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration and speed by weekday, as an analyst asks for them in SQL over the stored lake."""
    root = work_dir(spark, "sql-lake")
    write_lake(normalize_trips(spark, tables_dir), root, partition_by=("taxi_type", "year", "month"))
    register_trip_functions(spark)
    register_lake(spark, root)
    return spark.sql(WEEKDAY_SPEEDS)


# DuckDB statements of the same results. The first gives exact numbers.
ROUTES_OVER_MONTH_RANGES_SQL = TRIPS_CTE + """,
m AS (SELECT CAST(unnest(generate_series(DATE '2018-01-01', DATE '2020-12-01', INTERVAL 1 MONTH)) AS DATE) AS d),
routes AS (SELECT DISTINCT taxi_type, make_date(year, month, 1) AS d, PULocationID AS a, DOLocationID AS b FROM t),
fleets AS (SELECT DISTINCT taxi_type FROM t)
SELECT taxi_type, f.d AS from_month, l.d AS to_month, CAST((
    SELECT count(DISTINCT (a, b)) FILTER (a IS NOT NULL AND b IS NOT NULL) FROM routes r
    WHERE r.taxi_type = fleets.taxi_type AND r.d BETWEEN f.d AND l.d) AS DOUBLE) AS routes
FROM fleets, m f JOIN m l ON l.d >= f.d"""

PEAK_TRIPS_UNDER_WAY_SQL = TRIPS_CTE + """,
moving AS (SELECT taxi_type, pep_pickup_datetime AS a, pep_dropoff_datetime AS b FROM t WHERE pep_dropoff_datetime > pep_pickup_datetime),
dates AS (SELECT unnest(generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY)) AS d),
changes AS (
  SELECT taxi_type, a AS moment, 1 AS n FROM moving UNION ALL SELECT taxi_type, b, -1 FROM moving
  UNION ALL SELECT taxi_type, d, 0 FROM dates, (SELECT DISTINCT taxi_type FROM moving)
),
summed AS (SELECT taxi_type, moment, sum(n) AS n FROM changes GROUP BY ALL),
running AS (SELECT taxi_type, moment, CAST(sum(n) OVER (PARTITION BY taxi_type ORDER BY moment) AS BIGINT) AS trips FROM summed)
SELECT taxi_type, CAST(moment AS DATE) AS date, trips AS peak_trips, moment AS peak_from FROM running
WHERE CAST(moment AS DATE) BETWEEN DATE '2018-01-01' AND DATE '2020-12-31'
QUALIFY row_number() OVER (PARTITION BY taxi_type, CAST(moment AS DATE) ORDER BY trips DESC, moment) = 1 AND trips > 0"""

SQL_TRIP_FUNCTIONS_SQL = TRIPS_CTE + """,
s AS (SELECT *, epoch(pep_dropoff_datetime - pep_pickup_datetime) AS seconds FROM t)
SELECT taxi_type, day, day_name, count(*) AS trips, avg(seconds) AS mean_seconds,
  avg(3600 * trip_distance / nullif(seconds, 0)) AS mean_speed
FROM s GROUP BY ALL"""
