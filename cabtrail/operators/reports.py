"""Reports over conformed trips.

All reports aggregate with ``groupBy``, so Spark combines map-side before the
shuffle and a hot key (a busy pickup zone, a busy hour) never gathers its rows in one
task: each task ships one partial count per group. Rankings run a window over the
already aggregated groups, or use ``WindowGroupLimit`` to keep only the top rows per
task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabtrail.functions.calendar import elapsed_seconds, speed_per_hour
from cabtrail.functions.exact import exact_mean

# The quietest-weekday report looks at these pickup years by default.
DEFAULT_REPORT_YEARS = (2019, 2020)


def with_speed(trips: DataFrame, distance: str = "trip_distance") -> DataFrame:
    """Add elapsed_seconds and average_velocity (distance per hour) to each trip."""
    secs = elapsed_seconds("pep_pickup_datetime", "pep_dropoff_datetime")
    return trips.withColumn("elapsed_seconds", secs).withColumn(
        "average_velocity", speed_per_hour(distance, "elapsed_seconds")
    )


def trip_speed(trips: DataFrame, distance: str = "trip_distance") -> DataFrame:
    """Per-trip elapsed seconds and speed, unrounded."""
    return with_speed(trips, distance).select(
        "taxi_type",
        "pep_pickup_datetime",
        "pep_dropoff_datetime",
        F.col(distance).cast("double").alias("trip_distance"),
        "elapsed_seconds",
        "average_velocity",
    )


def rank_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Top ``k`` rows per group by ``order``, numbered 1..k (ties broken by ``order``)."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def ties_at_min(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the smallest of their group, all ties kept."""
    w = Window.partitionBy(*group).orderBy(F.col(value).asc())
    return df.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1).drop("_r")


def single_passenger(trips: DataFrame, passengers: int = 1) -> DataFrame:
    return trips.where(F.col("passenger_count") == passengers)


def weekday_trip_counts(trips: DataFrame, passengers: int = 1) -> DataFrame:
    """Trips with the given passenger count per pickup year and ISO weekday."""
    return single_passenger(trips, passengers).groupBy("year", "day").agg(F.count(F.lit(1)).alias("count"))


def yearly_min_weekday_count(trips: DataFrame, passengers: int = 1) -> DataFrame:
    """Per year, the smallest weekday count of trips with that passenger count."""
    return weekday_trip_counts(trips, passengers).groupBy("year").agg(F.min("count").alias("min_count"))


def quietest_weekday(
    trips: DataFrame, years: Iterable[int] = DEFAULT_REPORT_YEARS, passengers: int = 1
) -> DataFrame:
    """Per year, the weekdays with the fewest trips of that passenger count, ties kept.

    An arg-min that keeps ties, written as ``rank() == 1`` over the seven weekday
    counts of each year instead of joining counts to their per-year minimum.
    """
    years = list(years)
    counts = weekday_trip_counts(trips.where(F.col("year").isin(years)), passengers)
    return ties_at_min(counts, ["year"], "count").select("year", "day")


def quietest_weekday_by_fleet(trips: DataFrame, passengers: int = 1) -> DataFrame:
    counts = (
        single_passenger(trips, passengers)
        .groupBy("taxi_type", "year", "day")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return ties_at_min(counts, ["taxi_type", "year"], "trips").select("taxi_type", "year", "day", "trips")


def hourly_trip_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("hour").agg(F.count(F.lit(1)).alias("count"))


def busiest_hours(trips: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` pickup hours with the most trips; the smaller hour wins a tie."""
    return (
        hourly_trip_counts(trips)
        .orderBy(F.col("count").desc(), F.col("hour").asc_nulls_last())
        .limit(k)
        .select("hour")
    )


def busiest_hours_by(trips: DataFrame, group: Sequence[str], k: int = 3) -> DataFrame:
    """Per group, the ``k`` busiest hours with their trip counts and rank."""
    counts = trips.groupBy(*group, "hour").agg(F.count(F.lit(1)).alias("trips"))
    ranked = rank_within(counts, group, [F.col("trips").desc(), F.col("hour").asc_nulls_last()], k)
    return ranked.select(*group, "rank", "hour", "trips")


def weekday_hour_counts(trips: DataFrame, passengers: int = 1) -> DataFrame:
    return trips.groupBy("day", "hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("passenger_count") == passengers, 1)).alias("single_passenger_trips"),
    )


def mean_speed(trips: DataFrame, group: Sequence[str], with_count: bool = False, scale: int = 2) -> DataFrame:
    """Unweighted mean of per-trip speeds per group, rounded half up to ``scale`` places.

    The mean is exact before it is rounded, so it is the same however rows are dealt out.
    """
    sped = with_speed(trips)
    aggs = [F.round(exact_mean(F.col("average_velocity")), scale).alias("average_velocity")]
    if with_count:
        aggs.append(F.count("average_velocity").alias("trips_with_speed"))
    return sped.groupBy(*group).agg(*aggs)


def mean_speed_by_fleet(trips: DataFrame) -> DataFrame:
    return mean_speed(trips, ["taxi_type"])


def trip_counts(trips: DataFrame, group: Sequence[str | Column], name: str = "trips") -> DataFrame:
    return trips.groupBy(*group).agg(F.count(F.lit(1)).alias(name))


def monthly_trip_counts(trips: DataFrame) -> DataFrame:
    return trip_counts(trips, ["taxi_type", "year", "month"])


def revenue_by_month(trips: DataFrame) -> DataFrame:
    """What passengers paid per fleet and pickup month; refunds are counted and lower the sums."""
    amounts = ("fare_amount", "tip_amount", "tolls_amount", "total_amount")
    return trips.groupBy("taxi_type", "year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.sum(a).alias(a) for a in amounts],
        F.count(F.when(F.col("total_amount") < 0, 1)).alias("refunds"),
    )


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    return trip_counts(trips, ["taxi_type", F.to_date("pep_pickup_datetime").alias("pickup_date")])


def pickup_zone_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per fleet and pickup zone, with the zone's share of its fleet.

    The fleet total is a window over the aggregated zone counts (a few hundred rows
    per fleet), not over trips.
    """
    counts = trip_counts(trips, ["taxi_type", "PULocationID"])
    total = F.sum("trips").over(Window.partitionBy("taxi_type"))
    return counts.withColumn("share", F.col("trips") / total)


def top_pickup_zones(trips: DataFrame, k: int = 10) -> DataFrame:
    counts = trip_counts(trips.where(F.col("PULocationID").isNotNull()), ["taxi_type", "PULocationID"])
    ranked = rank_within(counts, ["taxi_type"], [F.col("trips").desc(), F.col("PULocationID").asc()], k)
    return ranked.select("taxi_type", "rank", "PULocationID", "trips")


def route_trip_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("taxi_type", "PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_distance").alias("mean_distance")
    )


def approx_distinct_routes_by_month(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct (pickup zone, drop-off zone) pairs per fleet and month.

    HyperLogLog++ sketches merge map-side, so the shuffle carries one sketch per
    group and task regardless of data size.
    """
    both = trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    route = F.col("PULocationID").cast("bigint") * F.lit(1 << 32) + F.col("DOLocationID").cast("bigint")
    return both.groupBy("taxi_type", "year", "month").agg(F.approx_count_distinct(route, rsd).alias("routes"))


def approx_speed_quantiles(trips: DataFrame, group: Sequence[str] = ("taxi_type",), accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90 and p99 of per-trip speed per group.

    ``percentile_approx`` keeps a bounded summary per group and task, with rank error
    at most n / accuracy.
    """
    sped = with_speed(trips).where(F.col("average_velocity").isNotNull())
    q = F.percentile_approx("average_velocity", [0.5, 0.9, 0.99], accuracy)
    return (
        sped.groupBy(*group)
        .agg(q.alias("_q"))
        .select(*group, *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def passenger_count_profile(trips: DataFrame) -> DataFrame:
    return trip_counts(trips, ["taxi_type", "year", "passenger_count"])


def top_distance_trips(trips: DataFrame, k: int = 10, fleets: Sequence[str] = ("green", "yellow")) -> DataFrame:
    """The ``k`` longest trips of each of ``fleets``.

    Each fleet is ordered and limited by itself, for which a task keeps no more than
    ``k`` rows at a time. Only the rows that are left are numbered.
    """
    order = [
        F.col("trip_distance").desc(),
        F.col("pep_pickup_datetime").asc_nulls_last(),
        F.col("pep_dropoff_datetime").asc_nulls_last(),
        F.col("source_file").asc_nulls_last(),
    ]
    measured = trips.where(F.col("trip_distance").isNotNull())
    longest = [measured.where(F.col("taxi_type") == f).orderBy(*order).limit(k) for f in fleets]
    ranked = rank_within(reduce(DataFrame.unionAll, longest), ["taxi_type"], order, k)
    return ranked.select(
        "taxi_type",
        "rank",
        "trip_distance",
        "pep_pickup_datetime",
        "pep_dropoff_datetime",
        "source_file",
        "PULocationID",
        "DOLocationID",
    )


def nonpositive_duration_trips(trips: DataFrame) -> DataFrame:
    """Trips whose drop-off is at or before the pickup (both times present)."""
    bad = trips.where(
        F.col("pep_pickup_datetime").isNotNull()
        & F.col("pep_dropoff_datetime").isNotNull()
        & (F.col("pep_dropoff_datetime") <= F.col("pep_pickup_datetime"))
    )
    return bad.select(
        "taxi_type",
        "source_file",
        "pep_pickup_datetime",
        "pep_dropoff_datetime",
        "trip_distance",
        elapsed_seconds("pep_pickup_datetime", "pep_dropoff_datetime").alias("elapsed_seconds"),
    )


def late_rows_by_file(trips: DataFrame) -> DataFrame:
    """Per file, kept trips filed under another pickup month than the file's."""
    offset = (F.col("year") * 12 + F.col("month")) - (F.col("source_year") * 12 + F.col("source_month"))
    other = trips.where(offset != 0)
    return (
        other.groupBy("taxi_type", "source_file", "source_year", "source_month", "year", "month")
        .agg(F.count(F.lit(1)).alias("trips"))
        .select("taxi_type", "source_file", "year", "month", offset.cast("int").alias("month_offset"), "trips")
    )


def leaf_counts(trips: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rows per leaf folder of a lake partitioned by ``partition_cols``."""
    return trip_counts(trips, list(partition_cols))
