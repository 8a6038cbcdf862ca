"""Routes over ranges of months, trips under way, and the trip functions in SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import duck_for
from helpers import diff_summary, norm_rows, spark_rows

from cabtrail.functions.sql import register_trip_functions
from cabtrail.operators.reports import with_speed
from cabtrail.plans import demand


@pytest.mark.parametrize("name", ["peak_trips_under_way", "sql_trip_functions"])
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_duckdb(spark, sf001, name, tables):
    folder = sf001.replace("sf0.001", tables)
    got = norm_rows(spark_rows(getattr(demand, name)(spark, folder)), 4)
    want = norm_rows(duck_for(folder).sql(getattr(demand, f"{name.upper()}_SQL")).fetchall(), 4)
    assert got == want, diff_summary(got, want)


def test_ranges_are_estimated_within_five_percent(spark, sf001):
    want = {tuple(r[:3]): r[3] for r in duck_for(sf001).sql(demand.ROUTES_OVER_MONTH_RANGES_SQL).fetchall()}
    got = {tuple(r[:3]): r[3] for r in demand.routes_over_month_ranges(spark, sf001).collect()}
    assert set(got) == set(want) and len(want) == 2 * 666
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_large_ranges_are_estimated_within_five_percent(spark):
    """Made-up months with tens of thousands of routes each, half of them shared with the next month."""
    rows = spark.range(36 * 30_000).selectExpr(
        "'green' AS taxi_type", "2018 + id div 360000 AS year", "(id div 30000) % 12 + 1 AS month",
        "CAST((id % 30000 + 15000 * (id div 30000)) div 1000 AS INT) AS PULocationID", "CAST(id % 1000 AS INT) AS DOLocationID",
    )
    rows = rows.selectExpr("taxi_type", "CAST(year AS INT) AS year", "CAST(month AS INT) AS month", "PULocationID", "DOLocationID")
    for r in demand.routes_over_ranges(demand.route_sketches(rows)).collect():
        months = (r.to_month.year - r.from_month.year) * 12 + r.to_month.month - r.from_month.month + 1
        assert r.routes == pytest.approx(15_000 * (months + 1), rel=0.05)


def test_trips_under_way_on_made_up_days(spark):
    def at(day, hour, minute=0):
        return dt.datetime(2019, 3, day, hour, minute)

    trips = [
        ("green", at(1, 8), at(1, 9)),
        ("green", at(1, 9), at(1, 10)),  # begins as the first one ends
        ("green", at(1, 9, 30), at(4, 0)),  # under way for days, and over at midnight
        ("green", at(3, 5), at(3, 5)),
        ("green", at(3, 6), None),
        ("yellow", at(2, 23), at(3, 1)),
        ("yellow", at(2, 23), at(3, 1)),
    ]
    df = spark.createDataFrame(trips, "taxi_type string, pep_pickup_datetime timestamp_ntz, pep_dropoff_datetime timestamp_ntz")
    assert sorted(map(tuple, demand.peak_trips(df).collect())) == [
        ("green", dt.date(2019, 3, 1), 2, at(1, 9, 30)),
        ("green", dt.date(2019, 3, 2), 1, at(2, 0)),
        ("green", dt.date(2019, 3, 3), 1, at(3, 0)),
        ("yellow", dt.date(2019, 3, 2), 2, at(2, 23)),
        ("yellow", dt.date(2019, 3, 3), 2, at(3, 0)),
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_sql_functions_give_the_values_of_the_library(spark, zone):
    """The second trip spans the hour that clocks skip in New York."""
    rows = [("2019-03-09 08:00:00", "2019-03-09 08:00:00", 3.0), ("2020-03-08 01:30:00", "2020-03-08 03:10:00", -2.5), (None, "2020-01-01 00:00:00", 1.0)]
    trips = spark.createDataFrame(rows, "a string, b string, trip_distance double").selectExpr(
        "CAST(a AS TIMESTAMP_NTZ) AS pep_pickup_datetime", "CAST(b AS TIMESTAMP_NTZ) AS pep_dropoff_datetime", "trip_distance"
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        register_trip_functions(spark)
        with_speed(trips).createOrReplaceTempView("made_up_trips")
        found = spark.sql(
            "SELECT elapsed_seconds(pep_pickup_datetime, pep_dropoff_datetime), elapsed_seconds, "
            "trip_speed(trip_distance, pep_pickup_datetime, pep_dropoff_datetime), average_velocity, "
            "iso_weekday(pep_dropoff_datetime), weekday_name(pep_dropoff_datetime) FROM made_up_trips"
        )
        assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
        got = [tuple(r) for r in found.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [(0.0, 0.0, None, None, 6, "Sat"), (6000.0, 6000.0, -1.5, -1.5, 7, "Sun"), (None, None, None, None, 3, "Wed")]
