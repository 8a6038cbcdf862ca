"""The three reports on hand-made trips, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from cabtrail.operators import reports as R

TRIP = "taxi_type string, pep_pickup_datetime timestamp_ntz, pep_dropoff_datetime timestamp_ntz, trip_distance double"


def test_quietest_weekday_keeps_ties_and_only_single_passengers(spark):
    trips = [
        # 2018 is not asked for.
        (1, 2018, 7),
        # 2019: Monday 2, Tuesday 1, Saturday 1; Sunday has no single-passenger trip.
        (1, 2019, 1),
        (1, 2019, 1),
        (1, 2019, 2),
        (1, 2019, 6),
        (2, 2019, 7),
        (None, 2019, 7),
        # 2020: Wednesday 1, Thursday 2.
        (1, 2020, 4),
        (1, 2020, 3),
        (1, 2020, 4),
        (6, 2020, 3),
    ]
    df = spark.createDataFrame(trips, "passenger_count int, year int, day int")
    assert sorted(map(tuple, R.quietest_weekday(df).collect())) == [(2019, 2), (2019, 6), (2020, 3)]


def test_busiest_hours_come_in_order_and_the_smaller_hour_wins_a_tie(spark):
    hours = [(18,)] * 4 + [(0,)] * 3 + [(23,)] * 2 + [(8,)] * 2 + [(12,)]
    df = spark.createDataFrame(hours, "hour int")
    assert [r.hour for r in R.busiest_hours(df).collect()] == [18, 0, 8]


def test_mean_speed_is_the_mean_of_trip_speeds(spark):
    start = dt.datetime(2018, 12, 31, 23, 50)

    def trip(fleet, minutes, distance):
        return fleet, start, start + dt.timedelta(minutes=minutes), distance

    trips = [
        trip("green", 30, 5.0),  # 10 an hour
        trip("green", 60, 25.0),  # 25 an hour
        trip("green", 0, 3.0),  # no time passed: no speed
        trip("green", 15, None),
        trip("yellow", 20, 4.0),  # 12 an hour
        trip("yellow", 45, 10.0),  # 13.333 an hour
    ]
    got = R.mean_speed_by_fleet(spark.createDataFrame(trips, TRIP)).collect()
    assert sorted(map(tuple, got)) == [("green", 17.5), ("yellow", 12.67)]
