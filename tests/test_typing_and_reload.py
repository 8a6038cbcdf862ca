"""Typing of padded and computed values, reads of lake folders, and reloads that fail."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from cabtrail.plans.trips import conformed_trips
from cabtrail.sinks import lake as lake_sink
from cabtrail.sources.lake import read_lake


def test_reload_replaces_one_fleet_year_or_nothing(spark, sf001, scratch):
    trips = conformed_trips(spark, sf001).where("taxi_type = 'green' AND month = 3")
    root = f"{scratch}/lake"
    lake_sink.write_lake(trips, root)

    def count(df, year):
        return df.where(F.col("year") == year).count()

    before = {y: count(read_lake(spark, root), y) for y in (2018, 2019)}
    assert min(before.values()) > 1

    broken = trips.withColumn("VendorID", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        lake_sink.replace_fleet_year(broken, root, "green", 2019)
    assert {y: count(read_lake(spark, root), y) for y in before} == before

    lake_sink.replace_fleet_year(trips.where("year = 2019").limit(1), root, "green", 2019)
    assert {y: count(read_lake(spark, root), y) for y in before} == before | {2019: 1}
    one = read_lake(spark, f"{root}/taxi_type=green/year=2019").collect()
    assert [(r.taxi_type, r.year, r.month) for r in one] == [("green", 2019, 3)]
