"""The file index against searches through the whole lake, and expiry of old files' trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cabtrail.feeds import conformed_names
from cabtrail.plans.lake_upkeep import ZONE_COLUMNS
from cabtrail.plans.trips import normalize_trips
from cabtrail.sinks.compact import compact_lake
from cabtrail.sinks.expiry import expire_trips, in_window
from cabtrail.sinks.file_index import FileIndex, file_entries, may_hold
from cabtrail.sinks.lake import replace_fleet_year, write_lake
from cabtrail.sources.lake import read_lake


def _same(a, b) -> bool:
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


@pytest.fixture(scope="module")
def trips(spark, sf001):
    return normalize_trips(spark, sf001).where("taxi_type = 'green' AND day = 3 AND hour < 8").cache()


@pytest.mark.parametrize("file_type", ["parquet", "avro"])
def test_a_lookup_equals_a_search_through_the_lake(spark, trips, scratch, file_type):
    root = f"{scratch}/a lake"
    write_lake(trips, root, file_type)
    index = FileIndex(spark, root, f"{scratch}/index", ZONE_COLUMNS, file_type)
    common = trips.groupBy("PULocationID").count().orderBy(F.desc("count")).first()[0]

    def check(zone) -> None:
        lake = read_lake(spark, root, file_type)
        assert _same(index.rows_with(zone), lake.where((F.col("PULocationID") == zone) | (F.col("DOLocationID") == zone)))

    check(common)
    files = index.files_with(common)
    assert 0 < len(files) < len(read_lake(spark, root, file_type).inputFiles())
    # A reload takes trips away and brings others, an append repeats some, a compaction moves them.
    moved = trips.where("year = 2019").withColumn("DOLocationID", F.lit(999))
    replace_fleet_year(moved, root, "green", 2019, file_type)
    check(common)
    check(999)
    write_lake(trips.where("month < 4"), root, file_type)
    check(common)
    compact_lake(spark, root, file_type)
    check(common)
    assert index.files_with(-5) == [] == index.files_with(None)
    assert index.rows_with(None).columns == conformed_names() and index.rows_with(None).isEmpty()


def test_filters_admit_every_value_and_few_others(spark):
    # Made-up files: one with many even numbers, one with a single value, one with none.
    rows = spark.range(5000).selectExpr("'many' AS path", "int(id * 2) AS a", "int(NULL) AS b").unionAll(
        spark.sql("SELECT * FROM VALUES ('one', 7, 7), ('none', int(NULL), int(NULL))")
    )
    entries = file_entries(rows, ["a", "b"]).cache()
    assert entries.count() == 6
    asked = entries.crossJoin(spark.range(10000).selectExpr("int(id) AS asked")).where(may_hold(F.col("asked")))
    held = {(r.path, r.column): r.n for r in asked.groupBy("path", "column").agg(F.count_if(F.col("asked") % 2 == 0).alias("n")).collect()}
    assert held["many", "a"] == 5000 and set(held) == {("many", "a"), ("one", "a"), ("one", "b")}
    assert asked.where("path = 'many' AND asked % 2 = 1").count() < 250
    assert [r.asked for r in asked.where("path = 'one'").select("asked").distinct().collect()] == [7]


def test_an_index_needs_columns_of_one_type(spark, scratch):
    with pytest.raises(ValueError, match="one type"):
        FileIndex(spark, scratch, scratch, ["PULocationID", "trip_distance"])


@pytest.mark.parametrize("file_type", ["parquet", "avro"])
def test_expiry_leaves_what_a_shorter_window_loads(spark, trips, scratch, file_type):
    root = f"{scratch}/lake"
    write_lake(trips, root, file_type)
    want = trips.where("source_year * 100 + source_month BETWEEN 201907 AND 202011")
    assert expire_trips(spark, root, "2020-11", 17, file_type) > 0
    assert _same(read_lake(spark, root, file_type), want)
    assert expire_trips(spark, root, "2020-11", 17, file_type) == 0
    assert _same(read_lake(spark, root, file_type), want)


def test_the_month_of_the_file_counts_not_that_of_the_pickup(spark, trips, scratch):
    leaf = trips.where("year = 2019").limit(1).cache()
    old, new = (leaf.withColumn("source_month", F.lit(m)) for m in (3, 7))
    write_lake(old.unionAll(new).unionAll(new), scratch + "/lake")
    assert expire_trips(spark, scratch + "/lake", "2020-12", 18) == 1
    assert _same(read_lake(spark, scratch + "/lake"), new.unionAll(new))


def test_trips_of_an_unknown_month_stay_unless_the_year_is_outside(spark):
    files = spark.sql("SELECT * FROM VALUES (2019, NULL), (NULL, 3), (NULL, NULL), (2018, NULL), (2021, NULL) AS t(source_year, source_month)")
    kept = files.where(in_window("2020-12", 18)).select("source_year").collect()
    assert [r.source_year for r in kept] == [2019, None, None]


def test_an_empty_lake_has_nothing_to_expire(spark, scratch):
    assert expire_trips(spark, f"{scratch}/lake") == 0
