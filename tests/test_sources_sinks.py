"""Reading and writing by format, landed CSV files by header, and the trip lake."""

from __future__ import annotations

import os

import pytest
from helpers import norm_rows, spark_rows
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cabtrail.feeds import CONFORMED_COLUMNS, GREEN, YELLOW
from cabtrail.operators.conform import conform, normalize_feed, tag_source
from cabtrail.sinks.files import read_by_format, write_by_format
from cabtrail.sinks.lake import write_lake
from cabtrail.sources.lake import leaf_files
from cabtrail.sources.landing import list_landing, read_landed_csv


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


@pytest.mark.parametrize("fmt", ["csv", "parquet", "avro"])
def test_format_roundtrip(spark, scratch, fmt):
    df = spark.createDataFrame([("a", 1, "x,y"), ("b", None, ' "q" ')], "s string, n int, t string")
    path = os.path.join(scratch, fmt)
    write_by_format(df, path, fmt, mode="errorifexists")
    back = read_by_format(spark, path, fmt)
    back = back.select(back.s, back.n.cast("int"), back.t)
    assert norm_rows(spark_rows(back)) == norm_rows(spark_rows(df))


def test_unknown_format_and_missing_path(spark, scratch):
    df = spark.createDataFrame([(1,)], "n int")
    with pytest.raises(ValueError, match="json"):
        write_by_format(df, os.path.join(scratch, "x"), "json")
    with pytest.raises(ValueError, match="text"):
        read_by_format(spark, scratch, "text")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_by_format(spark, os.path.join(scratch, "nowhere"), "csv")


def test_values_follow_header_names(spark, scratch):
    # Two made-up files of one feed with different column orders.
    _write(os.path.join(scratch, "yellow_tripdata_2019-01.csv"),
           "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,PULocationID,DOLocationID\n"
           "1,2019-01-05 10:00:00,2019-01-05 10:30:00,11,22\n")
    _write(os.path.join(scratch, "yellow_tripdata_2019-02.csv"),
           "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,DOLocationID,PULocationID\n"
           "2,2019-02-05 10:00:00,2019-02-05 10:30:00,44,33\n")
    listing = list_landing(spark, scratch)
    files = [(r.file_name, r.header_line) for r in listing.collect()]
    lines = read_landed_csv(spark, scratch, files)
    got = sorted((r.source_file, r.PULocationID, r.DOLocationID) for r in lines.collect())
    assert got == [("yellow_tripdata_2019-01.csv", "11", "22"), ("yellow_tripdata_2019-02.csv", "33", "44")]
    trips = conform(tag_source(lines, YELLOW), YELLOW)
    assert sorted((r.PULocationID, r.month, r.ehail_fee) for r in trips.collect()) == [(11, 1, None), (33, 2, None)]


def test_year_check_keeps_other_months_and_drops_other_years(spark):
    rows = [
        ("green_tripdata_2019-01.csv", "2018-12-31 23:00:00"),
        ("green_tripdata_2019-01.csv", "2019-06-15 08:00:00"),
        ("green_tripdata_2019-01.csv", "junk"),
        ("green_tripdata_2019-01.csv", None),
        ("green_tripdata_2017-01.csv", "2017-01-02 08:00:00"),
    ]
    raw = spark.createDataFrame(rows, "source_file string, lpep_pickup_datetime string")
    got = [(r.year, r.month, r.source_month) for r in normalize_feed(raw, GREEN).collect()]
    assert got == [(2019, 6, 1)]


def _trip_files(folder):
    # Made-up green files: January delivers a June trip; February repeats a line.
    _write(os.path.join(folder, "green_tripdata_2019-01.csv"),
           "VendorID,lpep_pickup_datetime,lpep_dropoff_datetime,trip_distance\n"
           "1,2019-01-05 10:00:00,2019-01-05 10:30:00,1.5\n"
           "1,2019-06-15 08:00:00,2019-06-15 08:20:00,2.5\n"
           "1,2018-12-31 23:50:00,2019-01-01 00:10:00,3.0\n")
    _write(os.path.join(folder, "green_tripdata_2019-02.csv"),
           "VendorID,lpep_dropoff_datetime,lpep_pickup_datetime,trip_distance\n"
           "2,2019-02-05 10:30:00,2019-02-05 10:00:00,4.0\n"
           "2,2019-02-05 10:30:00,2019-02-05 10:00:00,4.0\n")


def test_one_file_per_leaf(spark, scratch):
    rows = [("green", 2019, m, 1, h) for m in (1, 2) for h in range(3) for _ in range(5)]
    df = spark.createDataFrame(rows, "taxi_type string, year int, month int, day int, hour int")
    from cabtrail.feeds import conformed_names
    from pyspark.sql import functions as F

    full = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in conformed_names()])
    from cabtrail.feeds import CONFORMED_COLUMNS

    full = full.select(*[F.col(n).cast(t).alias(n) for n, t in CONFORMED_COLUMNS])
    root = os.path.join(scratch, "lake")
    write_lake(full.repartition(4), root, one_file_per_leaf=True)
    leaves = leaf_files(spark, root).collect()
    assert len(leaves) == 6 and all(r.files == 1 and r.trips == 5 for r in leaves)


def test_a_task_writes_to_several_folders_without_sorting_its_rows(spark, scratch, monkeypatch):
    # A task with a large month would spill all its rows to disk for the sort.
    name, seen, save = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.save

    def noted(writer, *args, **options):
        seen.append(int(spark.conf.get(name)))
        return save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", noted)
    before, hours = spark.conf.get(name), [h for h in range(24) for _ in range(3)]
    rows = spark.createDataFrame([("green", 2019, m, 1, h) for m in (1, 2) for h in hours], "taxi_type string, year int, month int, day int, hour int")
    trips = rows.select(*[(rows[n] if n in rows.columns else F.lit(None)).cast(t).alias(n) for n, t in CONFORMED_COLUMNS])
    write_lake(trips.coalesce(1), os.path.join(scratch, "lake"), one_file_per_leaf=True)
    assert seen and min(seen) > 1 and spark.conf.get(name) == before
    assert {(r.trips, r.files) for r in leaf_files(spark, os.path.join(scratch, "lake")).collect()} == {(3, 1)}
