"""Incremental ingest and live views on files that land one by one."""

from __future__ import annotations

import datetime as dt
import os

from cabtrail.feeds import GREEN
from cabtrail.sources.lake import read_lake
from cabtrail.streaming import ingest
from cabtrail.streaming.ingest import FileIngest
from cabtrail.streaming.live import LiveView

# Made-up monthly files of the green feed, with their landing times (seconds).
FILES = {
    "green_tripdata_2019-01.csv": (
        1_600_000_000,
        "VendorID,lpep_pickup_datetime,lpep_dropoff_datetime,trip_distance\n"
        "1,2019-01-05 10:00:00,2019-01-05 10:30:00,1.5\n"
        "1,2018-12-31 23:50:00,2019-01-01 00:10:00,3.0\n",
    ),
    "green_tripdata_2019-02.csv": (
        1_600_000_100,
        "VendorID,lpep_dropoff_datetime,lpep_pickup_datetime,trip_distance\n"
        "2,2019-02-05 11:30:00,2019-02-05 11:00:00,4.0\n"
        "2,2019-02-05 11:30:00,2019-02-05 11:00:00,4.0\n",
    ),
    "fhv_tripdata_2019-02.csv": (1_600_000_150, "dispatching_base_num,pickup_datetime\nB1,2019-02-01 00:00:00\n"),
    "green_tripdata_2019-03.csv": (
        1_600_000_200,
        "VendorID,lpep_pickup_datetime,lpep_dropoff_datetime,trip_distance\n"
        "3,2019-01-20 10:00:00,2019-01-20 11:00:00,6.0\n",
    ),
}


def _land(folder, names):
    os.makedirs(folder, exist_ok=True)
    for n in names:
        mtime, text = FILES[n]
        path = os.path.join(folder, n)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
        os.utime(path, (mtime, mtime))


def test_ingest_survives_restarts_and_counts_each_file_once(spark, scratch):
    landing, lake, ckpt = (os.path.join(scratch, x) for x in ("landing", "lake", "ckpt"))
    views = {
        v: LiveView(spark, v, lake, os.path.join(scratch, "views-ckpt", v), os.path.join(scratch, "views", v))
        for v in ("hourly_counts", "monthly_counts", "busiest_hours")
    }

    def run():
        FileIngest(spark, [GREEN], landing, lake, ckpt, anchor="2019-03", months=3,
                   quality_root=os.path.join(scratch, "quality")).run_available()
        for v in views.values():
            v.run_available()

    _land(landing, ["green_tripdata_2019-01.csv"])
    run()
    assert read_lake(spark, lake).count() == 1
    _land(landing, ["green_tripdata_2019-02.csv", "fhv_tripdata_2019-02.csv", "green_tripdata_2019-03.csv"])
    run()
    run()
    rows = sorted((r.month, r.hour, r.trip_distance) for r in read_lake(spark, lake).collect())
    assert rows == [(1, 10, 1.5), (1, 10, 6.0), (2, 11, 4.0), (2, 11, 4.0)]
    hourly = sorted(tuple(r) for r in views["hourly_counts"].read().collect())
    assert hourly == [(10, 2), (11, 2)]
    monthly = sorted(tuple(r) for r in views["monthly_counts"].read().collect())
    assert monthly == [("green", 2019, 1, 2), ("green", 2019, 2, 2)]
    top = [tuple(r) for r in views["busiest_hours"].read().collect()]
    assert sorted(top) == [(10, 2), (11, 2)]
    quality = sorted(
        (r.source_file, r.lines, r.kept, r.unparseable_pickup, r.wrong_year)
        for r in spark.read.parquet(os.path.join(scratch, "quality")).collect()
    )
    assert quality == [
        ("green_tripdata_2019-01.csv", 2, 1, 0, 1),
        ("green_tripdata_2019-02.csv", 2, 2, 0, 0),
        ("green_tripdata_2019-03.csv", 1, 1, 0, 0),
    ]


def test_retried_batch_is_not_published_twice(spark, scratch):
    landing, lake, ckpt = (os.path.join(scratch, x) for x in ("landing", "lake", "ckpt"))
    _land(landing, ["green_tripdata_2019-02.csv"])
    ingest = FileIngest(spark, [GREEN], landing, lake, ckpt, anchor="2019-03", months=3)
    arrivals = spark.createDataFrame(
        [(f"file:{landing}/green_tripdata_2019-02.csv", dt.datetime(2020, 9, 13))], "path string, modificationTime timestamp"
    )
    ingest.process_batch(arrivals, 7)
    ingest.process_batch(arrivals, 7)
    assert read_lake(spark, lake).count() == 2


def test_file_outside_the_window_is_loaded_once_the_window_covers_it(spark, scratch):
    landing, lake, ckpt = (os.path.join(scratch, x) for x in ("landing", "lake", "ckpt"))
    _land(landing, ["green_tripdata_2019-01.csv", "green_tripdata_2019-02.csv"])
    counts = []
    for anchor in ("2019-01", "2019-01", "2019-02", "2019-02"):
        FileIngest(spark, [GREEN], landing, lake, ckpt, anchor=anchor, months=3).run_available()
        counts.append(read_lake(spark, lake).count())
    assert counts == [1, 1, 3, 3]


def test_view_starts_before_the_lake_exists(spark, scratch):
    lake = os.path.join(scratch, "lake")
    view = LiveView(spark, "hourly_counts", lake, os.path.join(scratch, "view-ckpt"), os.path.join(scratch, "view"))
    view.run_available()
    _land(os.path.join(scratch, "landing"), ["green_tripdata_2019-02.csv"])
    FileIngest(spark, [GREEN], os.path.join(scratch, "landing"), lake, os.path.join(scratch, "ckpt"), anchor="2019-03", months=3).run_available()
    view.run_available()
    assert [tuple(r) for r in view.read().collect()] == [(11, 2)]


def test_landing_time_does_not_depend_on_the_time_zone(spark, scratch):
    quality = os.path.join(scratch, "quality")
    _land(os.path.join(scratch, "landing"), ["green_tripdata_2019-02.csv"])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        FileIngest(spark, [GREEN], os.path.join(scratch, "landing"), os.path.join(scratch, "lake"), os.path.join(scratch, "ckpt"),
                   anchor="2019-03", months=3, quality_root=quality).run_available()
        landed = [r.landed_at for r in spark.read.parquet(quality).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert landed == [dt.datetime(2020, 9, 13, 12, 28, 20)]


def test_staged_files_are_published_without_asking_for_their_owners(spark, scratch, monkeypatch):
    class NamesOnly:
        """A file system without the recursive listing, which asks for the owner of each file."""

        def __init__(self, fs):
            self.fs = fs

        def __getattr__(self, name):
            assert name not in ("listFiles", "listLocatedStatus")
            return getattr(self.fs, name)

    found = ingest._fs
    monkeypatch.setattr(ingest, "_fs", lambda spark, path: (NamesOnly(found(spark, path)[0]), found(spark, path)[1]))
    job = ingest.FileIngest(spark, [], f"{scratch}/landing", f"{scratch}/lake", f"{scratch}/checkpoint")
    rows = spark.range(6).selectExpr("id", "id % 2 AS a", "id % 3 AS b").coalesce(1)
    rows.write.partitionBy("a", "b").parquet(f"{scratch}/{{staged}}")
    assert job._publish(f"{scratch}/{{staged}}", f"{scratch}/lake", "b1", "green", 2) == 6
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/lake").collect()} == {tuple(r) for r in rows.collect()}
    assert job._publish(f"{scratch}/{{staged}}", f"{scratch}/lake", "b1", "green", 2) == 0
