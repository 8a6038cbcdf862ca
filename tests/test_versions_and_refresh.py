"""Versions of both lakes, refreshed reports and row-level changes, also when a write fails."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from cabtrail.functions.exact import exact_mean
from cabtrail.operators.changes import changed_counts, row_changes
from cabtrail.operators.reports import busiest_hours, mean_speed_by_fleet, quietest_weekday
from cabtrail.operators.parity import copy_differences
from cabtrail.plans import lake_versions, late_files
from cabtrail.plans.late_files import changed_fleet_years, latest_trips
from cabtrail.plans.report_refresh import ReportStore
from cabtrail.plans.trips import normalize_trips
from cabtrail.sinks import lake, versions
from cabtrail.sources.lake import read_lake


@pytest.fixture()
def trips(spark, sf001):
    return normalize_trips(spark, sf001).where("taxi_type = 'green' AND month IN (1, 11)")


def _refuse(stored):
    raise lake_versions.LoadRefused("made to fail")


def test_versions_switch_both_copies_or_none(spark, trips, scratch, monkeypatch):
    assert versions.published_versions(spark, scratch) == []
    with pytest.raises(ValueError, match="nothing is published"):
        versions.read_version(spark, scratch)
    assert versions.publish(trips, scratch) == 1
    assert versions.publish(trips.where("month = 1"), scratch, [("green", 2019), ("green", 2031)]) == 2
    loads = set(os.listdir(f"{scratch}/parquet"))

    with pytest.raises(lake_versions.LoadRefused):
        versions.publish(trips, scratch, audit=_refuse)
    write = versions.write_lake

    def only_parquet(rows, root, file_type, *args, **options):
        if file_type == "avro":
            raise OSError("made to fail")
        write(rows, root, file_type, *args, **options)

    monkeypatch.setattr(versions, "write_lake", only_parquet)
    with pytest.raises(OSError, match="made to fail"):
        versions.publish(trips, scratch, [("green", 2018)])

    assert versions.published_versions(spark, scratch) == [1, 2]
    assert set(os.listdir(f"{scratch}/parquet")) == loads == set(os.listdir(f"{scratch}/avro"))
    for file_type in versions.FILE_TYPES:
        first, latest = (versions.read_version(spark, scratch, v, file_type) for v in (1, None))
        assert first.exceptAll(trips).isEmpty() and first.count() == trips.count()
        want = trips.where("year != 2019 OR month = 1")
        assert latest.exceptAll(want).isEmpty() and latest.count() == want.count() < first.count()
    # The second publish wrote one fleet-year and left the others where they were.
    written = [f for load in loads for f in os.listdir(f"{scratch}/parquet/{load}/taxi_type=green") if f.startswith("year=")]
    assert sorted(written) == ["year=2018", "year=2019", "year=2019", "year=2020"]


def test_two_loads_cannot_publish_the_same_version(spark, trips, scratch):
    few = trips.limit(3)
    versions.publish(few, scratch)
    with pytest.raises(RuntimeError, match="meanwhile"):
        versions.publish(few, scratch, audit=lambda stored: versions.publish(few, scratch) and None)
    assert versions.published_versions(spark, scratch) == [1, 2]
    assert versions.read_version(spark, scratch).count() == 3
    versions.publish(few.limit(0), scratch)
    assert versions.read_version(spark, scratch).count() == 0


def test_audit_finds_files_that_lost_trips(spark, trips, scratch):
    versions.publish(trips, scratch)
    audit = lake_versions.no_file_shorter(spark, scratch)
    audit(trips)
    with pytest.raises(lake_versions.LoadRefused, match="green 2019-01"):
        audit(trips.where("source_year != 2019 OR source_month != 1"))


def test_both_formats_are_written_from_rows_dealt_out_once(spark, trips, scratch, monkeypatch):
    plans, roots, write = [], (f"{scratch}/parquet", f"{scratch}/avro"), type(trips).write.fget

    def noted(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df)

    monkeypatch.setattr(type(trips), "write", property(noted))
    lake.write_both_formats(trips, *roots)
    lake.replace_fleet_year_both(trips, *roots, "green", 2019)
    assert len(plans) == 4 and all(p.startswith("InMemoryRelation") for p in plans)
    monkeypatch.undo()
    for root, file_type in zip(roots, versions.FILE_TYPES, strict=True):
        stored = read_lake(spark, root, file_type)
        assert stored.exceptAll(trips.select(stored.columns)).isEmpty() and stored.count() == trips.count()


@pytest.mark.parametrize("step", ["write", "rename"])
def test_fleet_year_stays_in_both_lakes_if_avro_fails(spark, trips, scratch, monkeypatch, step):
    roots = f"{scratch}/parquet", f"{scratch}/avro"
    lake.write_both_formats(trips, *roots)
    before = trips.where("year = 2019").count()
    if step == "write":
        monkeypatch.setattr(lake, "source_for", lambda t: "no such format" if t == "avro" else t)
    else:
        move = lake.Replacement._move

        def moved(self, source, target):
            if source == self.staged and self.staged.startswith(roots[1]):
                raise OSError("made to fail")
            move(self, source, target)

        monkeypatch.setattr(lake.Replacement, "_move", moved)
    with pytest.raises(Exception, match="made to fail|no such format"):
        lake.replace_fleet_year_both(trips.limit(0), *roots, "green", 2019)
    monkeypatch.undo()
    for root, file_type in zip(roots, versions.FILE_TYPES, strict=True):
        assert read_lake(spark, root, file_type).where("year = 2019").count() == before


def test_refreshed_reports_equal_new_ones(spark, sf001, scratch):
    changed = changed_fleet_years(spark, sf001)
    assert changed == [("green", 2019), ("yellow", 2020)]
    asked = []

    def trips_of(fleet_years):
        asked.extend(fleet_years)
        return latest_trips(spark, sf001, fleet_years)

    store = ReportStore(spark, scratch)
    store.build(normalize_trips(spark, sf001))
    partials = {y: os.listdir(f"{store.partials}/taxi_type=green/year={y}") for y in (2018, 2019)}
    store.refresh(reversed(changed), trips_of)
    once = sorted(map(str, store.read_all().collect()))
    store.refresh(changed, trips_of)
    assert sorted(map(str, store.read_all().collect())) == once
    assert set(asked) == set(changed)
    assert os.listdir(f"{store.partials}/taxi_type=green/year=2018") == partials[2018]
    assert os.listdir(f"{store.partials}/taxi_type=green/year=2019") != partials[2019]

    every = latest_trips(spark, sf001)
    for name, report in (("quietest_weekday", quietest_weekday), ("busiest_hours", busiest_hours), ("mean_speed_by_fleet", mean_speed_by_fleet)):
        want = report(every)
        assert sorted(store.read(name).select(want.columns).collect()) == sorted(want.collect())


def test_counts_follow_the_changes_alone(spark, sf001):
    changes = late_files.late_file_changes(spark, sf001)
    assert {r.change for r in changes.select("change").distinct().collect()} == {"added", "withdrawn"}
    for by in (["hour"], ["taxi_type", "year", "month"]):
        before, after = (t.groupBy(*by).agg(F.count(F.lit(1)).alias("trips")) for t in (normalize_trips(spark, sf001), latest_trips(spark, sf001)))
        assert sorted(changed_counts(before, changes, by).collect()) == sorted(after.collect()) != sorted(before.collect())


def test_changes_of_repeated_and_null_rows(spark):
    before = spark.createDataFrame([(1, None)] * 3 + [(2, "a"), (3, "b")], "n int, t string")
    after = spark.createDataFrame([("b", 3), (None, 1), ("c", 2), ("c", 2)], "t string, n int")
    got = {tuple(r) for r in row_changes(before, after).collect()}
    assert got == {("withdrawn", 2, 1, None), ("withdrawn", 1, 2, "a"), ("added", 2, 2, "c")}
    assert row_changes(before, before).isEmpty()
    counts = spark.createDataFrame([(1, 3), (2, 1), (3, 1)], "n int, trips long")
    assert {tuple(r) for r in changed_counts(counts, row_changes(before, after), ["n"]).collect()} == {(1, 1), (2, 2), (3, 1)}


def test_means_do_not_depend_on_the_order(spark):
    rng = random.Random(5)
    values = [rng.uniform(-50, 300) * 10 ** rng.randint(-3, 9) for _ in range(4000)]
    means = set()
    for parts in (1, 3, 8):
        rng.shuffle(values)
        df = spark.createDataFrame([(v,) for v in values], "v double").repartition(parts)
        means.add(df.agg(exact_mean(F.col("v"))).first()[0])
    assert len(means) == 1 and means.pop() == pytest.approx(sum(values) / len(values), rel=1e-12)
    odd = spark.createDataFrame([(1, None), (2, 1e30), (2, 2e30), (2, None), (3, 1.5)], "k int, v double")
    got = dict(odd.groupBy("k").agg(exact_mean(F.col("v"))).collect())
    assert got == {1: None, 2: pytest.approx(1.5e30), 3: 1.5}


def test_copies_that_differ_are_counted(spark):
    left = spark.createDataFrame([("green", 1, None)] * 3 + [("green", 2, "a"), ("yellow", 1, "a")], "fleet string, n int, t string")
    right = spark.createDataFrame([("green", 1, None), ("green", 2, "b"), ("yellow", 1, "a"), ("red", 1, "a")], left.schema)
    got = copy_differences(left, right, ["fleet"], ("left", "right")).collect()
    assert {tuple(r) for r in got} == {("green", 4, 2, 3, 1), ("yellow", 1, 1, 0, 0), ("red", 0, 1, 0, 1)}
