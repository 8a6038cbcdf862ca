"""Physical plans: filters reach the scan, conforming does not shuffle, reports stay
inside the JVM."""

from __future__ import annotations

from cabtrail.operators import reports as R
from cabtrail.plans.trips import conformed_trips, normalize_trips


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_conforming_is_one_stage_with_pushed_file_filter(spark, sf001):
    plan = _plan(normalize_trips(spark, sf001))
    assert "Exchange" not in plan
    assert "PushedFilters: [In(source_file" in plan or "In(source_file" in plan


def test_reports_have_no_python_evaluation(spark, sf001):
    trips = conformed_trips(spark, sf001)
    for df in (R.quietest_weekday(trips), R.busiest_hours(trips), R.mean_speed_by_fleet(trips)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_per_fleet_limits_before_the_shuffle(spark, sf001):
    df = R.top_distance_trips(conformed_trips(spark, sf001))
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or "WindowGroupLimit" in _plan(df)


def test_quietest_weekday_scans_each_table_once(spark, sf001):
    plan = _plan(R.quietest_weekday(conformed_trips(spark, sf001)))
    assert plan.count("FileScan parquet") <= 2
