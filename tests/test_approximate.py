"""Approximate reports against exact answers computed by brute force in DuckDB."""

from __future__ import annotations

import math

from conftest import duck_for

from cabtrail.plans import trip_reports
from cabtrail.plans.trips import TRIPS_CTE

_SPEEDS = TRIPS_CTE + """
SELECT taxi_type, 3600 * trip_distance / epoch(pep_dropoff_datetime - pep_pickup_datetime) AS v FROM t
WHERE epoch(pep_dropoff_datetime - pep_pickup_datetime) <> 0 AND trip_distance IS NOT NULL
"""

_ROUTES = TRIPS_CTE + """
SELECT taxi_type, year, month, count(DISTINCT (PULocationID, DOLocationID)) AS routes FROM t
WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY ALL
"""


def test_speed_quantiles_are_within_rank_bound(spark, sf001):
    speeds: dict[str, list[float]] = {}
    for fleet, v in duck_for(sf001).sql(_SPEEDS).fetchall():
        speeds.setdefault(fleet, []).append(v)
    got = {r.taxi_type: r for r in trip_reports.approx_speed_quantiles_by_fleet(spark, sf001).collect()}
    assert set(got) == set(speeds)
    for fleet, values in speeds.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = getattr(got[fleet], name)
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == value]
            assert ranks, f"{fleet} {name} is not one of the fleet's speeds"
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


def test_distinct_routes_within_five_percent(spark, sf001):
    exact = {(t, y, m): n for t, y, m, n in duck_for(sf001).sql(_ROUTES).fetchall()}
    got = {(r.taxi_type, r.year, r.month): r.routes for r in trip_reports.approx_distinct_routes_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, k
