"""Retention window laws and audits across feeds sharing a folder."""

from __future__ import annotations

import datetime as dt

import pytest

from cabtrail.feeds import DEFAULT_FEEDS, GREEN, YELLOW
from cabtrail.operators import retention as M


def test_default_window_is_36_months_ending_2020_12():
    months = M.window_months()
    assert len(months) == 36 and months[0] == (2018, 1) and months[-1] == (2020, 12)


def test_window_crosses_year_end():
    assert M.window_months("2020-02", 3) == [(2019, 12), (2020, 1), (2020, 2)]


@pytest.mark.parametrize("n", [0, -1])
def test_empty_window_is_an_error(n):
    with pytest.raises(ValueError):
        M.window_months("2020-12", n)


def test_file_names_are_zero_padded():
    assert GREEN.file_name(2019, 3) == "green_tripdata_2019-03.csv"
    assert YELLOW.file_pattern() == r"^yellow_tripdata_(\d{4})\-(\d{2})\.csv$"


def test_manifest_frame_matches_python_window(spark):
    feeds = M.feeds_frame(spark, DEFAULT_FEEDS)
    got = sorted(tuple(r) for r in M.retention_manifest(feeds, "2020-02", 3).collect())
    want = sorted(
        (f.feed_name, f.taxi_type, y, m, f.file_name(y, m)) for f in DEFAULT_FEEDS for y, m in M.window_months("2020-02", 3)
    )
    assert got == want
    with pytest.raises(ValueError):
        M.retention_manifest(feeds, "2020-02", 0)


def _listing(spark, rows):
    return spark.createDataFrame(
        [(n, "/landing", s, dt.datetime(2021, 1, 1)) for n, s in rows],
        "file_name string, landing_dir string, size_bytes bigint, modified_at timestamp_ntz",
    )


def test_audits_share_one_folder(spark):
    manifest = M.retention_manifest(M.feeds_frame(spark, DEFAULT_FEEDS), "2020-02", 2)
    listing = _listing(
        spark,
        [
            ("green_tripdata_2020-01.csv", 10),
            ("green_tripdata_2020-02.csv", 0),
            ("yellow_tripdata_2020-01.csv", 10),
            ("yellow_tripdata_2020-2.csv", 10),
            ("yellow_tripdata_2020-02.csv.part", 10),
            ("green_tripdata_2019-12.csv", 10),
        ],
    )
    missing = sorted(r.file_name for r in M.missing_files(manifest, listing).collect())
    assert missing == ["yellow_tripdata_2020-02.csv"]
    stale = sorted(r.file_name for r in M.stale_files(listing, manifest).collect())
    assert stale == ["green_tripdata_2019-12.csv", "yellow_tripdata_2020-02.csv.part", "yellow_tripdata_2020-2.csv"]
    status = {r.file_name: r.status for r in M.window_file_status(manifest, listing).collect()}
    assert status == {
        "green_tripdata_2020-01.csv": "landed",
        "green_tripdata_2020-02.csv": "empty",
        "yellow_tripdata_2020-01.csv": "landed",
        "yellow_tripdata_2020-02.csv": "missing",
    }
