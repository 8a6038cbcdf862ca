"""Compaction of a trip lake: fewest files, the same rows, also after it was stopped."""

from __future__ import annotations

import pytest

from cabtrail.plans.trips import normalize_trips
from cabtrail.sinks import compact
from cabtrail.sinks.lake import write_lake
from cabtrail.sources.lake import read_lake


@pytest.fixture(scope="module")
def trips(spark, sf001):
    return normalize_trips(spark, sf001).where("taxi_type = 'green' AND month = 3 AND hour < 12").cache()


def _leaves(spark, root, file_type, most_rows):
    return compact.leaf_plan(compact.data_files(spark, root, file_type), most_rows).collect()


@pytest.mark.parametrize(("file_type", "most_rows"), [("parquet", 1_000_000), ("parquet", 5), ("avro", 5)])
def test_leaves_get_the_fewest_files(spark, trips, scratch, file_type, most_rows):
    root = f"{scratch}/lake"
    appends = 4
    for _ in range(appends):
        write_lake(trips, root, file_type)
    crowded = [r for r in _leaves(spark, root, file_type, most_rows) if r.files > r.fewest]
    assert crowded
    assert compact.compact_lake(spark, root, file_type, most_rows) == len(crowded)
    assert all(r.files == r.fewest for r in _leaves(spark, root, file_type, most_rows))
    assert max(r.rows for r in compact.data_files(spark, root, file_type).collect()) <= most_rows
    rows, want = read_lake(spark, root, file_type), trips
    for _ in range(appends - 1):
        want = want.unionAll(trips)
    assert rows.count() == want.count() and rows.exceptAll(want).isEmpty()
    assert compact.compact_lake(spark, root, file_type, most_rows) == 0


@pytest.mark.parametrize("stopped_at", [0, 1, 4, 7])
def test_a_stopped_compaction_is_finished_by_the_next(spark, trips, scratch, monkeypatch, stopped_at):
    root, moves = f"{scratch}/lake", []
    for _ in range(2):
        write_lake(trips, root)
    file_system = compact.file_system

    class Stopping:
        """The file system, until it fails as if the run had been killed."""

        def __init__(self, fs):
            self.fs = fs

        def rename(self, source, target):
            if len(moves) >= stopped_at:
                raise KeyboardInterrupt
            moves.append(source)
            return self.fs.rename(source, target)

        def __getattr__(self, name):
            return getattr(self.fs, name)

    monkeypatch.setattr(compact, "MOVING_THREADS", 1)
    monkeypatch.setattr(compact, "file_system", lambda spark, path: (Stopping(file_system(spark, path)[0]), file_system(spark, path)[1]))
    with pytest.raises(KeyboardInterrupt):
        compact.compact_lake(spark, root)
    monkeypatch.undo()
    compact.finish_moves(spark, root)
    write_lake(trips, root)  # a later append must not be lost either
    compact.compact_lake(spark, root)
    assert all(r.files == 1 for r in _leaves(spark, root, "parquet", compact.MOST_ROWS))
    rows = read_lake(spark, root)
    assert rows.count() == 3 * trips.count() and rows.exceptAll(trips.unionAll(trips).unionAll(trips)).isEmpty()


def test_an_empty_lake_has_nothing_to_compact(spark, scratch):
    assert compact.compact_lake(spark, f"{scratch}/lake") == 0
