"""The trip lake: conformed trips stored as taxi_type=…/year=…/month=…/day=…/hour=….

Every write carries the full conformed schema (a fleet's missing columns are NULL), so
both fleets share one schema and a reader needs no schema merging.

Write distribution:

- default: rows are rebalanced on the partition columns, so a leaf folder is written
  by one task unless adaptive execution splits an oversized one;
- ``one_file_per_leaf``: rows are hash-partitioned on all partition columns, so every
  leaf is written by exactly one task as one file, while the leaves spread over all
  tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.feeds import LAKE_PARTITION_COLUMNS, conformed_names
from cabtrail.sinks.files import file_system, source_for

OPEN_WRITERS = 32


def _lake_rows(trips: DataFrame) -> DataFrame:
    return trips.select(*conformed_names())


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def open_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let a task write to several folders at once while files are written.

    Otherwise each task sorts its rows by folder first, and a task with a large month spills
    them to disk for that. The rows of a task with more folders than this are still sorted.
    """
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_WRITERS))


def many_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let small shuffles keep many partitions while a lake is written.

    A lake has thousands of leaf files, and each takes its time to open and close
    whatever its size, so few rows are no reason for few tasks. Large shuffles are cut by
    size and do not change.
    """
    return _setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")


@contextmanager
def _held_by_leaf(rows: DataFrame, columns: Sequence[str], one_file_per_leaf: bool = False) -> Iterator[DataFrame]:
    """Rows dealt out and sorted by leaf folder, and kept while several copies are written.

    Each copy is then written as the rows lie, so they are shuffled and sorted once however
    many formats there are. If an executor is lost, its blocks are recomputed from the input.
    """
    # Without this, a large leaf folder of persisted rows would stay in one task.
    adaptive = _setting(rows.sparkSession, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
    with many_writers(rows.sparkSession), adaptive:
        held = _by_leaf(rows, columns, one_file_per_leaf).sortWithinPartitions(*columns).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield held
        finally:
            held.unpersist()


def _by_leaf(rows: DataFrame, columns: Sequence[str], one_file_per_leaf: bool = False) -> DataFrame:
    return rows.repartition(*[F.col(c) for c in columns]) if one_file_per_leaf else rows.hint("rebalance", *columns)


def write_lake(
    trips: DataFrame,
    root: str,
    file_type: str = "parquet",
    mode: str = "append",
    one_file_per_leaf: bool = False,
    partition_by: Sequence[str] = LAKE_PARTITION_COLUMNS,
) -> None:
    """Append (or write with ``mode``) conformed trips under ``root``."""
    cols = list(partition_by)
    rows = _by_leaf(_lake_rows(trips), cols, one_file_per_leaf)
    with many_writers(trips.sparkSession), open_writers(trips.sparkSession):
        rows.write.format(source_for(file_type)).mode(mode).partitionBy(*cols).save(root)


# The levels of the lake inside a fleet-year.
_INNER_COLUMNS = [c for c in LAKE_PARTITION_COLUMNS if c not in ("taxi_type", "year")]


def _fleet_year_rows(trips: DataFrame, taxi_type: str, year: int) -> DataFrame:
    return _lake_rows(trips).where((F.col("taxi_type") == taxi_type) & (F.col("year") == year)).drop("taxi_type", "year")


def replace_fleet_year(trips: DataFrame, root: str, taxi_type: str, year: int, file_type: str = "parquet") -> None:
    """Replace the whole taxi_type=…/year=… subtree with ``trips`` (all of that fleet-year).

    The new rows are written beside the lake first, in a folder that readers pass over,
    and take the fleet-year's place only when they are complete. A load that fails
    leaves the old rows as they were. What was replaced is kept under ``_replaced``, for
    the lake's owner to remove. Other fleets and years are not touched. Rows outside the
    fleet-year are rejected, not written.
    """
    rows = _by_leaf(_fleet_year_rows(trips, taxi_type, year), _INNER_COLUMNS)
    with many_writers(trips.sparkSession), open_writers(trips.sparkSession):
        staged = Replacement(rows, root, f"taxi_type={taxi_type}/year={year}", file_type, _INNER_COLUMNS)
    staged.swap_in()


def replace_folder(rows: DataFrame, root: str, folder: str, file_type: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Write ``rows`` beside a table's ``folder``, then let them take its place."""
    Replacement(rows, root, folder, file_type, partition_by).swap_in()


class Replacement:
    """Rows written beside a table, ready to take the place of one of its folders."""

    def __init__(self, rows: DataFrame, root: str, folder: str, file_type: str = "parquet", partition_by: Sequence[str] = ()):
        root = root.rstrip("/")
        version = f"{folder.replace('/', '-')}-{uuid.uuid4().hex[:12]}"
        self.spark = rows.sparkSession
        self.place, self.staged, self.old = f"{root}/{folder}", f"{root}/_staged/{version}", f"{root}/_replaced/{version}"
        rows.write.format(source_for(file_type)).partitionBy(*partition_by).save(self.staged)

    def _move(self, source: str, target: str) -> None:
        fs, place = file_system(self.spark, target)
        fs.mkdirs(place.getParent())
        if not fs.rename(file_system(self.spark, source)[1], place):
            raise OSError(f"could not move {source} to {target}")

    def swap_in(self) -> None:
        fs, place = file_system(self.spark, self.place)
        self.replaces = fs.exists(place)
        if self.replaces:
            self._move(self.place, self.old)
        try:
            self._move(self.staged, self.place)
        except Exception:
            if self.replaces:
                self._move(self.old, self.place)
            raise

    def swap_out(self) -> None:
        """Undo ``swap_in``."""
        self._move(self.place, self.staged)
        if self.replaces:
            self._move(self.old, self.place)


def write_both_formats(
    trips: DataFrame,
    parquet_root: str,
    avro_root: str,
    mode: str = "append",
    one_file_per_leaf: bool = False,
) -> None:
    """Write the same rows to the Parquet and the Avro lake.

    The input is parsed, shuffled and sorted once for both.
    """
    with _held_by_leaf(_lake_rows(trips), LAKE_PARTITION_COLUMNS, one_file_per_leaf) as rows:
        for file_type, root in (("parquet", parquet_root), ("avro", avro_root)):
            rows.write.format(source_for(file_type)).mode(mode).partitionBy(*LAKE_PARTITION_COLUMNS).save(root)


def replace_fleet_year_both(trips: DataFrame, parquet_root: str, avro_root: str, taxi_type: str, year: int) -> None:
    """Replace a fleet-year in both lakes, or in neither if either write fails.

    Both copies are complete before the first one is put in place. A run that is killed
    between the two renames leaves one lake new; where readers must never see that, publish
    through ``sinks.versions``.
    """
    folder = f"taxi_type={taxi_type}/year={year}"
    with _held_by_leaf(_fleet_year_rows(trips, taxi_type, year), _INNER_COLUMNS) as rows:
        parquet = Replacement(rows, parquet_root, folder, "parquet", _INNER_COLUMNS)
        avro = Replacement(rows, avro_root, folder, "avro", _INNER_COLUMNS)
    parquet.swap_in()
    try:
        avro.swap_in()
    except Exception:
        parquet.swap_out()
        raise
