"""Joining the small data files that appends leave in the leaf folders of a trip lake.

Each append adds a file to every leaf folder it has rows for. Compaction writes the rows
of a leaf into as few files as its number of rows allows, in a folder beside the lake, and
then lets that folder take the leaf's place. Leaves that already have the fewest files are
not read again.

A compaction that stops midway loses and doubles nothing. A leaf is moved aside and its
new folder moved in; if a run stops between the two moves, ``finish_moves`` or the next
compaction makes the second one. Appends must wait while a compaction runs: what they add
to a leaf after it was read would be moved aside with it, to ``_replaced``, where the
lake's owner can remove old leaves.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtrail.feeds import LAKE_PARTITION_COLUMNS, conformed_ddl, conformed_names
from cabtrail.session import work_dir
from cabtrail.sinks.files import file_system, source_for
from cabtrail.sinks.lake import many_writers

MOST_ROWS = 1_000_000
MOVING_THREADS = 16

LEAF = list(LAKE_PARTITION_COLUMNS)


def data_files(spark: SparkSession, root: str, file_type: str = "parquet") -> DataFrame:
    """Each data file of the lake as it is now: its leaf's partition values, ``path`` and ``rows``.

    The listing is stored, so that using it again doesn't open every file again.
    """
    lake = spark.read.format(source_for(file_type)).schema(conformed_ddl()).load(root)
    listing = work_dir(spark, "data-files")
    lake.groupBy(*LEAF, F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("rows")).write.parquet(listing)
    return spark.read.parquet(listing)


def leaf_plan(files: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """Each leaf: its ``trips``, its ``files`` now, and the ``fewest`` files that hold them."""
    leaves = files.groupBy(*LEAF).agg(F.sum("rows").alias("trips"), F.count(F.lit(1)).cast("int").alias("files"))
    return leaves.withColumn("fewest", F.ceil(F.col("trips") / most_rows).cast("int"))


def _numbered_files(rows: DataFrame, files: DataFrame, most_rows: int) -> DataFrame:
    """Rows of leaves that need several files, with ``_file``, the number of the new file within the leaf.

    A row's place is the number of rows in the files before its own, and its place in its own
    file; so rows are only ever ordered within one old file.
    """
    before = F.sum("rows").over(Window.partitionBy(*LEAF).orderBy("path").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("path", F.coalesce(before, F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_path").orderBy(F.monotonically_increasing_id()))
    placed = rows.join(starts, rows["_path"] == starts["path"])
    return placed.withColumn("_file", F.floor((F.col("_before") + own - 1) / most_rows))


def compact_lake(spark: SparkSession, root: str, file_type: str = "parquet", most_rows: int = MOST_ROWS, files: DataFrame | None = None) -> int:
    """Give every leaf the fewest files of at most ``most_rows`` rows; returns the leaves rewritten.

    ``files`` is the lake's ``data_files``, where the caller has them already.
    """
    root = root.rstrip("/")
    if finish_moves(spark, root):
        files = None
    if not _folders(spark, f"{root}/taxi_type=*"):
        return 0
    files = data_files(spark, root, file_type) if files is None else files
    crowded = leaf_plan(files, most_rows).where("files > fewest")
    lake = spark.read.format(source_for(file_type)).schema(conformed_ddl()).load(root)

    def rows_of(leaves: DataFrame) -> DataFrame:  # At most one row for each folder of the lake is sent to all tasks.
        return lake.withColumn("_path", F.col("_metadata.file_path")).join(F.broadcast(leaves.select(*LEAF)), LEAF, "left_semi")

    # Most leaves fit one file. Their rows need no place, and so no join with the files, which can be many.
    numbered = rows_of(crowded.where("fewest = 1")).select(*conformed_names(), F.lit(0).cast("long").alias("_file"))
    large = crowded.where("fewest > 1")
    if not large.isEmpty():
        numbered = numbered.unionAll(_numbered_files(rows_of(large), files, most_rows).select(*conformed_names(), "_file"))
    numbered = numbered.repartition(*LEAF, "_file").select(*conformed_names())
    return replace_leaves(numbered, root, file_type, most_rows)


def replace_leaves(rows: DataFrame, root: str, file_type: str = "parquet", most_rows: int = MOST_ROWS) -> int:
    """Let ``rows`` take the place of all leaves that they have rows for; returns their number.

    The rows are written as they are partitioned, beside the lake, and moved in when complete.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex
    with many_writers(spark):
        rows.write.format(source_for(file_type)).option("maxRecordsPerFile", most_rows).partitionBy(*LEAF).save(f"{root}/_compacted/{run}")
    return _put_in_place(spark, root, run)


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    fs, path = file_system(spark, pattern)
    return [s.getPath().toString() for s in fs.globStatus(path) or []]


def _put_in_place(spark: SparkSession, root: str, run: str, stopped: bool = False) -> int:
    """Move the new leaves of a compaction in; if it was ``stopped``, only those whose old leaf was moved aside."""
    staged = f"{root}/_compacted/{run}"
    leaves = ["/".join(f.split("/")[-len(LEAF) :]) for f in _folders(spark, staged + "/*=*" * len(LEAF))]

    fs, path = file_system(spark, root)[0], spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def move(leaf: str) -> int:
        place, old = path(f"{root}/{leaf}"), path(f"{root}/_replaced/{run}/{leaf}")
        if stopped:
            if fs.exists(place) or not fs.exists(old):
                return 0
        else:
            fs.mkdirs(old.getParent())
            if not fs.rename(place, old):
                raise OSError(f"could not set {place} aside")
        if not fs.rename(path(f"{staged}/{leaf}"), place):
            raise OSError(f"could not put {staged}/{leaf} in place")
        return 1

    with ThreadPoolExecutor(MOVING_THREADS) as pool:
        return sum(pool.map(move, leaves))


def finish_moves(spark: SparkSession, root: str) -> int:
    """Complete the moves that stopped compactions left half done; returns their number.

    Leaves that were still in place stay as they are: they may have got more rows since.
    """
    root = root.rstrip("/")
    return sum(_put_in_place(spark, root, run.split("/")[-2], stopped=True) for run in _folders(spark, f"{root}/_compacted/*/_SUCCESS"))
