"""Live views kept current while trip files land.

Each view is a stateful Structured Streaming aggregation over the ingest lake, read as
a Parquet file stream with the conformed schema (partition folders are discovered, new
files are picked up as the ingest publishes them). There is no watermark: late rows of
earlier months update their groups, and the state stays small because it holds one
entry per group (24 hours, or fleets × months), not per trip. The aggregate runs in
complete mode and every micro-batch writes the whole result to a new folder, so a restart
from the checkpoint repeats a result instead of counting twice. Readers take the newest
folder that is complete, and never find the view empty or half written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabtrail.feeds import conformed_ddl, conformed_names
from cabtrail.functions.calendar import elapsed_seconds, speed_per_hour
from cabtrail.operators.reports import rank_within


def lake_stream(spark: SparkSession, lake_root: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.format("parquet").schema(conformed_ddl()).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(lake_root).select(*conformed_names())


def hourly_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("hour").agg(F.count(F.lit(1)).alias("count"))


def monthly_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy("taxi_type", "year", "month").agg(F.count(F.lit(1)).alias("trips"))


def speed_sums(trips: DataFrame) -> DataFrame:
    """Per fleet: running mean of per-trip speed (state: one sum and count per fleet)."""
    secs = elapsed_seconds("pep_pickup_datetime", "pep_dropoff_datetime")
    speed = speed_per_hour("trip_distance", secs)
    return trips.withColumn("_v", speed).groupBy("taxi_type").agg(F.avg("_v").alias("_mean"))


def finish_mean_speed(result: DataFrame) -> DataFrame:
    return result.select("taxi_type", F.round("_mean", 2).alias("average_velocity"))


def finish_busiest_hours(result: DataFrame, k: int = 3) -> DataFrame:
    ranked = rank_within(result, [], [F.col("count").desc(), F.col("hour").asc_nulls_last()], k)
    return ranked.select("hour", F.col("count").alias("trips"))


# Each live view: its aggregation over the trip stream, and how a micro-batch's full
# aggregate becomes the published result.
VIEWS: dict[str, tuple[Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame]]] = {
    "hourly_counts": (hourly_counts, lambda r: r.select("hour", "count")),
    "busiest_hours": (hourly_counts, finish_busiest_hours),
    "mean_speed_by_fleet": (speed_sums, finish_mean_speed),
    "monthly_counts": (monthly_counts, lambda r: r.select("taxi_type", "year", "month", "trips")),
}


# Results of a running view that stay readable: the newest and the one before it.
KEPT_RESULTS = 2


class LiveView:
    """A stateful aggregate over the ingest lake, published to ``result_root``."""

    def __init__(self, spark: SparkSession, view: str, lake_root: str, checkpoint_dir: str, result_root: str):
        if view not in VIEWS:
            raise ValueError(f"unknown live view {view!r}: use one of {', '.join(sorted(VIEWS))}")
        self.spark = spark
        self.view = view
        self.lake_root = lake_root
        self.checkpoint_dir = checkpoint_dir.rstrip("/")
        self.result_root = result_root.rstrip("/")
        self._written: list[str] = []

    def _folder(self, path: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        finish = VIEWS[self.view][1]
        version = f"{self.result_root}/result-{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        finish(batch).coalesce(1).write.parquet(version)
        self._written.append(version)
        # A reader may still be at the last result; those before it, of this run, can go.
        while len(self._written) > KEPT_RESULTS:
            fs, old = self._folder(self._written.pop(0))
            fs.delete(old, True)

    def start(self, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        build = VIEWS[self.view][0]
        # The view may start before the first trips are published.
        fs, lake = self._folder(self.lake_root)
        fs.mkdirs(lake)
        writer = (
            build(lake_stream(self.spark, self.lake_root))
            .writeStream.outputMode("complete")
            .foreachBatch(self._publish)
            .option("checkpointLocation", self.checkpoint_dir)
            .queryName(f"live-{self.view}-{uuid.uuid4().hex[:8]}")
        )
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_available(self) -> None:
        q = self.start(available_now=True)
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"live view {self.view} failed: {q.exception()}")

    def read(self) -> DataFrame:
        """The newest complete result."""
        fs, root = self._folder(self.result_root)
        versions = sorted(s.getPath().getName() for s in fs.listStatus(root)) if fs.exists(root) else []
        for name in reversed(versions):
            if fs.exists(self._folder(f"{self.result_root}/{name}/_SUCCESS")[1]):
                return self.spark.read.parquet(f"{self.result_root}/{name}")
        raise FileNotFoundError(f"live view {self.view} has no result yet in {self.result_root}")
