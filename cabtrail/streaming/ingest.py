"""Incremental ingest: each landed trip file is conformed once into its own lake.

A Structured Streaming query watches the landing folder with the ``binaryFile``
source, selecting only path and modification time, so file contents are never read
by the stream itself. Files are taken oldest first, ``max_files`` per micro-batch, and
the source records every file it handed out in the query's checkpoint: a file is
processed once by name, across stops and restarts, even if it is later replaced. A
feed's file outside the retention window is noted under the checkpoint; a later run
whose window covers it loads it before anything else.

Each micro-batch (``foreachBatch``) reads its window files with their own headers,
conforms the lines, and writes them so that a batch retried after a failure neither
loses nor doubles rows:

1. rows are staged under the checkpoint, one file per leaf folder;
2. staged files are moved into the lake under names derived from the batch id, and a
   name that is already there is skipped;
3. a commit marker for the batch id is written last; a batch whose marker exists is
   skipped on retry.

Optionally each batch also appends one quality record per file (lines read, kept,
rejected by reason) by the same rule.
"""

from __future__ import annotations

import logging
import posixpath
import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabtrail.feeds import LAKE_PARTITION_COLUMNS, Feed, conformed_names
from cabtrail.operators.conform import conform, tag_source
from cabtrail.operators.quality import file_outcomes
from cabtrail.operators.retention import DEFAULT_ANCHOR, DEFAULT_MONTHS, window_file_names
from cabtrail.sinks.files import source_for
from cabtrail.sinks.lake import open_writers
from cabtrail.sources.landing import read_header_line, read_landed_csv, utc_time

log = logging.getLogger(__name__)

PUBLISHING_THREADS = 16


def _hpath(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = _hpath(spark, path)
    return p.getFileSystem(conf), p


# Fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def file_arrivals(spark: SparkSession, landing_dir: str, max_files: int = 1) -> DataFrame:
    """Stream of files landing in a folder: path, modificationTime, length.

    ``maxFileAge`` is set far out so that a file arriving with an old timestamp is
    still picked up.
    """
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
        .load(landing_dir)
        .select("path", "modificationTime", "length")
    )


class FileIngest:
    """Conform each landed window file of the feeds into ``lake_root`` exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        feeds: Sequence[Feed],
        landing_dir: str,
        lake_root: str,
        checkpoint_dir: str,
        anchor: str = DEFAULT_ANCHOR,
        months: int = DEFAULT_MONTHS,
        quality_root: str | None = None,
        max_files: int = 1,
        file_type: str = "parquet",
        partition_by: Sequence[str] = LAKE_PARTITION_COLUMNS,
    ):
        self.spark = spark
        self.feeds = list(feeds)
        self.landing_dir = landing_dir.rstrip("/")
        self.lake_root = lake_root.rstrip("/")
        self.checkpoint_dir = checkpoint_dir.rstrip("/")
        self.quality_root = quality_root.rstrip("/") if quality_root else None
        self.max_files = max_files
        self.file_type = file_type
        self.partition_by = list(partition_by)
        self.window = {f.feed_name: set(window_file_names(f, anchor, months)) for f in self.feeds}

    # -- per batch -------------------------------------------------------------------

    def _feed_of(self, name: str) -> Feed | None:
        for f in self.feeds:
            if name in self.window[f.feed_name]:
                return f
        return None

    def _note(self, folder: str, name: str) -> None:
        fs, path = _fs(self.spark, f"{self.checkpoint_dir}/{folder}/{name}")
        fs.create(path, True).close()

    def _noted(self, folder: str) -> set[str]:
        fs, path = _fs(self.spark, f"{self.checkpoint_dir}/{folder}")
        return {s.getPath().getName() for s in fs.listStatus(path)} if fs.exists(path) else set()

    def _publish(self, staged: str, target_root: str, batch: str, tag: str, levels: int = 0) -> int:
        """Move staged data files, so many folders deep, into ``target_root`` under batch-derived names.

        A batch has a file for each leaf folder; many folders are served at a time, as a move is
        little else than waiting for the file system.
        """
        spark = self.spark
        fs, sroot = _fs(spark, staged)
        if not fs.exists(sroot):
            return 0
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path  # Each look at this name asks the JVM for all its parts.
        prefix, folders = sroot.toUri().getPath().rstrip("/"), {}
        # A glob lists names only. Hadoop's recursive listing also asks for each file's owner,
        # for which it starts a process where its native library is missing.
        root = re.sub(r"([\[\]{}*?\\])", r"\\\1", staged)
        for status in fs.globStatus(path(root + "/*" * levels + "/[^_.]*")):
            file = status.getPath().toUri().getPath()
            folders.setdefault(posixpath.dirname(file)[len(prefix) :].strip("/"), []).append(file)

        def move(folder: str) -> int:
            dest_dir = f"{target_root}/{folder}" if folder else target_root
            fs.mkdirs(path(dest_dir))
            moved = 0
            for file in folders[folder]:
                _, dot, ext = posixpath.basename(file).partition(".")
                dest = path(f"{dest_dir}/part-{batch}-{tag}{dot}{ext}")
                if fs.exists(dest):
                    continue
                if not fs.rename(path(f"{staged}/{file[len(prefix) :].strip('/')}"), dest):
                    raise OSError(f"could not publish {file} to {dest_dir}")
                moved += 1
            return moved

        with ThreadPoolExecutor(PUBLISHING_THREADS) as pool:
            return sum(pool.map(move, folders))

    def process_batch(self, arrivals: DataFrame, batch_id: int) -> None:
        # At most max_files rows: the stream hands out that many files per batch.
        rows = arrivals.select("path", F.unix_millis("modificationTime").alias("millis")).collect()
        files = []
        for r in rows:
            name = posixpath.basename(r.path)
            if self._feed_of(name):
                files.append((name, r.path, r.millis))
            elif any(re.match(f.file_pattern(), name) for f in self.feeds):
                log.info("leaving %s for a run whose window covers it", name)
                self._note("left_out", name)
            else:
                log.info("skipping %s: not a file of a configured feed", name)
        self._ingest(files, f"b{batch_id:012d}")

    def load_left_out(self) -> None:
        """Load files that earlier runs left out and this run's window covers."""
        for name in sorted(self._noted("left_out")):
            if self._feed_of(name):
                path = f"{self.landing_dir}/{name}"
                fs, p = _fs(self.spark, path)
                self._ingest([(name, path, fs.getFileStatus(p).getModificationTime())], f"f-{name.split('.')[0]}")

    def _ingest(self, files: list[tuple[str, str, int]], batch: str) -> None:
        """Publish files, given as name, path and landing time, under the name of a batch."""
        spark = self.spark
        fs, marker = _fs(spark, f"{self.checkpoint_dir}/published/{batch}")
        if fs.exists(marker):
            log.info("batch %s already published", batch)
            return
        attempt = f"{self.checkpoint_dir}/staging/{batch}/{uuid.uuid4().hex}"
        by_feed: dict[str, list] = {}
        for file in files:
            by_feed.setdefault(self._feed_of(file[0]).feed_name, []).append(file)
        for feed_name, files in sorted(by_feed.items()):
            feed = next(f for f in self.feeds if f.feed_name == feed_name)
            pairs = [(n, read_header_line(spark, p)) for n, p, _ in files]
            pairs = [(n, h) for n, h in pairs if h is not None]
            if not pairs:
                continue
            lines = tag_source(read_landed_csv(spark, self.landing_dir, pairs), feed)
            if self.quality_root:  # The lines are read twice.
                lines = lines.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                trips = conform(lines, feed, keep=()).select(*conformed_names())
                stage = f"{attempt}/{feed.taxi_type}/lake"
                cols = self.partition_by
                with open_writers(spark):
                    (
                        trips.repartition(*[F.col(c) for c in cols])
                        .write.format(source_for(self.file_type))
                        .partitionBy(*cols)
                        .mode("errorifexists")
                        .save(stage)
                    )
                if self.quality_root:
                    landed = spark.createDataFrame(
                        [(n, m) for n, _, m in files], "source_file string, millis bigint"
                    )
                    record = file_outcomes(lines, feed).join(landed, "source_file").select(
                        "taxi_type",
                        "source_file",
                        utc_time("millis").alias("landed_at"),
                        "lines",
                        "kept",
                        "unparseable_pickup",
                        "wrong_year",
                    )
                    record.coalesce(1).write.mode("errorifexists").parquet(f"{attempt}/{feed.taxi_type}/quality")
            finally:
                if self.quality_root:
                    lines.unpersist()
            self._publish(f"{attempt}/{feed.taxi_type}/lake", self.lake_root, batch, feed.taxi_type, len(self.partition_by))
            if self.quality_root:
                self._publish(f"{attempt}/{feed.taxi_type}/quality", self.quality_root, batch, feed.taxi_type)
        self._note("published", batch)
        sfs, sp = _fs(spark, attempt)
        if sfs.exists(sp):
            sfs.delete(sp, True)

    # -- query -----------------------------------------------------------------------

    def start(self, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        self.load_left_out()
        writer = (
            file_arrivals(self.spark, self.landing_dir, self.max_files)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.checkpoint_dir}/source")
            .queryName(f"ingest-{uuid.uuid4().hex[:8]}")
        )
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_available(self) -> None:
        """Process every file present now, then stop (the checkpoint keeps progress)."""
        q = self.start(available_now=True)
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"ingest query failed: {q.exception()}")
