"""Session settings and shared work folders.

Jobs receive a session from their caller. ``configure`` sets only what the jobs rely
on and leaves everything else to the caller's cluster configuration. Work folders
(scratch lakes, stream checkpoints) live under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees them and they outlive an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for a submitted application: times shown in UTC, and adaptive execution
# may coalesce small shuffles and split skewed ones at run time. Trip times are naive
# (timestamp_ntz) throughout, so no computation depends on the session time zone.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def build_session(app_name: str = "cabtrail", master: str | None = None) -> SparkSession:
    """A session for a submitted application; ``spark-submit`` supplies the master."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return configure(b.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a local session gets a fresh local folder. On a cluster that is an
    error: each executor would write to its own disk, and others would miss the rows.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors of {master} share")
        root = tempfile.mkdtemp(prefix="cabtrail-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not yet created)."""
    return f"{checkpoint_root(spark)}/cabtrail-{label}-{uuid.uuid4().hex[:12]}"
