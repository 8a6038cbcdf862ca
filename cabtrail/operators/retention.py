"""Retention window: which monthly files are expected, which landed, which are stale.

The window is the ``n`` consecutive months ending at an anchor month, inclusive.
Expected file names come from each feed's template. The manifest is built with
``sequence``/``explode`` on the feed table itself, so no join or driver loop is needed,
and audits are anti-joins against the landing listing. Nothing here fetches or
deletes a file.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.feeds import Feed

log = logging.getLogger(__name__)

# The window the feeds keep by default: 36 months ending 2020-12.
DEFAULT_ANCHOR = "2020-12"
DEFAULT_MONTHS = 36


def parse_anchor(anchor: str) -> tuple[int, int]:
    """'YYYY-MM' → (year, month)."""
    try:
        y, m = anchor.split("-")
        year, month = int(y), int(m)
    except ValueError as e:
        raise ValueError(f"anchor month must be 'YYYY-MM', got {anchor!r}") from e
    if not 1 <= month <= 12:
        raise ValueError(f"anchor month out of range: {anchor!r}")
    return year, month


def window_months(anchor: str = DEFAULT_ANCHOR, months: int = DEFAULT_MONTHS) -> list[tuple[int, int]]:
    """The ``months`` consecutive (year, month) pairs ending at ``anchor``, oldest first."""
    if months < 1:
        raise ValueError(f"the retention window needs at least one month, got {months}")
    year, month = parse_anchor(anchor)
    end = year * 12 + (month - 1)
    return [(i // 12, i % 12 + 1) for i in range(end - months + 1, end + 1)]


def window_file_names(feed: Feed, anchor: str = DEFAULT_ANCHOR, months: int = DEFAULT_MONTHS) -> list[str]:
    """The feed's expected file names in the window (bounded by ``months``)."""
    return [feed.file_name(y, m) for y, m in window_months(anchor, months)]


def fill_template(template: Column, year: Column, month: Column) -> Column:
    """File name from a template: YEAR → 4-digit year, MONTH → zero-padded month."""
    y = F.lpad(year.cast("string"), 4, "0")
    m = F.lpad(month.cast("string"), 2, "0")
    return F.replace(F.replace(template, F.lit("YEAR"), y), F.lit("MONTH"), m)


def retention_manifest(feed_specs: DataFrame, anchor: str = DEFAULT_ANCHOR, months: int = DEFAULT_MONTHS) -> DataFrame:
    """One row per feed and window month: feed_name, taxi_type, year, month, file_name."""
    if months < 1:
        raise ValueError(f"the retention window needs at least one month, got {months}")
    year, month = parse_anchor(anchor)
    last = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    first = F.add_months(last, 1 - months)
    m = F.col("_m")
    return (
        feed_specs.select(
            "feed_name",
            "taxi_type",
            "file_template",
            F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("_m"),
        )
        .select(
            "feed_name",
            "taxi_type",
            F.year(m).cast("int").alias("year"),
            F.month(m).cast("int").alias("month"),
            fill_template(F.col("file_template"), F.year(m), F.month(m)).alias("file_name"),
        )
    )


def feeds_frame(spark: SparkSession, feeds: list[Feed] | tuple[Feed, ...]) -> DataFrame:
    """A feed table built from feed descriptions (for callers without a feed_specs table)."""
    return spark.createDataFrame(
        [(f.feed_name, f.taxi_type, f.remote_dir, f.landing_dir, f.file_template, f.time_prefix) for f in feeds],
        "feed_name string, taxi_type string, remote_dir string, landing_dir string, "
        "file_template string, time_prefix string",
    )


def missing_files(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Expected files absent from the listing. Presence is by exact name only."""
    return (
        manifest.join(landed.select("file_name"), "file_name", "left_anti")
        .select("feed_name", "file_name", "year", "month")
    )


def stale_files(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Landed files in no feed's window. The manifest should cover all feeds that share
    the folder, so one fleet's files are never stale for another. Reports only."""
    return (
        landed.join(manifest.select("file_name").distinct(), "file_name", "left_anti")
        .select("file_name", "size_bytes", F.col("modified_at").cast("timestamp_ntz").alias("modified_at"))
    )


def window_file_status(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Every expected file with status 'landed', 'empty' (zero bytes) or 'missing'."""
    listing = landed.select("file_name", "size_bytes", F.col("modified_at").cast("timestamp_ntz").alias("modified_at"))
    joined = manifest.join(listing, "file_name", "left")
    status = (
        F.when(F.col("size_bytes").isNull(), F.lit("missing"))
        .when(F.col("size_bytes") > 0, F.lit("landed"))
        .otherwise(F.lit("empty"))
    )
    return joined.select("feed_name", "file_name", status.alias("status"), "size_bytes", "modified_at")


def log_missing(missing: DataFrame) -> list[str]:
    """Log each missing file and return the names.

    The missing set is a subset of the manifest, so it is bounded by feeds × months.
    """
    names = sorted(r.file_name for r in missing.select("file_name").collect())
    for n in names:
        log.warning("expected file has not landed: %s", n)
    return names
