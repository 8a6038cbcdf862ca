"""Versions of the trip lake, whose Parquet and Avro copies change together.

A load writes its rows into folders of its own, and a version is a small file that names,
for each fleet-year, the load that holds it::

    <root>/parquet/load=<id>/taxi_type=…/year=…/month=…/
    <root>/avro/load=<id>/taxi_type=…/year=…/month=…/
    <root>/versions/00000002.json

Readers look only at folders that a version names. The version file is put in place by one
rename after both copies are complete, so a publish that fails at any point changes
nothing for them. Fleet-years that a publish does not touch are not written again.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.feeds import conformed_ddl, conformed_names
from cabtrail.sinks.files import file_system, source_for
from cabtrail.sinks.lake import write_lake

FILE_TYPES = ("parquet", "avro")
VERSION_PARTITION_COLUMNS = ("taxi_type", "year", "month")


def published_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all versions, oldest first."""
    fs, folder = file_system(spark, f"{root}/versions")
    names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith("_"))


def _version_file(root: str, version: int) -> str:
    return f"{root}/versions/{version:08d}.json"


def _loads(spark: SparkSession, root: str, version: int) -> dict[str, str]:
    """The load that holds each fleet-year folder of a version."""
    fs, path = file_system(spark, _version_file(root, version))
    if not fs.exists(path):
        raise ValueError(f"no version {version} in {root}")
    stream = fs.open(path)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def _commit(spark: SparkSession, root: str, version: int, loads: dict[str, str]) -> None:
    fs, draft = file_system(spark, f"{root}/versions/_{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(loads, indent=1, sort_keys=True).encode()))
    out.close()
    _, path = file_system(spark, _version_file(root, version))
    if fs.exists(path) or not fs.rename(draft, path):
        fs.delete(draft, False)
        raise RuntimeError(f"version {version} of {root} was published by another load meanwhile; publish again")


def _fleet_year_folders(spark: SparkSession, folder: str) -> list[str]:
    fs, pattern = file_system(spark, f"{folder}/taxi_type=*/year=*")
    return ["/".join(s.getPath().toString().split("/")[-2:]) for s in fs.globStatus(pattern) or []]


def publish(
    trips: DataFrame,
    root: str,
    fleet_years: Iterable[tuple[str, int]] | None = None,
    audit: Callable[[DataFrame], None] | None = None,
    partition_by: Sequence[str] = VERSION_PARTITION_COLUMNS,
) -> int:
    """Publish conformed trips as the next version of both copies; returns its number.

    By default the version holds exactly ``trips``. With ``fleet_years``, pairs of fleet and
    pickup year, it holds the version before it with these fleet-years replaced by their
    rows in ``trips``. ``audit`` gets the rows as they are stored, before anything else is
    written, and may raise to stop the publish.

    The Avro copy is written from the stored Parquet rows, so both hold the same rows
    whatever the plan of ``trips`` does when it runs again.
    """
    if tuple(partition_by[:2]) != ("taxi_type", "year"):
        raise ValueError("a version is partitioned by taxi_type and year first")
    spark, root = trips.sparkSession, root.rstrip("/")
    before = (published_versions(spark, root) or [0])[-1]
    kept: dict[str, str] = {}
    if fleet_years is not None:
        pairs = sorted(set(fleet_years))
        replaced = {f"taxi_type={t}/year={y}" for t, y in pairs}
        kept = {f: load for f, load in (_loads(spark, root, before) if before else {}).items() if f not in replaced}
        trips = trips.where(reduce(lambda a, b: a | b, [(F.col("taxi_type") == t) & (F.col("year") == y) for t, y in pairs], F.lit(False)))
    load = uuid.uuid4().hex
    folders = {t: f"{root}/{t}/load={load}" for t in FILE_TYPES}
    try:
        write_lake(trips, folders["parquet"], "parquet", "errorifexists", partition_by=partition_by)
        written = _fleet_year_folders(spark, folders["parquet"])
        stored = _read(spark, root, dict.fromkeys(written, load), "parquet")
        if audit:
            audit(stored)
        write_lake(stored, folders["avro"], "avro", "errorifexists", partition_by=partition_by)
    except BaseException:
        for folder in folders.values():  # Written by this publish, and named by no version.
            fs, path = file_system(spark, folder)
            fs.delete(path, True)
        raise
    _commit(spark, root, before + 1, kept | dict.fromkeys(written, load))
    return before + 1


def _read(spark: SparkSession, root: str, loads: dict[str, str], file_type: str) -> DataFrame:
    if not loads:
        return spark.createDataFrame([], conformed_ddl())
    reader = spark.read.format(source_for(file_type)).schema(f"{conformed_ddl()}, load string").option("basePath", f"{root}/{file_type}")
    paths = [f"{root}/{file_type}/load={load}/{folder}" for folder, load in sorted(loads.items())]
    return reader.load(paths).select(*conformed_names())


def read_version(spark: SparkSession, root: str, version: int | None = None, file_type: str = "parquet") -> DataFrame:
    """All trips of a version, by default the latest, from its Parquet or Avro copy."""
    root = root.rstrip("/")
    if version is None:
        known = published_versions(spark, root)
        if not known:
            raise ValueError(f"nothing is published in {root} yet")
        version = known[-1]
    return _read(spark, root, _loads(spark, root, version), file_type)
