"""Landed monthly CSV files.

Files of one feed change their column order and set over time, and a multi-file CSV
scan binds columns by position. So files are grouped by header layout, each group is
scanned with its own all-text schema (``enforceSchema=false`` makes Spark verify every
file's header against it, turning a stray layout into an error instead of swapped
values), and the groups are unioned by column name. Each group is one parallel scan
over all its files and their splits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cabtrail.feeds import WRONG_FIELD_COUNT
from cabtrail.sinks.files import CSV_READ_OPTIONS

_MALFORMED_LINE = "_malformed_line"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def read_header_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a file, read through the cluster file system; None if empty.

    Only the first line is read, so the cost does not grow with the file.
    """
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    if line is None:
        return None
    return line.rstrip("\r").lstrip("﻿")


def list_landing(spark: SparkSession, landing_dir: str, with_headers: bool = True) -> DataFrame:
    """Listing of a landing folder: file_name, landing_dir, size_bytes, modified_at,
    header_line.

    Names, sizes and times come from the file system listing (no file is read);
    headers are read one line per file. The listing grows with the number of files,
    not with their size.
    """
    fs, root = _fs(spark, landing_dir)
    rows = []
    for st in fs.listStatus(root):
        if st.isFile():
            name = st.getPath().getName()
            if name.startswith(".") or name.startswith("_"):
                continue
            rows.append((name, landing_dir, int(st.getLen()), int(st.getModificationTime())))
    header = {}
    if with_headers:
        for name, _, size, _ in rows:
            header[name] = read_header_line(spark, f"{landing_dir.rstrip('/')}/{name}") if size > 0 else None
    data = [(n, d, s, m, header.get(n)) for n, d, s, m in rows]
    df = spark.createDataFrame(
        data, "file_name string, landing_dir string, size_bytes bigint, modified_ms bigint, header_line string"
    )
    return df.select(
        "file_name",
        "landing_dir",
        "size_bytes",
        utc_time("modified_ms").alias("modified_at"),
        "header_line",
    )


def utc_time(millis: Column | str) -> Column:
    """Naive UTC time of milliseconds since 1970, whatever the session's time zone."""
    seconds = (F.col(millis) if isinstance(millis, str) else millis).cast("decimal(18,0)") / 1000
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def header_delimiter(header: str) -> str:
    """What separates the names of a header line: a comma, semicolon, tab or bar."""
    return max(",;\t|", key=header.count)


def column_order(headers: Iterable[str]) -> list[str]:
    """Union of header columns: the order of the last layout given, then columns only
    earlier layouts have, in their first order."""
    headers = list(headers)
    out: list[str] = []
    for h in reversed(headers):
        for c in h.split(header_delimiter(h)):
            if c not in out:
                out.append(c)
    return out


def read_landed_csv(
    spark: SparkSession,
    landing_dir: str,
    files: Sequence[tuple[str, str]],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Lines of the given landed files as text, columns bound by header name.

    ``files`` holds (file_name, header_line) pairs. The result has ``source_file`` and
    then ``columns`` (default: the union of all headers, newest layout first); a
    column a file's header lacks is NULL on its lines. Empty fields are NULL. Each file
    is split at its own header's delimiter. The last column, ``wrong_field_count``, is
    true on lines with more or fewer fields than their header.
    """
    if not files:
        raise ValueError("no files to read")
    groups: dict[str, list[str]] = defaultdict(list)
    for name, header in files:
        if header is None:
            continue
        groups[header].append(name)
    if not groups:
        raise ValueError("none of the files has a header line")
    ordered = sorted(groups.items(), key=lambda kv: max(kv[1]))
    cols = list(columns) if columns is not None else column_order(h for h, _ in ordered)
    base = landing_dir.rstrip("/")
    frames = []
    for header, names in ordered:
        delimiter = header_delimiter(header)
        present = header.split(delimiter)
        schema = StructType([StructField(c, StringType(), True) for c in [*present, _MALFORMED_LINE]])
        df = (
            spark.read.options(**CSV_READ_OPTIONS)
            .option("enforceSchema", "false")
            .option("sep", delimiter)
            .option("columnNameOfCorruptRecord", _MALFORMED_LINE)
            .option("columnPruning", "false")  # Fields can only be counted where all are parsed.
            .schema(schema)
            .csv([f"{base}/{n}" for n in sorted(names)])
        )
        frames.append(
            df.select(
                F.col("_metadata.file_name").alias("source_file"),
                *[(F.col(c) if c in present else F.lit(None).cast("string")).alias(c) for c in cols],
                F.col(_MALFORMED_LINE).isNotNull().alias(WRONG_FIELD_COUNT),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
