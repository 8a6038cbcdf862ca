"""Writing and reading tables by format name.

Three formats are supported: csv, parquet and avro. Any other name is rejected
before anything is read or written. Avro is addressed by its data source class, which
works wherever the Avro module is on the class path, even without the short name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.operators.spec import SpecColumn, apply_spec

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# Format names the readers and writers accept, and the Spark source each maps to.
FORMATS = {"csv": "csv", "parquet": "parquet", "avro": AVRO}

# CSV options for text that round-trips exactly: quotes are doubled inside quoted
# fields, white space is kept, and only an unquoted empty field means NULL.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def source_for(file_type: str) -> str:
    """The Spark data source of a format name; other names raise ``ValueError``."""
    key = (file_type or "").strip().lower()
    if key not in FORMATS:
        raise ValueError(f"unsupported file format {file_type!r}: use one of {', '.join(sorted(FORMATS))}")
    return FORMATS[key]


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as its own kind of object."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def _path_exists(spark: SparkSession, path: str) -> bool:
    fs, found = file_system(spark, path)
    return fs.exists(found)


def read_by_format(
    spark: SparkSession,
    path: str,
    file_type: str = "parquet",
    schema: str | None = None,
    spec: Sequence[SpecColumn] | None = None,
    **options: str,
) -> DataFrame:
    """Read a file or folder by format name.

    CSV defaults to a header line and every column as text. A missing path raises
    ``FileNotFoundError`` naming the path. With a ``spec``, only its columns are read,
    computed, typed and renamed; a column that the data lacks raises ``ValueError``.
    """
    source = source_for(file_type)
    if not _path_exists(spark, path):
        raise FileNotFoundError(f"no such path: {path}")
    reader = spark.read.format(source)
    if source == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    reader = reader.options(**options)
    if schema:
        reader = reader.schema(schema)
    df = reader.load(path)
    return apply_spec(df, spec) if spec else df


def write_by_format(
    df: DataFrame,
    path: str,
    file_type: str = "parquet",
    mode: str = "append",
    partition_by: Sequence[str] = (),
    files: int | str | Sequence[str] | None = None,
    spec: Sequence[SpecColumn] | None = None,
    **options: str,
) -> None:
    """Write a frame by format name.

    ``files`` controls output files: an int sets the number of write tasks; a column
    name (or names) hash-partitions on it so each value is written by one task. By
    default, with partition columns, rows are rebalanced on those columns, so each
    folder is written by few tasks while adaptive execution splits oversized ones. A
    ``spec`` is applied first, as on reading.
    """
    source = source_for(file_type)
    if spec:
        df = apply_spec(df, spec)
    if isinstance(files, int):
        df = df.repartition(files)
    elif isinstance(files, str):
        df = df.repartition(F.col(files))
    elif files:
        df = df.repartition(*[F.col(c) for c in files])
    elif partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.format(source).mode(mode)
    if source == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
