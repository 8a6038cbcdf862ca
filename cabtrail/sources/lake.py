"""Reading the trip lake back, in either format.

The reader passes the conformed schema, partition columns included, so Spark neither
samples file footers to infer a schema (thousands of leaf folders at scale) nor drops
one fleet's extra columns: partition values are parsed from folder names with the
declared types, and filters on them prune folders before any file is opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.feeds import LAKE_PARTITION_COLUMNS, conformed_ddl, conformed_names
from cabtrail.sinks.files import source_for


def lake_root(path: str) -> str:
    """The lake that a folder belongs to: the path without its ``column=value`` levels."""
    parts = path.rstrip("/").split("/")
    while parts[-1].partition("=")[0] in LAKE_PARTITION_COLUMNS:
        parts.pop()
    return "/".join(parts)


def read_lake(spark: SparkSession, root: str, file_type: str = "parquet") -> DataFrame:
    """All rows under ``root`` (a whole lake, or a sub-folder such as one fleet-year).

    A sub-folder's rows carry the partition values that its own path names.
    """
    df = spark.read.format(source_for(file_type)).schema(conformed_ddl()).option("basePath", lake_root(root)).load(root)
    return df.select(*conformed_names())


def read_fleet_year(spark: SparkSession, root: str, taxi_type: str, year: int, file_type: str = "parquet") -> DataFrame:
    """Rows of one fleet-year, read from the whole lake with partition pruning."""
    lake = read_lake(spark, root, file_type)
    return lake.where((F.col("taxi_type") == taxi_type) & (F.col("year") == year))


def leaf_files(spark: SparkSession, root: str, file_type: str = "parquet") -> DataFrame:
    """Per leaf folder: rows and data files, from the files' own metadata column."""
    df = spark.read.format(source_for(file_type)).schema(conformed_ddl()).load(root)
    cols = list(LAKE_PARTITION_COLUMNS)
    return df.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct(F.col("_metadata.file_path")).cast("int").alias("files"),
    )
