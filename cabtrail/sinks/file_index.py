"""An index of a trip lake's data files, to find the trips with some value without a full scan.

For each data file and indexed column, the index stores the range of the values and a Bloom
filter of them. A lookup opens only files whose range and filter admit the value. Both may
admit a file that lacks it, never the other way round, so the result is that of a search
through the whole lake.

Data files are written once, under names that are never used again. So the index only grows:
a lookup first adds the files it doesn't know yet, and passes over entries of files that
reloads or compactions have replaced. Lookups can therefore run side by side, and the index
can be deleted at any time; the next lookup builds it again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtrail.feeds import CONFORMED_COLUMNS, conformed_ddl, conformed_names
from cabtrail.sinks.files import file_system, source_for

# With ten bits a value and four of them set, about 1 % of the values that a file lacks pass.
BITS_A_VALUE = 10
BITS_SET = 4


def _plain(path: Column) -> Column:
    """A path with no empty host part: Spark writes ``file:/x`` in one place and ``file:///x`` in another."""
    return F.regexp_replace(path, "^([^:/]+):///", "$1:/").alias("path")


def _places(value: Column, size: Column) -> Column:
    """The bits of a filter of ``size`` bits that a value sets."""
    return F.array(*[F.pmod(F.xxhash64(value, F.lit(i)), size) for i in range(BITS_SET)])


def file_entries(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index entries of rows that carry their file's ``path``: one for each file and column.

    All columns must have the same type. Each filter is sized by the number of different
    values of its file, and stored as those of its 64-bit words that are not zero.
    """
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    values = rows.select("path", each.alias("own")).select("path", "own.*").distinct()
    number = F.count("value").over(Window.partitionBy("path", "column"))
    size = 64 * F.pow(2, F.ceil(F.log2(F.greatest(number * BITS_A_VALUE / 64, F.lit(1.0)))))
    sized = values.withColumn("size", size.cast("long"))
    # A file without any value keeps its entry, with an empty filter.
    bits = sized.withColumn("place", F.explode_outer(F.when(F.col("value").isNotNull(), _places(F.col("value"), F.col("size")))))
    words = bits.groupBy("path", "column", "size", F.floor(F.col("place") / 64).alias("word")).agg(
        F.min("value").alias("least"), F.max("value").alias("greatest"), F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits")
    )
    set_words = F.collect_list(F.when(F.col("word").isNotNull(), F.struct("word", "bits")))
    return words.groupBy("path", "column", "size").agg(
        F.min("least").alias("least"), F.max("greatest").alias("greatest"), F.map_from_entries(set_words).alias("words")
    )


def may_hold(value: Column) -> Column:
    """Whether the file of an index entry may hold ``value``."""
    places = _places(value, F.col("size"))
    is_set = F.forall(places, lambda p: F.getbit(F.coalesce(F.try_element_at("words", F.floor(p / 64)), F.lit(0).cast("long")), F.pmod(p, F.lit(64)).cast("int")) == 1)
    return value.between(F.col("least"), F.col("greatest")) & is_set


class FileIndex:
    """The index, stored in ``index_root``, of some columns of the lake in ``lake_root``."""

    def __init__(self, spark: SparkSession, lake_root: str, index_root: str, columns: Sequence[str], file_type: str = "parquet"):
        types = {dict(CONFORMED_COLUMNS)[c] for c in columns}
        if len(types) != 1:
            raise ValueError(f"the columns of an index need one type, {', '.join(columns)} have {', '.join(sorted(types)) or 'none'}")
        self.spark, self.columns, self.type = spark, list(columns), types.pop()
        self.lake_root, self.index_root, self.file_type = lake_root.rstrip("/"), index_root.rstrip("/"), file_type

    def _read(self, paths: Sequence[str] | None = None) -> DataFrame:
        reader = self.spark.read.format(source_for(self.file_type)).schema(conformed_ddl()).option("basePath", self.lake_root)
        return reader.load(self.lake_root if paths is None else [unquote(p) for p in paths])

    def _entries(self) -> DataFrame | None:
        fs, path = file_system(self.spark, f"{self.index_root}/_SUCCESS")
        return self.spark.read.parquet(self.index_root) if fs.exists(path) else None

    def _refresh(self) -> DataFrame:
        """Add the data files that the index lacks; returns the entries of those in the lake now.

        The driver holds the files' names, as it does for any scan of the lake.
        """
        now = self.spark.createDataFrame([(p,) for p in self._read().inputFiles()], "path string").select(_plain(F.col("path")))
        entries = self._entries()
        new = None if entries is None else [r.path for r in now.join(entries, "path", "left_anti").collect()]
        if new is None or new:
            rows = self._read(new).select(_plain(F.col("_metadata.file_path")), *self.columns)
            file_entries(rows, self.columns).write.mode("append").parquet(self.index_root)
            entries = self._entries()
        return entries.join(now, "path", "left_semi")

    def files_with(self, value: object) -> list[str]:
        """Data files of the lake as it is now that may hold ``value`` in an indexed column."""
        wanted = F.lit(value).cast(self.type)
        return sorted(r.path for r in self._refresh().where(may_hold(wanted)).select("path").distinct().collect())

    def rows_with(self, value: object) -> DataFrame:
        """All trips with ``value`` in at least one indexed column, each once; none for NULL."""
        paths = self.files_with(value)
        if not paths:
            return self.spark.createDataFrame([], conformed_ddl()).select(*conformed_names())
        wanted = F.lit(value).cast(self.type)
        return self._read(paths).where(reduce(Column.__or__, [F.col(c) == wanted for c in self.columns])).select(*conformed_names())
