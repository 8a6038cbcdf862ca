"""Data-quality views of the raw lines: rejects, per-file accounting, duplicates,
typing failures and flag decoding.

Counts are conditional aggregates in a single pass with map-side combining. Exact
duplicate detection must compare whole lines, so it shuffles on the full line; every
other count here shuffles one partial row per group and task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabtrail.feeds import WRONG_FIELD_COUNT, Feed
from cabtrail.functions.casts import decode_flag, fails_typing
from cabtrail.operators.conform import type_lines
from cabtrail.sources.tables import raw_field_columns


def _unparseable() -> F.Column:
    return F.col("pep_pickup_datetime").isNull()


def _wrong_year() -> F.Column:
    return F.col("pep_pickup_datetime").isNotNull() & (F.year("pep_pickup_datetime") != F.col("source_year"))


def _with_field_check(lines: DataFrame) -> DataFrame:
    """Lines with ``wrong_field_count``: false where the reader has not compared fields."""
    return lines if WRONG_FIELD_COUNT in lines.columns else lines.withColumn(WRONG_FIELD_COUNT, F.lit(False))


def rejected_lines(window_lines: DataFrame, feed: Feed) -> DataFrame:
    """Window lines that conforming drops, with the reason.

    ``window_lines`` are tagged lines of one feed (see ``conform.window_lines``). The
    reason is the first that holds: 'wrong_field_count' for more or fewer fields than the
    header, 'unparseable_pickup' when the pickup does not type, 'wrong_year'.
    """
    raw_pickup = feed.raw_time_column("pickup_datetime")
    lines = _with_field_check(window_lines).withColumn("raw_pickup", F.col(raw_pickup))
    typed = type_lines(lines, feed, keep=("source_file", "raw_pickup", WRONG_FIELD_COUNT))
    rejected = typed.where(F.col(WRONG_FIELD_COUNT) | _unparseable() | _wrong_year())
    return rejected.select(
        "taxi_type",
        "source_file",
        "source_year",
        "raw_pickup",
        F.year("pep_pickup_datetime").cast("int").alias("pickup_year"),
        F.when(F.col(WRONG_FIELD_COUNT), F.lit("wrong_field_count"))
        .when(_unparseable(), F.lit("unparseable_pickup"))
        .otherwise(F.lit("wrong_year"))
        .alias("reason"),
    )


def line_counts(lines: DataFrame, key: Sequence[str] = ("taxi_type", "source_file")) -> DataFrame:
    """Per file: lines and distinct lines (every field equal, NULL equal to NULL).

    Lines are first counted per whole line, then per file, so the file-level step only
    sees one row per distinct line.
    """
    fields = raw_field_columns(lines)
    per_line = lines.groupBy(*key, *fields).agg(F.count(F.lit(1)).alias("_n"))
    return per_line.groupBy(*key).agg(
        F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("distinct_lines")
    )


def exact_duplicate_lines(lines: DataFrame) -> DataFrame:
    counts = line_counts(lines)
    return counts.select(
        "taxi_type",
        "source_file",
        "lines",
        "distinct_lines",
        (F.col("lines") - F.col("distinct_lines")).alias("extra_copies"),
    )


def file_quality(window_lines: DataFrame, feed: Feed) -> DataFrame:
    """Per window file: lines read, kept, rejected by reason, filed under another
    month, and repeated.

    Equal lines type equally, so the outcome of each distinct line is computed once
    and weighted by its number of copies: one shuffle on the whole line, then a small
    one per file.
    """
    fields = raw_field_columns(window_lines)
    per_line = window_lines.groupBy("taxi_type", "source_file", "source_year", "source_month", *fields).agg(
        F.count(F.lit(1)).alias("_n")
    )
    typed = type_lines(per_line, feed, keep=("source_file", "_n"))
    kept = F.col("pep_pickup_datetime").isNotNull() & (F.year("pep_pickup_datetime") == F.col("source_year"))
    other_month = kept & (F.month("pep_pickup_datetime") != F.col("source_month"))
    n = F.col("_n")

    def weighted(cond: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    return typed.groupBy("taxi_type", "source_file").agg(
        F.sum(n).cast("bigint").alias("lines"),
        weighted(kept).alias("kept"),
        weighted(_unparseable()).alias("unparseable_pickup"),
        weighted(_wrong_year()).alias("wrong_year"),
        weighted(other_month).alias("other_month"),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("repeated_lines"),
    )


def file_outcomes(window_lines: DataFrame, feed: Feed) -> DataFrame:
    """Per window file: lines, kept, unparseable_pickup and wrong_year, in one pass
    with map-side combining (no whole-line shuffle). A line with a wrong number of fields
    counts in ``lines`` only."""
    typed = type_lines(_with_field_check(window_lines), feed, keep=("source_file", WRONG_FIELD_COUNT))
    whole = ~F.col(WRONG_FIELD_COUNT)
    kept = whole & F.col("pep_pickup_datetime").isNotNull() & (F.year("pep_pickup_datetime") == F.col("source_year"))
    return typed.groupBy("taxi_type", "source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(kept, 1)).alias("kept"),
        F.count(F.when(whole & _unparseable(), 1)).alias("unparseable_pickup"),
        F.count(F.when(whole & _wrong_year(), 1)).alias("wrong_year"),
    )


def cast_failures(window_lines: DataFrame, taxi_type: str, spec: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Per declared column: empty fields and text that typing turns into NULL.

    ``spec`` holds (source_name, column_name, target_type) triples. All columns are
    counted in one aggregation pass and the single result row is unpivoted, so the
    cost is one scan whatever the number of columns. A column the lines lack counts
    as empty on every line.
    """
    spec = list(spec)
    present = set(window_lines.columns)
    aggs = []
    for i, (source, _, target) in enumerate(spec):
        if source in present:
            aggs.append(F.count(F.when(F.col(source).isNull(), 1)).alias(f"e{i}"))
            aggs.append(F.count(F.when(fails_typing(source, target), 1)).alias(f"f{i}"))
        else:
            aggs.append(F.count(F.lit(1)).alias(f"e{i}"))
            aggs.append(F.lit(0).cast("bigint").alias(f"f{i}"))
    if not spec:
        raise ValueError("the column spec is empty")
    one = window_lines.agg(*aggs)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.col(f"e{i}").cast("bigint").alias("empty_values"),
                    F.col(f"f{i}").cast("bigint").alias("invalid_values"),
                )
                for i, (_, column, _) in enumerate(spec)
            ]
        )
    ).alias("_c")
    return one.select(stack).select(F.lit(taxi_type).alias("taxi_type"), "_c.*")


def flag_decode_profile(window_lines: DataFrame, flag: str = "store_and_fwd_flag") -> DataFrame:
    return (
        window_lines.groupBy("taxi_type", F.col(flag).alias("raw_flag"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("taxi_type", "raw_flag", decode_flag("raw_flag").alias("decoded"), "lines")
    )
