"""Mixing sources to target weights: capped water-filling and seeded repetitions.

A mix gives each source a share of the words in proportion to its weight, but no source
may be repeated more than a maximum number of times (epochs). What a capped source
cannot take goes to the others by weight. All steps are DataFrame operations; only
counts per source and per slice of a source are ever gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtrail.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"

# A source's documents are ordered by a seeded hash and summed slice by slice, so that
# even a source with most of the rows is summed by many tasks.
SLICES = 4096


def source_targets(sizes: DataFrame, weights: list[float], total_share: float, max_epochs: float) -> DataFrame:
    """Target of each source by capped water-filling.

    ``sizes`` has one row per source: ``source, source_size``. Sources take the weights
    in order of their names, null last, repeating. The targets sum to ``total_share``
    of all sizes as far as the caps of ``max_epochs * source_size`` allow.

    Raising one water level fills every source at its weight's pace until it is full.
    Sources fill up in the order of cap / weight, so the level is found in one pass
    over the sorted sources: the level at which those not yet full take exactly what
    the full ones leave.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place + 1).cast("int")))
    rows = rows.withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    rows = rows.withColumn("fills_at", F.col("cap") / F.col("weight"))
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(total_share))
    rows = rows.withColumn("level", (total - full_before) / weight_left)
    level = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything)
    target = F.when(level.isNull(), F.col("cap")).otherwise(F.least(F.col("cap"), level * F.col("weight")))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    total_share: float,
    max_epochs: float,
    seed: int = 7,
    whole_documents: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Each source is repeated ``target / source_size`` times. Every document takes part
    in the whole repetitions. For the remaining fraction, documents are taken in a
    seeded order until the target is reached; the last of them counts only with the
    words that still fit, or, with ``whole_documents``, wholly if at least half fits.

    Returns one row per input row: the id, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``passes`` (whole repetitions of this document) and ``taken`` (words
    taken, repetitions counted). Null and empty texts have size 0 and take nothing; a
    null source is a source of its own, after all others. Repeated rows are counted
    each. The same rows and seed give the same mix.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
    draw = F.xxhash64(F.lit(seed), "id")
    rows = rows.withColumn("draw", draw).withColumn("slice", F.pmod(F.shiftright("draw", 20), F.lit(SLICES)))

    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
    targets = source_targets(sizes, weights, total_share, max_epochs)
    slices = _join_source(slices, targets)

    rows = _join_source(rows, slices.drop("slice_size"), "slice")
    within = Window.partitionBy("source", "slice").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("slice_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    rest = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    rows = rows.withColumn("whole", whole).withColumn("fits", _clip(rest - start, F.col("size")))
    if whole_documents:
        rows = rows.withColumn("fits", F.when(2 * F.col("fits") >= F.col("size"), F.col("size")).otherwise(0))
    full = (F.col("size") > 0) & (F.col("fits") == F.col("size"))
    return rows.select(
        F.col("id").alias(id_col),
        "source",
        "size",
        "source_size",
        "target",
        (F.col("whole") + full.cast("long")).alias("passes"),
        (F.col("whole") * F.col("size") + F.col("fits")).alias("taken"),
    )


def _clip(x: Column, most: Column) -> Column:
    return F.greatest(F.lit(0), F.least(x, most))


def _join_source(left: DataFrame, right: DataFrame, *more: str) -> DataFrame:
    """Join on ``source``, where null equals null, and further columns."""
    keys = [F.col("l.source").eqNullSafe(F.col("r.source")), *(F.col(f"l.{c}") == F.col(f"r.{c}") for c in more)]
    on = keys[0]
    for k in keys[1:]:
        on &= k
    kept = [F.col(f"r.{c}") for c in right.columns if c != "source" and c not in more]
    return left.alias("l").join(right.alias("r"), on).select("l.*", *kept)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents by source with weights 3, 1, 2, one and a half corpora in all.

    No source is repeated more than twice.
    """
    return mix_sources(read_table(spark, tables_dir, "documents"), [3, 1, 2], 1.5, 2)
