"""Exact duplicates among whole texts, found by exchanging fingerprints first.

Only fingerprints travel at first: blocks of rows send theirs, sorted and Golomb coded,
to owners, and get back a bitmap of those that occur elsewhere. Only the texts behind
repeated fingerprints are then compared byte by byte, after equal texts of one task
have been merged, so a text with very many copies costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.llm.exchange import answers, encode_sorted, owner_bounds, repeated_bits
from cabtrail.session import work_dir
from cabtrail.sources.tables import read_table

ROWS_PER_BLOCK = 1 << 18
ROWS_PER_OWNER = 1 << 21

_PIECE = "block long, owner int, ids binary, keys binary, counts binary"


def _pack(owners: int):
    """Sorts blocks of (id, fingerprint) rows and cuts them by owner."""

    def pieces(block: int, ids: np.ndarray, prints: np.ndarray) -> dict[str, list]:
        order = np.argsort(prints, kind="stable")
        ids, prints = ids[order], prints[order]
        at = owner_bounds(prints, owners)
        found: dict[str, list] = {c.split(" ")[0]: [] for c in _PIECE.split(", ")}
        for owner in np.flatnonzero(np.diff(at)):
            part = slice(at[owner], at[owner + 1])
            for k, v in zip(found, (block, int(owner), ids[part].tobytes(), encode_sorted(prints[part]), bytes([1]) * (part.stop - part.start)), strict=True):
                found[k].append(v)
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block, held, size = TaskContext.get().partitionId() << 32, [], 0
        kinds = pa.schema([("block", pa.int64()), ("owner", pa.int32()), ("ids", pa.binary()), ("keys", pa.binary()), ("counts", pa.binary())])

        def flush() -> pa.RecordBatch:
            ids, prints = (np.concatenate([h[i] for h in held]) for i in (0, 1))
            return pa.RecordBatch.from_pydict(pieces(block, ids, prints), schema=kinds)

        for batch in batches:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)))
            size += batch.num_rows
            if size >= ROWS_PER_BLOCK:
                yield flush()
                block, held, size = block + 1, [], 0
        if size:
            yield flush()

    return run


def _repeated_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, answer in zip(batch.column(0), batch.column(1), strict=True):
            ids = np.frombuffer(ids.as_py(), np.int64)
            chosen = np.unpackbits(np.frombuffer(answer.as_py(), np.uint8), count=len(ids)).astype(bool)
            yield pa.RecordBatch.from_arrays([pa.array(ids[chosen])], ["id"])


def suspects(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids (long) of the rows whose text's fingerprint occurs in another row."""
    spark = docs.sparkSession
    prints = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("print")).where("id IS NOT NULL")
    owners = max(1, -(-docs.count() // ROWS_PER_OWNER))
    # Written, not cached: answers refer to the blocks as they were sent, whatever is lost.
    folder = work_dir(spark, "fingerprints")
    prints.mapInArrow(_pack(owners), _PIECE).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    replies = answers(pieces.drop("ids"), repeated_bits)
    return pieces.join(replies, ["block", "owner"]).select("ids", "answer").mapInArrow(_repeated_ids, "id long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row, which row of its group of equal texts stays.

    Texts are equal when their bytes are; a null text counts as empty. The row with the
    largest id stays. Returns one row per input row: the id, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``. Repeated ids are rows of their own
    and are kept or dropped together. A row without an id takes no part: it stays,
    alone in its group, with a null ``keep_id``. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    digest = F.sha2(F.col("text"), 256)
    again = rows.join(suspects(docs, id_col, text_col).distinct(), "id", "left_semi")
    groups = (
        again.groupBy("text")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.unhex(digest).alias("digest"), "keep_id", "group_size")
    )
    marked = rows.select("id", F.when(F.col("id").isNotNull(), F.unhex(digest)).alias("digest"), F.unhex(digest).alias("own"))
    joined = marked.join(groups, "digest", "left")
    keep = F.coalesce("keep_id", "id")
    return joined.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(keep == F.col("id"), F.lit(True)).alias("kept"),
        F.lower(F.hex("own")).alias("text_sha256"),
    )


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of exactly equal documents, and which document of each stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
