"""Training sequences that never cross documents and need no padding.

A document's tokens are cut into pieces whose lengths are powers of two: as many of the
longest length as fit, then one for each binary digit of the rest. Every piece is a
sequence of its own. Sequences of equal length lie together in one folder of a Parquet
table, so that a batch takes equally long ones from one folder:

``length``        number of ids (the folder)
``sequence_id``   number of the sequence, unique in the table
``doc_id``        the document that all of its ids come from
``start``         ids of the document before this piece
``doc_tokens``    ids of the whole document, its end id included
``ids``           the ids, as little-endian unsigned 32-bit integers
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.llm.ragged import parts_by_size
from cabtrail.llm.token_counts import read_tokenizer
from cabtrail.llm.token_shards import shared_encoder
from cabtrail.session import work_dir
from cabtrail.sources.tables import read_table

LONGEST = 2048
END_ID = 1
SEQUENCES_AT_ONCE = 8192

SEQUENCE_SCHEMA = "length int, sequence_id long, doc_id long, start long, doc_tokens long, ids binary"


def binary_pieces(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of all pieces, document by document and the long ones first, and each piece's document."""
    sizes = longest >> np.arange(longest.bit_length())
    times = np.concatenate([tokens[:, None] // longest, (tokens[:, None] & sizes[1:]) > 0], axis=1)
    return np.repeat(np.tile(sizes, len(tokens)), times.ravel()), np.repeat(np.arange(len(tokens)), times.sum(axis=1))


def write_sequences(
    docs: DataFrame, path: str, tokenizer_json: str, longest: int = LONGEST, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, end it with ``end_id`` and write its sequences under ``path``.

    ``longest`` must be a power of two. A null or empty text is only its end id, a
    sequence of length 1. Rows without an id and rows with a repeated id are documents of
    their own, which share that id. Other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"the longest sequence must be a power of two, got {longest}")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, number = shared_encoder(tokenizer_json), TaskContext.get().partitionId() << 40
        for batch in batches:
            for lo, hi in parts_by_size(batch.column(1)):
                ids, bounds = encoder.encode(batch.column(1).slice(lo, hi - lo))
                ids[bounds[1:] - 1] = end_id
                tokens = np.diff(bounds)
                lengths, doc = binary_pieces(tokens, longest)
                at = np.append(0, np.cumsum(lengths))
                # The pieces follow each other as their ids do, so they are cut, not copied.
                for a in range(0, len(lengths), SEQUENCES_AT_ONCE):
                    b = min(a + SEQUENCES_AT_ONCE, len(lengths))
                    data = ids[at[a] : at[b]].astype("<u4").tobytes()
                    cuts = (4 * (at[a : b + 1] - at[a])).astype(np.int32)
                    own = doc[a:b]
                    columns = [
                        pa.array(lengths[a:b].astype(np.int32)),
                        pa.array(number + np.arange(b - a)),
                        batch.column(0).take(pa.array(own + lo)),
                        pa.array(at[a:b] - bounds[own]),
                        pa.array(tokens[own]),
                        pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(data)]),
                    ]
                    number += b - a
                    yield pa.RecordBatch.from_arrays(columns, [c.split(" ")[0] for c in SEQUENCE_SCHEMA.split(", ")])

    sequences = rows.mapInArrow(run, SEQUENCE_SCHEMA)
    sequences.write.partitionBy("length").option("compression", "zstd").parquet(path)


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """The written sequences; a filter on ``length`` reads only that folder."""
    return spark.read.schema(SEQUENCE_SCHEMA).parquet(path)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents, and read back where each piece lies and the checksum of its ids."""
    path = work_dir(spark, "sequences")
    write_sequences(read_table(spark, tables_dir, "documents"), path, read_tokenizer("byte_bpe_50k.json"))
    return read_sequences(spark, path).select(
        "doc_id",
        "start",
        F.col("length").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )
