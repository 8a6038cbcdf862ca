"""Removing passages that occur more than once, within a document or across documents.

Every word begins a suffix of its document. Suffixes that agree in their first
``window`` words meet in one node of the corpus' suffix tree at that depth, and a node
with two suffixes or more is a repeat. The tree is cut there and partitioned: a suffix is
known by the fingerprint of its first ``window`` words, and each owner gets the nodes in
one range of fingerprints, a group that fits in memory. Overlapping repeats add up to
maximal ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.llm.exchange import MESSAGE_SCHEMA, answered, answers, messages, repeated_bits, text_blocks
from cabtrail.llm.ragged import parts_by_size, window_fingerprints, within, word_fingerprints
from cabtrail.sources.tables import read_table

WINDOW = 35

# An owner merges about this many bytes' worth of suffixes.
OWNER_BYTES = 16 << 20


def _windows(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all windows, the word each begins with, and the texts' words."""
    prints, firsts, bounds, words = [], [], [np.zeros(1, np.int64)], 0
    for lo, hi in parts_by_size(texts):
        own, at = word_fingerprints(texts.slice(lo, hi - lo))
        first, _ = within(at, size)
        prints.append(window_fingerprints(own, size)[first])
        firsts.append(first + words)
        bounds.append(at[1:] + words)
        words += len(own)
    return np.concatenate(prints), np.concatenate(firsts), np.concatenate(bounds)


def _one(column: pa.ChunkedArray) -> pa.Array:
    whole = column.combine_chunks()
    return whole.chunk(0) if isinstance(whole, pa.ChunkedArray) else whole


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word that lies in a repeated run of ``window`` words.

    All runs are judged on the texts as given: each place of a repeat goes, the first
    one too. Words are parted by white space and compared as they are.

    Returns one row per input row: the id, ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by one space. Null and empty texts have no words; texts
    shorter than a window keep all. Repeated rows repeat each other's passages. Other
    columns are ignored.
    """
    rows, size = text_blocks(docs, id_col, text_col)
    owners = -(-size // OWNER_BYTES) or 1

    def send(table: pa.Table) -> pa.Table:
        prints, _, _ = _windows(_one(table["text"]), window)
        keys, counts = np.unique(prints, return_counts=True)
        return messages(table["block"][0].as_py(), keys, counts, owners)

    def strip(table: pa.Table, replies: pa.Table) -> pa.Table:
        texts = _one(table["text"]) if table.num_rows else pa.array([], pa.string())
        if not len(texts):
            return table.select(["id"]).append_column("n_words", pa.array([], pa.int64())).append_column("n_removed", pa.array([], pa.int64())).append_column("kept", pa.array([], pa.string()))
        prints, firsts, bounds = _windows(texts, window)
        keys, back = np.unique(prints, return_inverse=True)
        repeated = firsts[answered(keys, owners, replies, 1)[back] == 1]
        edges = np.zeros(int(bounds[-1]) + 1, np.int32)
        np.add.at(edges, repeated, 1)
        np.add.at(edges, repeated + window, -1)
        removed = np.cumsum(edges)[:-1] > 0
        totals = np.concatenate([[0], np.cumsum(removed)])[bounds]
        return pa.table(
            {
                "id": table["id"],
                "n_words": pa.array(np.diff(bounds)),
                "n_removed": pa.array(np.diff(totals)),
                "kept": pa.array(_kept(texts, bounds, ~removed), pa.string()),
            }
        )

    sent = rows.groupBy("block").applyInArrow(send, MESSAGE_SCHEMA)
    replies = answers(sent, repeated_bits)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_removed long, kept string"
    return rows.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(strip, schema).withColumnRenamed("id", id_col)


def _kept(texts: pa.Array, bounds: np.ndarray, keep: np.ndarray) -> list[str]:
    """Each text's kept words, joined by one space."""
    found = []
    for i, text in enumerate(texts):
        words = text.as_py().encode().split()
        own = keep[bounds[i] : bounds[i + 1]]
        found.append(b" ".join(words if own.all() else [words[k] for k in np.flatnonzero(own)]).decode())
    return found


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from each document, and a digest of what is left."""
    rows = remove_repeats(read_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
