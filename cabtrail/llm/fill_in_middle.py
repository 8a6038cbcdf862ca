"""Documents rearranged so that a model learns to fill in the middle of a text.

A text is cut at two places between words. Its parts get the marks ``<P>`` (prefix),
``<M>`` (middle) and ``<S>`` (suffix), and neighbouring parts change places in the
buffer that holds them: turning two blocks round, one by one and then together, exchanges
them without a copy of the text. The same turns backwards restore the text exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.llm.ragged import parts_by_size
from cabtrail.sources.tables import read_table

MARKS = PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = 3
SWAPPED_BYTES = 1 << 16

_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def turn_round(data: np.ndarray, lo: int, hi: int) -> None:
    """Reverse ``data[lo:hi]`` in place, swapping a bounded part of both ends at a time."""
    while hi - lo > 1:
        n = min((hi - lo) // 2, SWAPPED_BYTES)
        left = data[lo : lo + n].copy()
        data[lo : lo + n] = data[hi - n : hi][::-1]
        data[hi - n : hi] = left[::-1]
        lo, hi = lo + n, hi - n


def exchange(buffer: bytearray, lo: int, middle: int, hi: int) -> None:
    """Let the blocks ``lo:middle`` and ``middle:hi`` change places."""
    data = np.frombuffer(buffer, np.uint8)
    turn_round(data, lo, middle)
    turn_round(data, middle, hi)
    turn_round(data, lo, hi)


def rearranged(text: bytes, first: int, second: int, suffix_first: bool) -> bytearray:
    """Prefix, suffix, middle of a text cut at ``first`` and ``second``; or suffix, prefix, middle."""
    buffer = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    end = first + MARK
    exchange(buffer, end, second + 2 * MARK, len(buffer))
    if suffix_first:
        exchange(buffer, 0, end, len(buffer) - (second - first + MARK))
    return buffer


def restored(output: bytes, form: str) -> bytes:
    """The text that ``rearranged`` was given."""
    if form == "plain":
        return output
    buffer, middle = bytearray(output), output.index(MIDDLE)
    if form == "spm":
        exchange(buffer, 0, output.index(PREFIX), middle)
    suffix = buffer.index(SUFFIX)
    exchange(buffer, suffix, middle, len(buffer))
    for at in (suffix + len(buffer) - middle, suffix, 0):
        del buffer[at : at + MARK]
    return bytes(buffer)


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit ends: a word with the white space before it, or white space at the end."""
    space = _IS_SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(text)) if text else ends


def _characters(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def rearrange(
    docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Rearrange ``percent`` of the documents, and of these ``suffix_first_percent`` with the suffix first.

    Chance and cuts follow from ``seed`` and the id alone, so reruns agree. Returns one row
    per input row: the id, ``n`` (units of the text), ``form`` (``plain``, ``psm`` or
    ``spm``), ``prefix_chars`` and ``middle_chars`` (null if plain) and ``output``, the text
    in its new order. Empty texts, null ones among them, stay plain, as do texts that
    contain a mark. Rows without an id share one draw, and so do rows with the same id.
    Other columns are ignored.
    """
    rows = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))

    def one(key: object, text: bytes) -> tuple[int, str, int | None, int | None, bytes]:
        ends = unit_ends(text)
        digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
        a, b, chance, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
        if not text or chance % 100 >= percent or any(m in text for m in MARKS):
            return len(ends), "plain", None, None, text
        units = len(ends) + 1
        first, second = (int(ends[k - 1]) if k else 0 for k in sorted((a % units, b % units)))
        suffix_first = order % 100 < suffix_first_percent
        output = bytes(rearranged(text, first, second, suffix_first))
        return len(ends), "spm" if suffix_first else "psm", _characters(text[:first]), _characters(text[first:second]), output

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in parts_by_size(batch.column(1)):
                part = batch.slice(lo, hi - lo)
                texts = part.column(1).cast(pa.binary()).to_pylist()
                n, form, prefix, middle, output = zip(*map(one, part.column(0).to_pylist(), texts), strict=True)
                columns = [pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return found.withColumnRenamed("id", id_col)


def restore(rows: DataFrame, restored_col: str = "text") -> DataFrame:
    """Add the original text, rebuilt from ``output`` and ``form`` alone; other columns stay."""
    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in parts_by_size(batch.column(names.index("output"))):
                part = batch.slice(lo, hi - lo)
                outputs = part.column(names.index("output")).cast(pa.binary()).to_pylist()
                texts = map(restored, outputs, part.column(names.index("form")).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*names, restored_col])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(run, f"{schema}, `{restored_col}` string")


def document_arrangements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document as rearranged and as restored."""
    found = restore(rearrange(read_table(spark, tables_dir, "documents")))
    return found.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("text", 256).alias("restored_sha256"),
    )
