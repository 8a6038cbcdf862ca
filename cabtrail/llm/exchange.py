"""Finding keys that occur in more than one place by exchanging compressed fingerprints.

Blocks of rows send their sorted 64-bit keys to owners, one owner for each range of key
values. Gaps between sorted keys are Golomb coded, so a key costs little more than the
bits that tell it from its neighbours. An owner merges what it received, counts each
key over all blocks and answers each message with one value per key, in the order
sent. A key never travels with the rows it came from.
"""

from __future__ import annotations

import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANSWER_SCHEMA = "block long, owner int, answer binary"

BLOCK_BYTES = 8 << 20

_CODED_AT_ONCE = 1 << 17


def encode_sorted(keys: np.ndarray) -> bytes:
    """Golomb code (with a power of two as parameter) of sorted 64-bit keys."""
    parts = []
    for lo in range(0, len(keys), _CODED_AT_ONCE):
        part = keys[lo : lo + _CODED_AT_ONCE]
        gaps = np.diff(part)
        mean = int(part[-1] - part[0]) // max(len(gaps), 1)
        width = max(mean.bit_length() - 1, 0)
        whole = (gaps >> np.uint64(width)).astype(np.int64)
        unary = np.zeros(int(whole.sum()) + len(gaps), np.uint8)
        unary[np.cumsum(whole + 1) - 1] = 1
        bits = np.unpackbits(gaps.astype(">u8").view(np.uint8)).reshape(-1, 64)[:, 64 - width :]
        head, tail = np.packbits(unary).tobytes(), np.packbits(bits).tobytes()
        parts.append(struct.pack("<IQBII", len(part), int(part[0]), width, len(head), len(tail)) + head + tail)
    return b"".join(parts)


def decode_sorted(code: bytes) -> np.ndarray:
    at, parts = 0, []
    while at < len(code):
        n, first, width, head, tail = struct.unpack_from("<IQBII", code, at)
        at += struct.calcsize("<IQBII")
        unary = np.unpackbits(np.frombuffer(code, np.uint8, head, at))
        ends = np.flatnonzero(unary)[: n - 1]
        whole = np.diff(ends, prepend=-1) - 1
        low = np.zeros((n - 1, 64), np.uint8)
        if width:
            low[:, 64 - width :] = np.unpackbits(np.frombuffer(code, np.uint8, tail, at + head), count=(n - 1) * width).reshape(-1, width)
        keys = np.empty(n, np.uint64)
        keys[0] = first
        keys[1:] = (whole.astype(np.uint64) << np.uint64(width)) + np.packbits(low).view(">u8").astype(np.uint64)
        parts.append(np.cumsum(keys, dtype=np.uint64))
        at += head + tail
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def owner_bounds(keys: np.ndarray, owners: int) -> np.ndarray:
    """Where each owner's keys begin among sorted ``keys``; the last entry is their number."""
    firsts = np.array([(i << 64) // owners for i in range(1, owners)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, firsts), [len(keys)]]).astype(np.int64)


def messages(block: int, keys: np.ndarray, counts: np.ndarray, owners: int, dropped_bits: int = 0) -> pa.Table:
    """The messages of one block: its distinct sorted keys and how often it has each (to 255).

    Keys may travel without their last bits where a false match does no harm.
    """
    at = owner_bounds(keys, owners)
    rows = []
    for owner in np.flatnonzero(np.diff(at)):
        part = slice(at[owner], at[owner + 1])
        code = encode_sorted(keys[part] >> np.uint64(dropped_bits))
        rows.append({"block": block, "owner": int(owner), "keys": code, "counts": np.minimum(counts[part], 255).astype(np.uint8).tobytes()})
    return pa.Table.from_pylist(rows, schema=MESSAGE_TYPE)


MESSAGE_TYPE = pa.schema([("block", pa.int64()), ("owner", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
MESSAGE_SCHEMA = "block long, owner int, keys binary, counts binary"


def answers(sent: DataFrame, answer: Callable[[np.ndarray], bytes]) -> DataFrame:
    """Each message's answer: ``answer`` of its keys' counts over all blocks."""

    def run(table: pa.Table) -> pa.Table:
        keys = [decode_sorted(x.as_py()) for x in table["keys"]]
        counts = [np.frombuffer(x.as_py(), np.uint8) for x in table["counts"]]
        every = np.concatenate(keys)
        order = np.argsort(every)
        every = every[order]
        first = np.ones(len(every), bool)
        first[1:] = every[1:] != every[:-1]
        starts = np.flatnonzero(first)
        totals = np.add.reduceat(np.concatenate(counts).astype(np.int64)[order], starts)
        back = np.empty(len(every), np.int64)
        back[order] = totals[np.cumsum(first) - 1]
        cuts = np.cumsum([len(k) for k in keys])[:-1]
        replies = [answer(x) for x in np.split(back, cuts)]
        return pa.table({"block": table["block"], "owner": table["owner"], "answer": pa.array(replies, pa.binary())})

    return sent.groupBy("owner").applyInArrow(run, ANSWER_SCHEMA)


def answered(keys: np.ndarray, owners: int, replies: pa.Table, width: int) -> np.ndarray:
    """One value per key of a block, of ``width`` (1 or 8) bits, from its owners' answers."""
    at = owner_bounds(keys, owners)
    out = np.zeros(len(keys), np.uint8)
    for owner, reply in zip(replies["owner"].to_pylist(), replies["answer"].to_pylist(), strict=True):
        part, values = slice(at[owner], at[owner + 1]), np.frombuffer(reply, np.uint8)
        out[part] = values if width == 8 else np.unpackbits(values, count=part.stop - part.start)
    return out


def text_blocks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """Rows as ``block, id, text``, in blocks of about ``BLOCK_BYTES``, and all texts' bytes."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    block = F.pmod(F.xxhash64(id_col), F.lit(-(-size // BLOCK_BYTES) or 1))
    return docs.select(block.alias("block"), F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")), size


def repeated_bits(counts: np.ndarray) -> bytes:
    """A bitmap of the keys that occur more than once."""
    return np.packbits(counts > 1).tobytes()
