"""Token ids of a corpus as grammar-compressed shards, with random access by document.

Documents are encoded in ascending id order and cut into shards. Within a shard,
frequent pairs of neighbouring symbols are replaced again and again by new symbols
(Re-Pair). A shard is one row of a Parquet table and can be read alone:

``part, shard``       place in the corpus; shards follow each other in this order
``doc_ids``           ids of the documents
``doc_symbols``       int64 position of each document's first symbol, and the end
``doc_tokens``        int64 number of ids before each document in the shard, and in all
``first_rule``        symbols from this number on are rules
``rules``             uint32 pairs: what each rule stands for
``lengths``           uint32 number of ids each rule expands to
``symbols``           uint32 symbols of all documents

Each document ends with an end id, and no rule crosses documents, so the ids of one
document, or a part of them, expand without the rest of the shard.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtrail.llm.ragged import blank_separated, parts_by_size, text_bytes
from cabtrail.llm.token_counts import read_tokenizer
from cabtrail.session import work_dir
from cabtrail.sources.tables import read_table

REMEMBERED_CHUNKS = 800_000
SLOT_BITS = 22

# The library's results take about a kilobyte a string until their ids are taken.
STRINGS_AT_ONCE = 2000
CHUNKS_AT_ONCE = 50_000
END_ID = 0

# Text of one shard.
SHARD_BYTES = 3 << 20

# A rule takes 12 bytes and saves 4 at each place, so it pays from this many places on.
LEAST_PLACES = 4

# How byte-level vocabularies split a text, and the character by which they spell each
# byte: its own where it is visible, else one of those from 256 on.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_OF = {chr(256 + _HIDDEN.index(b) if b in _HIDDEN else b): b for b in range(256)}

SHARD_TYPE = pa.schema(
    [
        ("part", pa.int32()),
        ("shard", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.int64()),
        ("first_rule", pa.int32()),
        *((c, pa.binary()) for c in ("doc_symbols", "doc_tokens", "rules", "lengths", "symbols")),
    ]
)
SHARD_SCHEMA = "part int, shard int, doc_ids array<long>, n_tokens long, first_rule int, " + ", ".join(f"{c} binary" for c in ("doc_symbols", "doc_tokens", "rules", "lengths", "symbols"))


def _ranked_encoding(model: dict) -> tuple[tiktoken.Encoding | None, int]:
    """The vocabulary for an encoder that merges by token number, and the id of a line end.

    It gives the library's ids, and new words much faster, if tokens are numbered in the
    order of their merges; for another vocabulary there is none.
    """
    vocab = model["vocab"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(set(merged)):
        return None, -1
    known = {*merged, *(vocab[c] for c in _BYTE_OF)}
    ranks = {bytes(map(_BYTE_OF.__getitem__, t)): i for t, i in vocab.items() if i in known}
    return tiktoken.Encoding("ranked", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), ranks[b"\n"]


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> CorpusEncoder:
    """The worker's encoder; its remembered chunks serve later tasks too."""
    return CorpusEncoder(tokenizer_json)


class CorpusEncoder:
    """Encodes whole texts as the vocabulary's library does, each distinct chunk once.

    A byte-level vocabulary joins a single blank to the word behind it and never joins
    anything across it. Texts are cut there, and the ids of chunks are remembered by
    fingerprint. Texts with other white space around a blank go to the library whole.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer_json)
        self.first_rule = self.library.get_vocab_size(with_added_tokens=True)
        self.ranks, self.line_end = _ranked_encoding(json.loads(tokenizer_json)["model"])
        special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.apart = re.compile(b"|".join(re.escape(t.encode()) for t in ["\n", *special]))
        # Entry 0 is the end id. Each entry has a fingerprint, and ids from its start on.
        self.prints = np.zeros(1, np.uint64)
        self.odd = np.zeros(1, bool)
        self.ids, self.starts = np.array([END_ID], np.uint32), np.array([0, 1], np.int64)
        self.slots = np.zeros(1 << SLOT_BITS, np.int32)

    def add(self, strings: list[str]) -> int:
        """Encodes strings and keeps their ids; returns the number of the first."""
        first = len(self.starts) - 1
        sizes, ids = [], [self.ids]
        for lo in range(0, len(strings), STRINGS_AT_ONCE):
            found = [e.ids for e in self.library.encode_batch_fast(strings[lo : lo + STRINGS_AT_ONCE], add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes, dtype=np.int64)])
        self.ids = np.concatenate(ids)
        return first

    def add_chunks(self, chunks: list[str]) -> None:
        """As ``add``, with a blank before each chunk, for chunks without white space at
        their ends, line ends or special strings. Line ends part them in one long text."""
        if not self.ranks:
            self.add([f" {c}" for c in chunks])
            return
        ids = self.ranks.encode_to_numpy("".join([f" {c}\n" for c in chunks]))
        ends = np.flatnonzero(ids == self.line_end)
        self.ids = np.concatenate([self.ids, np.delete(ids, ends)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends - np.arange(len(ends))])

    def places(self, prints: np.ndarray) -> Iterator[np.ndarray]:
        """The two slots in which a chunk's number may be."""
        for shift in (64 - SLOT_BITS, 64 - 2 * SLOT_BITS):
            yield (prints >> np.uint64(shift)) & np.uint64((1 << SLOT_BITS) - 1)

    def numbers(self, prints: np.ndarray, raw: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Entry of every chunk; chunks not yet known are encoded with a blank before them."""
        found, missing = np.zeros(len(prints), np.int64), np.arange(len(prints))
        for place in self.places(prints):
            entry = self.slots[place[missing]]
            found[missing] = np.where(self.prints[entry] == prints[missing], entry, 0)
            missing = missing[found[missing] == 0]
        if len(missing):
            new, at, back = np.unique(prints[missing], return_index=True, return_inverse=True)
            at = missing[at]
            data = raw.tobytes()
            chunks = [data[a:b].decode() for a, b in zip(firsts[at].tolist(), ends[at].tolist(), strict=True)]
            edge = np.stack([raw[firsts[at]], raw[ends[at] - 1]])
            odd = ((edge <= 32) | (edge >= 127)).any(axis=0)  # only these may have white space there
            odd[odd] = [chunks[i][0].isspace() or chunks[i][-1].isspace() for i in np.flatnonzero(odd)]
            apart = np.zeros(len(prints), bool)
            apart[np.searchsorted(firsts, [m.start() for m in self.apart.finditer(data)], side="right") - 1] = True
            alone = odd | apart[at]
            order = np.argsort(alone, kind="stable")
            together, first = len(chunks) - int(alone.sum()), len(self.starts) - 1
            for lo in range(0, together, CHUNKS_AT_ONCE):
                self.add_chunks([chunks[i] for i in order[lo : min(lo + CHUNKS_AT_ONCE, together)]])
            self.add([" " + chunks[i] for i in order[together:]])
            self.prints = np.concatenate([self.prints, new[order]])
            self.odd = np.concatenate([self.odd, odd[order]])
            found[missing] = first + np.argsort(order)[back]
        return found

    def remember(self, before: int, after: int) -> None:
        """Keeps entries ``before:after`` for later texts while there is room."""
        if after > REMEMBERED_CHUNKS:
            after = before
        entries = np.arange(before, after)
        for place in self.places(self.prints[before:after]):
            place = place[: len(entries)]
            free = (self.slots[place] == 0) & (entries > 0)
            self.slots[place[free]] = entries[free]
            entries = np.where(self.slots[place] == entries, 0, entries)
        self.starts, self.prints, self.odd = self.starts[: after + 1], self.prints[:after], self.odd[:after]
        self.ids = self.ids[: self.starts[-1]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each with the end id behind it, and where each begins."""
        raw, at = text_bytes(texts)
        before = len(self.prints)
        prints, firsts, ends = blank_separated(raw, at)
        number = self.numbers(prints, raw, firsts, ends)
        after = len(self.prints)
        bounds = np.searchsorted(firsts, at)
        blanks = np.concatenate([[0], np.cumsum(raw == 32)])[at]
        odd = np.concatenate([[0], np.cumsum(self.odd[number])])[bounds]
        regular = (np.diff(blanks) == np.diff(bounds) - 1) & (np.diff(odd) == 0)
        # The first chunk has no blank before it; an odd text is one chunk as a whole.
        data, stops = raw.tobytes(), np.where(regular, ends[np.minimum(bounds[:-1], len(ends) - 1)] if len(ends) else 0, at[1:])
        first = self.add([data[a:b].decode() for a, b in zip(at[:-1].tolist(), stops.tolist(), strict=True)])
        later = np.ones(len(number), bool)
        later[bounds[:-1][regular]] = False
        later &= np.repeat(regular, np.diff(bounds))
        text = np.repeat(np.arange(len(regular)), np.diff(bounds))[later]
        # Every text is its first entry, the chunks behind it, and the end entry.
        sizes = np.bincount(text, minlength=len(regular)) + 2
        last = np.cumsum(sizes) - 1
        entry = np.zeros(int(sizes.sum()), np.int64)
        entry[last - sizes + 1] = first + np.arange(len(regular))
        entry[np.arange(len(text)) + 2 * text + 1] = number[later]
        lengths = np.diff(self.starts)[entry]
        stop = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[entry] - stop + lengths, lengths) + np.arange(lengths.sum())]
        self.remember(before, after)
        return ids, np.concatenate([[0], stop[last]]).astype(np.int64)


def _sorted_pairs(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of symbols of ``bits`` bits as sorted numbers, and where each was."""
    pairs, width = (left.astype(np.uint64) << np.uint64(bits)) | right, len(left).bit_length()
    if 2 * bits + width > 64:
        order = np.argsort(pairs)
        return pairs[order], order
    # Pair and place fit in one number: sorting numbers is much faster than sorting places.
    pairs <<= np.uint64(width)
    pairs |= np.arange(len(left), dtype=np.uint64)
    pairs.sort()
    return pairs >> np.uint64(width), (pairs & np.uint64((1 << width) - 1)).view(np.int64)


def compress(ids: np.ndarray, bounds: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair, until no pair pays for its rule: symbols, where each document begins in them, rules and their lengths.

    A pair of old symbols can only become rarer, as each replacement brings a new symbol. So
    once a pair is too rare its places are left alone until a replacement changes them, and
    a round looks only at places that may still be replaced.
    """
    symbols, rules, lengths = np.append(ids, END_ID).astype(np.uint32), [], np.ones(first_rule, np.uint32)
    after, before = np.arange(1, len(symbols) + 1, dtype=np.int32), np.arange(-1, len(symbols) - 1, dtype=np.int32)
    kept, made = np.ones(len(symbols), bool), first_rule
    open_ = np.append((symbols[:-1] != END_ID) & (symbols[1:] != END_ID), False)
    while len(at := np.flatnonzero(open_)):
        bits = made.bit_length()
        pairs, order = _sorted_pairs(symbols[at], symbols[after[at]], bits)
        edges = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1], [True]]))
        sizes = np.diff(edges)
        often = sizes >= LEAST_PLACES
        kind = np.full(len(at), -1, np.int32)
        kind[order[np.repeat(often, sizes)]] = np.repeat(np.arange(np.count_nonzero(often), dtype=np.int32), sizes[often])
        open_[at[kind < 0]] = False
        known = np.flatnonzero(kind >= 0)
        at, kind, chosen = at[known], kind[known], pairs[edges[:-1][often]]
        # Of equal pairs in a row, which overlap, every second from the left can be replaced.
        touches = after[at[:-1]] == at[1:]
        again = np.flatnonzero(touches & (kind[1:] == kind[:-1])) + 1
        free = np.ones(len(at), bool)
        place = np.arange(len(again))
        row = np.maximum.accumulate(np.where(np.append(True, np.diff(again) != 1)[: len(again)], place, 0))
        free[again[(place - row) % 2 == 0]] = False
        counts = np.bincount(kind[free], minlength=len(chosen))
        often = counts >= LEAST_PLACES
        open_[at[~often[kind]]] = False
        if not often.any():
            break
        # The most frequent first; equally frequent ones in no order that texts could follow.
        weight = np.empty(len(chosen), np.int32)
        weight[np.lexsort((chosen * np.uint64(0x9E3779B97F4A7C15), counts))] = np.arange(1, len(chosen) + 1)
        weight = np.where(free & often[kind], weight[kind], 0)
        # Where pairs overlap, the more frequent one is replaced. Pairs with too few places left
        # wait a round; the most frequent one has all of its places, so each round makes a rule.
        hit = (weight > 0) & (weight > np.append(weight[1:] * touches, 0)) & (weight > np.append(0, weight[:-1] * touches))
        used = np.bincount(kind[hit], minlength=len(chosen)) >= LEAST_PLACES
        hit &= used[kind]
        left, number = at[hit], made + np.cumsum(used) - 1
        right = after[left]
        symbols[left] = number[kind[hit]]
        kept[right] = open_[right] = False
        after[left] = after[right]
        before[after[left]] = left
        open_[left] = symbols[after[left]] != END_ID
        earlier = before[left]
        earlier = earlier[earlier >= 0]
        open_[earlier] = (symbols[earlier] != END_ID) & (symbols[after[earlier]] != END_ID)
        both = np.stack([chosen[used] >> np.uint64(bits), chosen[used] & np.uint64((1 << bits) - 1)], 1).astype(np.uint32)
        rules.append(both)
        made += len(both)
        lengths = np.concatenate([lengths, lengths[both[:, 0]] + lengths[both[:, 1]]])
    kept[-1] = False
    starts = np.append(0, np.cumsum(kept))[bounds]
    table = np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32)
    return symbols[kept], starts, table, lengths[first_rule:]


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that symbols stand for."""
    while len(symbols) and (pair := symbols >= first_rule).any():
        sizes = 1 + pair
        at = np.cumsum(sizes) - sizes
        out = np.empty(int(sizes.sum()), np.uint32)
        out[at] = symbols
        inner = rules[symbols[pair] - first_rule]
        out[at[pair]], out[at[pair] + 1] = inner[:, 0], inner[:, 1]
        symbols = out
    return symbols


def shard_ids(shard: dict) -> np.ndarray:
    """All ids of a shard (a row as a dict). Each rule is expanded once and then copied."""
    symbols, first = np.frombuffer(shard["symbols"], np.uint32), shard["first_rule"]
    rules, lengths = np.frombuffer(shard["rules"], np.uint32).reshape(-1, 2), np.frombuffer(shard["lengths"], np.uint32).astype(np.int64)
    ruled = np.flatnonzero(symbols >= first)
    rule = symbols[ruled] - first
    every = expand(np.arange(first, first + len(rules), dtype=np.uint32), rules, first)
    sizes, begin = np.ones(len(symbols), np.int64), np.arange(len(symbols)) + len(every)
    sizes[ruled], begin[ruled] = lengths[rule], (np.cumsum(lengths) - lengths)[rule]
    stop = np.cumsum(sizes)
    return np.concatenate([every, symbols])[np.repeat(begin - stop + sizes, sizes) + np.arange(sizes.sum())]


def document_ids(shard: dict, i: int, lo: int = 0, hi: int | None = None) -> np.ndarray:
    """Ids ``lo:hi`` of document ``i`` of a shard (a row as a dict), expanding only what they need."""
    starts = np.frombuffer(shard["doc_symbols"], np.int64)
    symbols = np.frombuffer(shard["symbols"], np.uint32)[starts[i] : starts[i + 1]]
    rules, lengths = np.frombuffer(shard["rules"], np.uint32).reshape(-1, 2), np.frombuffer(shard["lengths"], np.uint32)
    first = shard["first_rule"]
    sizes = np.ones(len(symbols), np.int64)
    sizes[symbols >= first] = lengths[symbols[symbols >= first] - first]
    ends = np.cumsum(sizes)
    hi = int(ends[-1]) if hi is None else min(hi, int(ends[-1]))
    a, b = np.searchsorted(ends, lo, side="right"), np.searchsorted(ends, hi, side="left") + 1
    before = int(ends[a - 1]) if a else 0
    return expand(symbols[a:b], rules, first)[lo - before : max(hi, lo) - before]


def write_shards(docs: DataFrame, path: str, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the shards, in ascending id order.

    A null or empty text is only its end id. Rows without an id come first; repeated ids
    are written each, in the order of their texts. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.repartitionByRange("id").sortWithinPartitions("id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, shard = shared_encoder(tokenizer_json), 0
        for batch in batches:
            for lo, hi in parts_by_size(batch.column(1), SHARD_BYTES):
                part = batch.slice(lo, hi - lo)
                # Workers serve many steps, and Arrow keeps what those have freed.
                pa.default_memory_pool().release_unused()
                ids, bounds = encoder.encode(part.column(1))
                symbols, starts, rules, lengths = compress(ids, bounds, encoder.first_rule)
                row = {
                    "part": TaskContext.get().partitionId(),
                    "shard": shard,
                    "doc_ids": part.column(0).to_pylist(),
                    "n_tokens": len(ids),
                    "first_rule": encoder.first_rule,
                    "doc_symbols": starts.tobytes(),
                    "doc_tokens": bounds.tobytes(),
                    "rules": rules.tobytes(),
                    "lengths": lengths.tobytes(),
                    "symbols": symbols.tobytes(),
                }
                shard += 1
                yield pa.RecordBatch.from_pylist([row], schema=SHARD_TYPE)

    rows.mapInArrow(run, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
            bounds = np.frombuffer(shard["doc_tokens"], np.int64)
            raw = memoryview(shard_ids(shard).astype("<u4").tobytes())
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            n = len(sums)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n, shard["part"], np.int32)),
                    pa.array(np.full(n, shard["shard"], np.int32)),
                    pa.array(shard["doc_ids"], pa.int64()),
                    pa.array(bounds[:-1]),
                    pa.array(np.diff(bounds)),
                    pa.array(sums, pa.int64()),
                ],
                ["part", "shard", "id", "inner", "n_tokens", "ids_crc32"],
            )


def read_index(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Read the shards back: per document its id, ``start`` (ids of all documents before
    it), ``n_tokens`` (the end id counted) and ``ids_crc32``, the checksum of its ids as
    little-endian 32-bit integers."""
    shards = spark.read.parquet(path)
    sizes = shards.select("part", "shard", "n_tokens")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    parts = parts.select("part", F.coalesce(F.sum("size").over(earlier.orderBy("part")), F.lit(0)).alias("part_start"))
    inside = F.coalesce(F.sum("n_tokens").over(earlier.partitionBy("part").orderBy("shard")), F.lit(0))
    starts = sizes.select("part", "shard", inside.alias("shard_start")).join(parts, "part")
    rows = shards.mapInArrow(_documents, "part int, shard int, id long, inner long, n_tokens long, ids_crc32 long")
    start = F.col("part_start") + F.col("shard_start") + F.col("inner")
    return rows.join(starts, ["part", "shard"]).select(F.col("id").alias(id_col), start.alias("start"), "n_tokens", "ids_crc32")


def document_token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards and read back where each document lies."""
    path = work_dir(spark, "token-shards")
    write_shards(read_table(spark, tables_dir, "documents"), path, read_tokenizer("byte_bpe_50k.json"))
    return read_index(spark, path)
