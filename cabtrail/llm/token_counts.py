"""Token counts of whole texts under a byte-pair vocabulary, by array merging.

Texts are cut at white space into chunks, and each distinct chunk is merged once: its
pre-tokens lie side by side in one ragged numpy array, and in every step each pre-token
applies its own lowest-ranked pair at all places at once. A text's count is the sum
over its chunks, so the common words of a corpus cost one dictionary lookup each.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cabtrail.llm.ragged import parts_by_size
from cabtrail.sources.tables import read_table

REMEMBERED_CHUNKS = 400_000

COUNTS_SCHEMA = "n_bytes long, n_tokens long, over_limit boolean"


class PairMerger:
    """Counts the symbols that remain of each pre-token after all merges."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        size = np.uint64(len(self.vocab))
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        left = np.array([self.vocab[a] for a, _ in merges], np.uint64)
        right = np.array([self.vocab[b] for _, b in merges], np.uint64)
        made = np.array([self.vocab[a + b] for a, b in merges], np.int64)
        keys = left * size + right
        order = np.argsort(keys, kind="stable")
        self.size, self.keys, self.ranks, self.made = size, keys[order], order, made

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair; pairs without a merge rank behind all others."""
        k = a.astype(np.uint64) * self.size + b.astype(np.uint64)
        at = np.minimum(np.searchsorted(self.keys, k), len(self.keys) - 1)
        return np.where(self.keys[at] == k, self.ranks[at], len(self.keys))

    def symbols(self, pretoken: str) -> list[int]:
        ids = [self.vocab.get(c, -1) for c in pretoken[:-1]]
        ids.append(self.vocab.get(pretoken[-1] + self.suffix, -1))
        return [i for i in ids if i >= 0]

    def counts(self, pretokens: list[str]) -> np.ndarray:
        parts = [self.symbols(p) for p in pretokens]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        flat = np.fromiter((i for p in parts for i in p), np.int64, int(sizes.sum()))
        result, none = sizes.copy(), len(self.keys)
        word = np.repeat(np.arange(len(parts)), sizes)
        while len(flat) > 1:
            ranks = np.where(word[1:] == word[:-1], self.rank(flat[:-1], flat[1:]), none)
            lowest = np.full(len(parts), none)
            np.minimum.at(lowest, word[:-1], ranks)
            chosen = (ranks < none) & (ranks == lowest[word[:-1]])
            if not chosen.any():
                break
            # Of overlapping places ("aaa"), every second one from the left merges.
            at = np.flatnonzero(chosen)
            run_start = np.ones(len(at), bool)
            run_start[1:] = at[1:] != at[:-1] + 1
            first = np.maximum.accumulate(np.where(run_start, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - first) % 2 == 0]
            flat[at] = self.made[ranks[at]]
            keep = np.ones(len(flat), bool)
            keep[at + 1] = False
            np.subtract.at(result, word[at], 1)
            keep &= lowest[word] < none  # finished pre-tokens leave the arrays
            flat, word = flat[keep], word[keep]
        return result


class TokenCounter:
    """Counts the tokens of texts as the vocabulary file's own library does."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        library = Tokenizer.from_str(tokenizer_json)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.merger = PairMerger(spec)
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, added))) if added else None
        self.known: dict[bytes, int] = {}

    def pretokens(self, chunk: str) -> tuple[int, list[str]]:
        """The number of special tokens in a chunk, and the pre-tokens around them."""
        parts = self.special.split(chunk) if self.special else [chunk]
        found = []
        for part in filter(None, parts):
            part = self.normalizer.normalize_str(part) if self.normalizer else part
            found += [p for p, _ in self.pre_tokenizer.pre_tokenize_str(part) if p]
        return len(parts) - 1, found

    def learn(self, chunks: list[bytes]) -> None:
        special, words, owner = np.zeros(len(chunks), np.int64), [], []
        for i, chunk in enumerate(chunks):
            special[i], found = self.pretokens(chunk.decode())
            words += found
            owner += [i] * len(found)
        np.add.at(special, np.array(owner, np.int64), self.merger.counts(words))
        self.known.update(zip(chunks, special.tolist(), strict=True))

    def count(self, texts: list[bytes]) -> list[int]:
        if len(self.known) > REMEMBERED_CHUNKS:
            self.known.clear()
        split = [t.split() for t in texts]
        new: set[bytes] = set()
        for chunks in split:
            new.update(set(chunks).difference(self.known))
        if new:
            self.learn(list(new))
        return [sum(map(self.known.__getitem__, chunks)) for chunks in split]


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str) -> TokenCounter:
    """The worker's counter; its remembered chunks serve later tasks too."""
    return TokenCounter(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text, without begin, end or added special tokens.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens). A null text counts as empty, with 0
    tokens. Repeated rows are counted each; other columns are ignored.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_json)
        for batch in batches:
            texts = batch.column(1).fill_null("").cast(pa.binary())
            sizes, counts = [], []
            for lo, hi in parts_by_size(texts):
                part = texts.slice(lo, hi - lo).to_pylist()
                sizes += map(len, part)
                counts += counter.count(part)
            n = pa.array(counts, pa.int64())
            over = pa.array(np.array(counts, np.int64) > limit)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), n, over], ["id", "n_bytes", "n_tokens", "over_limit"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, {COUNTS_SCHEMA}").withColumnRenamed("id", id_col)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the lower-casing word vocabulary."""
    return count_tokens(read_table(spark, tables_dir, "documents"), read_tokenizer("word_bpe_49k.json"))
