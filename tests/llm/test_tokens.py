"""Token operators against the library that the vocabulary files belong to."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cabtrail.llm import token_counts, token_shards

# Pieces made up to bring out rules on case, white space, marks and special tokens.
PIECES = [*"aAbéΣς½日😀!?'\n\t 　\x1c ", " ", " ", "the ", "ing", "'ll", "12", "<|endoftext|>", "<|startoftext|>"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    return ["", None, " ", "word " * 30_000] + ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 40))) for _ in range(1500)]


def _library(name, texts):
    found = Tokenizer.from_str(token_counts.read_tokenizer(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [e.ids for e in found]


def test_counts_are_those_of_the_library(spark, texts):
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = token_counts.count_tokens(docs, token_counts.read_tokenizer("word_bpe_49k.json"), limit=20).collect()
    want = _library("word_bpe_49k.json", texts)
    assert {r.doc_id: r[1:] for r in got} == {i: (len((t or "").encode()), len(w), len(w) > 20) for i, (t, w) in enumerate(zip(texts, want, strict=True))}


def test_shards_read_back_as_written(spark, texts, scratch):
    vocabulary = token_counts.read_tokenizer("byte_bpe_50k.json")
    docs = spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, part string").repartition(4)
    token_shards.write_shards(docs, f"{scratch}/shards", vocabulary)
    want, start = [], 0
    ids = [[*w, 0] for w in _library("byte_bpe_50k.json", texts)]
    for i, own in enumerate(ids):
        want.append((3 * i, start, len(own), zlib.crc32(np.array(own, "<u4").tobytes())))
        start += len(own)
    assert sorted(map(tuple, token_shards.read_index(spark, f"{scratch}/shards").collect())) == want
    for row in spark.read.parquet(f"{scratch}/shards").collect():
        shard = row.asDict()
        for k in range(0, len(shard["doc_ids"]), 97):
            own = ids[shard["doc_ids"][k] // 3]
            assert token_shards.document_ids(shard, k).tolist() == own
            assert token_shards.document_ids(shard, k, 2, 9).tolist() == own[2:9]


def test_frequent_pairs_become_rules():
    ids = np.array([5, 6, 7, 8] * 500 + [0] + [5, 5, 5] * 100 + [0], np.uint32)
    symbols, starts, rules, lengths = token_shards.compress(ids, np.array([0, 2001, len(ids)]), 50)
    assert len(symbols) < len(ids) / 3 and lengths.max() >= 4
    assert token_shards.expand(symbols, rules, 50).tolist() == ids.tolist()
    assert token_shards.expand(symbols[starts[1] : starts[2]], rules, 50).tolist() == ids[2001:].tolist()


def test_rules_are_made_until_none_pays():
    ids = np.array([*range(5, 205), 0] * 500 + [300, 301, 0] * 4, np.uint32)
    bounds = np.append(0, np.flatnonzero(ids == 0) + 1)
    symbols, starts, rules, _ = token_shards.compress(ids, bounds, 400)
    assert np.diff(starts).tolist() == [2] * 504  # each document is one rule and its end
    assert token_shards.expand(symbols, rules, 400).tolist() == ids.tolist()


def test_empty_tables_and_missing_ids(spark, scratch):
    vocabulary = token_counts.read_tokenizer("byte_bpe_50k.json")
    empty = spark.createDataFrame([], "doc_id long, text string")
    odd = spark.createDataFrame([(None, "b"), (2, None), (2, "a"), (None, "a")], "doc_id long, text string")
    assert token_counts.count_tokens(empty, vocabulary).collect() == []
    for name, docs, n in (("empty", empty, 0), ("odd", odd, 4)):
        token_shards.write_shards(docs, f"{scratch}/{name}", vocabulary)
        assert token_shards.read_index(spark, f"{scratch}/{name}").count() == n
    starts = token_shards.read_index(spark, f"{scratch}/odd").orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in starts] == [(None, 0, 2), (None, 2, 2), (2, 4, 1), (2, 5, 2)]


def test_encoder_is_the_same_when_its_memory_is_full(texts, monkeypatch):
    monkeypatch.setattr(token_shards, "REMEMBERED_CHUNKS", 50)
    encoder = token_shards.CorpusEncoder(token_counts.read_tokenizer("byte_bpe_50k.json"))
    want = _library("byte_bpe_50k.json", texts[4:])
    for _ in range(2):
        ids, bounds = encoder.encode(pa.array(texts[4:]))
        assert [ids[a : b - 1].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == want
