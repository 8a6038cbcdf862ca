"""Packing, fill-in-middle and source comparison against plain versions of the same rules.

All rows are made up for the tests, with nulls, repeated rows, ties and odd characters.
"""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cabtrail.llm import fill_in_middle, packing, source_divergence
from cabtrail.llm.token_counts import read_tokenizer

WORDS = ["the", "The", "taxi", "Éclair", "é", "naïve", "x1y", "straße", "日本", "<P", ">", "end.", "don't"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    texts = ["", None, " ", " \t\n", "a", " a", "a ", "one\x1ctwo", "a <S> b", "long " * 9000]
    texts += ["".join(rng.choice(WORDS) + rng.choice([" ", "  ", "\n", "　"]) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    texts += [texts[20]] * 40 + [texts[21]] * 3
    return [(i - 5, t, rng.choice(["en", "de", "", None]), rng.choice(["b", "a", "web", None, "é"])) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def tables_dir(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    # Further columns with the names of result columns must not get in the way.
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, lang string, source string, n int, item string")
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_pieces_hold_each_id_once(spark, rows, tables_dir):
    library = Tokenizer.from_str(read_tokenizer("byte_bpe_50k.json"))
    want = set()
    for doc_id, text, *_ in rows:
        ids, start = [*library.encode(text or "", add_special_tokens=False).ids, 1], 0
        while start < len(ids):
            length = min(2048, 1 << ((len(ids) - start).bit_length() - 1))
            want.add((doc_id, start, length, zlib.crc32(np.array(ids[start : start + length], "<u4").tobytes()), len(ids)))
            start += length
    got = packing.document_pieces(spark, tables_dir).collect()
    assert len(got) == len(want) and {tuple(r[:5]) for r in got} == want
    assert len({r.sequence_id for r in got}) == len(got) and {r.offset for r in got} == {0}


def test_sequences_lie_by_length(spark, scratch):
    docs = spark.createDataFrame([(None, "a b c"), (1, None), (1, "d")], "doc_id long, text string")
    packing.write_sequences(docs, f"{scratch}/packed", read_tokenizer("byte_bpe_50k.json"), longest=2, end_id=9)
    found = packing.read_sequences(spark, f"{scratch}/packed")
    assert sorted((r.length, len(r.ids), r.doc_id or 0) for r in found.collect()) == [(1, 4, 1), (2, 8, 0), (2, 8, 0), (2, 8, 1)]
    assert all(np.frombuffer(r.ids, "<u4")[-1] == 9 for r in found.where("start + length = doc_tokens").collect())
    packing.write_sequences(docs.limit(0), f"{scratch}/none", read_tokenizer("byte_bpe_50k.json"))
    assert packing.read_sequences(spark, f"{scratch}/none").collect() == []
    with pytest.raises(ValueError, match="power of two"):
        packing.write_sequences(docs, f"{scratch}/odd", "", longest=1000)


def _arranged(doc_id, text):
    """The expected row, put together from slices of the text."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[lo:hi]) for lo, hi in ((0, a), (a, b), (b, None)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        form, sizes, output = "plain", (None, None), text
    elif h[3] % 100 < 80:
        form, sizes, output = "spm", (len(prefix), len(middle)), f"<S>{suffix}<P>{prefix}<M>{middle}"
    else:
        form, sizes, output = "psm", (len(prefix), len(middle)), f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (doc_id, len(units), form, *sizes, *(hashlib.sha256(t.encode()).hexdigest() for t in (output, text)))


def test_middles_are_moved_and_restored(spark, rows, tables_dir):
    got = fill_in_middle.document_arrangements(spark, tables_dir).collect()
    want = [_arranged(doc_id, text) for doc_id, text, *_ in rows]
    assert {r[2] for r in want} == {"plain", "psm", "spm"}
    assert sorted(map(tuple, got)) == sorted(want)


def test_blocks_are_exchanged_in_parts(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "SWAPPED_BYTES", 3)
    text = bytes(range(97, 123))
    for first in range(0, 27, 5):
        for second in range(first, 27, 4):
            for form in ("psm", "spm"):
                output = bytes(fill_in_middle.rearranged(text, first, second, form == "spm"))
                assert sorted(output) == sorted(text + b"<P><S><M>")
                assert fill_in_middle.restored(output, form) == text


def test_rows_without_ids_are_rearranged_too(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, None), (7, "a b"), (7, "a b")], "doc_id int, text string")
    found = fill_in_middle.restore(fill_in_middle.rearrange(docs, percent=100)).collect()
    assert sorted(((r.doc_id or 0), r.text, r.form == "plain") for r in found) == [(0, "", True), (0, "a b", False), (7, "a b", False), (7, "a b", False)]
    assert fill_in_middle.restore(fill_in_middle.rearrange(docs.limit(0))).collect() == []


def _differences(rows, least_docs, ranks):
    """Every term of every pair of sources, counted and compared one by one."""
    docs = [(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), lang or "", s or "") for _, t, lang, s in rows]
    seen, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for terms, lang, source in docs:
        seen[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        sources[lang].add(source)
    found = []
    for lang, own in sources.items():
        kept = [t for t, n in seen[lang].items() if n >= least_docs]
        share = {}
        for s in [*own, None]:
            n = sum(counts[lang, s][t] for t in kept) + len(kept)
            share[s] = {t: 1 + 10**9 * (counts[lang, s][t] + 1) // n for t in kept}

        def f(p, q):
            return (p - q) ** 2 // q

        for s in own:
            pairs = [(sum(f(share[s][t], share[o][t]) for t in kept), o) for o in own - {s}]
            terms = [(f(share[s][t], share[None][t]), t) for t in kept if counts[lang, s][t] and share[s][t] > share[None][t]]
            for part, values, most in (("pair", pairs, None), ("term", terms, ranks)):
                ordered = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most]
                found += [(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ordered)]
    return found


def test_sources_differ_as_counted_one_by_one(spark, rows, tables_dir):
    got = source_divergence.document_source_differences(spark, tables_dir).collect()
    assert sorted(map(tuple, got)) == sorted(_differences(rows, 3, 200))
    few = source_divergence.source_differences(spark.read.parquet(f"{tables_dir}/documents.parquet"), 1, 2)
    assert sorted(map(tuple, few.collect())) == sorted(_differences(rows, 1, 2))


def test_bounded_parts_give_the_same_sums(monkeypatch):
    """A task that holds little at a time must count and compare as one that holds all."""
    rng, sources = random.Random(3), ["a", "b", "c"]
    copies = [[{"source": s, "count": rng.randint(1, 3)} for s in rng.sample(sources, rng.randint(1, 3))] for _ in range(60)]
    texts = pa.RecordBatch.from_arrays([pa.array(["en"] * 60), pa.array([" ".join(rng.choices(WORDS, k=9)) for _ in copies]), pa.array(copies)], ["lang", "text", "copies"])

    def counted():
        found, docs = Counter(), Counter()
        for batch in source_divergence._count_terms(iter([texts])):
            for r in batch.to_pylist():
                found[r["lang"], r["source"], r["term"]] += r["n"]
                docs[r["source"], r["term"]] += r["docs"]
        assert sum(docs.values()) == sum(c["count"] * len({t.lower() for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)}) for text, own in zip(texts["text"].to_pylist(), copies, strict=True) for c in own)
        return found

    def compared(counts):
        terms = defaultdict(list)
        for (_, source, term), n in counts.items():
            if source:
                terms[term].append({"source": source, "n": n})
        groups = {"en": {s: sum(n for (_, o, _), n in counts.items() if o == s) for s in sources}}
        batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(terms)), pa.array(terms), pa.array(terms.values())], ["lang", "term", "counts"])
        found = Counter()
        for part in source_divergence._compare(groups, {"en": len(terms)}, 100)(iter([batch])):
            for r in part.to_pylist():
                found[r["source"], r["part"], r["item"]] += r["value"]
        return found

    counts = counted()
    pairs = compared(counts)
    for name, value in (("SHARES_AT_ONCE", 7), ("ROWS_AT_ONCE", 4), ("HELD_TERMS", 3), ("PIECE_BYTES", 5)):
        monkeypatch.setattr(source_divergence, name, value)
    assert counted() == counts and compared(counts) == pairs and len(pairs) > 6


def test_sources_without_common_terms(spark):
    docs = spark.createDataFrame([("1 2", "en", "a"), (None, "en", None), ("b", "de", "c")], "text string, lang string, source string")
    got = source_divergence.source_differences(docs)
    assert sorted(map(tuple, got.collect())) == [("en", "", "pair", "a", 0, 1), ("en", "a", "pair", "", 0, 1)]
    assert source_divergence.source_differences(docs.limit(0)).collect() == []


def test_shares_of_large_counts_are_exact():
    counts, size = [0, 5, 10**12, 3 * 10**14], 7 * 10**14 + 3
    assert source_divergence.shares(np.array(counts), size).tolist() == [1 + 10**9 * (c + 1) // size for c in counts]
