"""How far the words of each source lie from those of other sources of its language.

1. Equal texts of a language become one, with the number of copies in each source. Each
   distinct text is cut into terms once, and its counts are added as often as it occurs.
2. Terms of few documents go. A group (a source within a language) gives every term that
   is left a share of a billion, add-one smoothed and rounded down, so that sums are exact.
3. Two groups differ by ``(p - q)^2 / q``, rounded down, summed over all terms. Most terms
   are missing from most groups, where a group's share is always the same. So only terms
   that one of two groups has are looked at, and the others are added by their number.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabtrail.llm.ragged import PIECE_BYTES, parts_by_size
from cabtrail.session import work_dir
from cabtrail.sources.tables import read_table

LEAST_DOCS = 3
TERM_RANKS = 200
HELD_TERMS = 500_000

# Shares held at once while groups are compared, and rows given back at once.
SHARES_AT_ONCE = 1 << 21
ROWS_AT_ONCE = 1 << 16

# Letters of lower-cased UTF-8 text: a-z and whatever is not ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
GAP = re.compile(rb"[^a-z\x80-\xff]")

_COUNTS_SCHEMA = "lang string, source string, term string, n long, docs long"
_VALUES_SCHEMA = "lang string, source string, part string, item string, value long"


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Each distinct text of a ``lang`` once, with ``copies``: its number of documents by source.

    Digests are counted by themselves, so a text travels once for each task that has it.
    """
    digests = docs.select("lang", "source", F.unhex(F.sha2("text", 256)).alias("digest"))
    copies = digests.groupBy("lang", "digest", "source").count()
    copies = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "count")).alias("copies"))
    texts = docs.select("lang", F.unhex(F.sha2("text", 256)).alias("digest"), "text").dropDuplicates(["lang", "digest"])
    return texts.join(copies, ["lang", "digest"]).select("lang", "text", "copies")


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, of a bounded part of it at a time."""
    text, lo = text.lower(), 0
    while lo < len(text):
        gap = GAP.search(text, lo + PIECE_BYTES)
        hi = gap.start() if gap else len(text)
        yield TERM.findall(text, lo, hi)
        lo = hi


def _add(counts: Counter, terms: Iterable[bytes], times: int) -> None:
    if times == 1:
        counts.update(terms)
    else:
        for term, n in Counter(terms).items():
            counts[term] += n * times


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term by language and source, and documents that have it."""
    found: defaultdict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, docs) in found.items():
            terms = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            names = [pa.array([name] * len(counts), pa.string()) for name in (lang, source)]
            numbers = [pa.array(counts.values(), pa.int64()), pa.array(map(docs.__getitem__, counts), pa.int64())]
            yield pa.RecordBatch.from_arrays([*names, terms, *numbers], ["lang", "source", "term", "n", "docs"])
        found.clear()

    for batch in batches:
        for lo, hi in parts_by_size(batch.column(1)):
            part = batch.slice(lo, hi - lo)
            texts = part.column(1).cast(pa.binary()).to_pylist()
            for lang, text, copies in zip(part.column(0).to_pylist(), texts, part.column(2).to_pylist(), strict=True):
                seen: set[bytes] = set()
                for terms in _terms(text):
                    seen.update(terms)
                    for c in copies:
                        _add(found[lang, c["source"]][0], terms, c["count"])
                for c in copies:
                    _add(found[lang, c["source"]][1], seen, c["count"])
            if sum(len(counts) for counts, _ in found.values()) > HELD_TERMS:
                yield from flush()
    yield from flush()


def common_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """Terms in at least ``least_docs`` documents of a ``lang``, with ``counts`` by source.

    A document has one source, so a language's documents are the sum of its sources'.
    """
    counts = distinct_texts(docs).mapInArrow(_count_terms, _COUNTS_SCHEMA)
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    return terms.where(F.col("docs") >= least_docs)


def shares(counts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """``1 + floor(10^9 * (counts + 1) / sizes)``, by long division, which cannot overflow."""
    rest, found = np.asarray(counts) + 1, 0
    for _ in range(3):
        found = found * 1000 + rest * 1000 // sizes
        rest = rest * 1000 % sizes
    return found + 1


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _compare(groups: dict[str, dict[str, int]], n_terms: dict[str, int], ranks: int):
    """Differences of all groups over the terms of a task, and each group's leading terms."""

    def rows(lang: str, source: list[str], part: str, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
        n = len(value)
        return pa.RecordBatch.from_arrays([pa.array([lang] * n), pa.array(source), pa.array([part] * n), item, pa.array(value)], ["lang", "source", "part", "item", "value"])

    def compared(lang: str, terms: pa.Array, counts: list[list[dict]]) -> Iterator[pa.RecordBatch]:
        names, v = list(groups[lang]), n_terms[lang]
        place, sizes = {s: i for i, s in enumerate(names)}, np.array(list(groups[lang].values())) + v
        missing, total = shares(np.zeros(len(names), np.int64), sizes), int(sizes.sum()) - v * (len(names) - 1)
        term = np.repeat(np.arange(len(counts)), [len(c) for c in counts])
        group = np.array([place[c["source"]] for own in counts for c in own])
        n = np.array([c["n"] for own in counts for c in own])
        order = np.argsort(group, kind="stable")
        term, group, n = term[order], group[order], n[order]
        bounds = np.searchsorted(group, np.arange(len(names) + 1))
        share = shares(n, sizes[group])
        table = np.tile(missing, (len(counts), 1))
        table[term, group] = share
        overall = np.zeros(len(counts), np.int64)
        np.add.at(overall, term, n)
        overall = shares(overall, total)
        alphabetic = np.empty(len(counts), np.int64)
        alphabetic[np.argsort(np.array(terms.cast(pa.binary()).to_pylist(), object), kind="stable")] = np.arange(len(counts))
        held: list[np.ndarray] = []
        for i, name in enumerate(names):
            own = slice(bounds[i], bounds[i + 1])
            neither = _difference(missing[i], missing)
            has = np.zeros(len(counts), bool)
            has[term[own]] = True
            # Terms of the other groups only, added up by group; then the terms of this one.
            sums = np.append(0, np.cumsum(np.where(has[term], 0, _difference(missing[i], share) - neither[group])))
            both = _difference(share[own][:, None], table[term[own]]).sum(axis=0)
            held.append(sums[bounds[1:]] - sums[bounds[:-1]] + both + neither * (len(counts) - np.count_nonzero(has)))
            if len(held) * len(names) >= ROWS_AT_ONCE or i == len(names) - 1:
                sources = np.repeat(names[i + 1 - len(held) : i + 1], len(names))
                items = np.tile(names, len(held))
                other = sources != items
                yield rows(lang, sources[other].tolist(), "pair", pa.array(items[other].tolist(), pa.string()), np.concatenate(held)[other])
                held = []
            more = np.flatnonzero(share[own] > overall[term[own]])
            at = term[own][more]
            value = _difference(share[own][more], overall[at])
            first = np.lexsort((alphabetic[at], -value))[:ranks]
            if len(first):
                yield rows(lang, [name] * len(first), "term", terms.take(pa.array(at[first])), value[first])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in sorted(set(langs)):
                at = np.flatnonzero(langs == lang)
                step = max(1, SHARES_AT_ONCE // len(groups[lang]))
                for lo in range(0, len(at), step):
                    part = batch.take(pa.array(at[lo : lo + step]))
                    yield from compared(lang, part.column(1), part.column(2).to_pylist())

    return run


def source_differences(docs: DataFrame, least_docs: int = LEAST_DOCS, term_ranks: int = TERM_RANKS) -> DataFrame:
    """Compare the sources of each language by their terms.

    Needs ``text``, ``lang`` and ``source``, in which null counts as empty; other columns
    are ignored, and repeated rows count each. A term is a run of letters, A-Z
    lower-cased, in at least ``least_docs`` documents of the language. Returns ``lang,
    source, part, item, value, rank``. In part ``pair``, ``item`` is each other source
    of the language; in part ``term``, it is a term that the source has more of than its
    language, down to rank ``term_ranks``. Ranks order by value, then by the item's bytes.
    An empty table gives no rows; a language without terms gives pairs with value 0.

    The driver and each task hold one number for each source of each language. The result
    has a row for each pair of them, so this is little beside it.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source", "text")])
    folder = work_dir(spark, "common-terms")
    common_terms(docs, least_docs).write.parquet(folder)
    terms = spark.read.parquet(folder)
    totals = terms.select("lang", F.inline("counts")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups: defaultdict[str, dict[str, int]] = defaultdict(dict)
    for lang, source, n in docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").orderBy("lang", "source").collect():
        groups[lang][source] = n or 0
    n_terms = dict(terms.groupBy("lang").count().collect())

    found = terms.select("lang", "term", "counts").mapInArrow(_compare(dict(groups), n_terms, term_ranks), _VALUES_SCHEMA)
    # Every pair occurs, also where no term is left to compare.
    sources = spark.createDataFrame([(lang, list(own)) for lang, own in groups.items()], "lang string, sources array<string>")
    pairs = sources.select("lang", F.explode("sources").alias("source"), "sources")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), F.explode(F.array_remove("sources", F.col("source"))).alias("item"), F.lit(0).cast("long").alias("value"))
    values = found.unionAll(pairs).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item"))
    return values.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= term_ranks))


def document_source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of all documents differ from each other, and by which terms."""
    return source_differences(read_table(spark, tables_dir, "documents"))
