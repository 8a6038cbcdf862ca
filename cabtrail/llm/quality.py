"""Document quality by hierarchical empirical Bayes.

A small classifier, fitted on labelled documents, gives the evidence of each text. Sites
differ in how good their documents are, so the evidence is joined with what the other
documents of the same path and host suggest. A site with few documents says little: its
share is shrunk toward that of its host, and a host's toward that of the corpus, by an
amount estimated from how much sites differ.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.llm.ragged import parts_by_size, text_bytes, word_fingerprints
from cabtrail.session import work_dir
from cabtrail.sources.tables import read_table

# Labelled documents that the classifier is fitted on, at most.
FITTED_ON = 8000

WORD_BITS = 16
TELLING_WORDS = 200

# Bytes by kind: white space, line ends, a-z, A-Z, digits, common marks each, others.
_MARKS = b".,!?-'\"|*$%&#"
_KIND = np.full(256, 5 + len(_MARKS), np.int64)
_KIND[[9, 11, 12, 32]], _KIND[[10, 13]] = 0, 1
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 2, 3, 4, 2
for _i, _mark in enumerate(_MARKS):
    _KIND[_mark] = 5 + _i
KINDS = 6 + len(_MARKS)


def kind_pairs(texts: pa.Array) -> np.ndarray:
    """For each text, how often each kind of byte follows each other kind, as shares."""
    raw, at = text_bytes(texts)
    n = len(texts)
    if not len(raw):
        return np.zeros((n, KINDS * KINDS), np.float32)
    text = np.repeat(np.arange(n), np.diff(at))
    kind = _KIND[raw]
    same = text[1:] == text[:-1]
    counts = np.bincount((text[1:] * KINDS * KINDS + kind[:-1] * KINDS + kind[1:])[same], minlength=n * KINDS * KINDS)
    counts = counts.reshape(n, -1).astype(np.float32)
    return counts / np.maximum(counts.sum(1, keepdims=True), 1)


def word_bins(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and bin of every word, in lower case."""
    words, bounds = word_fingerprints(texts, lower=True)
    return np.repeat(np.arange(len(texts)), np.diff(bounds)), (words >> np.uint64(64 - WORD_BITS)).astype(np.int64)


@dataclass
class Classifier:
    """Log-odds that a text has a label, from byte kinds and telling words."""

    columns: np.ndarray  # bin -> column of a telling word, or -1
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    base: float  # log-odds of the label among the fitted texts

    def features(self, texts: pa.Array) -> np.ndarray:
        return _features(texts, self.columns)

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        if not len(self.weights):
            return np.full(len(texts), self.base)
        x = (self.features(texts) - self.mean) / self.scale
        return np.clip(x @ self.weights[1:] + self.weights[0], -15, 15)


def _features(texts: pa.Array, columns: np.ndarray) -> np.ndarray:
    text, bins = word_bins(texts)
    column = columns[bins]
    hits = np.zeros((len(texts), TELLING_WORDS), np.float32)
    np.add.at(hits, (text[column >= 0], column[column >= 0]), 1)
    return np.hstack([np.sqrt(kind_pairs(texts)), np.log1p(hits)])


def fit(texts: pa.Array, labels: np.ndarray) -> Classifier:
    """Fit on texts with labels 0 and 1; with one class only, all texts get its odds."""
    n, ones = len(labels), int(labels.sum())
    base = float(np.log((ones + 1) / (n - ones + 1)))
    columns = np.full(1 << WORD_BITS, -1)
    if not 0 < ones < n:
        return Classifier(columns, np.zeros(0), np.zeros(0), np.zeros(0), base)
    # Telling words: the share of texts that have them differs most between the classes.
    with_word = np.zeros((2, 1 << WORD_BITS))
    for lo, hi in parts_by_size(texts):
        text, bins = word_bins(texts.slice(lo, hi - lo))
        seen = np.unique(text << WORD_BITS | bins)
        np.add.at(with_word, (labels[lo + (seen >> WORD_BITS)], seen & ((1 << WORD_BITS) - 1)), 1)
    share = with_word / np.array([[n - ones], [ones]])
    z = (share[1] - share[0]) / np.sqrt((with_word.sum(0) + 1) / n * (n / ones + n / (n - ones)) / n)
    best = np.argsort(-np.abs(z), kind="stable")[:TELLING_WORDS]
    columns[best] = np.arange(TELLING_WORDS)

    x = np.vstack([_features(texts.slice(lo, hi - lo), columns) for lo, hi in parts_by_size(texts)])
    mean, scale = x.mean(0), x.std(0) + 1e-3
    x = np.hstack([np.ones((n, 1), np.float32), (x - mean) / scale]).astype(np.float64)
    weights = np.zeros(x.shape[1])
    weights[0] = base
    ridge = np.full(len(weights), 0.003 * n)
    ridge[0] = 1e-6
    for _ in range(12):  # Newton's method for ridge-penalised logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(ridge), x.T @ (labels - p) - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return Classifier(columns, mean, scale, weights, base)


def fit_on(docs: DataFrame, labels: DataFrame, label: str, most: int = FITTED_ON, id_col: str = "doc_id", text_col: str = "text") -> Classifier:
    """Fit on at most ``most`` labelled documents, chosen by a hash of their ids.

    One task fits them; only the classifier comes back.
    """
    chosen = labels.where(F.col(label).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(most)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(table: pa.Table) -> pa.Table:
        text = table["text"].combine_chunks()
        text = text.chunk(0) if isinstance(text, pa.ChunkedArray) else text
        return pa.table({"fitted": [pickle.dumps(fit(text, table["label"].to_numpy().astype(np.int64)))]})

    fitted = texts.join(F.broadcast(chosen), "id").select("text", "label").groupBy().applyInArrow(run, "fitted binary").collect()
    return pickle.loads(fitted[0].fitted) if fitted else fit(pa.array([], pa.string()), np.zeros(0, np.int64))


def _shrunk(mean_above: Column, total: str, n: str, own: Column, strength: float) -> Column:
    """Share of a site's other documents, as if ``strength`` more had the share above."""
    return (F.col(total) - own + mean_above * strength) / (F.col(n) - 1 + F.lit(strength))


def _strength(groups: DataFrame) -> float:
    """How many documents the level above counts for: within over between variance.

    Estimated by moments from each group's number, sum and sum of squares.
    """
    r = groups.agg(
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.sum("squares").alias("squares"),
        F.sum(F.col("total") ** 2 / F.col("n")).alias("between"),
        F.count("*").alias("k"),
        F.sum(F.col("n").cast("double") ** 2).alias("n2"),
    ).first()
    if not r.n or r.k < 2 or r.n <= r.k:
        return 100.0
    within = max((r.squares - r.between) / (r.n - r.k), 1e-9)
    typical = (r.n - r.n2 / r.n) / (r.k - 1)
    between = ((r.between - r.total**2 / r.n) / (r.k - 1) - within) / typical
    return float(np.clip(within / max(between, 1e-9), 1, 10_000))


def posterior(scored: DataFrame, evidence: str, base: float) -> DataFrame:
    """Add ``p_<evidence>``: a document's evidence joined with its path's and host's share.

    ``scored`` has ``host`` and ``path`` (nulls are a site of their own) and the
    log-odds ``evidence`` of a classifier whose own prior log-odds are ``base``.
    """
    p = 1 / (1 + F.exp(-F.col(evidence)))
    sums = [F.count("*").alias("n"), F.sum(p).alias("total"), F.sum(p * p).alias("squares")]
    paths = scored.groupBy("host", "path").agg(*sums)
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares")))
    overall = hosts.agg((F.sum("total") / F.sum("n")).alias("p")).first().p or 0.5
    host_strength, path_strength = _strength(hosts), _strength(paths)
    sites = paths.alias("p").join(hosts.alias("h"), F.col("p.host").eqNullSafe(F.col("h.host")))
    sites = sites.select("p.host", "p.path", F.col("p.n").alias("path_n"), F.col("p.total").alias("path_total"), F.col("h.n").alias("host_n"), F.col("h.total").alias("host_total"))
    rows = scored.alias("d").join(sites.alias("s"), F.col("d.host").eqNullSafe(F.col("s.host")) & F.col("d.path").eqNullSafe(F.col("s.path")))
    host = _shrunk(F.lit(overall), "host_total", "host_n", p, host_strength)
    prior = F.least(F.greatest(_shrunk(host, "path_total", "path_n", p, path_strength), F.lit(1e-4)), F.lit(1 - 1e-4))
    odds = F.col(evidence) - F.lit(base) + F.log(prior / (1 - prior))
    return rows.select("d.*", (1 / (1 + F.exp(-odds))).alias(f"p_{evidence}"))


def judge(docs: DataFrame, labels: DataFrame, host: Column, path: Column, most: int = FITTED_ON, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every whole text by its own evidence and its site's.

    ``labels`` has ``quality`` and ``toxic`` (0 or 1, others ignored) for some ids.
    Returns one row per input row: the id, ``p_quality``, ``p_toxic`` and ``keep``: more
    likely good than not, and not more likely toxic than not. A null text counts as
    empty. Without labels nothing speaks against a document, and all are kept. Repeated
    rows are judged each; other columns are ignored.
    """
    targets = ("quality", "toxic")
    models = [fit_on(docs, labels, t, most, id_col, text_col) for t in targets]
    rows = docs.select(F.col(id_col).alias("id"), host.cast("string").alias("host"), path.cast("string").alias("path"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(3)
            spans = list(parts_by_size(texts))
            odds = [pa.array(np.concatenate([m.log_odds(texts.slice(lo, hi - lo)) for lo, hi in spans] or [np.zeros(0)])) for m in models]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *odds], ["id", "host", "path", *targets])

    kind = rows.schema["id"].dataType.simpleString()
    folder = work_dir(docs.sparkSession, "quality")  # sites are summed from it before documents are judged
    rows.mapInArrow(run, f"id {kind}, host string, path string, quality double, toxic double").write.parquet(folder)
    scored = docs.sparkSession.read.parquet(folder)
    for target, model in zip(targets, models, strict=True):
        scored = posterior(scored, target, model.base)
    keep = (F.col("p_quality") >= 0.5) & (F.col("p_toxic") <= 0.5)
    return scored.select(F.col("id").alias(id_col), "p_quality", "p_toxic", keep.alias("keep"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents; a source is a host, and its languages are its paths."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return judge(docs, labels, F.col("source"), F.col("lang"))
