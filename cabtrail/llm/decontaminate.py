"""Benchmark items that occur in training documents, word edits allowed.

Edit distance is costly to search for, Hamming distance is not. A random walk along a
text (the CGK embedding) maps texts a few edits apart to sequences that differ in few
places, so a few sampled places often agree. Windows of an item's size are walked and
sampled repeatedly; each agreement is then checked by exact edit distance. Long items
hold more edits and agree less often, so items of similar length form a class, and each
class is sampled until it reaches the target recall by itself.

A window can only be close enough if it shares a run of words with the item, since
``d`` edits cut an item of ``n`` words into at most ``d + 1`` untouched runs, the
longest of which has at least ``(n - d) / (d + 1)`` words. Only windows with such a run
are walked; this loses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.llm.ragged import mix, parts_by_size, window_fingerprints, word_fingerprints
from cabtrail.sources.tables import read_table

EDIT_SHARE = 0.15
TARGET_RECALL = 0.99

# Items are searched for in blocks of this many, so that what each task holds is bounded.
ITEMS_AT_ONCE = 5000

LONGEST_RUN = 5
SAMPLED_PLACES = 3
GRAM_BITS = 22

# The longest item of a class has at most a quarter of an octave more words than the shortest.
CLASSES_AN_OCTAVE = 4
# Edited items on which a class measures its recall.
TRIALS = 300

# Walks taken side by side, over windows and repetitions.
WALKS_AT_ONCE = 1 << 15

_FOUND = "item long, edits int, first_word long, n_words int"


def walk_samples(repetitions: np.ndarray, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Fingerprints of the sampled places of each window's walk, and of its size: a row for
    each repetition, whose number alone decides the turns and the places."""
    number = (repetitions.astype(np.uint64)[:, None] + np.uint64(1)) << np.uint64(32)
    places = (mix(number + np.arange(1, SAMPLED_PLACES + 1, dtype=np.uint64)) >> np.uint64(11)) / 2.0**53
    wanted = (np.sort(places, axis=1).T[:, :, None] * 2 * sizes).astype(np.int64)
    at = np.zeros((len(repetitions), len(starts)), np.int64)
    out = np.repeat(mix(sizes.astype(np.uint64))[None], len(repetitions), axis=0)
    for step in range(int(wanted.max(initial=-1)) + 1):
        symbol = np.where(at < sizes, words[np.minimum(starts + at, len(words) - 1)], np.uint64(0))
        for place in wanted:
            now = place == step
            out[now] = mix(out[now] * np.uint64(31) + symbol[now])
        turns = mix(number + np.uint64(SAMPLED_PLACES + 1 + step)) | np.uint64(1)
        at += ((symbol * turns) >> np.uint64(63)).astype(np.int64)
    return out


def edits_within(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits between an item and any part of a text, and that part's bounds."""
    n = len(text)
    cost, begin = np.zeros(n + 1, np.int64), np.arange(n + 1)
    for i, word in enumerate(item, 1):
        diagonal = cost[:-1] + (text != word)
        gone = cost[1:] + 1
        best = np.concatenate([[i], np.minimum(diagonal, gone)])
        source = np.concatenate([[0], np.where(diagonal <= gone, begin[:-1], begin[1:])])
        # Extra words of the text cost one each: a running minimum along the row.
        level = best - np.arange(n + 1)
        lowest = np.minimum.accumulate(level)
        origin = np.maximum.accumulate(np.where(level == lowest, np.arange(n + 1), 0))
        cost, begin = lowest + np.arange(n + 1), source[origin]
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


class ItemIndex:
    """Benchmark items, ready to be searched for in documents."""

    def __init__(self, ids: list[int | None], texts: list[str], edit_share: float, recall: float):
        words, bounds = word_fingerprints(pa.array(texts, pa.string()), lower=True)
        kept = np.flatnonzero(np.diff(bounds) > 0)
        self.ids = [ids[i] for i in kept]
        self.words, self.starts, self.sizes = words, bounds[:-1][kept], np.diff(bounds)[kept]
        self.edits = (self.sizes * edit_share).astype(np.int64)
        runs = np.minimum(-(-(self.sizes - self.edits) // (self.edits + 1)), LONGEST_RUN)
        self.grams = {}
        for k in np.unique(runs):
            own = np.flatnonzero(runs == k)
            counts = self.sizes[own] - k + 1
            item = np.repeat(own, counts)
            offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            prints = window_fingerprints(words, int(k))[self.starts[item] + offset]
            order = np.argsort(prints, kind="stable")
            present = np.zeros(1 << GRAM_BITS, bool)
            present[prints >> np.uint64(64 - GRAM_BITS)] = True
            self.grams[int(k)] = prints[order], item[order], offset[order], present
        octave = np.floor(np.log2(self.sizes) * CLASSES_AN_OCTAVE)
        self.classes = []
        for c in np.unique(octave):
            own = np.flatnonzero(octave == c)
            self.classes.append((int(self.sizes[own].min()), int(self.sizes[own].max()), self._samples(own, recall)))

    def _edited(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts that hold the chosen items with as many edits as allowed, and their bounds."""
        rng = np.random.default_rng(5)
        texts = []
        for i in chosen:
            text = list(self.words[self.starts[i] : self.starts[i] + self.sizes[i]])
            for kind in rng.integers(0, 3, self.edits[i]):
                at = int(rng.integers(0, len(text)))
                text[at : at + (kind != 0)] = [] if kind == 1 else [rng.integers(1, 1 << 63, dtype=np.uint64)]
            before, after = rng.integers(1, 1 << 63, (2, self.edits[i] + 1), dtype=np.uint64)
            texts.append(np.concatenate([before, np.array(text, np.uint64), after]))
        return np.concatenate(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])])

    def _samples(self, own: np.ndarray, recall: float) -> list[tuple[np.ndarray, np.ndarray]]:
        """Sorted samples of a class of items and the items they are of, for as many
        repetitions as find the share ``recall`` of edited items."""
        chosen = np.random.default_rng(7).choice(own, TRIALS)
        words, bounds = self._edited(chosen)
        starts, sizes = self.windows(words, bounds)
        starts = np.clip(starts, 0, len(words) - 1)
        trial = np.searchsorted(bounds, np.minimum(starts + sizes // 2, len(words) - 1), side="right") - 1
        fits = sizes == self.sizes[chosen[trial]]
        starts, sizes, trial = starts[fits], sizes[fits], trial[fits]
        found, samples = np.zeros(TRIALS, bool), []
        while True:
            left = np.flatnonzero(~found[trial])
            some = len(samples) + np.arange(max(1, WALKS_AT_ONCE // (len(left) + len(own))))
            items = walk_samples(some, self.words, self.starts[own], self.sizes[own])
            agree = walk_samples(some, words, starts[left], sizes[left]) == items[:, np.searchsorted(own, chosen[trial[left]])]
            for prints, same in zip(items, agree, strict=True):
                order = np.argsort(prints, kind="stable")
                samples.append((prints[order], own[order]))
                found[trial[left[same]]] = True
                if found.mean() >= recall:
                    return samples

    def windows(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First word and size of item-sized windows that share a run of words with an item."""
        found = [np.zeros((0, 2), np.int64)]
        for k, (prints, item, offset, present) in self.grams.items():
            own = window_fingerprints(words, k)
            at = np.flatnonzero(present[own >> np.uint64(64 - GRAM_BITS)])
            lo, hi = np.searchsorted(prints, own[at]), np.searchsorted(prints, own[at], side="right")
            counts = hi - lo
            hit = np.repeat(lo - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            found.append(np.stack([np.repeat(at, counts) - offset[hit], self.sizes[item[hit]]], 1))
        pairs = np.unique(np.concatenate(found), axis=0)
        # A run may lie near a text's edge, or the window reach beyond it: shift it inside.
        return pairs[:, 0], pairs[:, 1]

    def search(self, texts: pa.Array) -> list[tuple[int, int | None, int, int, int]]:
        """(text, item, edits, first word, words) of every item found in every text."""
        words, bounds = word_fingerprints(texts, lower=True)
        if not len(words) or not len(self.ids):
            return []
        starts, sizes = self.windows(words, bounds)
        starts = np.clip(starts, 0, len(words) - 1)
        pairs = [np.zeros((0, 2), np.int64)]
        for least, most, samples in self.classes:
            own = np.flatnonzero((sizes >= least) & (sizes <= most))
            some = max(1, WALKS_AT_ONCE // max(1, len(own)))
            for r in range(0, len(samples) if len(own) else 0, some):
                part = samples[r : r + some]
                for sampled, (prints, item) in zip(walk_samples(r + np.arange(len(part)), words, starts[own], sizes[own]), part, strict=True):
                    lo, hi = np.searchsorted(prints, sampled), np.searchsorted(prints, sampled, side="right")
                    counts = hi - lo
                    hit = np.repeat(lo - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                    pairs.append(np.stack([np.repeat(starts[own], counts), item[hit]], 1))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for start, i in np.unique(np.concatenate(pairs), axis=0).tolist():
            most, size = int(self.edits[i]), int(self.sizes[i])
            # The text that holds most of the window.
            text = int(np.searchsorted(bounds, min(start + size // 2, len(words) - 1), side="right")) - 1
            if best.get((text, i), (most + 1,))[0] == 0:
                continue
            lo, hi = max(start - most, int(bounds[text])), min(start + size + most, int(bounds[text + 1]))
            edits, a, b = edits_within(self.words[self.starts[i] : self.starts[i] + size], words[lo:hi])
            if edits <= most and edits < best.get((text, i), (most + 1,))[0]:
                best[text, i] = edits, lo - int(bounds[text]) + a, b - a
        return [(text, self.ids[i], *more) for (text, i), more in sorted(best.items())]


def find_items(
    docs: DataFrame,
    items: DataFrame,
    edit_share: float = EDIT_SHARE,
    recall: float = TARGET_RECALL,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every benchmark item that occurs in a document with few word edits.

    ``items`` has ``item_id`` and ``text``; an item matches where at most ``edit_share``
    of its words must be inserted, deleted or replaced. Letter case is ignored.

    Returns a row per document and item found: the id, ``item_id``, ``edits``,
    ``first_word`` and ``n_words`` of the closest place. Null and empty texts and items
    match nothing; an item without an id is found with a null ``item_id``. Repeated rows are
    searched each; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {_FOUND}"
    listed = items.where("text IS NOT NULL").select("item_id", "text")
    blocks = max(1, -(-listed.count() // ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        own = listed.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        index = ItemIndex([r.item_id for r in own], [r.text for r in own], edit_share, recall)

        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lo, hi in parts_by_size(batch.column(1)):
                    part = batch.slice(lo, hi - lo)
                    if hits := index.search(part.column(1)):
                        text, *more = zip(*hits, strict=True)
                        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32())
                        columns = [pa.array(c, k) for c, k in zip(more, kinds, strict=True)]
                        yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text)), *columns], ["id", "item", "edits", "first_word", "n_words"])

        part = rows.mapInArrow(run, schema)
        found = part if found is None else found.unionAll(part)
    return found.select(F.col("id").alias(id_col), F.col("item").alias("item_id"), "edits", "first_word", "n_words")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
