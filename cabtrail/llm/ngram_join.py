"""Near-duplicate documents by Jaccard similarity of their word n-grams, found exactly.

1. Most n-grams of a corpus occur once. Blocks of documents learn from the owners of
   n-gram ranges how common each of their n-grams is. A document that shares too few of
   them with any other cannot be similar to one, and goes no further.
2. N-grams have one global order, rare ones first. Of two similar sets, the first few
   n-grams (the prefix) must have one in common. Sets that share an n-gram in their
   prefixes meet in one group, that of the smallest document with it.
3. In a group, sets are stored in a trie, in global order. A set is compared with all
   others in one walk: overlaps of shared beginnings are counted once, and a subtree is
   left as soon as what remains cannot reach the overlap that similarity needs.

Documents with equal sets are one node throughout, and a walk skips what is already
linked, so groups of very many copies cost little more than their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.llm.components import components
from cabtrail.llm.exchange import MESSAGE_SCHEMA, answered, answers, messages, text_blocks
from cabtrail.llm.ragged import mix, parts_by_size, window_fingerprints, word_fingerprints
from cabtrail.session import work_dir
from cabtrail.sources.tables import read_table

NGRAM = 5
PERCENT = 75

OWNER_BYTES = 16 << 20

# Larger groups are compared in pieces, each pair of pieces by itself.
GROUP_SETS = 2000

_SET_SCHEMA = "id {}, n long, sum_a long, sum_b long, alone long, ngrams binary, prefix array<long>"


def ngram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-grams of each text, in lower case, and where each text's begin.

    A text with fewer words has one n-gram, its whole sequence.
    """
    sets, counts = [], []
    for lo, hi in parts_by_size(texts):
        words, bounds = word_fingerprints(texts.slice(lo, hi - lo), lower=True)
        grams = window_fingerprints(words, size)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            own = grams[a : b - size + 1] if b - a >= size else window_fingerprints(words[a:b], b - a) if b > a else grams[:0]
            own = np.sort(own)
            own = own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own
            sets.append(own)
            counts.append(len(own))
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]).astype(np.int64)


def commonness(counts: np.ndarray) -> bytes:
    """0 for an n-gram of one document, else the binary logarithm of its documents, rounded up."""
    return np.ceil(np.log2(counts)).astype(np.uint8).tobytes()


def least_shared(n: np.ndarray, percent: int) -> np.ndarray:
    """How many n-grams a set of ``n`` must share to be similar to any other set."""
    return -(-n * percent // 100)


def _sets(docs: DataFrame, size: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    rows, total = text_blocks(docs, id_col, text_col)
    owners = -(-total // OWNER_BYTES) or 1
    # Enough bits that few n-grams look shared by chance; comparisons use all bits.
    dropped = max(0, 64 - max(40, int(total).bit_length() + 8))

    def one(table: pa.Table) -> pa.Array:
        whole = table["text"].combine_chunks()
        return whole.chunk(0) if isinstance(whole, pa.ChunkedArray) else whole

    def send(table: pa.Table) -> pa.Table:
        grams, _ = ngram_sets(one(table), size)
        keys, counts = np.unique(grams, return_counts=True)
        return messages(table["block"][0].as_py(), keys, counts, owners, dropped)

    kinds = [("n", pa.int64()), ("sum_a", pa.int64()), ("sum_b", pa.int64()), ("alone", pa.int64()), ("ngrams", pa.binary()), ("prefix", pa.list_(pa.int64()))]

    def select(table: pa.Table, replies: pa.Table) -> pa.Table:
        grams, bounds = ngram_sets(one(table), size)
        keys, back = np.unique(grams, return_inverse=True)
        level = answered(keys, owners, replies, 8)[back]
        # The global order: common n-grams last, else by fingerprint.
        ordered = (grams >> np.uint64(6)) | (np.minimum(level, 63).astype(np.uint64) << np.uint64(58))
        columns: dict[str, list] = {k: [] for k, _ in kinds}
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            own, shared = grams[a:b], np.sort(ordered[a:b][level[a:b] > 0])
            n, least = b - a, int(least_shared(np.int64(b - a), percent))
            similar = n > 0 and len(shared) >= least
            alone = n - len(shared)
            row = (n, int(own.sum().view(np.int64)), int(mix(own).sum().view(np.int64)), alone, shared.tobytes() if similar else None, shared[: n - least + 1 - alone].view(np.int64).tolist() if similar else None)
            for k, v in zip(columns, row, strict=True):
                columns[k].append(v)
        return pa.table({"id": table["id"], **{k: pa.array(columns[k], kind) for k, kind in kinds}})

    replies = answers(rows.groupBy("block").applyInArrow(send, MESSAGE_SCHEMA), commonness)
    schema = _SET_SCHEMA.format(rows.schema["id"].dataType.simpleString())
    return rows.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(select, schema)


class Trie:
    """Sets in global order, stored by shared beginnings, level by level.

    A node holds the n-grams between two branchings once for all sets below it.
    """

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        self.members, self.levels = np.array(order), []
        ordered = [sets[i] for i in order]
        lengths, sizes = np.array([len(s) for s in ordered]), sizes[self.members]
        self.sizes = sizes
        ranges = [(0, len(order), 0, 0)]  # first and last set, depth reached, parent
        while ranges:
            segments, rows, below = [], [], []
            for lo, hi, depth, parent in ranges:
                first, last = ordered[lo], ordered[hi - 1]
                n = min(len(first), len(last)) - depth
                differs = np.flatnonzero(first[depth : depth + n] != last[depth : depth + n])
                end = depth + (int(differs[0]) if len(differs) else n)
                node = len(rows)
                segments.append(first[depth:end])
                rows.append((parent, lo, hi, int(sizes[lo:hi].min()), int(lengths[lo:hi].max()) - end, hi - lo == 1 or int(lengths[hi - 1]) == end))
                while lo < hi and not rows[-1][-1]:
                    if lengths[lo] == end:  # a set that ends here is a branch without n-grams
                        cut = lo + 1
                    else:
                        branch, a, b = ordered[lo][end], lo + 1, hi
                        while a < b:
                            middle = (a + b) // 2
                            a, b = (middle + 1, b) if ordered[middle][end] == branch else (a, middle)
                        cut = a
                    below.append((lo, cut, end, node))
                    lo = cut
            starts = np.concatenate([[0], np.cumsum([len(s) for s in segments])])
            self.levels.append((np.concatenate(segments), starts, *np.array(rows).T))
            ranges = below

    def similar(self, probe: np.ndarray, n: int, percent: int, linked: np.ndarray) -> list[int]:
        """Places (in ``members``) of sets similar to ``probe``, which marks the n-grams it
        has and has ``n`` in all. Subtrees that are ``linked`` throughout are left out."""
        found, overlap, alive = [], np.zeros(1, np.int64), np.ones(1, bool)
        own = int(probe.sum())
        unlinked = np.concatenate([[0], np.cumsum(~linked)])
        for grams, starts, parent, lo, hi, least_size, rest, leaf in self.levels:
            active = np.flatnonzero(alive[parent] & (unlinked[hi] > unlinked[lo]))
            if not len(active):
                break
            lengths = starts[active + 1] - starts[active]
            at = np.repeat(starts[active] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            hits = np.concatenate([[0], np.cumsum(probe[grams[at]])])
            ends = np.cumsum(lengths)
            now = np.zeros(len(parent), np.int64)
            now[active] = overlap[parent[active]] + hits[ends] - hits[ends - lengths]
            # Similar when 100 * both >= percent * (n + size - both).
            needed = -(-percent * (n + least_size) // (100 + percent))
            alive = np.zeros(len(parent), bool)
            alive[active] = (now + np.minimum(rest, own - now) >= needed)[active]
            # Sets of one leaf still differ in size, by the n-grams that only they have.
            for i in np.flatnonzero(alive & (leaf == 1)):
                enough = (100 + percent) * now[i] >= percent * (n + self.sizes[lo[i] : hi[i]])
                found += (lo[i] + np.flatnonzero(enough)).tolist()
            alive &= leaf == 0
            overlap = now
        return found


def link_sets(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly what all links between similar sets connect."""
    if len(sets) == 2:  # most groups: one comparison needs no trie
        both = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return [(0, 1)] if 100 * both >= percent * (int(sizes.sum()) - both) else []
    grams, back = np.unique(np.concatenate(sets), return_inverse=True)
    cuts = np.cumsum([len(s) for s in sets])[:-1]
    dense = np.split(back, cuts)
    trie = Trie(dense, sizes)
    group, links = np.arange(len(sets)), []
    for place, i in enumerate(trie.members):
        linked = group == group[place]
        if linked.all():
            break
        probe = np.zeros(len(grams), bool)
        probe[dense[i]] = True
        for other in trie.similar(probe, int(sizes[i]), percent, linked):
            if group[other] != group[place]:
                group[group == group[other]] = group[place]
                links.append((int(i), int(trie.members[other])))
    return links


def _link_groups(percent: int):
    """Links of each group; a group's sets follow each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sizes, sets = None, [], [], []

        def links() -> pa.RecordBatch:
            pairs = link_sets(sets, np.array(sizes), percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([ids[p[k]] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(5)]
            for *own, node, n, ngrams in zip(*columns, batch.column(5), strict=True):
                if own != key:
                    if len(sets) > 1:
                        yield links()
                    key, ids, sizes, sets = own, [], [], []
                ids.append(node)
                sizes.append(n)
                sets.append(np.frombuffer(ngrams.as_py(), np.uint64))
        if len(sets) > 1:
            yield links()

    return run


def near_duplicates(docs: DataFrame, size: int = NGRAM, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``size``-word n-grams are similar.

    Two documents are linked when the Jaccard similarity of their sets is at least
    ``percent`` hundredths. Words are parted by white space, with A-Z as a-z. A text of
    fewer than ``size`` words has its whole sequence as only n-gram.

    Returns one row per input row: the id (a whole number), ``n_shingles`` (the set's
    size) and ``component_id``, the smallest id that links lead to. Null and empty texts
    have an empty set and are linked with nothing. Repeated ids share a component if any
    of their rows is linked. A row without an id has a null ``component_id``. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "ngram-sets")  # written once and read by each later step
    numbered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    _sets(numbered, size, percent, "id", "text").write.parquet(folder)
    every = spark.read.parquet(folder)
    same = ["n", "sum_a", "sum_b"]

    nodes = every.where("ngrams IS NOT NULL AND id IS NOT NULL").groupBy(*same).agg(F.min("id").alias("node"), F.first("prefix").alias("prefix"), F.first("ngrams").alias("ngrams"))
    prefixes = nodes.select("node", F.explode("prefix").alias("gram"))
    meets = prefixes.groupBy("gram").agg(F.min("node").alias("at"), F.count("*").alias("k")).where("k > 1").drop("k")
    members = prefixes.join(meets, "gram").select("at", "node").distinct()

    pieces = members.groupBy("at").agg(F.count("*").alias("k")).where("k > 1")
    pieces = pieces.select("at", F.ceil(F.col("k") / GROUP_SETS).cast("int").alias("pieces"))
    piece = F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other")
    placed = members.join(pieces, "at").select("at", "node", piece.alias("piece"), other)
    placed = placed.select("at", F.least("piece", "other").alias("x"), F.greatest("piece", "other").alias("y"), "node")
    groups = placed.join(nodes.select("node", "n", "ngrams"), "node").select("at", "x", "y", "node", "n", "ngrams")
    groups = groups.repartition("at", "x", "y").sortWithinPartitions("at", "x", "y", "node")
    found = components(groups.mapInArrow(_link_groups(percent), "a long, b long"))

    copies = every.where("n > 0 AND id IS NOT NULL").groupBy(*same).agg(F.min("id").alias("node"))
    classes = copies.join(found, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    rows = every.select("id", *same).join(classes, same, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return rows.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
