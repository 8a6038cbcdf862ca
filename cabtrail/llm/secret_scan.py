"""Secrets in texts: known forms by pattern, unknown ones by tests of randomness.

Keys and passwords that follow a known form are found by pattern. Others are long runs
of the symbols of some encoding. Each such run is tested for what random symbols look
like: all symbols equally frequent, no long or short runs of high or low symbols, no
correlation between neighbours. Short runs tell less than long ones, so the cut-off is
chosen for each encoding and length from all runs of the corpus, such that at most a
set share of what is reported is not random, as far as the number of runs can tell.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabtrail.llm.ragged import parts_by_size
from cabtrail.session import work_dir
from cabtrail.sources.tables import read_table

# In texts whose A-Z are lower-cased, so letters match in either case.
ASSIGNED = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
ASSIGNED_WORDS = (b"passw", b"secret", b"token", b"api")
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(rb"[0-9a-f]{24,}")
ENCODED = re.compile(rb"[A-Za-z0-9+/_-]{20,}")

KINDS = ("assign", "access", "hex", "random")
ENCODINGS = {
    "hex": b"0123456789abcdef",
    "upper_hex": b"0123456789ABCDEF",
    "base32": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": b"0123456789abcdefghijklmnopqrstuvwxyz",
    "base62": b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
# Runs are compared with runs of similar length: 20-23, 24-31, 32-47, 48-95, 96 and more.
LENGTH_BANDS = (24, 32, 48, 96)

_SPAN = "struct<start:int,kind:int,end:int>"
_FOUND = f"id {{}}, known array<{_SPAN}>, tested array<struct<start:int,end:int,encoding:string,band:int,p:double>>"


def encoding_of(run: bytes) -> str | None:
    """The narrowest encoding that has all symbols; none without both letters and digits."""
    if run.isalpha() or not re.search(rb"[0-9]", run) or not re.search(rb"[A-Za-z]", run):
        return None
    return next((k for k, symbols in ENCODINGS.items() if not run.translate(None, symbols)), None)


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(run: bytes, encoding: str) -> float:
    """Probability that random symbols look at most as random as these."""
    symbols = ENCODINGS[encoding]
    size, n = len(symbols), len(run)
    at = np.array([symbols.index(c) for c in run])
    counts = np.bincount(at, minlength=size)
    uniform = float(((counts - n / size) ** 2).sum() * size / n)
    free = size - 1  # Wilson-Hilferty: the cube root of chi-squared is nearly normal
    z = ((uniform / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
    p_uniform = 0.5 * math.erfc(z / math.sqrt(2))

    high = at >= size / 2
    ups, downs = int(high.sum()), int(n - high.sum())
    runs = 1 + int((high[1:] != high[:-1]).sum())
    mean = 1 + 2 * ups * downs / n
    spread = (mean - 1) * (mean - 2) / (n - 1)
    p_runs = _two_sided((runs - mean) / math.sqrt(spread)) if spread > 0 else 1e-12

    centred = at - at.mean()
    power = float((centred**2).sum())
    serial = float((centred[1:] * centred[:-1]).sum()) / power if power else 1.0
    p_serial = _two_sided((serial + 1 / n) * math.sqrt(n))

    # Fisher's method for three tests: chi-squared with six degrees of freedom.
    half = -sum(math.log(max(p, 1e-300)) for p in (p_uniform, p_runs, p_serial))
    return math.exp(-half) * (1 + half + half * half / 2)


def scan(text: bytes) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, str, int, float]]]:
    """Spans of known kinds (start, kind, end) and tested runs, in code points."""
    known = []
    lowered = text.lower()
    if any(w in lowered for w in ASSIGNED_WORDS):
        known += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(lowered) if len(m[2]) >= 6]
    if b"AKIA" in text:
        known += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
    known += [(m.start(), 2, m.end()) for m in HEX_KEY.finditer(text)]
    known.sort()
    tested = []
    for m in ENCODED.finditer(text):
        encoding = encoding_of(m[0])
        if encoding and not any(s < m.end() and m.start() < e for s, _, e in known):
            band = sum(len(m[0]) >= b for b in LENGTH_BANDS)
            tested.append((m.start(), m.end(), encoding, band, randomness(m[0], encoding)))
    if (known or tested) and not text.isascii():
        points = np.zeros(len(text) + 1, np.int64)
        np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80, out=points[1:])
        known = [(int(points[s]), k, int(points[e])) for s, k, e in known]
        tested = [(int(points[s]), int(points[e]), *more) for s, e, *more in tested]
    return known, tested


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    run = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("encoding", pa.string()), ("band", pa.int32()), ("p", pa.float64())]))
    for batch in batches:
        texts = batch.column(1).fill_null("").cast(pa.binary())
        known, tested = [], []
        for lo, hi in parts_by_size(texts):
            for text in texts.slice(lo, hi - lo).to_pylist():
                a, b = scan(text)
                known.append([dict(zip(("start", "kind", "end"), x, strict=True)) for x in a])
                tested.append([dict(zip(("start", "end", "encoding", "band", "p"), x, strict=True)) for x in b])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(known, span), pa.array(tested, run)], ["id", "known", "tested"])


def cutoffs(tested: DataFrame, false_share: float) -> dict[str, float]:
    """The least p for each encoding and length band at which a run counts as random.

    Random runs have evenly spread p; others crowd near 0. Twice the runs above one
    half therefore estimates how many are random, and what lies above a cut-off beyond
    their share of it is false. The cut-off is the least one (in hundredths) with at
    most ``false_share`` of that, or with no more than chance explains: of few random runs
    all may lie below one half, so they pass unless runs above one half are missing by
    more than two standard deviations. A run that is alone thus passes from 0.01 on. At
    most a hundred counts per encoding and band are gathered.
    """
    percent = F.least(F.floor(F.col("p") * 100), F.lit(99)).cast("int")
    counts = tested.groupBy(F.concat_ws(":", "encoding", "band").alias("k"), percent.alias("percent")).count().collect()
    found = {}
    for k in {r.k for r in counts}:
        by = np.zeros(100)
        for r in counts:
            if r.k == k:
                by[r.percent] = r["count"]
        above = by[::-1].cumsum()[::-1]
        for percent in range(1, 51):
            half = 50 / (100 - percent)  # the share of random runs above the cut-off that lies above one half
            chance = 2 * math.sqrt(above[percent] * half * (1 - half))
            if above[percent] and above[50] >= (1 - false_share) * half * above[percent] - chance:
                found[k] = percent / 100
                break
    return found


def find_secrets(docs: DataFrame, false_share: float = 0.05, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every secret of every whole text.

    Returns one row per input row: the id and ``secrets``, an array of ``start``,
    ``kind`` (an index into ``KINDS``) and ``end`` in code points, the end exclusive,
    in order of start and kind. Spans of one kind never overlap. A null or empty text
    has none. Repeated rows are scanned each; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Written once: cut-offs are taken from all runs before any run is judged.
    folder = work_dir(spark, "secret-scan")
    rows.mapInArrow(_scan_batches, _FOUND.format(rows.schema["id"].dataType.simpleString())).write.parquet(folder)
    found = spark.read.parquet(folder)
    least = cutoffs(found.select(F.inline("tested")), false_share)
    if least:
        table = F.create_map(*(F.lit(x) for pair in sorted(least.items()) for x in pair))
        passed = F.filter("tested", lambda t: t["p"] >= F.coalesce(F.try_element_at(table, F.concat_ws(":", t["encoding"], t["band"])), F.lit(2.0)))
        more = F.transform(passed, lambda t: F.struct(t["start"].alias("start"), F.lit(3).alias("kind"), t["end"].alias("end")))
        spans = F.array_sort(F.concat("known", more))
    else:
        spans = F.col("known")
    return found.select(F.col("id").alias(id_col), spans.alias("secrets"))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _number_of(kind: str) -> Column:
    at = KINDS.index(kind)
    return F.size(F.filter("secrets", lambda s: s["kind"] == at)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts by known kind, a digest of those, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id",
        _number_of("assign"),
        _number_of("access"),
        _number_of("hex"),
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
