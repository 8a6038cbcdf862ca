"""Converting legacy ARC archives to WARC, and reading WARC files back.

An ARC file opens with a version block, whose second line gives the format version; the
version decides which fields a record's header line has. The last field is the length
of the record's content. ARC knows no record ids, types or digests: they are made here
from the record's place in its archive and from its payload. A payload that another
record already has is written once; the others refer to it (``revisit``).
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Header fields by format version, as the version block lists them.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "result_code", "checksum", "location", "offset", "filename", "length"),
}

# Shorter payloads are kept in every record: a reference would take more room.
LEAST_SHARED_PAYLOAD = 100

_BATCH_BYTES = 8 << 20

_ARC_TYPE = pa.schema([("archive", pa.string()), ("offset", pa.int64()), *((c, pa.string()) for c in ("url", "ip", "date", "mime", "http_head")), ("payload", pa.binary())])
_ARC_SCHEMA = "archive string, offset long, url string, ip string, date string, mime string, http_head string, payload binary"
_WARC_TYPE = pa.schema([*((c, pa.string()) for c in ("record_id", "record_type", "refers_to", "url", "date", "http_head", "payload_digest")), ("payload_bytes", pa.int64())])
_WARC_SCHEMA = "record_id string, record_type string, refers_to string, url string, date string, http_head string, payload_digest string, payload_bytes long"


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, bytes], bytes]]:
    """Offset, header fields and content of every record behind the version block.

    A file that ends within a record yields what there is of it. A header line that
    lacks fields of its version ends the file, as its length is unknown.
    """
    at, fields = 0, ARC_FIELDS[b"1"]
    while at < len(content):
        if content[at : at + 1] in (b"\n", b"\r"):  # records are set apart by line ends
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at : end if end >= 0 else len(content)].rstrip(b"\r")
        version_block = at == 0 and line.startswith(b"filedesc:")
        names = ARC_FIELDS[b"1"] if version_block else fields
        values = line.rsplit(b" ", len(names) - 1)  # only the url, the first field, may hold blanks
        if end < 0 or len(values) < len(names) or not values[-1].isdigit():
            return
        body = content[end + 1 : end + 1 + int(values[-1])]
        if version_block:
            fields = ARC_FIELDS.get(body.split(b" ", 1)[0], fields)
        else:
            yield at, dict(zip(names, values, strict=True)), body
        at = end + 1 + int(values[-1])


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 500 + sum(len(v) for v in row.values() if isinstance(v, (bytes, str)))
        if size > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


def read_arcs(archives: DataFrame) -> DataFrame:
    """Records of ARC files given as ``name`` and ``content`` (binary).

    The HTTP head, if the content starts with one, is parted from the payload. Null and
    empty files have no records.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                for offset, fields, body in arc_records(content.as_py() or b""):
                    head, parted, payload = body.partition(b"\r\n\r\n") if body.startswith(b"HTTP/") else (b"", b"", body)
                    row = {k: fields[k].decode("utf-8", "replace") for k in ("url", "ip", "date", "mime")}
                    yield row | {"archive": name.as_py(), "offset": offset, "http_head": (head + parted).decode("utf-8", "replace"), "payload": payload}

    return archives.select("name", "content").mapInArrow(lambda batches: _in_batches(rows(batches), _ARC_TYPE), _ARC_SCHEMA)


def arcs_to_warc(archives: DataFrame, path: str, capture_order: Column | None = None) -> None:
    """Write the records of ARC files as gzipped WARC files below ``path``.

    Of records with equal payloads of at least ``LEAST_SHARED_PAYLOAD`` bytes, the first
    by ``capture_order`` (an expression over the columns of ``read_arcs``; by default
    the archive date) is a response, the others revisits of it. Ties go to the smaller
    record id. Only digests are grouped, so a payload of very many records is no burden.
    """
    name = F.md5(F.concat_ws(":", "archive", "offset").cast("binary"))
    record_id = F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")
    records = read_arcs(archives).withColumn("record_id", record_id).withColumn("digest", F.sha2("payload", 256))
    shared = F.length("payload") >= LEAST_SHARED_PAYLOAD
    order = F.col("date") if capture_order is None else capture_order
    firsts = records.where(shared).select("digest", F.struct(order.alias("o"), F.col("record_id").alias("first_id")).alias("first"))
    firsts = firsts.groupBy(F.col("digest").alias("key")).agg(F.min("first")["first_id"].alias("first_id"))
    rows = records.withColumn("key", F.when(shared, F.col("digest")).otherwise(F.col("record_id"))).join(firsts, "key", "left")

    again = F.col("first_id") != F.col("record_id")
    block = F.concat(F.col("http_head").cast("binary"), F.when(again, F.lit("").cast("binary")).otherwise(F.col("payload")))
    stamp = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3T$4:$5:$6Z")
    http = F.length("http_head") > 0
    lines = [
        F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").when(http, "response").otherwise("resource")),
        F.concat(F.lit("WARC-Record-ID: "), F.col("record_id")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Date: "), stamp),
        F.concat(F.lit("WARC-IP-Address: "), F.col("ip")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.concat(F.lit("X-Payload-Length: "), F.length("payload")),
        F.when(again, F.concat(F.lit("WARC-Refers-To: "), F.col("first_id"))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        F.concat(F.lit("Content-Type: "), F.when(http, "application/http; msgtype=response").otherwise(F.col("mime"))),
        F.concat(F.lit("Content-Length: "), F.length(block)),
    ]
    head = F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n")).cast("binary")
    # A record ends with two line ends; the writer adds the second.
    record = F.concat(head, block, F.lit("\r\n").cast("binary")).cast("string")
    rows.select(record.alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b":")
            fields[name.decode().lower()] = value.strip().decode("utf-8", "replace")
        yield fields, stream.read(int(fields["content-length"]))


def read_warcs(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files below ``path``, with the size and digest of
    its payload: measured where the payload is there, as declared for a revisit."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for content in batch.column(0):
                with gzip.GzipFile(fileobj=io.BytesIO(content.as_py())) as stream:
                    for fields, block in warc_records(io.BufferedReader(stream, 1 << 20)):
                        http = fields["content-type"].startswith("application/http")
                        head, parted, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
                        whole = fields["warc-type"] != "revisit"
                        yield {
                            "record_id": fields["warc-record-id"],
                            "record_type": fields["warc-type"],
                            "refers_to": fields.get("warc-refers-to"),
                            "url": fields["warc-target-uri"],
                            "date": fields["warc-date"],
                            "http_head": (head + parted).decode("utf-8", "replace"),
                            "payload_digest": hashlib.sha256(payload).hexdigest() if whole else fields["warc-payload-digest"].partition(":")[2],
                            "payload_bytes": len(payload) if whole else int(fields["x-payload-length"]),
                        }

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(lambda batches: _in_batches(rows(batches), _WARC_TYPE), _WARC_SCHEMA)
