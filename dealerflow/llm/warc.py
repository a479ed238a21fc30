"""WARC archives of web pages: writing them, and assembling their records to captures.

Each capture has a request, a response and a metadata record.  The request and the metadata name the
response in ``WARC-Concurrent-To``.  A page whose payload an earlier page has already brought is
stored as a revisit without payload.  Spark's text writer writes the records, so its
commit protocol decides which files count; archives are gzip-compressed.

Reading follows each record's ``Content-Length``, so payloads may hold anything, record headers
included.  Records of a capture meet by the record that they name.  Archives of other origin may chain their records
or name several; the identifiers are then followed to the smallest that all of them reach.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.checkpoint import cut, new_folder
from dealerflow.operators.graph import component_roots

RECORDS_PER_FILE = 6_000
BATCH_BYTES = 4 << 20
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SCHEMA = "type string, record string, concurrent_to array<string>, target_uri string, refers_to string, fields map<string,string>, payload_bytes long, payload_digest string"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the payload's SHA-1: each 10 hexadecimal digits give 8 characters."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: Column | str, headers: list[tuple[str, Column]], block: Column) -> Column:
    """A record without the blank lines behind it; headers without value are left out."""
    lines = [F.concat(F.lit("WARC/1.0\r\nWARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines += [F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")), F.lit("\r\n")]
    return F.concat(F.concat_ws("\r\n", *lines), block)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files into the new ``folder``.

    A null html is an empty payload.  Of equal payloads, the smallest ``page_id`` has the response
    and the others revisit it.  White space and control characters in URLs are written as ``%20``.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", base32_sha1(F.col("payload")))
    firsts = cut(rows.groupBy("digest").agg(F.min("page_id").alias("first")))
    own = F.col("page_id").eqNullSafe(F.col("first"))
    known = rows.join(firsts, "digest").withColumn("id", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))).withColumn("own", own)
    uri = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    shared = [("WARC-Target-URI", uri), ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"))]
    part = lambda name: ("WARC-Record-ID", F.regexp_replace("id", ">$", f":{name}>"))
    about = F.concat_ws("\r\n", F.concat(F.lit("page-id: "), F.col("page_id").cast("string")), F.concat(F.lit("payload-bytes: "), F.octet_length("payload").cast("string")), F.lit(""))
    records = F.array(
        _record("request", [part("request"), ("WARC-Concurrent-To", F.col("id")), *shared], F.lit("GET / HTTP/1.1\r\n\r\n")),
        _record(F.when(F.col("own"), "response").otherwise("revisit"),
                [("WARC-Record-ID", F.col("id")), *shared, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
                 ("WARC-Refers-To", F.when(~F.col("own"), F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">"))))],
                F.concat(F.lit(_HTTP), F.when(F.col("own"), F.col("payload")).otherwise(""))),
        _record("metadata", [part("metadata"), ("WARC-Concurrent-To", F.col("id")), *shared, ("Content-Type", F.lit("application/warc-fields"))], about),
    )
    known.select(F.explode(records).alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def _fields(lines: bytes) -> dict[str, str]:
    """Values by lower-case name; those of a repeated field are joined by a space."""
    fields: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")):
        if colon:
            name = name.strip().lower()
            fields[name] = f"{fields[name]} {value.strip()}" if name in fields else value.strip()
    return fields


class _Unpacked(io.RawIOBase):
    """The bytes of gzip members, one after another, up to where the data are cut off or damaged."""

    def __init__(self, content: bytes) -> None:
        self.content, self.at, self.member = content, 0, zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, out: memoryview) -> int:
        while True:
            if self.member.eof:
                self.member = zlib.decompressobj(31)
            piece = self.content[self.at : self.at + (1 << 16)]
            try:
                data = self.member.decompress(piece, len(out))
            except zlib.error:
                return 0
            self.at += len(piece) - len(self.member.unconsumed_tail) - len(self.member.unused_data)
            if data or not piece:
                out[: len(data)] = data
                return len(data)


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, which may be gzip-compressed.

    Only one record is unpacked at a time.  Reading stops at what isn't a record, and at a record that is cut off or damaged.
    """
    packed = content[:2] == b"\x1f\x8b"
    stream = io.BufferedReader(_Unpacked(content), 1 << 16) if packed else io.BytesIO(content)
    while stream.readline().startswith(b"WARC/"):
        lines = []
        while (line := stream.readline()).endswith(b"\r\n") and line != b"\r\n":
            lines.append(line)
        headers = _fields(b"".join(lines))
        size = headers.get("content-length", "")
        if line != b"\r\n" or not size.isdigit():
            return
        block = stream.read(int(size))
        if len(block) < int(size):
            return
        yield headers, block
        stream.read(4)


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row for each record of the archives in ``folder``; ``payload`` only if asked for."""
    schema = _SCHEMA + ", payload binary" * payloads
    names = [f.split()[0] for f in schema.replace("map<string,string>", "map").split(", ")]
    types = [pa.string(), pa.string(), pa.list_(pa.string()), pa.string(), pa.string(), pa.map_(pa.string(), pa.string()), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = lambda rows: pa.record_batch([pa.array([r[k] for r in rows], types[k]) for k in range(len(names))], names)
        rows, size = [], 0
        for content in (x.as_py() for batch in batches for x in batch.column("content")):
            for head, block in parse_records(content):
                kind = head.get("warc-type")
                payload = block.partition(b"\r\n\r\n")[2] if kind in ("response", "request", "revisit") else block
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if kind != "revisit" else head.get("warc-payload-digest", "").removeprefix("sha1:")
                fields = list(_fields(block).items()) if kind == "metadata" else None
                rows.append((kind, head.get("warc-record-id"), head.get("warc-concurrent-to", "").split(), head.get("warc-target-uri"), head.get("warc-refers-to"), fields, len(payload), digest, payload))
                size += len(payload) + 500
                if size > BATCH_BYTES:
                    yield pack(rows)
                    rows, size = [], 0
        yield pack(rows)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, schema)


def _captures(records: DataFrame, key: Column) -> DataFrame:
    """Records with equal ``key`` as one row; ``closed`` unless they name records beyond each other's ``key``."""
    parts = [c for c in records.columns if c in ("type", "record", "target_uri", "refers_to", "fields", "payload_bytes", "payload_digest", "payload")]
    of = lambda *kinds: F.first(F.when(F.col("type").isin(*kinds), F.struct(*parts)), ignorenulls=True)
    return records.withColumn("key", key).groupBy("key").agg(
        of("response", "revisit").alias("response"), of("request").alias("request"), of("metadata").alias("metadata"),
        (F.bool_or(F.col("record") == F.col("key")) & (F.max(F.size("concurrent_to")) < 2)).alias("closed"),
    ).select(F.coalesce("response.record", "key").alias("capture"), "response", "request", "metadata", "closed")


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each capture: ``capture`` (the response's id), ``response``, ``request``, ``metadata``.

    Revisits count as responses.  Parts that the archive lacks are null.  It doesn't matter which of the records names which, nor
    over how many steps.  Records without an id that name no other are left out.
    """
    records = records.filter("record is not null or size(concurrent_to) > 0")
    captures = cut(_captures(records, F.coalesce(F.get("concurrent_to", F.lit(0)), "record")))
    if not captures.filter("not closed").isEmpty():
        links = records.select(F.col("record").alias("src"), F.explode("concurrent_to").alias("dst"))
        captures = _captures(records.join(component_roots(links), F.col("record") == F.col("node"), "left"), F.coalesce("root", "record"))
    return captures.drop("closed")


def archived_pages(spark: SparkSession, folder: str, archive: str | None = None) -> DataFrame:
    """Archive the folder's ``pages``, read the archives back and describe each capture's payload.

    The archives stay in ``archive``, by default a new folder beside the session's checkpoints.
    """
    archive = archive or new_folder(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    captures = assemble_captures(read_records(spark, archive, payloads=False))
    revisit = F.col("response.type") == "revisit"
    return captures.select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"),
        F.when(revisit, F.col("metadata.fields")["payload-bytes"].cast("long")).otherwise(F.col("response.payload_bytes")).alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.type").alias("record_type"),
        F.regexp_extract("response.refers_to", r"<urn:page:(-?\d+)>", 1).try_cast("long").alias("refers_to"),
    )
