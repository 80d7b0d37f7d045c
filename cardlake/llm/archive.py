"""WARC archives: writing captures, reading records, assembling transactions.

A capture is a request, a response and a metadata record that name each other by
``WARC-Concurrent-To``. A response whose payload was already captured becomes a
revisit record that refers to the first one. Every record is a gzip member of its own.
Spark's text writer makes the files, so they go to any storage Spark knows; its line
separator is an empty gzip member, which readers pass over.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.times import format_event_time
from cardlake.llm.tables import store

RECORD_END = "\r\n\r\n"
#: Shorter payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100
#: Compressed records are written in chunks of this size, so many to a file.
CHUNK_BYTES = 1_000_000
CHUNKS_PER_FILE = 64
COMPRESSION_LEVEL = 4
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
ROWS_AT_ONCE = 500
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CONTENT_TYPES = {
    "request": "application/http; msgtype=request", "response": "application/http; msgtype=response",
    "metadata": "application/warc-fields",
}
RECORD_SCHEMA = (
    "record_id string, type string, target_uri string, concurrent_to string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def record_uri(capture: Column, kind: str) -> Column:
    return F.concat(F.lit("urn:capture:"), F.coalesce(capture.cast("string"), F.lit("")), F.lit(f":{kind}"))


def _record(kind: Column | str, own: Column, block: Column, uri: Column, fields: dict[str, Column]) -> Column:
    """Bytes of a record; fields that are NULL are left out."""
    named = {"WARC-Record-ID": F.concat(F.lit("<"), own, F.lit(">")), "WARC-Target-URI": uri, **fields}
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind if isinstance(kind, Column) else F.lit(kind)),
        *[F.concat(F.lit(f"{name}: "), value) for name, value in named.items()],
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    return F.concat(header, F.lit(RECORD_END), block, F.lit(RECORD_END)).cast("binary")


def _compressed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chunks of gzip members, one member a record."""
    chunk, size = [], 0
    for batch in batches:
        for record in batch["value"]:
            chunk.append(gzip.compress(record, COMPRESSION_LEVEL, mtime=0))
            size += len(chunk[-1])
            if size >= CHUNK_BYTES:
                yield pd.DataFrame({"value": [b"".join(chunk)]})
                chunk, size = [], 0
    if chunk:
        yield pd.DataFrame({"value": [b"".join(chunk)]})


def write_archive(captures: DataFrame, folder: str) -> None:
    """Write captures to gzipped WARC files in a new folder.

    ``captures`` has the columns capture (a unique id), url, payload (binary), request
    and metadata (strings; NULL leaves the record out), and may have captured_at (a timestamp;
    otherwise, and for NULL, the time of writing). Other columns are not read. NULL payloads are
    empty. Of equal payloads of at least ``LEAST_REVISIT_BYTES`` the smallest capture is stored.
    Captures with equal or NULL ids can't be told apart later: each gets the requests and
    metadata of all. A file is as large as ``CHUNKS_PER_FILE`` chunks, and a last record, at most.
    """
    payload = F.coalesce("payload", F.lit(b""))
    rows = captures.withColumn("payload", payload).withColumn("digest", F.sha2("payload", 256))
    repeated = (
        rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES).groupBy("digest")
        .agg(F.min("capture").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )
    rows = rows.join(repeated, "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("capture"), F.lit(False))
    response = record_uri(F.col("capture"), "response")
    uri = F.regexp_replace("url", r"[\r\n]", "%0A")
    concurrent = {"WARC-Concurrent-To": F.concat(F.lit("<"), response, F.lit(">"))}
    time = F.coalesce("captured_at", F.current_timestamp()) if "captured_at" in captures.columns else F.current_timestamp()
    common = lambda kind: {
        "WARC-Date": F.replace(format_event_time(time), F.lit("+00:00"), F.lit("Z")), "Content-Type": F.lit(CONTENT_TYPES[kind])
    }
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"), F.lit(RECORD_END),
    )
    block = F.when(revisit, head).otherwise(F.concat(head, F.col("payload").cast("string")))
    fields = common("response") | {
        "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": F.when(revisit, F.concat(F.lit("<"), record_uri(F.col("first"), "response"), F.lit(">"))),
    }
    records = F.array(
        _record(F.when(revisit, "revisit").otherwise("response"), response, block, uri, fields),
        *[
            F.when(F.col(kind).isNotNull(), _record(kind, record_uri(F.col("capture"), kind), F.col(kind), uri, common(kind) | concurrent))
            for kind in ("request", "metadata")
        ],
    )
    found = rows.select(F.explode(records).alias("value")).where("value IS NOT NULL")
    found.mapInPandas(_compressed, "value binary").select(F.col("value").cast("string")).write.options(
        lineSep=EMPTY_MEMBER.decode("latin-1"), encoding="ISO-8859-1", maxRecordsPerFile=CHUNKS_PER_FILE
    ).text(folder)


def parse_records(content: bytes) -> Iterator[tuple]:
    """The records of a WARC file, plain or gzipped, as rows of ``RECORD_SCHEMA``.

    Records are read one by one. Payloads of responses are what follows the HTTP header. A
    revisit has no payload; its size and digest are those its headers state.
    """
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = gzip.open(stream)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        header = {}
        while (line := stream.readline()).strip():
            name, _, value = str(line, "utf-8", "replace").partition(":")
            header[name.lower()] = value.strip()
        payload, size, digest = stream.read(int(header["content-length"])), None, None
        kind = header.get("warc-type")
        if kind in ("response", "revisit"):
            http, _, payload = payload.partition(b"\r\n\r\n")
            if kind == "revisit":
                stated = [v for n, _, v in (x.partition(b":") for x in http.split(b"\r\n")) if n.lower() == b"content-length"]
                size = int(stated[0]) if stated else None
                digest, payload = header.get("warc-payload-digest", "").rpartition(":")[2] or None, None
        if payload is not None:
            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        link = lambda name: header[name].strip("<>") if name in header else None
        yield (
            link("warc-record-id"), kind, link("warc-target-uri"), link("warc-concurrent-to"), link("warc-refers-to"),
            size, digest, payload,
        )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files in a folder; a task holds one file at a time."""
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                records = parse_records(content)
                while some := list(islice(records, ROWS_AT_ONCE)):
                    yield pd.DataFrame(some, columns=names).astype({"payload_bytes": "Int64"})

    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(parse, RECORD_SCHEMA)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One row per capture: capture_uri, response, requests and metadata.

    The capture is named by its response or revisit record. Requests and metadata join
    through the record they are concurrent to, or through the response that names them;
    metadata may name the request instead. Records of a capture without a response come
    back with a NULL response.
    """
    records = store(records, "warc-records")  # or each use below would parse the archive again
    fields = [c for c in records.columns if c != "record_id"]
    whole = F.struct("record_id", *fields)
    answers = records.where("type IN ('response', 'revisit')").select(F.col("record_id").alias("capture_uri"), whole.alias("response"))
    named = records.where("type IN ('response', 'revisit') AND concurrent_to IS NOT NULL").select(
        F.col("concurrent_to").alias("record_id"), F.col("record_id").alias("_named_by")
    ).dropDuplicates(["record_id"])
    others = records.where("type IN ('request', 'metadata')").join(named, "record_id", "left")
    requests = others.where("type = 'request'").withColumn("capture_uri", F.coalesce("_named_by", "concurrent_to", "record_id"))
    through = requests.select(F.col("record_id").alias("concurrent_to"), F.col("capture_uri").alias("_through"))
    attached = requests.select("capture_uri", "type", whole.alias("record")).union(
        others.where("type = 'metadata'").join(through, "concurrent_to", "left").select(
            F.coalesce("_named_by", "_through", "concurrent_to", "record_id").alias("capture_uri"), "type", whole.alias("record")
        )
    )
    of = lambda kind: F.collect_list(F.when(F.col("type") == kind, F.col("record")))
    gathered = attached.groupBy("capture_uri").agg(of("request").alias("requests"), of("metadata").alias("metadata"))
    return answers.join(gathered, "capture_uri", "full_outer")
