"""WARC files as other tools expect them, and links in both directions."""

import datetime as dt
import glob
import zlib

from cardlake.llm import archive

CAPTURES = "capture long, url string, payload binary, request string, metadata string, captured_at timestamp, digest string"


def _members(content):
    while content:
        inflate = zlib.decompressobj(31)
        yield inflate.decompress(content)
        content = inflate.unused_data


def test_every_record_is_a_dated_gzip_member(spark, workdir, monkeypatch):
    """Made-up captures: equal payloads, a NULL id and url, and a column that clashes."""
    monkeypatch.setattr(archive, "CHUNKS_PER_FILE", 2)
    noon = dt.datetime(2024, 5, 6, 12, tzinfo=dt.timezone.utc)
    page = b"x" * 200
    rows = [(1, "http://a/", page, "GET /", None, noon, "d"), (2, "http://b/", page, None, "k: v", noon, "d"), (None, None, None, None, None, None, None)]
    archive.write_archive(spark.createDataFrame(rows, CAPTURES), f"{workdir}/warc")
    records = [m for path in glob.glob(f"{workdir}/warc/part-*") for m in _members(open(path, "rb").read()) if m]
    assert len(records) == 5
    for record in records:
        head, _, block = record.partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert head.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert int(fields[b"Content-Length"]) == len(block) - 4
        assert {b"WARC-Record-ID", b"WARC-Type", b"WARC-Date", b"Content-Type"} <= fields.keys()
        assert (fields[b"WARC-Type"] == b"revisit") == (b"WARC-Profile" in fields)
    assert sum(b"WARC-Date: 2024-05-06T12:00:00.000000Z\r\n" in r for r in records) == 4
    found = archive.assemble_transactions(archive.read_archive(spark, f"{workdir}/warc")).collect()
    assert sorted((len(r["requests"] or []), len(r["metadata"] or [])) for r in found) == [(0, 0), (0, 1), (1, 0)]


def test_links_join_in_both_directions(spark):
    """A response may name its request, and metadata either of them."""
    rows = [
        ("a", "response", "ra"), ("ra", "request", None), ("ma", "metadata", "ra"), ("b", "revisit", None), ("rb", "request", "b"),
        ("mb", "metadata", "b"), ("lone", "request", None), ("c", "response", "mc"), ("mc", "metadata", None),
    ]
    records = spark.createDataFrame(rows, "record_id string, type string, concurrent_to string")
    got = {
        r["capture_uri"]: (r["response"] is not None, [x["record_id"] for x in r["requests"]], [x["record_id"] for x in r["metadata"]])
        for r in archive.assemble_transactions(records).collect()
    }
    assert got == {"a": (True, ["ra"], ["ma"]), "b": (True, ["rb"], ["mb"]), "lone": (False, ["lone"], []), "c": (True, [], ["mc"])}
    assert archive.assemble_transactions(records.limit(0)).count() == 0
