"""Web archives: round trips, revisits and damaged files."""

import base64
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from wagegrid.llm import storage, web_archives

DATE = "2000-01-01T00:00:00Z"
# Made up for the test: null, empty, very long, repeated and odd pages.
PAGES = [
    (3, "http://a.example/3", "same"), (1, "http://a.example/1", "same"), (2, "http://a.example/2", None),
    (4, None, ""), (5, "http://a.example/ü\r\nX: 1", "ü日本\x00\r\n\r\nWARC/1.1"), (6, "u", "x" * 3_000_000),
    (1, "http://a.example/1", "same"), (None, "no id", "same"), (None, "no id", "alone"), (None, "no id", "alone"),
]
SCHEMA = "page_id long, url string, html string"


def round_trip(spark, pages, path, **options):
    archives = web_archives.write_archives(pages, path, DATE, **options)
    return archives, web_archives.read_archives(spark, path, archives)


@pytest.mark.parametrize("broadcast_rows", [storage.BROADCAST_ROWS, 0])
def test_round_trip(spark, tmp_path, monkeypatch, broadcast_rows):
    monkeypatch.setattr(storage, "BROADCAST_ROWS", broadcast_rows)
    pages = spark.createDataFrame([(*p, "extra") for p in PAGES], SCHEMA + ", payload string").repartition(3)
    _, rows = round_trip(spark, pages, str(tmp_path / "a"))
    found = [(r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"],
              r["payload"] and r["payload"].decode(), r["problem"]) for r in rows.collect()]
    wanted = []
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        ids = [p for p, _, h in PAGES if (h or "") == (html or "") and p is not None]
        first = min(ids) if ids and page_id != min(ids) else None
        wanted.append((page_id, "revisit" if first else "response", first, len(data),
                       base64.b32encode(hashlib.sha1(data).digest()).decode(),
                       None if first else data.decode() or b"", None))
    assert sorted(map(str, found)) == sorted(map(str, wanted))


def test_small_payloads_are_kept_and_empty_tables_work(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, SCHEMA)
    _, rows = round_trip(spark, pages, str(tmp_path / "a"), min_bytes=5)
    assert {r["record_type"] for r in rows.collect()} == {"response"}
    archives, rows = round_trip(spark, pages.limit(0), str(tmp_path / "b"))
    assert archives.count() == rows.count() == 0


def test_archives_are_cut_and_carry_a_dictionary(spark, tmp_path):
    writer = web_archives.ArchiveWriter(str(tmp_path))
    records = [web_archives.make_record(i, f"http://a.example/{i}", f"<p>page {i} of many</p>".encode() * 40, DATE)
               for i in range(900)]
    assert [writer.add(r) for r in records] == [None] * len(records)
    name = writer.close()["archive"][0]
    data = (tmp_path / name).read_bytes()
    assert int.from_bytes(data[:4], "little") == web_archives.DICTIONARY_MAGIC
    frames = [*web_archives.read_frames(io.BytesIO(data))]
    assert [content for _, content in frames] == records
    # Any record can be read by its offset, with the dictionary.
    size = int.from_bytes(data[4:8], "little")
    reader = web_archives.open_dictionary(data[8:8 + size])
    assert reader.decompressobj().decompress(data[frames[500][0]:]) == records[500]
    # Broken off within a record: all whole ones before it are still read.
    (tmp_path / "cut.warc.zst").write_bytes(data[:frames[500][0] + 20])
    cut = spark.createDataFrame([("cut.warc.zst",)], "archive string")
    rows = web_archives.read_archives(spark, str(tmp_path), cut)
    assert rows.groupBy(F.isnull("problem").alias("fine")).count().orderBy("fine").collect() == [(False, 1), (True, 500)]


@pytest.mark.parametrize("change, problem", [
    ((b"WARC/1.1", b"HTTP/1.1"), "no WARC record"), ((b"WARC-Date", b"Date"), "header lacks warc-date"),
    ((b"text</p>", b"text"), "content length is wrong"), ((b"text</p>", b"TEXT</p>"), "payload digest is wrong"),
])
def test_wrong_records_are_refused(change, problem):
    record = web_archives.make_record(1, "http://a.example/", b"<p>text</p>", DATE)
    assert web_archives.parse_record(record)["payload"] == b"<p>text</p>"
    with pytest.raises(ValueError, match=problem):
        web_archives.parse_record(record.replace(*change))
