"""Web archives: exact round trips, revisits, odd pages and files that other tools can read."""

from __future__ import annotations

import glob
import tempfile

import pytest
import zstandard

from orderlake.llm import warc

SCHEMA = "id long, url string, html string, first string, payload string"
#: Made-up pages, among them bytes that end a line of the writer and an address with a line break.
PAGES = [
    (3, "http://a.example/", "<p>same</p>"), (1, "http://b.example/\r\nX: y", "<p>same</p>"),
    (7, None, None), (6, "http://c.example/é漢", ""), (None, "http://d.example/", "<p>same</p>"),
    (None, None, "only here"), (9, "u", warc.EMPTY_FRAME.decode() * 3 + "\r\n\r\n"),
    (10, "v", "long é" * 200_000), (1, "again", "<p>same</p>"),
]


@pytest.fixture
def archive(spark):
    def write(rows, **options):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archives"
        pages = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
        warc.write_archives(pages, folder, page_id="id", **options)
        return folder

    return write


def test_pages_come_back_whole_and_copies_as_revisits(spark, archive):
    rows = warc.read_archives(spark, archive(PAGES)).collect()
    got = sorted((r.record_id or "", r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in rows)
    first = {}
    for page_id, _, html in PAGES:
        if page_id is not None:
            first[html or ""] = min(first.get(html or "", page_id), page_id)
    want = []
    for page_id, _, html in PAGES:
        payload, origin = (html or "").encode(), first.get(html or "")
        whole = origin in (None, page_id)
        want.append((str(page_id or ""), "response" if whole else "revisit", None if whole else str(origin),
                     len(payload), warc.payload_digest(payload)))
    assert got == sorted(want)
    texts = {r.record_id: r.payload.decode() for r in rows if r.record_type == "response" and r.record_id}
    assert texts == {str(i): h or "" for i, _, h in PAGES if i in (1, 6, 9, 10)}
    urls = {r.record_id: r.url for r in rows if r.record_id in ("3", "6", "7")}
    assert urls == {"3": "http://a.example/", "6": "http://c.example/é漢", "7": None}
    assert "http://b.example/%0D%0AX:%20y" in {r.url for r in rows}


def test_short_payloads_can_be_kept_whole_and_payloads_left_out(spark, archive):
    rows = warc.read_archives(spark, archive(PAGES, least_revisit_bytes=1_000), payloads=False).collect()
    assert {r.record_type for r in rows} == {"response"} and {r.payload for r in rows} == {None}


def test_every_file_begins_with_its_dictionary_and_is_valid_zstandard(archive):
    folder = archive([(i, f"http://e.example/{i}", f"<html><body>page {i}</body></html>") for i in range(300)])
    for name in glob.glob(f"{folder}/part-*"):
        with open(name, "rb") as file:
            data = file.read()
        size = int.from_bytes(data[4:8], "little")
        assert data.startswith(warc.DICTIONARY_FRAME) and size > 1_000
        words = zstandard.ZstdCompressionDict(data[8 : 8 + size])
        reader = zstandard.ZstdDecompressor(words).stream_reader(data, read_across_frames=True)
        text = reader.read()
        assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n")


def test_no_pages_give_no_records_and_damage_is_found(spark, archive):
    assert warc.read_archives(spark, archive([])).count() == 0
    record = warc._record(1, "u", b"text", warc.payload_digest(b"text"), None, "2026-01-01T00:00:00Z")
    assert warc._parse(record)[-1] == b"text"
    with pytest.raises(ValueError, match="damaged"):
        warc._parse(record.replace(b"\r\n\r\ntext", b"\r\n\r\ntexT"))
    frames = warc.EMPTY_FRAME + zstandard.compress(record)
    assert list(warc._frames(memoryview(frames))) == [record]
    with pytest.raises(ValueError, match="ends within"):
        list(warc._frames(memoryview(frames[:-3])))
