"""Pages written to web archives come back whole."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io

import pyarrow.fs
import pytest

from feedloom.llm import warc

PAGES = "page_id long, url string, html string, payload int, id string"


def _pages(spark, rows):
    return spark.createDataFrame([(*row, 1, "x") for row in rows], PAGES)


def test_pages_come_back_from_archives(spark, tmp_path):
    rows = [(i, f"http://a.example/{i}?q=100%25", f"<p>{'é' * (i % 50)}\r\n\r\n{i % 70}</p>") for i in range(200)]
    rows += [(900, None, None), (901, "http://b.example/ \n%", ""), (902, "", "\0" * 3_000_000),
             (-5, "http://é.example", rows[7][2])]
    found = {r["id"]: r for r in warc.archive_pages(_pages(spark, rows).repartition(3), str(tmp_path)).collect()}
    first: dict[str, int] = {}
    for number, _, html in sorted(rows):
        first.setdefault(html or "", number)
    assert len(found) == len(rows)
    for number, url, html in rows:
        got, payload = found[number], (html or "").encode()
        refers_to = first[html or ""] if first[html or ""] != number else None
        assert (got["url"], got["refers_to"], got["payload_bytes"]) == (url, refers_to, len(payload))
        assert got["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert got["record_type"] == ("response" if refers_to is None else "revisit")
        assert got["payload"] == (payload if refers_to is None else None)


def test_small_payloads_and_repeated_rows_stay_responses(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "long one"), (3, "u", "long one"), (4, "u", "long one"),
            (None, "u", "long one"), (None, "v", "alone")]
    found = warc.archive_pages(_pages(spark, rows), str(tmp_path), least_bytes=3).collect()
    kinds = sorted((r["id"] or 0, r["record_type"], r["refers_to"]) for r in found)
    assert kinds == [(0, "response", None), (0, "revisit", 3), (1, "response", None), (2, "response", None),
                     (3, "response", None), (3, "response", None), (4, "revisit", 3)]


def test_no_pages_give_no_records(spark, tmp_path):
    assert warc.archive_pages(_pages(spark, []), str(tmp_path)).count() == 0


def test_every_record_can_be_inflated_alone():
    pages = [{"id": i, "url": "u", "payload": bytes([i]) * i * 700_000, "refers_to": None} for i in range(5)]
    stream = gzip.compress(b"".join(warc.page_record(p, "2026-01-01T00:00:00Z") for p in pages))
    out = io.BytesIO()
    places = list(warc.split_members(gzip.GzipFile(fileobj=io.BytesIO(stream)), out.write))
    assert gzip.decompress(out.getvalue()) == gzip.decompress(stream)
    for page, at in reversed(list(zip(pages, places))):
        member = out.getvalue()[at["offset"]:at["offset"] + at["length"]]
        assert warc.parse_member(member)["payload"] == page["payload"]


def test_foreign_archives_are_normalised(spark, tmp_path):
    # A made-up crawl: other header order and case, line ends between records, two gzip streams.
    record = (b"WARC/1.0\r\ncontent-length: 5\r\nWARC-Type: metadata\r\n"
              b"WARC-Record-ID: <urn:uuid:0000000a-0000-0000-0000-000000000001>\r\n\r\na\r\n\r\n\r\n\r\n\r\n")
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "crawl.warc.gz").write_bytes(gzip.compress(record + record) + gzip.compress(record))
    files = spark.createDataFrame([("crawl.warc.gz",)], "file string")
    index = warc.normalise_archives(files, f"file:{tmp_path}/old", str(tmp_path / "new")).collect()
    assert [r["record_type"] for r in index] == ["metadata"] * 3
    store, place = warc.open_folder(str(tmp_path / "new/archives"))
    assert isinstance(store, pyarrow.fs.LocalFileSystem)
    with open(f"{place}/{index[0]['file']}", "rb") as file:
        file.seek(index[2]["offset"])
        assert gzip.decompress(file.read(index[2]["length"])).endswith(b"a\r\n\r\n\r\n\r\n")


def test_a_cut_archive_is_an_error():
    stream = gzip.compress(warc.page_record({"id": 1, "url": "u", "payload": b"x" * 9000, "refers_to": None}, "t"))
    with pytest.raises(EOFError):
        list(warc.split_members(gzip.GzipFile(fileobj=io.BytesIO(stream[:-40])), io.BytesIO().write))
