"""All archives, pages and answers of web servers here are made up for the tests."""
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from trafficlens.llm.warc import arc_records, captures, convert, read_arc, read_warc, timestamp, warc_records


def http(body: bytes, page: int = 0) -> bytes:
    return b"HTTP/1.1 200 OK\r\nX-Page: %d\r\n\r\n" % page + body


def archive(version: int, records: list[tuple[bytes, bytes, bytes]]) -> bytes:
    middle = b"" if version == 1 else b" 200 - - 17 made.arc"

    def record(url, kind, block, date=b"20050607080910"):
        return b"%s 192.0.2.7 %s %s%s %d\n%s\n" % (url, date, kind, middle, len(block), block)

    start = record(b"filedesc://made.arc", b"text/plain", b"%d 0 made\nURL IP-address ...\n\n" % version, b"2005")
    return start + b"".join(record(*r) for r in records)


def read(content: bytes) -> list[dict]:
    return [*arc_records(io.BytesIO(content), "made")]


@pytest.mark.parametrize("version", [1, 2])
def test_both_versions(version):
    records = read(archive(version, [(b"http://a.example/x y", b"text/html; charset=utf-8", http(b"one\n\n\xff")),
                                     (b"dns:a.example", b"text/dns", b"192.0.2.7")]))
    assert [r["type"] for r in records] == ["warcinfo", "response", "resource"]
    page = records[1]
    assert (page["url"], page["content_type"], page["payload"]) == ("http://a.example/x y", "text/html; charset=utf-8", b"one\n\n\xff")
    assert page["date"] == "2005-06-07T08:09:10Z" and records[0]["date"] == "2005-01-01T00:00:00Z"
    assert len({r["record_id"] for r in records}) == 3


def test_wrong_lengths_lose_only_their_own_record():
    whole = archive(1, [(b"http://a.example/", b"text/html", http(b"a" * 50)), (b"http://b.example/", b"text/html", http(b"b"))])
    short = whole.replace(b"text/html %d\n" % len(http(b"a" * 50)), b"text/html 60\n")
    assert [r["url"] for r in read(short)] == ["filedesc://made.arc", "http://a.example/", "http://b.example/"]
    assert [r["truncated"] for r in read(whole[:-3])] == [False, False, True]


def test_other_files_are_refused_and_empty_ones_have_no_records():
    with pytest.raises(ValueError):
        read(b"<html>\n")
    assert read(b"") == []


def test_timestamps():
    assert timestamp("199912312359") == "1999-12-31T23:59:00Z"


def test_conversion_keeps_every_payload(spark, tmp_path):
    bodies = {1: b"x" * 2000, 2: b"x" * 2000, 3: b"x" * 2000, 4: b"y" * 999, 5: b"y" * 999, 6: b"", 7: b"\xff\x00\r\n\r\nWARC/1.0\r\n" * 99, 8: b"x" * 2001}
    pages = [(b"http://p.example/%d" % i, b"text/html", http(body, i)) for i, body in bodies.items()]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(archive(1, pages[:3]))
    # Compressed archives have each record as a gzip member of its own.
    second = archive(2, pages[3:])
    cut = second.index(b"http://p.example/6")
    (tmp_path / "arc" / "b.arc.gz").write_bytes(gzip.compress(second[:cut]) + gzip.compress(second[cut:]))
    (tmp_path / "arc" / "c.arc").write_bytes(b"")
    convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), rank=F.col("url"))

    found = {int(r.url[-1]): r for r in captures(read_warc(spark, str(tmp_path / "warc"))).collect()}
    assert {i: (r.payload_bytes, r.payload_digest) for i, r in found.items()} == {
        i: (len(body), hashlib.sha1(body).hexdigest()) for i, body in bodies.items()}
    assert [i for i, r in sorted(found.items()) if r.type == "revisit"] == [1, 2]
    assert all(found[i].refers_to == found[3].record_id and b"X-Page: 3\r\n" in found[i].original_head for i in (1, 2))
    assert read_arc(spark, str(tmp_path / "arc")).count() == len(bodies) + 2

    written = [r for f in (tmp_path / "warc").glob("*.gz") for r in warc_records(io.BytesIO(gzip.decompress(f.read_bytes())), f.name)]
    assert sorted(r["type"] for r in written) == ["response"] * 6 + ["revisit"] * 2 + ["warcinfo"] * 2
    assert all(r["ip"] == "192.0.2.7" for r in written if r["type"] != "warcinfo")


def test_folder_without_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(b"")
    convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), rank=F.col("url"))
    assert captures(read_warc(spark, str(tmp_path / "warc"))).collect() == []
