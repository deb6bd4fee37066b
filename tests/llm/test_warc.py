import base64
import hashlib

import pytest

from encore.llm import warc

FALSE_RECORD = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
# Made-up pages; some hold text that looks like records.
PAGES = [
    (1, "u1", "<p>a</p>"), (2, "u2", "<p>a</p>"), (3, None, None), (4, "u 4\r\nX: y", ""), (5, "u5", f"x{FALSE_RECORD}y"), (6, "u6", FALSE_RECORD * 3), (7, "u7", "end WARC/1.1\r\n"),
    (8, "u8", "WARC/1.1\r\nContent-Length: 99999\r\n\r\n"), (9, "u9", "é\r\n\r\n\r\n\r\n" * 9000), (10, "u10", "\r\n"), (11, "u11", FALSE_RECORD * 3), (12, "u12", f"WARC/1.1\r\nContent-Length: 40\r\n\r\n{FALSE_RECORD}"),
]


def expected(pages):
    last = {}
    for i, _, html in pages:
        last[html or ""] = max(i, last.get(html or "", i))
    out = set()
    for i, _, html in pages:
        body = (html or "").encode()
        first = last[html or ""]
        out.add((i, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), "response" if i == first else "revisit", None if i == first else first, True))
    return out


@pytest.mark.parametrize("block", ["700b", "128m"])
def test_archives_give_back_all_pages(spark, tmp_path, block):
    pages = spark.createDataFrame([(*r, "x") for r in PAGES], "page_id long, url string, html string, id string").coalesce(2)
    warc.write_archives(pages, str(tmp_path / "a"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block)
        got = warc.read_archives(spark, str(tmp_path / "a")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(PAGES) and {tuple(r) for r in got} == expected(PAGES)


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert warc.read_archives(spark, str(tmp_path / "a")).count() == 0


def test_short_payloads_are_stored_again(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "a"), min_revisit_bytes=3)
    assert {r.record_type for r in warc.read_archives(spark, str(tmp_path / "a")).collect()} == {"response"}
