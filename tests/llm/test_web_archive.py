import base64
import hashlib
import random

import pytest

from prismark.llm.web_archive import MAGIC, follow, read_archive, write_archive
from prismark.session import fresh_path

FALSE_RECORD = MAGIC + "WARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
# Made-up pieces of pages; many of them look like parts of an archive.
PARTS = ["<p>é</p>", "\r\n", "\r\n\r\n", "\n", MAGIC, MAGIC[2:], "WARC/1.1", FALSE_RECORD, "Content-Length: 7", "x" * 900, "\x00", " "]


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


@pytest.fixture
def small_blocks(spark):
    """Files are read in blocks of a few records, so that records and marks cross their ends."""
    names = {"spark.sql.files.maxPartitionBytes": "3001", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_pages_read_back(spark, small_blocks):
    rng = random.Random(8)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(9))) for _ in range(400)] + ["a" * 40_000, None, "", FALSE_RECORD * 50]
    pages = [(i, None if i % 50 == 3 else f"http://a.example/{i}", t) for i, t in enumerate(texts)] + [(None, "http://b.example", "only")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as digest", "2 as last")
    path = fresh_path(spark, "pages")
    write_archive(df.repartition(3), path)
    got = {r.id: r for r in read_archive(spark, path).collect()}
    assert len(got) == len(pages)
    for i, url, text in pages:
        text = text or ""
        last = max((j for j, _, t in pages if (t or "") == text and j is not None), default=None)
        row = got[None if i is None else str(i)]
        assert (row.payload_bytes, row.payload_digest, row.url) == (len(text.encode()), digest(text), url)
        if i == last:
            assert (row.record_type, row.refers_to, row.payload, row.intact) == ("response", None, text, True)
        else:
            assert (row.record_type, row.refers_to, row.payload, row.intact) == ("revisit", str(last), None, None)


def test_short_pages_may_stay_whole(spark):
    df = spark.createDataFrame([(1, "u\r\nWARC/1.1\r\n", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc"), (4, "u", "abc")],
                               "page_id int, url string, html string")
    path = fresh_path(spark, "pages")
    write_archive(df, path, least_bytes=3)
    got = sorted((r.id, r.record_type, r.refers_to) for r in read_archive(spark, path).collect())
    assert got == [("1", "response", None), ("2", "response", None), ("3", "revisit", "4"), ("4", "response", None), ("4", "response", None)]


def test_empty_table(spark):
    path = fresh_path(spark, "pages")
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archive(spark, path).count() == 0


def test_only_reachable_starts_are_records(spark):
    links = [("a", 0, 40), ("a", 20, 60), ("a", 40, 90), ("a", 60, 90), ("a", 90, 120), ("b", 0, 7), ("b", 9, 12)]
    found = follow(spark.createDataFrame(links, "file string, start long, next long"))
    assert {tuple(r) for r in found.collect()} >= {("a", 0), ("a", 40), ("a", 90), ("b", 0)}
    assert not {tuple(r) for r in found.collect()} & {("a", 20), ("a", 60), ("b", 9)}
