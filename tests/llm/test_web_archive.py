import glob
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from pitchmart.llm import web_archive

LONG = "<p>é" + "x" * 200
PAGES = [
    (5, "http://a/5", LONG),
    (3, "http://a/3", LONG),
    (9, None, LONG),
    (1, "http://a/1\r\nWARC-Type: x", "short"),
    (2, "http://a/2", "short"),
    (4, "http://a/4", None),
    (6, "http://a/6", ""),
    (7, "http://a/7", "\r\n\r\nWARC/1.1\r\n\r\n\n\0" * 20),
    (8, "http://a/8", "y" * 17_000_000),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archive") / "pages")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit("x"))
    return folder, web_archive.archive_pages(pages.repartition(3), folder)


def test_index_of_what_was_read_back(archive):
    got = {r.page_id: r for r in archive[1].collect()}
    for page, _, html in PAGES:
        payload = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
    assert len(got) == len(PAGES)
    assert {p: r.refers_to for p, r in got.items() if r.record_type == "revisit"} == {5: 3, 9: 3}
    assert got[1].url == "http://a/1WARC-Type: x"


def test_every_record_is_a_member_at_its_offset(archive):
    folder, index = archive
    content = {f: open(f, "rb").read() for f in glob.glob(f"{folder}/archives/part-*")}
    for r in index.collect():
        member = content[r.file.removeprefix("file:").replace("///", "/")][r.offset : r.offset + r.length]
        assert gzip.decompress(member).startswith(b"WARC/1.1\r\n")
        assert f"<urn:page:{r.page_id}>".encode() in gzip.decompress(member)


def test_fetching_single_records(spark, archive):
    folder, index = archive
    got = web_archive.fetch(spark, f"{folder}/archives", index.where("page_id in (3, 7)")).collect()
    assert {r.page_id: bytes(r.payload).decode() for r in got} == {p: h for p, _, h in PAGES if p in (3, 7)}


def test_a_cut_stream_is_refused():
    record = b"WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert list(web_archive._split(iter([record[:9], record[9:] + record]))) == [record] * 2
    with pytest.raises(ValueError, match="within a record"):
        list(web_archive._split(iter([record + record[:-1]])))


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archive.archive_pages(pages, str(tmp_path / "none")).count() == 0
