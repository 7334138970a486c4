"""Archives hold every page once written and read back."""

import gzip
import hashlib

import pytest

from salesmart.llm.warc import archive_round_trip, read_archives

MARK = "\r\n\r\nWARC/1.1\r\n"
FAKE = "WARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\nContent-Length: {}\r\n\r\n"
# Payloads made to look like records.
PAYLOADS = [
    None, "", "x" * 100, "x" * 100, "x" * 99, "x" * 99, "é" * 50, "é" * 50,
    "a" + MARK + FAKE.format(3) + "abc" + MARK + FAKE.format(5) + "hello\r\n\r\n",
    "b" + MARK + FAKE.format(99_999_999) + "abc" + MARK + "zz" * 50, MARK, "\r\n\r\n", "WARC/1.1\r\n",
    MARK + FAKE.format(0) + MARK, "y" * 60 + MARK + FAKE.format(3) + "abc", "y" * 60 + MARK + FAKE.format(3) + "abc",
    "long " * 200_000,
]


@pytest.mark.parametrize("block_bytes", [700, 1 << 26])
def test_round_trip(spark, block_bytes):
    pages = [(i + 1, "http://example.com/\r\nContent-Length: 3" if i % 2 else None, p) for i, p in enumerate(PAYLOADS)]
    first = {}
    expected = set()
    for i, _, payload in pages:
        raw = (payload or "").encode()
        seen = first.setdefault(raw, i) if len(raw) >= 100 else i
        expected.add((i, len(raw), hashlib.sha256(raw).hexdigest(),
                      "response" if seen == i else "revisit", None if seen == i else seen))
    found = archive_round_trip(spark.createDataFrame(pages, "page_id long, url string, html string"), block_bytes).collect()
    assert len(found) == len(pages) and set(map(tuple, found)) == expected


def test_a_page_without_an_id_is_kept_between_others(spark):
    shared = "z" * 200
    pages = [(1, "first"), (None, "second"), (3, shared), (None, shared), (5, "last")]
    docs = spark.createDataFrame([(i, None, p) for i, p in pages], "page_id long, url string, html string").coalesce(1)
    found = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in archive_round_trip(docs).collect()}
    assert found == {(1, 5, "response", None), (None, 6, "response", None), (3, 200, "response", None),
                     (None, 200, "revisit", 3), (5, 4, "response", None)}


def test_no_pages(spark):
    assert archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


@pytest.mark.parametrize("content", ["no record" + MARK + FAKE.format(0), "WARC/1.1\r\n" + FAKE.format(50) + "cut off"])
def test_a_file_without_a_whole_first_record_has_none(spark, tmp_path, content):
    spark.createDataFrame([(content,)], "value string").write.text(str(tmp_path / "archive"), compression="gzip")
    assert read_archives(spark, str(tmp_path / "archive")).collect() == []


def test_archives_of_both_versions(spark, tmp_path):
    record = lambda version, i: (f"WARC/{version}\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{i}>\r\n"
                                 f"Content-Length: 3\r\n\r\nab{i}\r\n\r\n").encode()
    (tmp_path / "old.warc.gz").write_bytes(gzip.compress(record("1.0", 1) + record("1.0", 2) + record("1.1", 3)))
    found = {(r.record_id, r.digest) for r in read_archives(spark, str(tmp_path)).collect()}
    assert found == {(f"<urn:page:{i}>", hashlib.sha256(f"ab{i}".encode()).hexdigest()) for i in (1, 2, 3)}
