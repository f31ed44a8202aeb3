"""Archives: exact round trips through one stream, own members and the index."""

import gzip
import random
import zlib

import pytest

from tillroll.llm import warc

DATE = "2020-01-01T00:00:00Z"


def test_records_survive_any_chunking():
    rng = random.Random(1)
    records = [warc.page_record(i, "http://a/\n", rng.randbytes(rng.randrange(200)) + b"\r\n\r\n",
                                "D", None, DATE) for i in range(30)]
    data = b"".join(records)
    for size in (1, 7, 100, 10**6):
        assert list(warc.split_records(data[i:i + size] for i in range(0, len(data), size))) == records
    packed = gzip.compress(data[:500]) + gzip.compress(data[500:])
    assert b"".join(warc.inflate(packed)) == data
    with pytest.raises(ValueError):
        list(warc.inflate(packed[:-20]))
    with pytest.raises(ValueError):
        list(warc.split_records(iter([data[:-5]])))


def test_members_end_with_a_zero_byte():
    for record in (b"x", b"y" * (1 << 24), b""):
        member = warc.deflate(record)
        assert member.endswith(b"\0") and gzip.decompress(member) == record


def test_pages_round_trip(spark, tmp_path):
    rows = [(1, "http://a", "same é"), (5, None, "same é"), (3, "u v", "same é"), (4, "x", None),
            (9, "x", ""), (7, "y", "own\r\n\r\ntext"), (8, "z", "z" * 3_000_000)]
    rows += [(100 + i, f"u{i}", f"p{i % 50}") for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, f"{tmp_path}/one")
    warc.normalise(spark, f"{tmp_path}/one", f"{tmp_path}/own")
    found = {r.page_id: tuple(r)[1:] for r in warc.read_pages(spark, f"{tmp_path}/own").collect()}
    last: dict = {}
    for i, _, html in rows:
        last[html or ""] = max(i, last.get(html or "", 0))
    for i, _, html in rows:
        payload, stored = (html or "").encode(), last[html or ""]
        assert found.pop(i) == (len(payload), warc.digest(payload),
                                "response" if i == stored else "revisit",
                                None if i == stored else stored)
    assert not found
    member = next((tmp_path / "own/archives").glob("part-*")).read_bytes()
    assert zlib.decompressobj(31).decompress(member).startswith(b"WARC/1.1")


def test_copies_without_an_id_revisit_the_stored_page(spark, tmp_path):
    pages = spark.createDataFrame([(None, "a", "same"), (2, "b", "same"), (2, "c", "other"), (1, "d", "other")],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/one")
    warc.normalise(spark, f"{tmp_path}/one", f"{tmp_path}/own")
    found = warc.read_pages(spark, f"{tmp_path}/own").collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in found) == [
        (0, "revisit", 2), (1, "revisit", 2), (2, "response", 0), (2, "response", 0)]


def test_small_payloads_and_missing_ids(spark, tmp_path):
    pages = spark.createDataFrame([(1, "a", "ab"), (2, "a", "ab"), (None, None, None)],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/one", least_bytes=3)
    warc.normalise(spark, f"{tmp_path}/one", f"{tmp_path}/own")
    found = warc.read_pages(spark, f"{tmp_path}/own").collect()
    assert sorted((r.page_id or 0, r.record_type) for r in found) == [
        (0, "response"), (1, "response"), (2, "response")]
    warc.write_archives(pages.limit(0), f"{tmp_path}/none")
    warc.normalise(spark, f"{tmp_path}/none", f"{tmp_path}/none-own")
    assert warc.read_pages(spark, f"{tmp_path}/none-own").count() == 0
