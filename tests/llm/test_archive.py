"""The WARC archive gives back every payload and well-formed records."""

from __future__ import annotations

import base64
import hashlib
import re

import pytest

from partwise.llm.archive import read_archive, write_archive
from partwise.llm.queries import archived_pages

COLUMNS = "page_id long, url string, html string"
ROWS = [(5, "http://a/5", "<p>same</p>"), (2, "http://a/2", "<p>same</p>"), (9, None, "<p>ü</p>"), (3, "http://a/3", None),
        (4, "http://a/4", ""), (7, "http://a/7", "x" * 100_000), (None, "http://a/n", "<p>same</p>"), (2, "http://a/2", "<p>same</p>")]


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_round_trip(spark, tmp_path, min_bytes):
    write_archive(spark.createDataFrame(ROWS, COLUMNS).repartition(3), str(tmp_path / "w"), min_bytes)
    got = read_archive(spark, str(tmp_path / "w")).collect()
    want = []
    for page, _, html in ROWS:
        body = (html or "").encode()
        owner = min(p for p, _, h in ROWS if (h or "") == (html or "") and p is not None)
        revisit = len(body) >= min_bytes and page != owner
        want.append((page, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(),
                     "revisit" if revisit else "response", owner if revisit else None, body))
    fields = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload")
    assert sorted((tuple(bytes(r[f]) if f == "payload" else r[f] for f in fields) for r in got), key=repr) == sorted(want, key=repr)
    ids = [re.search(rb"WARC-Record-ID: (\S+)", r.record)[1] for r in got]
    assert len(set(ids)) == len(ROWS)
    for r in got:
        assert re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", r.record)
        if r.record_type == "revisit":
            owner = ids[next(i for i, o in enumerate(got) if o.page_id == r.refers_to and o.payload == r.payload and b"-To: " + ids[i] in r.record)]
            assert re.search(rb"WARC-Refers-To: (\S+)", r.record)[1] == owner
        head, block = bytes(r.record).split(b"\r\n\r\n", 1)
        length = int(next(x for x in head.split(b"\r\n") if x.startswith(b"Content-Length")).split()[1])
        assert block[length:] == b"\r\n\r\n"
        assert block[:length].endswith(bytes(r.payload) if r.record_type == "response" else b"\r\n\r\n")


def test_payloads_are_stored_once_and_checked(spark, tmp_path):
    path = str(tmp_path / "w")
    write_archive(spark.createDataFrame(ROWS, COLUMNS), path)
    payloads = spark.read.parquet(f"{path}/payloads")
    assert payloads.count() == len({h or "" for *_, h in ROWS})
    changed = payloads.selectExpr("digest", "owner", "cast('other' as binary) as payload")
    changed.write.parquet(str(tmp_path / "v/payloads"))
    spark.read.parquet(f"{path}/records").write.parquet(str(tmp_path / "v/records"))
    with pytest.raises(Exception, match="does not match its digest"):
        read_archive(spark, str(tmp_path / "v")).select("payload_bytes").collect()


def test_dates_of_capture(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a", "x")], COLUMNS).selectExpr("*", "timestamp'2021-03-04 05:06:07' as seen")
    write_archive(pages, str(tmp_path / "w"), date_column="seen")
    assert b"WARC-Date: 2021-03-04T05:06:07Z\r\n" in read_archive(spark, str(tmp_path / "w")).first().record


def test_registered_job_returns_what_the_rebuilt_records_hold(spark, odd):
    got = archived_pages(spark, odd).collect()
    pages = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "html").collect()
    digests = {(p.page_id, base64.b32encode(hashlib.sha1((p.html or "").encode()).digest()).decode(), len((p.html or "").encode())) for p in pages}
    assert len(got) == len(pages) and {(r.page_id, r.payload_digest, r.payload_bytes) for r in got} == digests
    assert all(r.record_bytes > 200 + r.payload_bytes * (r.record_type == "response") for r in got)


def test_empty_table(spark, tmp_path):
    write_archive(spark.createDataFrame([], COLUMNS), str(tmp_path / "w"))
    assert read_archive(spark, str(tmp_path / "w")).count() == 0
