"""Pages written to archives and read back, also by Python's own gzip module."""

from __future__ import annotations

import gzip
from base64 import b32encode
from hashlib import sha1
from pathlib import Path

import pytest

from reelframe.llm import warc

BIG = "0123456789abcdef" * (1 << 20)  # a record of over 16 MiB
PAGES = [(3, "http://a/3", "<p>same</p>"), (1, "http://a/1", "<p>same</p>"), (2, None, "<p>same</p>"), (1, "http://a/1", "<p>same</p>"),
         (None, "http://a/n", "<p>same</p>"), (4, "http://a/ü\r\nX: 1 ", None), (5, "", ""), (6, "http://a/6", "ß\r\n\r\nWARC/1.1\r\n\0"),
         (7, "http://a/7", BIG), (8, "http://a/8", BIG + "x"), (None, None, "alone")]


@pytest.fixture()
def archive(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 AS payload", "2 AS first")
    warc.write(pages.coalesce(2), f"{scratch}/warc", records_per_file=4)
    return f"{scratch}/warc"


def test_round_trip(spark, archive):
    rows = warc.read(spark, archive).collect()
    assert len(rows) == len(PAGES) and all(r.intact for r in rows)
    order = lambda x: (x[0], x[1], x[4])
    got = sorted(((r.page_id or "", r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, None if r.payload is None else bytes(r.payload))
                  for r in rows), key=order)
    want = []
    for page_id, _, html in PAGES:
        body = (html or "").encode()
        original = {"<p>same</p>": 1, "": 4}.get(html or "")
        again = original is not None and original != page_id
        want.append((str(page_id or ""), "revisit" if again else "response", str(original) if again else None, len(body),
                     b32encode(sha1(body).digest()).decode(), None if again else body))
    assert got == sorted(want, key=order)
    assert {r.page_id: r.url for r in rows}["4"] == "http://a/ü%0D%0AX:%201%20"


def test_archives_are_plain_gzip_and_faults_are_found(archive):
    files = sorted(Path(archive).glob("part-*"))
    assert len(files) >= 3
    texts = [gzip.decompress(f.read_bytes()) for f in files]
    assert sum(t.count(b"WARC/1.1\r\nWARC-Type") for t in texts) == len(PAGES)
    data = next(x for f in files for x in warc.records(f.read_bytes()) if b"alone" in x)
    assert warc.parse(data)["intact"] and not warc.parse(data.replace(b"alone", b"anole"))["intact"]
    with pytest.raises(ValueError, match="malformed"):
        warc.parse(data.replace(b"alone", b"alon"))
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.records(files[0].read_bytes()[:-9]))


def test_empty_table(spark, scratch):
    warc.write(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.read(spark, f"{scratch}/none").count() == 0
