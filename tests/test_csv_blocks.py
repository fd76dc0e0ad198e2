"""Large CSV files cut at any byte, against Python's own reading of the whole file. All texts are made up."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from reelframe.sources import csv_blocks

CELLS = ["", "a", '"b, c"', '"two\nlines"', '"say ""so"""', '"\n\n"', '5" wide', '"closed" then more', "ü", '",\n"", "', "x\ty", '"\r\n"']


def body(seed: int, records: int, ending: str) -> str:
    draw = random.Random(seed)
    lines = [",title,Release Year,Notes,cast"] + [
        ",".join([str(n), *draw.choices(CELLS, k=draw.choice([0, 3, 4, 4, 4, 5]))]) if draw.random() < 0.95 else "" for n in range(records)]
    return ending.join(lines) + (ending if seed % 2 else "")


def expected(text: str) -> list[tuple]:
    rows = [r or [""] for r in csv.reader(io.StringIO(text, newline=""))][1:]
    cell = lambda r, n: r[n] if n < len(r) else ""
    return [(i, cell(r, 0), cell(r, 1), cell(r, 2), cell(r, 4), None) for i, r in enumerate(rows)]


@pytest.fixture()
def small_blocks(spark):
    settings = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "10"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_same_records_as_the_csv_module(spark, scratch, small_blocks):
    texts = {"a.csv": body(1, 300, "\n"), "b.csv": body(2, 80, "\r\n"), "c.csv": ",title\n" + '1,"' + "long\n" * 400 + '"\n2,"open\nto the end\n',
             "d.csv": ",title,cast", "e.csv": "", "f.csv": body(3, 40, "\r")}
    for name, text in texts.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    rows = csv_blocks.read_records(spark, scratch, length=60).select("source_file", "row_no", "movie_id", "title", "release_year", "cast_members", "runtime").collect()
    got: dict = {}
    for file, *row in rows:
        got.setdefault(file.rsplit("/", 1)[1], []).append(tuple(row))
    assert spark.read.text(scratch, lineSep="\n").rdd.getNumPartitions() > 10
    for name in ("a.csv", "b.csv", "f.csv"):
        assert sorted(got.pop(name)) == expected(texts[name])
    assert [r[:3] for r in sorted(got.pop("c.csv"))] == [(0, "1", "long\n" * 400), (1, "2", "open\nto the end\n")]
    assert not got
