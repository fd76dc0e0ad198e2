"""CSV files of any size, each parsed by many tasks.

Spark hands out the lines of a file by byte blocks, and a block may begin anywhere, also inside a quoted cell with newlines.
So the lines are stored in pieces of bounded length, each with what it would mean in both cases: how many records end in
it, where the first ends and the last begins, and whether it ends inside a quoted cell. From these figures alone a running
state along each file tells which case holds and which number the piece's first record has. Then every piece is parsed on
its own. Records cut by a border are put together from their parts and parsed last.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.schema import CELL_COLUMNS, catalog_column_for_header
from reelframe.sources.tables import written

#: Records that leave a task at once.
BATCH = 5_000
PLACE = ["source_file", "block", "piece"]
CASE = "struct<records:long, first:long, last:long, open:boolean>"
FIGURES = pa.struct([("records", pa.int64()), ("first", pa.int64()), ("last", pa.int64()), ("open", pa.bool_())])
TEXT = pa.schema([("source_file", pa.string()), ("block", pa.int64()), ("piece", pa.int64()), ("text", pa.string()), ("header", pa.list_(pa.string())),
                  ("outside", FIGURES), ("inside", FIGURES)])
RECORD = pa.schema([("source_file", pa.string()), ("row_no", pa.int64()), *[(c, pa.string()) for c in CELL_COLUMNS],
                    ("part", pa.string()), ("block", pa.int64()), ("piece", pa.int64()), ("header", pa.list_(pa.string()))])


def measure(text: str, quoted: bool) -> dict:
    """What the ``csv`` module makes of whole lines that begin outside or inside a quoted cell.

    ``first`` is where the first record ends and ``last`` where the unfinished one begins, in code points.
    """
    if '"' not in text and "\r" not in text:
        return {"records": 0, "first": len(text), "last": len(text), "open": True} if quoted else {
            "records": text.count("\n"), "first": 0, "last": len(text), "open": False}
    lines = list(io.StringIO(text, newline=""))
    records = first = last = 0
    reader = csv.reader([f'"{lines[0]}' if quoted else lines[0], *lines[1:], "end"])
    for _ in reader:
        if reader.line_num > len(lines):
            break
        records, first, last = records + 1, first or reader.line_num, reader.line_num
    size = lambda n: sum(map(len, lines[:n]))
    if quoted and not records:
        return {"records": 0, "first": len(text), "last": len(text), "open": True}
    return {"records": records, "first": size(first) if quoted else 0, "last": size(last), "open": last < len(lines)}


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    place, number, held, size = None, 0, [], 0

    def piece() -> pa.RecordBatch:
        text = "\n".join(held) + "\n"
        header = None
        if place[1] == 0 and number == 0:
            header = next(csv.reader(io.StringIO(text, newline=""))) or [""]
            if size >= length and measure(text, False)["records"] == 0:
                raise ValueError(f"the header of {place[0]} has more than {length} characters")
        return pa.RecordBatch.from_pylist([{"source_file": place[0], "block": place[1], "piece": number, "text": text, "header": header,
                                            "outside": measure(text, False), "inside": measure(text, True)}], TEXT)

    for batch in batches:
        for file, block, line in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and (size >= length or (file, block) != place):
                yield piece()
                number, held, size = number + 1, [], 0
            if (file, block) != place:
                place, number = (file, block), 0
            held.append(line)
            size += len(line) + 1
    if held:
        yield piece()


@lru_cache(maxsize=64)
def _slots(header: tuple[str, ...]) -> list[int | None]:
    """For each catalogue column its place in the file's records."""
    found: dict[str, int] = {}
    for place, name in enumerate(header):
        column = catalog_column_for_header(name)
        if column is not None:
            found.setdefault(column, place)
    return [found.get(c) for c in CELL_COLUMNS]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    width, out = len(CELL_COLUMNS), []

    def flush() -> pa.RecordBatch:
        columns = list(zip(*out, strict=True))
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RECORD, strict=True)], schema=RECORD)

    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            file, block, piece, text, header, number, inside, records, first, last = (x.as_py() for x in row)
            slots = _slots(tuple(header))
            part = lambda n, t: (file, n - 1, *[None] * width, t, block, piece, header)
            if inside:
                out.append(part(number, text[:first]))
            for n, cells in enumerate(csv.reader(io.StringIO(text[first:last], newline="")), number + inside):
                cells = cells or [""]
                if n:
                    out.append((file, n - 1, *[None if s is None else cells[s] if s < len(cells) else "" for s in slots], None, None, None, None))
                if len(out) >= BATCH:
                    yield flush()
            if last < len(text):
                out.append(part(number + records, text[last:]))
    if out:
        yield flush()


def _located(pieces: DataFrame) -> DataFrame:
    """Per piece: its file's header, the number of its first record, and whether it begins inside a quoted cell.

    A piece either ends in one state whatever came before, or keeps the state, or turns it round. So the state is that of
    the last piece of the first kind, turned round as often as there were pieces of the last kind since.
    """
    before = Window.partitionBy("source_file").orderBy("block", "piece").rowsBetween(Window.unboundedPreceding, -1)
    upto = before.rowsBetween(Window.unboundedPreceding, 0)
    fixed, turns = F.col("outside.open") == F.col("inside.open"), F.col("outside.open") & ~F.col("inside.open")
    rows = pieces.select(*PLACE, "outside", "inside", F.first("header", ignorenulls=True).over(upto).alias("header"),
                         F.sum(turns.cast("int")).over(upto).alias("turns"), fixed.alias("fixed"))
    mark = F.last(F.when(F.col("fixed"), F.struct(F.col("outside.open").cast("int").alias("open"), "turns")), ignorenulls=True).over(before)
    turned = F.coalesce(F.lag("turns").over(Window.partitionBy("source_file").orderBy("block", "piece")), F.lit(0))
    rows = rows.withColumn("mark", mark).withColumn("turned", turned)
    state = F.coalesce(F.col("mark.open"), F.lit(0)) + F.col("turned") - F.coalesce(F.col("mark.turns"), F.lit(0))
    rows = rows.withColumn("begins_inside", state % 2 == 1)
    rows = rows.withColumn("case", F.when(F.col("begins_inside"), F.col("inside")).otherwise(F.col("outside")))
    number = F.coalesce(F.sum("case.records").over(before), F.lit(0))
    return rows.select(*PLACE, "header", number.alias("number"), "begins_inside", "case.records", "case.first", "case.last")


def read_records(spark: SparkSession, path: str, length: int = 1 << 16) -> DataFrame:
    """The data records of every CSV file in a folder and the folders in it, in the ``movie_raw`` layout.

    ``source_file`` is the file's path and ``row_no`` the record's place in it, from 0. Records are those of Python's ``csv``
    module; a blank line is a record with one empty cell. Headers map to catalogue columns as in
    :func:`reelframe.sources.csv_text.parse_records`. The records are written once, so later steps don't parse again.
    Pieces have about ``length`` code points; a header must be shorter, records need not.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
    lines = lines.select(F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("block"), "value")
    pieces = written(lines.mapInArrow(
        lambda batches: _pieces(batches, length), f"source_file string, block long, piece long, text string, header array<string>, outside {CASE}, inside {CASE}"), "csv-pieces")
    texts = pieces.select(*PLACE, "text").join(_located(pieces), PLACE)
    schema = ", ".join(["source_file string", "row_no long", *[f"{c} string" for c in CELL_COLUMNS], "part string", "block long", "piece long",
                        "header array<string>"])
    inputs = [*PLACE, "text", "header", "number", "begins_inside", "records", "first", "last"]
    found = written(texts.select(*inputs).mapInArrow(_parse, schema), "csv-records")
    cut = found.where("part IS NOT NULL").groupBy("source_file", "row_no").agg(
        F.sort_array(F.collect_list(F.struct("block", "piece", "part"))).alias("parts"), F.first("header").alias("header"))
    whole = cut.withColumn("text", F.array_join(F.col("parts.part"), "")).select(
        "source_file", F.lit(0).cast("long").alias("block"), F.lit(0).cast("long").alias("piece"), "text", "header", (F.col("row_no") + 1).alias("number"),
        F.lit(False).alias("begins_inside"), F.lit(1).cast("long").alias("records"), F.lit(0).alias("first"), F.char_length("text").alias("last"))
    columns = ["source_file", "row_no", *CELL_COLUMNS]
    return found.where("part IS NULL").select(*columns).union(whole.mapInArrow(_parse, schema).select(*columns))
