"""Periodic runs: stretches of words that repeat with a fixed period, and texts without their repeats.

A run is a longest stretch of at least four periods and six words whose words equal those one period on. Periods are
treated by octaves, P to 2P - 1. In each octave every run crosses a multiple of 2P words, so a document is cut into
overlapping tiles around those boundaries; tiles without a sign of repetition are left out. Each tile is solved on
its own: Z-functions at a boundary tell how far every period holds to both sides. The fragments of one document and
period then meet in a shuffle and are stitched. Long documents are thus spread over tasks by their tiles.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelframe.llm.common import stored

#: Bytes of text whose words are compared at a time, words of a tile of short periods, and pairs compared at a time.
PIECE, TILE, PAIRS = 1 << 20, 1024, 1 << 20
TILES = "octave int, at long, marks binary, codes binary"


def bounded(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``PIECE`` bytes, with one text at least."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > PIECE:
            yield start, i
            start, held = i, 0
        held += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def marked(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, octave: int) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries that a run of the octave may cross, as (document, place): some period holds there and well beside."""
    docs = np.flatnonzero(ends - starts >= max(6, 4 * octave))
    sizes = -(-(ends - starts)[docs] // (2 * octave))
    doc = np.repeat(docs, sizes)
    at = starts[doc] + 2 * octave * (np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes))
    periods, last = np.arange(octave, 2 * octave), len(codes) - 1
    reach = max(2, 3 * octave // 2)
    steps = sorted({s for s in (1, reach // 4, reach // 2, reach) if s})
    found = []
    for a in range(0, len(at), max(1, PAIRS // octave)):
        place, own = at[a:a + max(1, PAIRS // octave)], doc[a:a + max(1, PAIRS // octave)]
        other = place[:, None] + periods
        i, j = np.nonzero((codes[place][:, None] == codes[np.minimum(other, last)]) & (other < ends[own][:, None]))
        place, own, q = place[i], own[i], periods[j]
        right, left = np.ones(len(i), bool), np.ones(len(i), bool)
        for s in steps:
            right &= (place + s + q < ends[own]) & (codes[np.minimum(place + s, last)] == codes[np.minimum(place + s + q, last)])
            left &= (place - s >= starts[own]) & (codes[np.maximum(place - s, 0)] == codes[np.maximum(place - s + q, 0)])
        found.append(i[right | left] + a)
    kept = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return doc[kept], at[kept]


def tiles(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int, int, bytes, bytes]]:
    """Document, octave, place of the first word, boundaries and words of every tile that may hold part of a run."""
    octave = 1
    while 4 * octave <= (ends - starts).max(initial=0):
        doc, at = marked(codes, starts, ends, octave)
        tile = (at - starts[doc]) // max(2 * octave, TILE)
        cuts = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(tile, prepend=-1) != 0))
        for a, b in zip(cuts, np.append(cuts, len(at))[1:], strict=True):
            first = max(starts[doc[a]], at[a] - 2 * octave)
            words = codes[first:min(ends[doc[a]], at[b - 1] + 4 * octave)]
            yield int(doc[a]), octave, int(first - starts[doc[a]]), (at[a:b] - first).astype("<i4").tobytes(), words.astype("<i4").tobytes()
        octave *= 2


def common_prefixes(x: list[int]) -> list[int]:
    """The Z-function: for every place, how far what starts there equals the beginning."""
    n = len(x)
    z, left, right = [n] + [0] * (n - 1), 0, 0
    for i in range(1, n):
        k = min(z[i - left], right - i) if i < right else 0
        while i + k < n and x[k] == x[i + k]:
            k += 1
        z[i] = k
        if i + k > right:
            left, right = i, i + k
    return z


def fragments(octave: int, marks: list[int], codes: list[int]) -> Iterator[tuple[int, int, int]]:
    """Period, start and end of the stretches around each boundary whose words equal those one period on.

    A period that is a multiple of a smaller one is left out, and so are stretches that end too soon on both sides.
    """
    for at in marks:
        ahead = common_prefixes(codes[at:at + 4 * octave])
        before, upto = codes[max(0, at - 2 * octave):at], codes[max(0, at - 2 * octave):at + 2 * octave]
        behind = common_prefixes([*reversed(before), -1, *reversed(upto)])[len(before) + 1:]
        multiple = set()
        for d in range(1, min(octave, len(ahead) - 1) + 1):
            if ahead[d] >= d:
                multiple.update(range(2 * d, min(d + ahead[d], 2 * octave - 1) + 1, d))
        for q in range(octave, min(2 * octave, len(ahead))):
            right = ahead[q]
            left = behind[len(upto) - len(before) - q] if right else 0
            if right and q not in multiple and (right + left >= max(6, 4 * q) - q or right >= 2 * octave or left >= 2 * octave):
                yield q, at - left, at + right


def without_repeats(words: list[bytes], runs: list[dict]) -> list[bytes]:
    """The words that lie in no run, or in the first period of each run around them."""
    change = np.zeros(len(words) + 1, np.int64)
    for r in runs:
        change[r["start"] + r["period"]] += 1
        change[r["start"] + r["length"]] -= 1
    return [w for w, n in zip(words, np.cumsum(change), strict=False) if not n]


def collapse_runs(docs: DataFrame, digest: bool = False) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``runs`` as (start, period, length) in order, and the ``collapsed`` text.

    Words are parted by ASCII white space and numbered from 0. The collapsed text has one space between words and lacks
    those that lie in any run after its first period; with ``digest`` its SHA-256 in hex stands for it, which saves
    space. Null and empty texts have no runs and collapse to an empty text. Repeated rows stay; other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def written(words: list[bytes]) -> str:
        joined = b" ".join(words)
        return sha256(joined).hexdigest() if digest else joined.decode("utf-8", "surrogatepass")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = count(TaskContext.get().partitionId() << 33)
        for batch in batches:
            texts = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column(1).to_pylist()]
            for a, b in bounded(texts):
                code: defaultdict = defaultdict(count().__next__)
                words = [t.split() for t in texts[a:b]]
                codes = np.concatenate([np.fromiter(map(code.__getitem__, w), np.int64, len(w)) for w in words])
                ends = np.cumsum([len(w) for w in words])
                ids = [next(next_id) for _ in words]
                cuts = list(tiles(codes, ends - [len(w) for w in words], ends))
                held = {x[0] for x in cuts}
                rows = [(ids[i], i, batch.column(1)[a + i].as_py() if i in held else None, None if i in held else written(w), None, None, None, None)
                        for i, w in enumerate(words)] + [(ids[x[0]], None, None, None, *x[1:]) for x in cuts]
                columns = list(zip(*rows, strict=True))
                types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                arrays[1] = batch.column(0).slice(a, b - a).take(arrays[1])
                yield pa.RecordBatch.from_arrays(arrays, names=["id", "doc_id", "text", "collapsed", "octave", "at", "marks", "codes"])

    cuts = stored(docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        cut, f"id long, doc_id {kind}, text string, collapsed string, {TILES}"), "tiles")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id_, octave, at, marks, codes in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows += {(id_, q, at + lo, at + hi) for q, lo, hi in
                         fragments(octave, np.frombuffer(marks, "<i4").tolist(), np.frombuffer(codes, "<i4").tolist())}
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], names=["id", "period", "lo", "hi"])

    found = cuts.where("octave IS NOT NULL").select("id", "octave", "at", "marks", "codes").repartition("id", "octave", "at")
    found = found.mapInArrow(solve, "id long, period long, lo long, hi long")
    along = Window.partitionBy("id", "period").orderBy("lo", "hi")
    apart = F.coalesce(F.col("lo") > F.max("hi").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    stitched = (found.withColumn("apart", apart.cast("int")).withColumn("part", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("id", "period", "part").agg(F.min("lo").alias("start"), (F.max("hi") - F.min("lo") + F.col("period")).alias("length"))
                .where(F.col("length") >= F.greatest(F.lit(6), 4 * F.col("period"))))
    runs = stitched.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    none = F.array().cast("array<struct<start:long,period:long,length:long>>")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [written(without_repeats(t.as_py().encode("utf-8", "surrogatepass").split(), r.as_py()))
                     for t, r in zip(batch.column(2), batch.column(1), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["doc_id", "runs", "collapsed"])

    rows = cuts.where("octave IS NULL")
    plain = rows.where("collapsed IS NOT NULL").select("doc_id", none.alias("runs"), "collapsed")
    held = rows.where("collapsed IS NULL").join(runs, "id", "left").select("doc_id", F.coalesce("runs", none).alias("runs"), "text")
    return plain.union(held.mapInArrow(collapse, plain.schema))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the text without repeats.

    The longest run is the first in the text among equals, then that with the smallest period.
    """
    line = lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))
    ranked = F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period")))
    top = F.array_min(ranked)
    return collapse_runs(docs, digest=True).withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"), (-F.col("top.length")).alias("length"),
        F.col("top.period").alias("period"), F.floor(-1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.col("collapsed").alias("collapsed_sha256"))
