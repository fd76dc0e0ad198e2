"""Language identification with interpolated Kneser-Ney character models.

One model per language, learned from a bounded sample of labelled texts. N-grams are 64-bit keys (16 bits a
character) in sorted arrays, with a column of log probabilities for each language. The language with the lowest
cross-entropy per character wins; a limit calibrated on held-back texts rejects what is far from all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from reelframe.llm.common import documents

ORDER, DISCOUNT, ALPHABET = 4, 0.75, 5000
#: Positions scored at a time, which bounds memory for long texts.
BLOCK = 1 << 20


@cache
def letters() -> np.ndarray:
    """For every code point its lower-case letter in 16 bits, or 0 if it is no letter."""
    out = np.zeros(0x110000, np.uint16)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            low = c.lower()
            out[i] = (ord(low if len(low) == 1 else c) & 0xFFFF) or 1
    return out


def characters(text: str | None) -> np.ndarray:
    """The letters of a text, with one 0 for whatever lies between words."""
    x = letters()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)]
    return x[(x != 0) | (np.concatenate([[1], x[:-1]]) != 0)]


def keys(x: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each position; there are zeros before the text."""
    padded = np.concatenate([np.zeros(ORDER - 1, np.uint64), x.astype(np.uint64)])
    out = np.zeros(len(x), np.uint64)
    for i in range(ORDER):
        out |= padded[ORDER - 1 - i:len(padded) - i] << np.uint64(16 * i)
    return out


def find(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


class Models:
    """Kneser-Ney models of several languages over shared n-gram arrays."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        self.grams, self.logp, self.contexts, self.backoff = {}, {}, {}, {}
        counted: dict[int, list] = {k: [] for k in range(1, ORDER + 1)}
        for lang in self.languages:
            grams, counts = np.unique(np.concatenate([keys(characters(t)) for t in texts[lang]]), return_counts=True)
            counted[ORDER].append((grams, counts))
            for k in range(ORDER - 1, 0, -1):  # lower orders count the different characters before an n-gram
                grams, counts = np.unique(grams & np.uint64((1 << 16 * k) - 1), return_counts=True)
                counted[k].append((grams, counts))
        lower = None
        for k in range(1, ORDER + 1):
            table = np.unique(np.concatenate([g for g, _ in counted[k]]))
            contexts = np.unique(table >> np.uint64(16))
            p = np.empty((len(table), len(self.languages)))
            rest = np.ones((len(contexts), len(self.languages)))
            at, _ = find(contexts, table >> np.uint64(16))
            below = find(self.grams[k - 1], table & np.uint64((1 << 16 * (k - 1)) - 1))[0] if k > 1 else None
            for j, (grams, counts) in enumerate(counted[k]):
                c = np.zeros(len(table))
                c[np.searchsorted(table, grams)] = counts
                total, kinds = np.bincount(at, c, len(contexts)), np.bincount(at, c > 0, len(contexts))
                rest[:, j] = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
                p[:, j] = np.maximum(c - DISCOUNT, 0) / np.maximum(total[at], 1) + rest[at, j] * (
                    1 / ALPHABET if k == 1 else lower[below, j])
            self.grams[k], self.contexts[k], lower = table, contexts, p
            self.logp[k], self.backoff[k] = np.log2(p).astype(np.float32), np.log2(rest).astype(np.float32)

    def score(self, wanted: np.ndarray, k: int = ORDER) -> np.ndarray:
        """Log probability of each n-gram's last character, a column for each language."""
        if k == 0:
            return np.full((len(wanted), len(self.languages)), -np.log2(ALPHABET), np.float32)
        at, hit = find(self.grams[k], wanted)
        out = self.logp[k][at]
        if not hit.all():
            missing = wanted[~hit]
            context, known = find(self.contexts[k], missing >> np.uint64(16))
            out[~hit] = np.where(known[:, None], self.backoff[k][context], 0) + self.score(
                missing & np.uint64((1 << 16 * (k - 1)) - 1), k - 1)
        return out

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text under each language, and the characters of each text."""
        total, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        waiting: list[tuple[int, np.ndarray]] = []

        def flush() -> None:
            if waiting:
                p = self.score(np.concatenate([k for _, k in waiting]))
                starts = np.cumsum([0, *(len(k) for _, k in waiting[:-1])])
                np.add.at(total, [i for i, _ in waiting], np.add.reduceat(p, starts, axis=0, dtype=np.float64))
                waiting.clear()

        held = 0
        for i, text in enumerate(texts):
            x = characters(text)
            if x.any():
                k, sizes[i] = keys(x), len(x)
                for part in (k[a:a + BLOCK] for a in range(0, len(k), BLOCK)):
                    waiting.append((i, part))
                    held += len(part)
                    if held >= BLOCK // 4:
                        flush()
                        held = 0
        flush()
        return -total / np.maximum(sizes, 1)[:, None], sizes

    def calibrate(self, texts: dict[str, list[str]]) -> None:
        """Set how sharply entropy differences turn into a score, and how far above its usual entropy a text may lie."""
        self.usual, self.limit, found = [], [], []
        for j, lang in enumerate(self.languages):
            h, n = self.entropies(texts[lang])
            usual = float(np.median(h[:, j])) if len(h) else 0.0
            excess = (h[:, j] - usual) * np.sqrt(np.minimum(n, 400))
            self.usual.append(usual)
            self.limit.append(2 * float(excess.max(initial=10.0)))
            found += [(row, j) for row in h]
        def loss(sharp: float) -> float:
            return sum(np.log(np.exp(-sharp * (row - row[j])).sum()) for row, j in found)
        self.sharp = min((2.0 ** i for i in range(0, 7)), key=loss)


def labelled_sample(docs: DataFrame, per_language: int) -> dict[str, list[str]]:
    """At most ``per_language`` texts of each language, the first by a hash of their id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang").withColumn(
        "n", F.row_number().over(order)).where(F.col("n") <= per_language).select("doc_id")
    out: dict[str, list[str]] = {}
    for r in docs.join(F.broadcast(rows), "doc_id", "left_semi").where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text").collect():
        if characters(r.text).any():
            out.setdefault(r.lang, []).append(r.text)
    return out


def identify(docs: DataFrame, training: DataFrame, per_language: int = 300) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected``, which replace such columns.

    Only ``text`` is looked at. ``und`` with score 0 and rejection if it is null or has no letter, or if
    ``training`` has no labelled text. ``per_language`` bounds the texts that each model is learned from.
    """
    sample = labelled_sample(training, per_language)
    models = None
    if sample:
        models = Models({k: [t for i, t in enumerate(v) if i % 5 or len(v) < 5] for k, v in sample.items()})
        models.calibrate({k: v[::5] for k, v in sample.items()})
    shared = docs.sparkSession.sparkContext.broadcast(models)
    kept = docs.drop("lang_pred", "score", "rejected")
    schema = StructType([*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("rejected", BooleanType())])
    place = kept.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for b in batches:
            lang, score, rejected = np.full(len(b), "und", object), np.zeros(len(b)), np.ones(len(b), bool)
            if m and len(b):
                h, n = m.entropies(b.column(place).to_pylist())
                best = h.argmin(axis=1)
                least = h[np.arange(len(b)), best]
                over = (least - np.array(m.usual)[best]) * np.sqrt(np.minimum(n, 400)) > np.array(m.limit)[best]
                lang = np.where(n > 0, np.array(m.languages, object)[best], "und")
                score = np.where(n > 0, 1 / np.exp(-m.sharp * (h - least[:, None])).sum(axis=1), 0.0)
                rejected = over | (n == 0)
            # The other columns pass through as they came.
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(lang, pa.string()), pa.array(score), pa.array(rejected)], names=schema.names)

    return kept.mapInArrow(run, schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify(docs.select("doc_id", "text", held_out.alias("held_out")), docs.where(~held_out))
    return found.drop("text").select("doc_id", "held_out", "lang_pred", "score", "rejected")
