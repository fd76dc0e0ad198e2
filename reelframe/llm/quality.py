"""Quality filtering with thresholds that adapt to each language and source.

Every text is measured; mergeable quantile sketches of the measures, kept per language and source, give each
group its own upper limits; a join applies them. The smaller a group, the more its language's limits count in them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.llm.common import documents, stored

SYMBOLS = re.compile(r"[#*$%&|<>]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Measures and the least spread that each is given, so that a uniform group doesn't reject small deviations.
MEASURES = {"symbols_per_word": 0.05, "chars_per_word": 0.5, "dup_lines_per_line": 0.05, "repeats_per_word": 0.05}


def measure(text: str | None) -> tuple[int, int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, words in repeated three-word windows, and lines."""
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, end = Counter(windows), 0
        for i, w in enumerate(windows):
            if counts[w] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeated, len(lines)


def measured(docs: DataFrame) -> DataFrame:
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = pd.DataFrame([measure(t) for t in b["text"]], columns=columns, index=b.index)
            yield pd.concat([b.drop(columns="text"), found], axis=1)

    return docs.select("doc_id", "lang", "source", "text").mapInPandas(
        run, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in columns))


def quality_verdicts(docs: DataFrame, spread: float = 6.0, prior: int = 50) -> DataFrame:
    """The measures of each document with ``base_failed`` and ``kept``.

    A limit is the upper quartile plus ``spread`` times the distance between the quartiles. A measure fails above the
    weighted mean of its group's limit, with the group's number of documents as weight, and that of its language, with
    the weight ``prior``. So one more document changes a group's limits little. Null languages and sources are groups
    of their own; null texts count as empty and fail the fixed rule on length.
    """
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    rows = stored(measured(docs).select(
        "*", (F.col("n_symbols") / words).alias("symbols_per_word"), (F.col("word_chars") / words).alias("chars_per_word"),
        (F.col("n_dup_lines") / lines).alias("dup_lines_per_line"), (F.col("n_repeat_words") / words).alias("repeats_per_word"),
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed")), "measures")
    usable = rows.where("NOT base_failed")
    groups = usable.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    groups = stored(groups, "sketches")

    def limit(sketch: str, least: float):
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + spread * F.greatest(high - low, F.lit(least))

    own = groups.select(
        "lang", "source", (F.col("n") / (F.col("n") + prior)).alias("weight"), F.struct(*(limit(m, s).alias(m) for m, s in MEASURES.items())).alias("own"))
    merged = groups.groupBy("lang").agg(*(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)).select(
        "lang", F.struct(*(limit(m, s).alias(m) for m, s in MEASURES.items())).alias("whole"))
    r, o, w = rows.alias("r"), own.alias("o"), merged.alias("w")
    joined = r.join(o, F.col("r.lang").eqNullSafe(F.col("o.lang")) & F.col("r.source").eqNullSafe(F.col("o.source")), "left")
    joined = joined.join(w, F.col("r.lang").eqNullSafe(F.col("w.lang")), "left")
    good = ~F.col("base_failed")
    for m in MEASURES:
        good = good & (F.col(f"r.{m}") <= F.col("weight") * F.col(f"own.{m}") + (1 - F.col("weight")) * F.col(f"whole.{m}"))
    return joined.select("r.*", F.coalesce(good, F.lit(False)).alias("kept")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *MEASURES)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_verdicts(documents(spark, base_dir))
