"""From raw documents to token ids: five stages, each written to the shared folder and read by the next.

Every stage takes (spark, docs, base_dir). All but the last return the columns of the documents they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelframe.llm import bpe, decontamination, language_id, personal_data, simhash
from reelframe.llm.common import documents, stored


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; others go."""
    return language_id.identify(docs, docs).where("NOT rejected").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    kept = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    # Nearly as many ids as documents: merged, they never pass through the driver, and disk use stays in proportion to the texts.
    return docs.join(kept.hint("merge"), "doc_id", "left_semi").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    found = stored(decontamination.contamination(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet")).select("doc_id").distinct(), "leaks")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def redacted(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document, with personal data replaced by its kind."""
    return personal_data.redact(docs)


def tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every document with its token ids, and the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.decode(bpe.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary).drop("text"), vocabulary)


STAGES = [("language", known_language), ("near duplicates", one_of_each_group), ("benchmarks", without_benchmarks),
          ("personal data", redacted), ("tokens", tokens)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
