"""Byte-level BPE by a distinct-word table, and decoding through the vocabulary's pieces.

Spark splits each text into words. Every Arrow batch builds a table of its distinct words, encodes each of them
once, and joins the ids back to the words by position, so no text is shuffled and memory follows the batch size.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelframe.llm.common import documents

#: The public word pattern of this family of vocabularies; the words of a text cover it without gaps.
WORDS = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: How much is encoded and handed on at a time, which bounds a task's memory.
WORDS_AT_ONCE, ROWS_AT_ONCE = 20_000, 500


def load_tokenizer(vocabulary: str):
    """The tokenizer definition as text, read on the driver so that executors need no local copy."""
    with open(vocabulary, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def tokenizer_of(definition: str):
    """The tokenizer of a worker, kept for its later tasks: each new one would take memory that is never given back.

    It uses one thread, since Spark runs a task on every core.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ragged_take(values: pa.Array, offsets: np.ndarray, rows: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """The value lists of ``rows``, one after another, and the offsets of the result."""
    sizes = offsets[rows + 1] - offsets[rows]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    index = np.arange(ends[-1]) + np.repeat(offsets[rows] - ends[:-1], sizes)
    return values.take(pa.array(index)), ends


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", keep_text: bool = True) -> DataFrame:
    """``docs`` with the token ids of the whole ``text`` in ``ids`` (an existing ``ids`` column is replaced).

    A null or empty text has no ids. Texts that hold a special token's string go to the tokenizer as one word.
    Without ``keep_text`` the text leaves the result and is not sent along.
    """
    from tokenizers import Tokenizer

    definition = load_tokenizer(vocabulary)
    specials = [t.content for t in Tokenizer.from_str(definition).get_added_tokens_decoder().values()]
    value = F.coalesce(F.col(text), F.lit(""))
    special = F.lit(False)
    for s in specials:
        special = special | F.contains(value, F.lit(s))
    words = F.when(special, F.array(value)).otherwise(F.regexp_extract_all(value, F.lit(WORDS), F.lit(0)))
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    others = [c for c in docs.columns if c != ids and (keep_text or c != text)]
    schema = T.StructType([*(docs.schema[c] for c in others), T.StructField(ids, T.ArrayType(T.IntegerType()))])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(shared.value)
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            table = lists.flatten().dictionary_encode()
            sizes, parts = [np.zeros(1, np.int64)], [np.zeros(0, np.int32)]
            for at in range(0, len(table.dictionary), WORDS_AT_ONCE):
                encoded = tokenizer.encode_batch_fast(table.dictionary[at:at + WORDS_AT_ONCE].to_pylist(), add_special_tokens=False)
                parts += [np.array(x.ids, np.int32) for x in encoded]
                sizes.append(np.array([len(x) for x in encoded], np.int64))
                parts = [np.concatenate(parts)]
            starts, flat = np.cumsum(np.concatenate(sizes)), pa.array(parts[0])
            places = table.indices.to_numpy(zero_copy_only=False)
            cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
            for at in range(0, len(lists), ROWS_AT_ONCE):
                own = cuts[at:at + ROWS_AT_ONCE + 1]
                found, ends = ragged_take(flat, starts, places[own[0]:own[-1]].astype(np.int64))
                out = pa.ListArray.from_arrays(pa.array(ends[own - own[0]].astype(np.int32)), found)
                yield pa.RecordBatch.from_arrays([*(c.slice(at, len(out)) for c in batch.columns[:-1]), out], names=names)

    return docs.select(*(F.col(f"`{c}`") for c in others), words.alias("words of the text")).mapInArrow(run, schema)


def pieces(definition: str) -> list[bytes]:
    """The bytes of every token id. The vocabulary writes each byte as one printable character."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = tokenizer.get_added_tokens_decoder()
    names = tokenizer.get_vocab(with_added_tokens=True)
    out = [b""] * (max(names.values()) + 1)
    for name, i in names.items():
        out[i] = name.encode() if i in special else bytes(byte_of[c] for c in name)
    return out


def decode(docs: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that ``ids`` stand for. Null or no ids give an empty text.

    Each id is looked up among the vocabulary's pieces, whose number the tokenizer fixes, without leaving Spark.
    Bytes that form no character become replacement characters; an id that the vocabulary lacks adds nothing.
    """
    table = F.split(F.lit(",".join(p.hex() for p in pieces(load_tokenizer(vocabulary)))), ",")
    found = F.array_join(F.transform(F.col(f"`{ids}`"), lambda i: F.get(table, i)), "")
    decoded = F.make_valid_utf8(F.unhex(found).cast("string"))
    return docs.drop(text).withColumn(text, F.coalesce(decoded, F.lit("")))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many tokens it has, and digests of its ids and of the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = encode(documents(spark, base_dir).select("doc_id", "text"), vocabulary, keep_text=False)
    return decode(ids, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
