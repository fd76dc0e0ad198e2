"""A stored table from three-letter pieces to the rows whose texts hold them, so that a search reads few texts.

A text that contains a term also contains all pieces of the term. The index gives the rows that hold these pieces;
whether the term itself occurs is left to the search, which then reads only the texts of those rows.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters in a piece, and folders that the pieces are dealt over.
PIECE, FOLDERS = 3, 256


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"(?s)(?=(.{{{PIECE}}}))"), F.lit(1))


def add_to_index(df: DataFrame, key: str, columns: list[str], path: str) -> DataFrame:
    """Append the pieces of the text ``columns`` of every row to the index at ``path``; return the index.

    ``key`` identifies a row. Case is ignored, and a NULL text has no pieces. Adding a row twice does no harm. A piece that
    very many rows hold spreads over several files of its folder.
    """
    pieces = F.array_distinct(F.concat(*[F.coalesce(_pieces(F.col(c)), F.array().cast("array<string>")) for c in columns]))
    found = df.select(F.col(key).alias("key"), F.explode(pieces).alias("piece"))
    folder = (F.crc32(F.col("piece").cast("binary")) % FOLDERS).cast("int").alias("folder")
    (found.select("*", folder).repartitionByRange("folder", "piece", "key").sortWithinPartitions("folder", "piece")
     .write.mode("append").partitionBy("folder").parquet(path))
    return df.sparkSession.read.parquet(path)


def possible_rows(df: DataFrame, key: str, index: DataFrame, terms: list[str]) -> DataFrame:
    """The rows of ``df`` whose texts may contain one of ``terms``: all that do, and few others.

    A term shorter than a piece can be anywhere, so then every row is returned.
    """
    wanted = [sorted({t.lower()[i:i + PIECE] for i in range(len(t.lower()) - PIECE + 1)}) for t in terms]
    if not all(wanted):
        return df
    pieces = sorted({p for each in wanted for p in each})
    folders = sorted({zlib.crc32(p.encode()) % FOLDERS for p in pieces})
    held = index.where(F.col("folder").isin(folders) & F.col("piece").isin(pieces)).groupBy("key").agg(F.collect_set("piece").alias("held"))
    complete = [F.size(F.array_except(F.array(*map(F.lit, each)), "held")) == 0 for each in wanted]
    keys = held.where(F.exists(F.array(*complete), lambda c: c)).select(F.col("key").alias(key))
    return df.join(keys, key, "left_semi")
