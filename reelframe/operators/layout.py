"""Storage layouts that let a filter on any one of several measures skip files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of each measure's rank in the curve key.
BITS = 8


def with_curve_place(df: DataFrame, measures: list[str], name: str, bits: int = BITS) -> DataFrame:
    """``df`` with the place ``name`` of each row on a curve through the ranks of its ``measures``, as one whole number.

    Ranks come from mergeable quantile sketches, so each measure is cut into ``2 ** bits`` equally full ranges however
    its values are spread. The ranks' bits are interleaved and read as a Gray code: neighbouring cells on the curve then differ in one
    measure only, so a file that holds the end of one cell and the start of the next stays narrow in all others.
    NULL ranks before all values.
    """
    if bits * len(measures) > 63:
        raise ValueError("the curve key holds 63 bits")
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(F.col(m).cast("double"), shares, 20 << bits).alias(m) for m in measures]).first()

    def rank(measure: str) -> Column:
        # A very common value takes the lowest rank of its share, so that it parts from all greater ones in the first bits.
        value, steps = F.col(measure).cast("double"), F.array(*[F.lit(c) for c in cuts[measure] or []]).cast("array<double>")
        return F.when(value.isNull(), 0).otherwise(F.size(F.filter(steps, lambda c: c < value))).cast("bigint")

    placed = [F.shiftleft(F.shiftright(rank(m), b).bitwiseAND(F.lit(1).cast("bigint")), b * len(measures) + i)
              for i, m in enumerate(measures) for b in range(bits)]
    out = df.withColumn(name, reduce(Column.bitwiseOR, placed))
    for shift in (1, 2, 4, 8, 16, 32):
        out = out.withColumn(name, F.col(name).bitwiseXOR(F.shiftrightunsigned(name, shift)))
    return out


def write_by_measures(df: DataFrame, measures: list[str], path: str, files: int) -> DataFrame:
    """Write ``df`` into the new folder ``path`` as about ``files`` files, each with a narrow range of every measure.

    Parquet keeps these ranges in its footers, so a filter on one measure opens few of the files.
    """
    (with_curve_place(df, measures, "curve place").repartitionByRange(files, "curve place", F.xxhash64(*measures))
     .sortWithinPartitions("curve place").drop("curve place").write.parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_ranges(stored: DataFrame, measures: list[str]) -> DataFrame:
    """Per file of a stored table: its rows and the least and greatest value of each measure."""
    return stored.groupBy(F.col("_metadata.file_name").alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows"), *[f(m).alias(f"{name}_{m}") for m in measures for name, f in (("min", F.min), ("max", F.max))])
