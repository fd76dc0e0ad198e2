"""Exact ranks and quantiles within groups, without sending a whole group to one task.

A window ``row_number()`` or an exact ``percentile`` aggregate needs every row of a group in one task; with
one group holding a third of the data that task is the whole job.

For positions, rows are range-partitioned on (group, order) instead, so a large group spreads over many sorted
partitions. The sorted rows are checkpointed with their partition number and position in the partition, which
fixes the layout, and a small table of (partition, group) counts gives every group's offset in each partition.

For quantiles, nothing is sorted as a whole: sketches bracket each quantile, and only the values inside are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelframe.session import shared_dir

PID, IDX = "_part", "_pos"


def _sorted_layout(df: DataFrame, group_cols: list[str], order_cols: list[str],
                   partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows sorted globally by (group, order), checkpointed; and per (partition, group) counts and offsets."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    laid = (df.repartitionByRange(n, *keys)
            .sortWithinPartitions(*keys)
            .withColumn(PID, F.spark_partition_id())
            .withColumn(IDX, F.monotonically_increasing_id() - F.col(PID).cast("bigint") * F.lit(1 << 33))
            .checkpoint(eager=True))
    segments = (laid.groupBy(PID, *group_cols)
                .agg(F.count(F.lit(1)).alias("_rows"), F.min(IDX).alias("_first"))
                .withColumn("_before", F.sum("_rows").over(
                    Window.partitionBy(*group_cols).orderBy(PID)
                    .rowsBetween(Window.unboundedPreceding, -1)))
                .fillna(0, ["_before"]))
    return laid, segments


def group_positions(df: DataFrame, group_cols: list[str], order_cols: list[str], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """``df`` with the zero-based position of each row within its group, in ``order_cols`` order.

    ``order_cols`` must order the rows of a group totally. Group values must not be NULL. Groups are spread
    over range partitions.
    """
    laid, segments = _sorted_layout(df, group_cols, order_cols, partitions)
    return (laid.join(segments, [PID, *group_cols])
            .withColumn(name, (F.col("_before") + F.col(IDX) - F.col("_first")).cast("int"))
            .drop(PID, IDX, "_rows", "_first", "_before"))


def _combine(lo: Column, hi: Column, frac: Column) -> Column:
    """Linear interpolation between neighbours; exactly halfway is their mean."""
    return (F.when(frac == 0, lo)
            .when(frac == 0.5, (lo + hi) / 2)
            .otherwise(lo + (hi - lo) * frac))


def exact_quantiles(df: DataFrame, group_cols: list[str], value: str, probs: dict[str, float],
                    tie_cols: list[str] | None = None, accuracy: int = 10_000, salts: int = 64) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolating linearly at position ``p * (n - 1)``.

    ``probs`` maps output column names to probabilities. Rows with a NULL value are ignored. Returns one row per
    group with ``n`` and one column per probability. Without group columns, one row for the whole input, if it has any.

    A mergeable sketch brackets each quantile between two values that lie ``4 / accuracy`` of the group's rows apart.
    One aggregation then counts the rows on either side of the bracket and each different value inside, and only these
    values are sorted. The nearest value on either side is kept too, since a quantile can lie between it and the bracket.
    Rows meet their group's brackets over ``salts`` keys, dealt by ``tie_cols`` (columns that tell equal values apart).
    """
    groups = list(group_cols) or ["_all"]
    salt = F.pmod(F.xxhash64(*(tie_cols or [value])), F.lit(salts)).cast("int").alias("_salt")
    # One projection serves both passes, so that they share the shuffle of an input that is itself aggregated.
    rows = df.where(F.col(value).isNotNull()).select(*group_cols, *([] if group_cols else [F.lit(0).alias("_all")]),
                                                     F.col(value).alias("_v"), salt)
    margin = 2 / accuracy
    edges = sorted({min(max(p + side, 0.0), 1.0) for p in probs.values() for side in (-margin, margin)})
    sketch = rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", edges, accuracy).alias("_edges"))

    def edge(p: float, end: str) -> Column:
        return F.col(end) if p <= 0 or p >= 1 else F.col("_edges")[edges.index(p)]

    brackets = sketch.select(*groups, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"), F.array(*[
        F.named_struct(F.lit("q"), F.lit(name), F.lit("pos"), F.lit(p) * (F.col("n") - 1), F.lit("n"), F.col("n"),
                       F.lit("low"), edge(p - margin, "_min"), F.lit("high"), edge(p + margin, "_max"))
        for name, p in probs.items()]).alias("_brackets"))
    near = rows.join(brackets, [*groups, "_salt"]).select(*groups, "_v", F.explode("_brackets").alias("_b")).select(*groups, "_v", "_b.*")
    near = near.withColumn("_side", F.when(F.col("_v") < F.col("low"), -1).when(F.col("_v") > F.col("high"), 1).otherwise(0))
    counts = near.groupBy(*groups, "q", "pos", "n", "_side", F.when(F.col("_side") == 0, F.col("_v")).alias("_inside")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_v").alias("_least"), F.max("_v").alias("_most"))
    upto = F.sum("_rows").over(Window.partitionBy(*groups, "q").orderBy("_side", "_inside").rowsBetween(Window.unboundedPreceding, 0))

    def at(rank: Column) -> Column:
        first, last = F.col("_upto") - F.col("_rows"), F.col("_upto") - 1
        held = (F.col("_side") == 0) & rank.between(first, last)
        return F.max(F.when(held | (rank == first), F.col("_least")).when(rank == last, F.col("_most")))

    picked = counts.withColumn("_upto", upto).groupBy(*groups, "n", "q", "pos").agg(
        at(F.floor("pos")).alias("_lo"), at(F.ceil("pos")).alias("_hi"))
    missed = F.raise_error(F.lit("a quantile lies outside of its sketched bracket")).cast("double")
    exact = F.when(F.col("_lo").isNull() | F.col("_hi").isNull(), missed).otherwise(
        _combine(F.col("_lo"), F.col("_hi"), F.col("pos") - F.floor("pos")))
    out = picked.select(*groups, "n", "q", exact.alias("_q")).groupBy(*groups, "n").agg(
        *[F.max(F.when(F.col("q") == name, F.col("_q"))).alias(name) for name in probs])
    return out if group_cols else out.drop("_all")
