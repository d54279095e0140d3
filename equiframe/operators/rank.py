"""Ranking and leader selection without a window over a whole group.

A window partitioned by year alone sends every row of a year to one task. These operators keep every
task bounded: leaders come from a per-group aggregate joined back, and ranks are assembled from
order-preserving value buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_earlier(values: DataFrame, by: Sequence[str], value: str, descending: bool, buckets: int, accuracy: int) -> DataFrame:
    """Add ``_before``: the sum of ``_n`` over all smaller values of the group (all greater ones when ``descending``).

    ``values`` holds each value of a group once. The sums are assembled without any group-wide task:

    1. Approximate quantiles per group cut the values into ``buckets`` ordered ranges; a bucket's index is the
       number of cut points below the value, so its size follows from the quantiles.
    2. A running sum inside each (group, bucket).
    3. Per group, the sum of the earlier buckets (``buckets`` rows a group).
    """
    v = F.col(value)
    cuts = values.groupBy(*by).agg(F.percentile_approx(value, [i / buckets for i in range(1, buckets)], accuracy).alias("_cuts"))
    bucketed = (values.join(cuts, by, "inner")
                .withColumn("_bucket", F.size(F.filter("_cuts", lambda c: c < v)) * (-1 if descending else 1))
                .drop("_cuts"))
    inside = Window.partitionBy(*by, "_bucket").orderBy(v.desc() if descending else v).rowsBetween(Window.unboundedPreceding, -1)
    local = bucketed.withColumn("_local", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (local.groupBy(*by, "_bucket").agg(F.sum("_n").alias("_size"))
               .select(*by, "_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset")))
    return (local.join(offsets, [*by, "_bucket"], "inner")
            .select(*by, value, "_n", (F.col("_offset") + F.col("_local")).alias("_before")))


def _attached(df: DataFrame, ranks: DataFrame, by: Sequence[str], value: str, rank: Column, name: str) -> DataFrame:
    """``df`` with the rank of its value as ``name``; null where the value is null."""
    renamed = {c: f"_rank_{c}" for c in by}
    ranks = ranks.select(*[F.col(c).alias(renamed[c]) for c in by], F.col(value).alias("_rank_value"), rank.alias(name))
    cond = F.col(value) == F.col("_rank_value")
    for c in by:
        cond = cond & (F.col(c) == F.col(renamed[c]))
    return df.join(ranks, cond, "left").drop("_rank_value", *renamed.values())


def dense_rank_desc(df: DataFrame, by: Sequence[str], value: str, name: str, buckets: int = 64,
                    accuracy: int = 10000) -> DataFrame:
    """Add ``name``: dense rank of ``value`` within ``by``, highest first; null where the value is null.

    Repeated values cost nothing after the first step, which keeps each value once.
    """
    by = list(by)
    values = df.where(F.col(value).isNotNull()).select(*by, value).distinct().withColumn("_n", F.lit(1))
    ranks = _with_earlier(values, by, value, True, buckets, accuracy)
    return _attached(df, ranks, by, value, (F.col("_before") + 1).cast("int"), name)


def average_rank(df: DataFrame, by: Sequence[str], value: str, name: str, buckets: int = 64,
                 accuracy: int = 10000) -> DataFrame:
    """Add ``name``: rank of ``value`` within ``by``, lowest first; equal values share the mean of their ranks.

    Null where the value is null.
    """
    by = list(by)
    values = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    ranks = _with_earlier(values, by, value, False, buckets, accuracy)
    return _attached(df, ranks, by, value, F.col("_before") + (F.col("_n") + 1) / F.lit(2.0), name)


def count_below(df: DataFrame, by: Sequence[str], value: str, name: str, buckets: int = 64, accuracy: int = 10000) -> DataFrame:
    """Add ``name``: how many rows of the group have a lower ``value``; null where the value is null."""
    by = list(by)
    values = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    ranks = _with_earlier(values, by, value, False, buckets, accuracy)
    return _attached(df, ranks, by, value, F.col("_before"), name)


def top_rows(df: DataFrame, by: Sequence[str], value: str, lowest: bool = False) -> DataFrame:
    """Rows whose ``value`` equals the greatest (or least) non-null value of their group, ties included.

    The extreme comes from a partial aggregation per group, then a join back on (group, value).
    """
    by = list(by)
    extreme = F.min(value) if lowest else F.max(value)
    best = df.where(F.col(value).isNotNull()).groupBy(*by).agg(extreme.alias(value))
    return df.join(best, [*by, value], "left_semi")
