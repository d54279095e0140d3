"""Equal-width histograms of a value per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_bins(df: DataFrame, by: Sequence[str], value: str, bins: int = 30,
                     weight: str | None = None) -> DataFrame:
    """Counts of ``value`` per group in ``bins`` equal-width bins over the group's own [lo, hi].

    bin = floor((v - lo) / (hi - lo) * bins), capped at bins - 1, and 0 when hi = lo. Output: the group
    columns, ``bin``, ``lower``, ``upper`` and ``returns`` (the count, or the sum of ``weight`` when the
    input is pre-aggregated to (group, value, weight)). Bounds come from a per-group aggregate joined back.
    """
    by = list(by)
    v = F.col(value)
    present = df.where(v.isNotNull())
    bounds = present.groupBy(*by).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    lo, hi = F.col("_lo"), F.col("_hi")
    position = F.floor((v - lo) / (hi - lo) * F.lit(float(bins)))
    b = F.when(hi == lo, F.lit(0)).otherwise(F.least(position, F.lit(bins - 1))).cast("int")
    count = F.sum(weight) if weight else F.count(F.lit(1))
    return (present.join(bounds, by, "inner")
            .withColumn("bin", b)
            .groupBy(*by, "bin", "_lo", "_hi")
            .agg(count.cast("bigint").alias("returns"))
            .select(*by, "bin",
                    (lo + F.col("bin") * (hi - lo) / F.lit(float(bins))).alias("lower"),
                    (lo + (F.col("bin") + 1) * (hi - lo) / F.lit(float(bins))).alias("upper"),
                    "returns"))
