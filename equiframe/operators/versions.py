"""Latest-version selection for feeds that re-send rows and send corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: Sequence[str], version: str = "loaded_at") -> DataFrame:
    """One row per key: the row with the greatest ``version``; exact repeats collapse to one row.

    Written as an aggregation rather than a window, so each map task first reduces its own copies
    (partial aggregation): a key that arrives a million times costs a million rows on the map side
    but one row in the shuffle. Null key parts group together. Rows with a null version lose to any
    dated version.
    """
    others = [c for c in df.columns if c not in key]
    payload = F.struct(*[F.col(c) for c in others])
    return (df.groupBy(*key)
            .agg(F.max_by(payload, F.col(version)).alias("_latest"),
                 F.count(F.lit(1)).alias("_n"))
            .select(*key, *[F.col("_latest")[c].alias(c) for c in others])
            .select(*df.columns))
