"""Division of many small populations into groups of alike members (k-means), all populations at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_POINTS = 2000    # distinct points per population, on average, from which the first centres are found
STARTS = 30             # random starts per population
SETTLED = 1e-4          # centres that moved less than this have settled; coordinates lie between 0 and 1


def _first_centres(points: np.ndarray, weights: np.ndarray, k: int, starts: int) -> np.ndarray:
    """The best of several weighted k-means runs, each from centres drawn far apart."""
    if len(points) <= k:
        return points
    rng, best, least = np.random.default_rng(0), points[:k], np.inf
    for _ in range(starts):
        centres = points[rng.choice(len(points), 1, p=weights / weights.sum())]
        while len(centres) < k:
            far = weights * ((points[:, None] - centres[None]) ** 2).sum(2).min(1)
            centres = np.vstack([centres, points[rng.choice(len(points), p=far / far.sum())]])
        for _ in range(100):
            squares = ((points[:, None] - centres[None]) ** 2).sum(2)
            mine = squares.argmin(1)
            moved = np.array([np.average(points[mine == g], axis=0, weights=weights[mine == g]) if (mine == g).any() else centres[g]
                              for g in range(k)])
            if np.abs(moved - centres).max() < SETTLED:
                break
            centres = moved
        total = float((weights * squares.min(1)).sum())
        if total < least:
            best, least = centres, total
    return best


def _distance(point: str, centre: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(point, centre, lambda x, c: (x - c) * (x - c)), F.lit(0.0), lambda total, x: total + x))


def _nearest(df: DataFrame, by: str, point: str, centres: dict) -> DataFrame:
    """Add ``group_id``, from 1, of the nearest centre, the lower number on ties."""
    # k centres per population: the populations (years, say) must be few, the rows need not be.
    table = df.sparkSession.createDataFrame([(key, c.tolist()) for key, c in centres.items()],
                                            f"{by} {df.schema[by].dataType.simpleString()}, _centres array<array<double>>")
    distances = F.transform("_centres", lambda c: _distance(point, c))
    return (df.join(F.broadcast(table), by).withColumn("_distances", distances)
            .withColumn("group_id", F.array_position("_distances", F.array_min("_distances")).cast("int")).drop("_centres", "_distances"))


def alike_groups(df: DataFrame, by: str, point: str, k: int = 4, sample_points: int = SAMPLE_POINTS, starts: int = STARTS) -> DataFrame:
    """Add ``group_id`` and ``distance`` (to the mean of the group's members) to stored rows with a ``point`` array.

    Each value of ``by`` is divided on its own into ``k`` groups, or one per distinct point if there are fewer. The first centres
    come from a bounded sample of distinct points. They are then moved to the means of their members over all rows until they settle.
    """
    distinct = df.groupBy(by, point).agg(F.count(F.lit(1)).alias("weight"))
    share = F.lit(float(sample_points)) / F.col("_points")
    chosen = F.pmod(F.xxhash64(point), F.lit(1 << 20)) < share * F.lit(float(1 << 20))
    sizes = distinct.groupBy(by).agg(F.count(F.lit(1)).alias("_points"))
    sample = distinct.join(F.broadcast(sizes), by).where(chosen).select(by, point, "weight")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(_order=rows[point].map(tuple)).sort_values("_order")
        found = _first_centres(np.stack(rows[point].to_list()), rows["weight"].to_numpy(float), k, starts)
        return pd.DataFrame({by: rows[by].iloc[0], "centres": [found.tolist()]})

    first = sample.groupBy(by).applyInPandas(fit, f"{by} {df.schema[by].dataType.simpleString()}, centres array<array<double>>")
    centres = {row[by]: np.array(row["centres"]) for row in first.collect()}
    if not centres:
        return df.withColumns({"group_id": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")})

    size = len(next(iter(centres.values()))[0])
    means = F.array(*[F.avg(F.col(point)[i]) for i in range(size)]).alias("mean")
    while True:
        placed = _nearest(df, by, point, centres)
        moved = {key: c.copy() for key, c in centres.items()}
        for row in placed.groupBy(by, "group_id").agg(means).collect():
            moved[row[by]][row["group_id"] - 1] = row["mean"]
        if max(np.abs(moved[key] - centres[key]).max() for key in centres) < SETTLED:
            break
        centres = moved
    table = df.sparkSession.createDataFrame([(key, g + 1, c.tolist()) for key, cs in moved.items() for g, c in enumerate(cs)],
                                            f"{by} {df.schema[by].dataType.simpleString()}, group_id int, _centre array<double>")
    return placed.join(F.broadcast(table), [by, "group_id"]).withColumn("distance", _distance(point, F.col("_centre"))).drop("_centre")
