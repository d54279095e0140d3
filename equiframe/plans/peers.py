"""Groups of firms alike in return, risk and fundamentals, and the firm that stands best for each group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe import schemas
from equiframe.config import cut_lineage
from equiframe.operators.groups import alike_groups
from equiframe.operators.rank import count_below
from equiframe.plans.panel import build_bundle
from equiframe.sources.raw import read_raw

REPRESENTATIVE_FIRMS = schemas._fields("year int, ticker string, group_id int, distance double, is_representative boolean")
MEASURES = ["cumulative_return", "annualized_volatility", "leverage_ratio", "roa"]
EQUAL_DISTANCE = 1e-9


def firm_profiles(company_years: DataFrame) -> DataFrame:
    """(year, ticker, profile): for each measure, the share of the year's firms with a lower value.

    Firms without a value for one of the measures are left out.
    """
    # A ticker-year has one return and one risk, repeated for each of its filings.
    values = [F.max(c).alias(c) for c in MEASURES[:2]] + [F.avg(c).alias(c) for c in MEASURES[2:]]
    firms = cut_lineage(company_years.groupBy("year", "ticker").agg(*values).dropna(subset=MEASURES))
    sizes = firms.groupBy("year").agg(F.count(F.lit(1)).alias("_firms"))
    placed = firms
    for c in MEASURES:
        placed = count_below(placed, ["year"], c, f"_{c}")
    shares = F.array(*[F.col(f"_{c}") / F.col("_firms") for c in MEASURES])
    return placed.join(F.broadcast(sizes), "year").select("year", "ticker", shares.alias("profile"))


def representative_firms(company_years: DataFrame, groups: int = 4) -> DataFrame:
    """Each firm's group of the year and its distance to the group's mean profile; the nearest firm represents the group."""
    placed = cut_lineage(alike_groups(cut_lineage(firm_profiles(company_years)), "year", "profile", groups))
    group = ["year", "group_id"]
    # A few rows a year.
    least = F.broadcast(placed.groupBy(*group).agg(F.min("distance").alias("_least")))
    near = placed.join(least, group).where(F.col("distance") <= F.col("_least") + F.lit(EQUAL_DISTANCE))
    chosen = F.broadcast(near.groupBy(*group).agg(F.min("ticker").alias("_chosen")))
    return schemas.conform(placed.join(chosen, group).withColumn("is_representative", F.col("ticker") == F.col("_chosen")),
                           REPRESENTATIVE_FIRMS)


def representative_firms_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return representative_firms(build_bundle(read_raw(spark, source_dir)).company_years)
