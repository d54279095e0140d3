"""Period roll-ups of the daily series: the yearly market summary and monthly returns.

Both are partial aggregations over the enriched daily rows, so a heavily shared symbol is combined
on the map side before its group is shuffled. Compounded returns are products of (1 + r), which stay
exact for a total loss (r = -1) where a sum of logarithms would not. The yearly compounded return is read
from the series scan, which multiplies in series order, so that ranks can compare returns for equality.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe import schemas
from equiframe.functions.calendar import month_label
from equiframe.plans.daily import DAILY_SERIES_SQL, daily_rows, enrich_daily
from equiframe.plans.fundamentals import attach_short_names
from equiframe.sources.raw import read_table
from equiframe.sources.store import replace_table



def _order():
    """Series order within a group: date, then permno."""
    return F.struct("date", "permno")


def _first_present(c: str):
    """Value of ``c`` on the earliest row of the group (series order) where it is not null."""
    return F.min_by(c, F.when(F.col(c).isNotNull(), _order()))


def _last_present(c: str):
    return F.max_by(c, F.when(F.col(c).isNotNull(), _order()))


def _exact_mean(c: str):
    """Mean of the quoted values, summed exactly as decimals (order-independent), as a double.

    A double sum depends on the order partial sums meet in; quoted prices have few decimals, so their mean
    often sits exactly on a rounding tie, and only an exact sum rounds such a mean the same way every run.
    Values that a decimal sum cannot hold are averaged as doubles.
    """
    fits = F.abs(F.col(c)) < 1e15
    exact = F.try_avg(F.when(fits, F.col(c)).cast("decimal(38,18)")).cast("double")
    return F.when(F.sum(F.abs(F.col(c))) < 1e15, exact).otherwise(F.avg(c))


def yearly_summary(enriched: DataFrame, labels: DataFrame, periods: int = 252) -> DataFrame:
    """Performance and risk per (ticker, year), plus ``_first_date``/``_last_date`` of the group."""
    r = F.col("daily_return")
    summary = (enriched.where(F.col("ticker").isNotNull())
               .groupBy("ticker", "year")
               .agg(_first_present("company_name").alias("company_name_stock"),
                    F.count(F.lit(1)).alias("trading_days"),
                    _first_present("price").alias("start_price"),
                    _last_present("price").alias("end_price"),
                    (_last_present("_year_wealth") - F.lit(1.0)).alias("cumulative_return"),
                    F.avg(r).alias("average_daily_return"),
                    F.stddev_pop(r).alias("daily_return_volatility"),
                    (F.sum(F.when(r > 0, 1).otherwise(0)) / F.count(F.lit(1))).alias("positive_return_ratio"),
                    F.max(r).alias("best_day_return"),
                    F.min(r).alias("worst_day_return"),
                    F.min("_year_drawdown").alias("max_drawdown"),
                    F.min("date").alias("_first_date"),
                    F.max("date").alias("_last_date"))
               .withColumn("annualized_volatility", F.col("daily_return_volatility") * F.lit(math.sqrt(periods))))
    return attach_short_names(summary, labels, "company_short_stock")


def monthly_returns(daily: DataFrame) -> DataFrame:
    """One row per (ticker, month): compounded monthly return and mean price. Needs no series metrics."""
    growth = F.product(F.lit(1.0) + F.col("daily_return"))
    return schemas.conform(
        daily.where(F.col("ticker").isNotNull())
        .groupBy("ticker", "month")
        .agg(_first_present("company_name").alias("company_name"),
             F.max("year").alias("year"),
             month_label(F.min("date")).alias("month_name"),
             (F.coalesce(growth, F.lit(1.0)) - F.lit(1.0)).alias("monthly_return"),
             _exact_mean("price").alias("avg_price")),
        schemas.MONTHLY_RETURNS)


def build_yearly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    enriched = enrich_daily(read_table(spark, source_dir, "quote_feed"))
    return schemas.conform(yearly_summary(enriched, read_table(spark, source_dir, "ticker_labels")),
                           schemas.YEARLY_SUMMARY)


def build_monthly_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly returns and mean prices per ticker, stored as ``monthly_returns``."""
    return replace_table(spark, "monthly_returns", monthly_returns(daily_rows(spark, source_dir)), schemas.MONTHLY_RETURNS)


# Reference SQL (DuckDB) for the yearly summary, over the daily reference SQL. The drawdown restarts each
# year with missing returns as 0.
YEARLY_SUMMARY_SQL = f"""
WITH d AS ({DAILY_SERIES_SQL}),
w AS (
  SELECT *, product(1 + coalesce(daily_return, 0)) OVER (PARTITION BY ticker, year ORDER BY date, permno
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth
  FROM d WHERE ticker IS NOT NULL),
v AS (
  SELECT *, max(wealth) OVER (PARTITION BY ticker, year ORDER BY date, permno
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wpeak
  FROM w),
g AS (
  SELECT ticker, year,
    arg_min(company_name, (date, permno)) FILTER (WHERE company_name IS NOT NULL) AS company_name_stock,
    count(*) AS trading_days,
    arg_min(price, (date, permno)) FILTER (WHERE price IS NOT NULL) AS start_price,
    arg_max(price, (date, permno)) FILTER (WHERE price IS NOT NULL) AS end_price,
    coalesce(product(1 + daily_return), 1) - 1 AS cumulative_return,
    avg(daily_return) AS average_daily_return,
    stddev_pop(daily_return) AS daily_return_volatility,
    CAST(count(*) FILTER (WHERE daily_return > 0) AS DOUBLE) / count(*) AS positive_return_ratio,
    max(daily_return) AS best_day_return,
    min(daily_return) AS worst_day_return,
    min(CASE WHEN wpeak <> 0 THEN wealth / wpeak - 1 END) AS max_drawdown
  FROM v GROUP BY ticker, year)
SELECT g.*, daily_return_volatility * sqrt(252) AS annualized_volatility, l.company_short AS company_short_stock
FROM g LEFT JOIN ticker_labels l ON g.ticker = l.ticker
"""

# Reference SQL (DuckDB) for monthly returns.
MONTHLY_RETURNS_SQL = f"""
WITH d AS ({DAILY_SERIES_SQL})
SELECT ticker, month,
  arg_min(company_name, (date, permno)) FILTER (WHERE company_name IS NOT NULL) AS company_name,
  CAST(max(year) AS INTEGER) AS year,
  strftime(min(date), '%b %Y') AS month_name,
  coalesce(product(1 + daily_return), 1) - 1 AS monthly_return,
  CAST(avg(CAST(CAST(price AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) AS avg_price
FROM d WHERE ticker IS NOT NULL
GROUP BY ticker, month
"""
