"""Data-quality jobs: quarantine of unusable feed rows, the filing screen, duplicate keys and arrival lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiframe.functions.calendar import utc_date
from equiframe.functions.numbers import DECIMAL_PATTERN, is_decimal
from equiframe.plans.daily import CURRENT_QUOTES_SQL, DAILY_SERIES_SQL, current_quotes, daily_rows
from equiframe.plans.fundamentals import (CURRENT_FILINGS_SQL, FUNDAMENTALS_SQL, STANDARD_FLAGS, current_fundamentals,
                                          current_filings)
from equiframe.sources.raw import read_table
from equiframe.sources.store import replace_table

def quote_issues(current: DataFrame) -> DataFrame:
    """One row per current feed row and problem; the daily table keeps these rows with null values."""
    checks = F.array(
        F.when(F.col("ticker").isNull(), F.struct(F.lit("ticker_missing").alias("issue"),
                                                  F.lit(None).cast("string").alias("raw_value"))),
        F.when(~is_decimal("prc"), F.struct(F.lit("price_unreadable").alias("issue"), F.col("prc").alias("raw_value"))),
        F.when(~is_decimal("ret"), F.struct(F.lit("return_unreadable").alias("issue"), F.col("ret").alias("raw_value"))),
    )
    return (current.select("permno", "date", "loaded_at", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("p"))
            .select("permno", "date", "loaded_at", "p.issue", "p.raw_value"))


def quote_validation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unusable values of current feed rows, stored as the quarantine table ``quote_quarantine``."""
    issues = quote_issues(current_quotes(read_table(spark, source_dir, "quote_feed")))
    return replace_table(spark, "quote_quarantine", issues, issues.schema)


def screen_outcomes(current: DataFrame) -> DataFrame:
    """Each current filing's screen outcome: 'kept', or the first failing flag (a null flag fails)."""
    outcome = F.lit("kept")
    for flag, accepted in reversed(STANDARD_FLAGS):
        outcome = F.when(F.coalesce(F.col(flag) == F.lit(accepted), F.lit(False)), outcome).otherwise(F.lit(flag))
    return current.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("filings"))


def filing_screen_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return screen_outcomes(current_filings(read_table(spark, source_dir, "annual_filings")))


def duplicate_ticker_dates(daily: DataFrame) -> DataFrame:
    """Ticker-days carried by more than one daily row, with the number of distinct securities."""
    return (daily.where(F.col("ticker").isNotNull()).groupBy("ticker", "date")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("permno").alias("securities"))
            .where(F.col("rows") > 1))


def duplicate_filing_years(fundamentals: DataFrame) -> DataFrame:
    """Ticker-years with several standard filings: each multiplies the ticker-year's panel rows."""
    return (fundamentals.where(F.col("ticker").isNotNull()).groupBy("ticker", "year")
            .agg(F.count(F.lit(1)).alias("filings"), F.countDistinct("gvkey").alias("companies"))
            .where(F.col("filings") > 1))


def unmatched_filings(fundamentals: DataFrame, daily: DataFrame) -> DataFrame:
    """Standard filings with no daily row of the same ticker and calendar year (they vanish from the panel)."""
    traded = daily.where(F.col("ticker").isNotNull()).select("ticker", "year").distinct()
    return (fundamentals.join(traded, ["ticker", "year"], "left_anti")
            .select("gvkey", "fiscal_date", "ticker", "year"))


def lateness_profile(feed: DataFrame) -> DataFrame:
    """Row counts by days between trading date and arrival (UTC), with the corrections among them.

    Copies collapse in a partial aggregation before anything is shuffled; the window that finds each
    security-day's first arrival then sees one row per distinct version.
    """
    versions = feed.groupBy("permno", "date", "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
    first = F.min("loaded_at").over(Window.partitionBy("permno", "date"))
    return (versions.withColumn("_first", first)
            .groupBy(F.datediff(utc_date("loaded_at"), F.col("date")).cast("int").alias("lateness_days"))
            .agg(F.sum("_n").cast("bigint").alias("rows"),
                 F.sum(F.when(F.col("loaded_at") > F.col("_first"), F.col("_n")).otherwise(0)).cast("bigint")
                 .alias("corrections")))


def duplicate_ticker_dates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_ticker_dates(daily_rows(spark, source_dir))


def duplicate_filing_years_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_filing_years(current_fundamentals(spark, source_dir))


def unmatched_filings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unmatched_filings(current_fundamentals(spark, source_dir), daily_rows(spark, source_dir))


def quote_lateness_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lateness_profile(read_table(spark, source_dir, "quote_feed"))


def distinct_tickers(daily: DataFrame) -> DataFrame:
    """The ticker universe: rows, first and last date per exact ticker text."""
    return (daily.where(F.col("ticker").isNotNull()).groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def distinct_tickers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_tickers(daily_rows(spark, source_dir))


def approx_ticker_count_by_year(daily: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct tickers per calendar year from mergeable sketches (HyperLogLog++), within a few percent."""
    return daily.groupBy("year").agg(F.approx_count_distinct("ticker", rsd).cast("bigint").alias("tickers"))


def approx_daily_return_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """5th, 50th and 95th percentile of daily returns per (ticker, year) from mergeable quantile sketches."""
    q = F.percentile_approx("daily_return", [0.05, 0.5, 0.95], accuracy)
    return (daily.where(F.col("ticker").isNotNull() & F.col("daily_return").isNotNull())
            .groupBy("ticker", "year").agg(q.alias("_q"))
            .select("ticker", "year", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))


def approx_ticker_count_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_ticker_count_by_year(daily_rows(spark, source_dir))


def approx_daily_return_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_daily_return_quantiles(daily_rows(spark, source_dir))


# ---- reference SQL (DuckDB, raw tables registered as views by name) ------------------------------


QUOTE_VALIDATION_SQL = f"""
WITH cur AS ({CURRENT_QUOTES_SQL})
SELECT permno, date, loaded_at, 'ticker_missing' AS issue, CAST(NULL AS VARCHAR) AS raw_value
FROM cur WHERE ticker IS NULL
UNION ALL
SELECT permno, date, loaded_at, 'price_unreadable', prc FROM cur
WHERE NOT coalesce(regexp_matches(prc, '{DECIMAL_PATTERN}'), false)
UNION ALL
SELECT permno, date, loaded_at, 'return_unreadable', ret FROM cur
WHERE NOT coalesce(regexp_matches(ret, '{DECIMAL_PATTERN}'), false)
"""

FILING_SCREEN_SQL = f"""
WITH cur AS ({CURRENT_FILINGS_SQL})
SELECT CASE WHEN NOT coalesce(costat = 'A', false) THEN 'costat'
            WHEN NOT coalesce(curcd = 'USD', false) THEN 'curcd'
            WHEN NOT coalesce(datafmt = 'STD', false) THEN 'datafmt'
            WHEN NOT coalesce(consol = 'C', false) THEN 'consol'
            WHEN NOT coalesce(indfmt = 'INDL', false) THEN 'indfmt'
            ELSE 'kept' END AS outcome,
       count(*) AS filings
FROM cur GROUP BY 1
"""

DUPLICATE_TICKER_DATES_SQL = f"""
WITH d AS ({DAILY_SERIES_SQL})
SELECT ticker, date, count(*) AS rows, count(DISTINCT permno) AS securities
FROM d WHERE ticker IS NOT NULL GROUP BY ticker, date HAVING count(*) > 1
"""

DUPLICATE_FILING_YEARS_SQL = f"""
WITH f AS ({FUNDAMENTALS_SQL})
SELECT ticker, year, count(*) AS filings, count(DISTINCT gvkey) AS companies
FROM f WHERE ticker IS NOT NULL GROUP BY ticker, year HAVING count(*) > 1
"""

UNMATCHED_FILINGS_SQL = f"""
WITH f AS ({FUNDAMENTALS_SQL}), d AS ({DAILY_SERIES_SQL})
SELECT gvkey, fiscal_date, ticker, year FROM f
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.ticker = f.ticker AND d.year = f.year)
"""

QUOTE_LATENESS_PROFILE_SQL = """
WITH q AS (
  SELECT *, min(loaded_at) OVER (PARTITION BY permno, date) AS first_loaded FROM quote_feed)
SELECT CAST(CAST(timezone('UTC', loaded_at) AS DATE) - date AS INTEGER) AS lateness_days, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at > first_loaded) AS corrections
FROM q GROUP BY 1
"""

DISTINCT_TICKERS_SQL = f"""
WITH d AS ({DAILY_SERIES_SQL})
SELECT ticker, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM d WHERE ticker IS NOT NULL GROUP BY ticker
"""
