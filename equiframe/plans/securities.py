"""Filings paired with their own securities, and how those securities moved when the filing arrived.

A ticker can be shared by many firms and can change, so the measures here follow the security (permno), not the symbol.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiframe import schemas
from equiframe.config import cut_lineage
from equiframe.functions.calendar import utc_date
from equiframe.functions.numbers import parse_digits
from equiframe.plans.comparisons import market_returns
from equiframe.plans.daily import DAILY_SERIES_SQL, current_rows
from equiframe.plans.fundamentals import FUNDAMENTALS_SQL, STANDARD_FLAGS, current_fundamentals, is_standard
from equiframe.sources.raw import read_table

SECURITY_FILING_LINKS = schemas._fields(
    "gvkey bigint, fiscal_date date, permno bigint, ticker string, matches bigint, trading_days bigint, "
    "cumulative_return double, annualized_volatility double, max_drawdown double, roa double")
FILING_REACTION = schemas._fields(
    "gvkey bigint, fiscal_date date, permno bigint, arrival_date date, return_before double, market_before double, "
    "return_after double, market_after double, roa double")


def security_years(daily: DataFrame, periods: int = 252) -> DataFrame:
    """Return and risk of each security and calendar year, over all tickers that it traded under.

    A security has one row a day, so the calendar bounds every window.
    """
    r = F.col("daily_return")
    run = Window.partitionBy("permno", "year").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = (daily.where(F.col("permno").isNotNull()).select("permno", "year", "date", "daily_return")
               .withColumn("_wealth", F.product(F.coalesce(F.lit(1.0) + r, F.lit(1.0))).over(run))
               .withColumn("_fall", F.try_divide("_wealth", F.max("_wealth").over(run)) - F.lit(1.0)))
    return (scanned.groupBy("permno", "year")
            .agg(F.count(F.lit(1)).alias("trading_days"), (F.max_by("_wealth", "date") - F.lit(1.0)).alias("cumulative_return"),
                 (F.stddev_pop(r) * F.lit(math.sqrt(periods))).alias("annualized_volatility"), F.min("_fall").alias("max_drawdown")))


def security_filing_links(daily: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """One row per filing and security that had the filing's ticker and company name, on one day of the filing's year.

    Both texts must be equal as they are. A filing without such a security gives one row without a permno.
    """
    named = ["ticker", "company_name", "year"]
    securities = (daily.where(F.col("permno").isNotNull() & F.col("ticker").isNotNull() & F.col("company_name").isNotNull())
                  .select(*named, "permno").distinct())
    counts = securities.groupBy(*named).agg(F.count(F.lit(1)).alias("matches"))
    filings = fundamentals.select(*named, "gvkey", "fiscal_date", "roa").join(counts, named, "left")
    linked = filings.join(securities, named, "left").join(security_years(daily), ["permno", "year"], "left")
    return schemas.conform(linked.withColumn("matches", F.coalesce("matches", F.lit(0))), SECURITY_FILING_LINKS)


def first_arrivals(filings: DataFrame) -> DataFrame:
    """The UTC date on which the first version of each standard filing arrived; restatements don't move it."""
    # The company's status is no part of a filing's key: it can differ between versions.
    key_flags = [(c, v) for c, v in STANDARD_FLAGS if c in schemas.FILING_KEY]
    return (filings.where(is_standard(key_flags)).groupBy("gvkey", "datadate").agg(F.min("loaded_at").alias("_first"))
            .select(parse_digits("gvkey").alias("gvkey"), F.col("datadate").alias("fiscal_date"), utc_date("_first").alias("arrival_date")))


def filing_reaction(daily: DataFrame, links: DataFrame, arrivals: DataFrame, days: int = 30) -> DataFrame:
    """Each linked security's return in the ``days`` calendar days before its filing arrived and in as many from then on.

    The market's return covers the days on which the security has one. Every link asks for its own days, so daily rows are
    found by security and date and never multiplied by a security's other filings.
    """
    key = ["gvkey", "fiscal_date", "permno"]
    asked = (links.where(F.col("permno").isNotNull()).select(*key, "roa").join(arrivals, ["gvkey", "fiscal_date"], "left"))
    offsets = F.explode(F.sequence(F.lit(-days), F.lit(days - 1)))
    dates = (asked.select(*key, "arrival_date", offsets.alias("_offset"))
             .select(*key, F.date_add("arrival_date", F.col("_offset")).alias("date"), (F.col("_offset") >= 0).alias("_after")))
    returns = daily.where(F.col("daily_return").isNotNull()).select("permno", "date", "daily_return")
    # One row per trading date: the calendar bounds this table, whatever the size of the feed.
    found = dates.join(returns, ["permno", "date"], "inner").join(F.broadcast(market_returns(daily)), "date", "inner")

    def growth(c: str, after: bool) -> F.Column:
        return F.product(F.when(F.col("_after") == after, F.lit(1.0) + F.col(c))) - F.lit(1.0)

    moves = found.groupBy(*key).agg(
        growth("daily_return", False).alias("return_before"), growth("_market", False).alias("market_before"),
        growth("daily_return", True).alias("return_after"), growth("_market", True).alias("market_after"))
    return schemas.conform(asked.join(moves, key, "left"), FILING_REACTION)


# ---- jobs over a source folder -------------------------------------------------------------------

def security_filing_links_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return security_filing_links(current_rows(read_table(spark, source_dir, "quote_feed")), current_fundamentals(spark, source_dir))


def filing_reaction_job(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    daily = current_rows(read_table(spark, source_dir, "quote_feed"))
    links = cut_lineage(security_filing_links(daily, current_fundamentals(spark, source_dir)))
    return filing_reaction(daily, links, first_arrivals(read_table(spark, source_dir, "annual_filings")), days)


# ---- reference SQL (DuckDB, raw tables registered as views by name) ------------------------------

SECURITY_FILING_LINKS_SQL = f"""
WITH d AS ({DAILY_SERIES_SQL}), f AS ({FUNDAMENTALS_SQL}),
w AS (
  SELECT *, product(1 + coalesce(daily_return, 0)) OVER (PARTITION BY permno, year ORDER BY date
                                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth
  FROM d WHERE permno IS NOT NULL),
x AS (
  SELECT *, max(wealth) OVER (PARTITION BY permno, year ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM w),
y AS (
  SELECT permno, year, count(*) AS trading_days, coalesce(product(1 + daily_return), 1) - 1 AS cumulative_return,
    stddev_pop(daily_return) * sqrt(252) AS annualized_volatility,
    min(CASE WHEN peak <> 0 THEN wealth / peak - 1 END) AS max_drawdown
  FROM x GROUP BY permno, year),
n AS (SELECT DISTINCT permno, year, ticker, company_name FROM d WHERE permno IS NOT NULL)
SELECT f.gvkey, f.fiscal_date, n.permno, f.ticker, count(n.permno) OVER (PARTITION BY f.gvkey, f.fiscal_date) AS matches,
  y.trading_days, y.cumulative_return, y.annualized_volatility, y.max_drawdown, f.roa
FROM f LEFT JOIN n ON n.ticker = f.ticker AND n.company_name = f.company_name AND n.year = f.year
  LEFT JOIN y ON y.permno = n.permno AND y.year = n.year
"""

FILING_REACTION_SQL = f"""
WITH d AS ({DAILY_SERIES_SQL}),
k AS (SELECT gvkey, fiscal_date, permno, roa FROM ({SECURITY_FILING_LINKS_SQL}) WHERE permno IS NOT NULL),
a AS (
  SELECT CAST(gvkey AS BIGINT) AS gvkey, datadate AS fiscal_date, CAST(min(loaded_at) AS DATE) AS arrival_date
  FROM annual_filings WHERE curcd = 'USD' AND datafmt = 'STD' AND consol = 'C' AND indfmt = 'INDL' GROUP BY ALL),
m AS (SELECT date, avg(daily_return) AS m FROM d WHERE daily_return IS NOT NULL GROUP BY date),
r AS (SELECT permno, date, daily_return AS r, m FROM d JOIN m USING (date) WHERE daily_return IS NOT NULL)
SELECT k.gvkey, k.fiscal_date, k.permno, any_value(a.arrival_date) AS arrival_date,
  product(1 + r) FILTER (WHERE r.date < arrival_date) - 1 AS return_before,
  product(1 + m) FILTER (WHERE r.date < arrival_date) - 1 AS market_before,
  product(1 + r) FILTER (WHERE r.date >= arrival_date) - 1 AS return_after,
  product(1 + m) FILTER (WHERE r.date >= arrival_date) - 1 AS market_after, any_value(k.roa) AS roa
FROM k LEFT JOIN a ON a.gvkey = k.gvkey AND a.fiscal_date = k.fiscal_date
  LEFT JOIN r ON r.permno = k.permno AND r.date >= a.arrival_date - 30 AND r.date < a.arrival_date + 30
GROUP BY k.gvkey, k.fiscal_date, k.permno
"""
