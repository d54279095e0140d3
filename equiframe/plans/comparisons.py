"""How returns relate to the market, to a firm's own fiscal year and to its profitability."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe import schemas
from equiframe.config import cut_lineage
from equiframe.functions.calendar import month_key
from equiframe.operators.rank import average_rank
from equiframe.operators.series import long_series, own_series_metrics, series_metrics
from equiframe.plans.daily import DAILY_SERIES_SQL, current_rows
from equiframe.plans.fundamentals import FUNDAMENTALS_SQL, current_fundamentals
from equiframe.plans.panel import COMPANY_YEAR_SQL, build_bundle
from equiframe.plans.periods import YEARLY_SUMMARY_SQL
from equiframe.sources.raw import read_raw, read_table

MARKET_COMPARISON = schemas._fields(
    "ticker string, year int, cumulative_return double, market_return double, excess_return double, beta double")
FISCAL_YEAR_PERFORMANCE = schemas._fields(
    "gvkey bigint, fiscal_date date, ticker string, trading_days bigint, cumulative_return double, "
    "annualized_volatility double, max_drawdown double, calendar_return double, roa double, return_vs_roa_gap double")
CORRELATIONS = schemas._fields(
    "year int, measure string, firm_years bigint, correlation double, rank_correlation double")


# ---- the market ----------------------------------------------------------------------------------

def market_returns(daily: DataFrame) -> DataFrame:
    """The market's return of each date as ``_market``: the mean of all returns of that date."""
    return daily.where(F.col("daily_return").isNotNull()).groupBy("date").agg(F.avg("daily_return").alias("_market"))


def market_comparison(daily: DataFrame) -> DataFrame:
    """Each ticker-year's return beside the market's over the same days, and its beta.

    Rows meet their date's market return first; then each (ticker, date) becomes one row, so that shared tickers count a
    date once, and these are added up by year.
    """
    r, m, n = F.col("daily_return"), F.col("_market"), F.col("_n")
    # One row per trading date: the calendar bounds this table, whatever the size of the feed.
    paired = daily.where(F.col("ticker").isNotNull()).join(F.broadcast(market_returns(daily)), "date", "left")
    days = (paired.groupBy("ticker", "year", "date")
            .agg(F.count(r).alias("_n"), F.sum(r).alias("_sum"), F.product(F.lit(1.0) + r).alias("_growth"),
                 F.max("_market").alias("_market")))
    traded = n > 0
    mean_m, mean_r = F.col("_sum_m") / F.col("_rows"), F.col("_sum_r") / F.col("_rows")
    years = (days.groupBy("ticker", "year")
             .agg((F.coalesce(F.product("_growth"), F.lit(1.0)) - F.lit(1.0)).alias("cumulative_return"),
                  (F.product(F.when(traded, F.lit(1.0) + m)) - F.lit(1.0)).alias("market_return"),
                  F.sum(n).alias("_rows"), F.sum("_sum").alias("_sum_r"), F.sum(F.when(traded, n * m)).alias("_sum_m"),
                  F.sum(F.when(traded, n * m * m)).alias("_sum_mm"), F.sum(F.when(traded, F.col("_sum") * m)).alias("_sum_rm"),
                  F.min(F.when(traded, m)).alias("_least"), F.max(F.when(traded, m)).alias("_most")))
    varies = F.col("_least") < F.col("_most")
    beta = F.try_divide(F.col("_sum_rm") / F.col("_rows") - mean_r * mean_m, F.col("_sum_mm") / F.col("_rows") - mean_m * mean_m)
    return schemas.conform(
        years.withColumn("excess_return", F.col("cumulative_return") - F.col("market_return"))
        .withColumn("beta", F.when(varies, beta)), MARKET_COMPARISON)


# ---- fiscal years --------------------------------------------------------------------------------

def year_windows(ends: DataFrame) -> DataFrame:
    """(ticker, end, month) for the month of each distinct ``end`` and the eleven months before it."""
    last = F.trunc("end", "MM")
    months = F.sequence(F.add_months(last, -11), last, F.expr("INTERVAL 1 MONTH"))
    return (ends.where(F.col("ticker").isNotNull()).select("ticker", "end").distinct()
            .select("ticker", "end", F.explode(months).alias("_first")).select("ticker", "end", month_key("_first").alias("month")))


def performance_to(daily: DataFrame, ends: DataFrame) -> DataFrame:
    """Performance and risk of each ticker over the twelve months up to each of its ``ends``.

    Daily rows meet year-ends, not filings: however many filings share a ticker and an end, its rows are scanned once. The rows of
    an ordinary ticker are shuffled once, to its ends, and scanned there. Those of a heavily shared one join on ticker and month,
    and their scan cuts long series into chunks, so they are spread over tasks.
    """
    daily = daily.where(F.col("ticker").isNotNull()).select("ticker", "date", "month", "permno", "price", "daily_return")
    long = long_series(daily)
    shared = (daily.join(long, "ticker", "left_semi").join(year_windows(ends), ["ticker", "month"], "inner").where(F.col("date") <= F.col("end"))
              .withColumn("ticker", F.struct("ticker", "end")).withColumn("year", F.year("end")).drop("end"))

    # One row per ticker. A day belongs to the ends of its own month, if they are not before it, and of the eleven months after it.
    listed = ends.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(F.collect_set("end").alias("_ends"))
    around = F.filter("_ends", lambda end: (end >= F.col("date")) & (F.add_months(F.trunc(end, "MM"), -11) <= F.col("date")))
    ordinary = (daily.join(long, "ticker", "left_anti").repartition("ticker").join(listed, "ticker")
                .withColumn("end", F.explode(around)).drop("_ends").withColumn("year", F.year("end"))
                .withColumnRenamed("ticker", "_name").withColumn("ticker", F.struct(F.col("_name").alias("ticker"), "end")).drop("end"))
    scanned = (own_series_metrics(ordinary, "_name").drop("_name")
               .unionByName(series_metrics(cut_lineage(shared))))
    last = F.max_by("_year_wealth", F.struct("date", "permno"))
    return (scanned.groupBy("ticker")
            .agg(F.count(F.lit(1)).alias("trading_days"), (last - F.lit(1.0)).alias("cumulative_return"),
                 (F.stddev_pop("daily_return") * F.lit(math.sqrt(252))).alias("annualized_volatility"), F.min("_year_drawdown").alias("max_drawdown"))
            .select("ticker.ticker", "ticker.end", "trading_days", "cumulative_return", "annualized_volatility", "max_drawdown"))


def fiscal_year_performance(daily: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Each filing with its ticker's performance over the fiscal year, and the calendar year's return beside it."""
    filings = fundamentals.select("gvkey", "fiscal_date", "ticker", "roa",
                                  F.make_date(F.year("fiscal_date"), F.lit(12), F.lit(31)).alias("_year_end"))
    ends = filings.select("ticker", F.col("fiscal_date").alias("end")).unionByName(filings.select("ticker", F.col("_year_end").alias("end")))
    found = cut_lineage(performance_to(daily, ends))
    fiscal = found.withColumnRenamed("end", "fiscal_date")
    calendar = found.select("ticker", F.col("end").alias("_year_end"), F.col("cumulative_return").alias("calendar_return"))
    joined = filings.join(fiscal, ["ticker", "fiscal_date"], "left").join(calendar, ["ticker", "_year_end"], "left")
    return schemas.conform(
        joined.withColumn("trading_days", F.coalesce("trading_days", F.lit(0)))
        .withColumn("return_vs_roa_gap", F.col("cumulative_return") - F.col("roa")), FISCAL_YEAR_PERFORMANCE)


# ---- profitability -------------------------------------------------------------------------------

def _correlation(x: str, y: str) -> F.Column:
    """Pearson correlation; null when either column has one value only."""
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    ratio = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))


def return_correlations(company_years: DataFrame, measures: Sequence[str] = ("roa", "net_profit_margin")) -> DataFrame:
    """How each measure relates to the return within each year, by value and by rank."""
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]))
    rows = cut_lineage(company_years.select("year", "cumulative_return", pairs.alias("_pair"))
                       .select("year", "_pair.measure", "_pair.value", "cumulative_return")
                       .where(F.col("value").isNotNull() & F.col("cumulative_return").isNotNull()))
    group = ["year", "measure"]
    ranked = average_rank(average_rank(rows, group, "value", "_value_rank"), group, "cumulative_return", "_return_rank")
    return schemas.conform(
        ranked.groupBy(*group).agg(F.count(F.lit(1)).alias("firm_years"), _correlation("value", "cumulative_return").alias("correlation"),
                                   _correlation("_value_rank", "_return_rank").alias("rank_correlation")), CORRELATIONS)


# ---- jobs over a source folder -------------------------------------------------------------------

def market_comparison_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return market_comparison(current_rows(read_table(spark, source_dir, "quote_feed")))


def fiscal_year_performance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fiscal_year_performance(current_rows(read_table(spark, source_dir, "quote_feed")), current_fundamentals(spark, source_dir))


def return_fundamentals_correlation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return return_correlations(build_bundle(read_raw(spark, source_dir)).company_years)


# ---- reference SQL (DuckDB, raw tables registered as views by name) ------------------------------

MARKET_COMPARISON_SQL = f"""
WITH d AS ({DAILY_SERIES_SQL}),
m AS (SELECT date, avg(daily_return) AS m FROM d WHERE daily_return IS NOT NULL GROUP BY date),
p AS (SELECT ticker, year, date, daily_return AS r, m FROM d JOIN m USING (date) WHERE ticker IS NOT NULL AND daily_return IS NOT NULL),
b AS (SELECT ticker, year, CASE WHEN min(m) < max(m) THEN covar_pop(r, m) / var_pop(m) END AS beta FROM p GROUP BY ticker, year),
c AS (SELECT ticker, year, product(1 + m) - 1 AS market_return FROM (SELECT DISTINCT ticker, year, date, m FROM p) GROUP BY ticker, year)
SELECT ticker, year, cumulative_return, market_return, cumulative_return - market_return AS excess_return, beta
FROM ({YEARLY_SUMMARY_SQL}) LEFT JOIN b USING (ticker, year) LEFT JOIN c USING (ticker, year)
"""

FISCAL_YEAR_PERFORMANCE_SQL = f"""
WITH d AS ({DAILY_SERIES_SQL}), f AS ({FUNDAMENTALS_SQL}), s AS ({YEARLY_SUMMARY_SQL}),
e AS (SELECT DISTINCT ticker, fiscal_date FROM f WHERE ticker IS NOT NULL),
w AS (
  SELECT e.ticker, e.fiscal_date, d.date, d.permno, d.daily_return,
    product(1 + coalesce(d.daily_return, 0)) OVER (PARTITION BY e.ticker, e.fiscal_date ORDER BY d.date, d.permno
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wealth
  FROM e JOIN d ON d.ticker = e.ticker AND d.date <= e.fiscal_date
              AND d.date >= date_trunc('month', e.fiscal_date) - INTERVAL 11 MONTH),
x AS (
  SELECT *, max(wealth) OVER (PARTITION BY ticker, fiscal_date ORDER BY date, permno
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM w),
g AS (
  SELECT ticker, fiscal_date, count(*) AS trading_days, coalesce(product(1 + daily_return), 1) - 1 AS cumulative_return,
    stddev_pop(daily_return) * sqrt(252) AS annualized_volatility,
    min(CASE WHEN peak <> 0 THEN wealth / peak - 1 END) AS max_drawdown
  FROM x GROUP BY ticker, fiscal_date)
SELECT f.gvkey, f.fiscal_date, f.ticker, coalesce(g.trading_days, 0) AS trading_days, g.cumulative_return,
  g.annualized_volatility, g.max_drawdown, s.cumulative_return AS calendar_return, f.roa,
  g.cumulative_return - f.roa AS return_vs_roa_gap
FROM f LEFT JOIN g ON f.ticker = g.ticker AND f.fiscal_date = g.fiscal_date
  LEFT JOIN s ON f.ticker = s.ticker AND f.year = s.year
"""

RETURN_FUNDAMENTALS_CORRELATION_SQL = f"""
WITH p AS ({COMPANY_YEAR_SQL}),
v AS (
  SELECT year, 'roa' AS measure, roa AS x, cumulative_return AS y FROM p
  UNION ALL SELECT year, 'net_profit_margin', net_profit_margin, cumulative_return FROM p),
k AS (SELECT * FROM v WHERE x IS NOT NULL AND y IS NOT NULL),
r AS (
  SELECT *, rank() OVER (PARTITION BY year, measure ORDER BY x) + (count(*) OVER (PARTITION BY year, measure, x) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY year, measure ORDER BY y) + (count(*) OVER (PARTITION BY year, measure, y) - 1) / 2.0 AS ry
  FROM k)
SELECT year, measure, count(*) AS firm_years,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(rx, ry) END AS rank_correlation
FROM r GROUP BY year, measure
"""
