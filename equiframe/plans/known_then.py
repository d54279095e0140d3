"""What was known at the time: results from only the rows that had arrived by a date, for many dates in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiframe import schemas
from equiframe.config import cut_lineage
from equiframe.functions.calendar import month_key, utc_date
from equiframe.functions.numbers import DECIMAL_PATTERN, parse_decimal
from equiframe.operators.rank import count_below, dense_rank_desc
from equiframe.plans.daily import daily_rows
from equiframe.plans.fundamentals import filing_ratios
from equiframe.plans.periods import MONTHLY_RETURNS_SQL, monthly_returns
from equiframe.sources.raw import read_table

YEAR_CLOSE_REVISIONS = schemas._fields(
    "ticker string, year int, close_trading_days bigint, trading_days bigint, close_return double, cumulative_return double, "
    "close_rank int, return_rank int")
PROFITABILITY_PORTFOLIOS = schemas._fields("month string, quintile int, tickers bigint, mean_roa double, mean_return double")


# ---- years at their close ------------------------------------------------------------------------

def year_close_revisions(feed: DataFrame) -> DataFrame:
    """Each ticker-year's return and rank as known when the year closed, beside today's.

    A year's measures depend on that year's rows alone, so one aggregation over the feed finds both the latest version of a
    security-day and the latest one that had arrived before the next year began.
    """
    loaded = F.col("loaded_at")
    in_time = F.year(utc_date("loaded_at")) <= F.year("date")
    version = F.struct("ticker", parse_decimal("ret").alias("r"))
    days = (feed.where(F.col("date").isNotNull()).groupBy(*schemas.QUOTE_KEY)
            .agg(F.max_by(version, loaded).alias("now"), F.max_by(version, F.when(in_time, loaded)).alias("close")))
    states = F.explode(F.array(*[F.struct(F.lit(s == "close").alias("closed"), F.col(s).alias("row")) for s in ("now", "close")]))
    rows = (days.select(F.year("date").alias("year"), states.alias("_state"))
            .select("year", F.col("_state.closed").alias("_closed"), F.col("_state.row.ticker").alias("ticker"), F.col("_state.row.r").alias("_r"))
            .where(F.col("ticker").isNotNull()))

    def measures(closed: bool) -> tuple[Column, Column]:
        mine = F.col("_closed") == closed
        growth = F.coalesce(F.product(F.when(mine, F.lit(1.0) + F.col("_r"))), F.lit(1.0)) - F.lit(1.0)
        return F.count_if(mine), F.when(F.count_if(mine) > 0, growth)

    (close_days, close_return), (now_days, now_return) = measures(True), measures(False)
    years = cut_lineage(rows.groupBy("ticker", "year").agg(
        close_days.alias("close_trading_days"), now_days.alias("trading_days"),
        close_return.alias("close_return"), now_return.alias("cumulative_return")))
    ranked = dense_rank_desc(dense_rank_desc(years, ["year"], "close_return", "close_rank"), ["year"], "cumulative_return", "return_rank")
    return schemas.conform(ranked, YEAR_CLOSE_REVISIONS)


# ---- profitability known before a month ----------------------------------------------------------

def known_versions(filings: DataFrame) -> DataFrame:
    """Filing versions with the months in which they were the latest: from ``_from`` on, and before ``_until`` if there is one.

    A version that arrives in a month is known from the next month's first day. Of several in one month only the last counts,
    so the calendar bounds the versions of a filing.
    """
    others = [c for c in filings.columns if c not in schemas.FILING_KEY]
    known = F.add_months(F.trunc(utc_date("loaded_at"), "MM"), 1)
    monthly = (filings.where(F.col("loaded_at").isNotNull()).groupBy(*schemas.FILING_KEY, known.alias("_from"))
               .agg(F.max_by(F.struct(*others), "loaded_at").alias("_version")))
    later = Window.partitionBy(*schemas.FILING_KEY).orderBy("_from")
    return (monthly.withColumn("_until", F.lead("_from").over(later))
            .select(*schemas.FILING_KEY, *[F.col("_version")[c].alias(c) for c in others], "_from", "_until"))


def known_profitability(versions: DataFrame, months: DataFrame) -> DataFrame:
    """Add ``_roa`` to (ticker, month) rows: that of the ticker's latest fiscal date known before the month.

    ``versions`` are standard filings with ``_from`` and ``_until``. Those that still hold are met by a running maximum over
    a ticker's months. Only those replaced later are repeated, once for each month in which they held.
    """
    # On equal dates the lowest gvkey counts.
    signal = F.struct("fiscal_date", (-F.col("gvkey")).alias("gvkey"), "roa")
    usable = versions.where(F.col("roa").isNotNull() & F.col("ticker").isNotNull()).withColumn("_signal", signal)
    lasting = (usable.where(F.col("_until").isNull()).groupBy("ticker", month_key("_from").alias("month"))
               .agg(F.max("_signal").alias("_lasting")))
    held = F.explode(F.sequence("_from", F.add_months("_until", -1), F.expr("INTERVAL 1 MONTH")))
    replaced = (usable.where(F.col("_until").isNotNull()).select("ticker", "_signal", held.alias("_month"))
                .groupBy("ticker", month_key("_month").alias("month")).agg(F.max("_signal").alias("_replaced")))
    so_far = Window.partitionBy("ticker").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asked = months.withColumn("_asked", F.lit(True))
    return (asked.join(lasting, ["ticker", "month"], "full").withColumn("_lasting", F.max("_lasting").over(so_far))
            .where("_asked").join(replaced, ["ticker", "month"], "left")
            .withColumn("_roa", F.greatest("_lasting", "_replaced")["roa"]).drop("_asked", "_lasting", "_replaced"))


def profitability_portfolios(monthly: DataFrame, filings: DataFrame, groups: int = 5) -> DataFrame:
    """Mean return of each month's tickers, grouped by the profitability known before the month began."""
    versions = filing_ratios(known_versions(filings), keep=["_from", "_until"])
    asked = monthly.select("ticker", "month", "monthly_return")
    known = cut_lineage(known_profitability(versions, asked).where(F.col("_roa").isNotNull()))
    # One row per month.
    sizes = known.groupBy("month").agg(F.count(F.lit(1)).alias("_all"))
    placed = count_below(known, ["month"], "_roa", "_below").join(F.broadcast(sizes), "month")
    quintile = F.floor(F.lit(groups) * F.col("_below") / F.col("_all")) + 1
    return schemas.conform(
        placed.groupBy("month", quintile.alias("quintile"))
        .agg(F.count(F.lit(1)).alias("tickers"), F.avg("_roa").alias("mean_roa"), F.avg("monthly_return").alias("mean_return")),
        PROFITABILITY_PORTFOLIOS)


# ---- jobs over a source folder -------------------------------------------------------------------

def year_close_revisions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return year_close_revisions(read_table(spark, source_dir, "quote_feed"))


def profitability_portfolios_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profitability_portfolios(monthly_returns(daily_rows(spark, source_dir)), read_table(spark, source_dir, "annual_filings"))


# ---- reference SQL (DuckDB, raw tables registered as views by name) ------------------------------

def _number(raw: str) -> str:
    return f"CASE WHEN regexp_matches({raw}, '{DECIMAL_PATTERN}') THEN CAST(regexp_extract({raw}, '{DECIMAL_PATTERN}', 1) AS DOUBLE) END"


def _state(condition: str) -> str:
    """Days, return and rank of each ticker-year from only the feed rows that meet the condition."""
    return f"""
SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY growth DESC) AS INTEGER) AS place FROM (
  SELECT ticker, CAST(year(date) AS INTEGER) AS year, count(*) AS days, coalesce(product(1 + {_number('ret')}), 1) - 1 AS growth
  FROM (SELECT *, row_number() OVER (PARTITION BY permno, date ORDER BY loaded_at DESC) AS rn FROM quote_feed WHERE {condition})
  WHERE rn = 1 AND ticker IS NOT NULL GROUP BY ALL)"""


YEAR_CLOSE_REVISIONS_SQL = f"""
WITH c AS ({_state("loaded_at < make_date(year(date) + 1, 1, 1)")}), n AS ({_state("true")})
SELECT ticker, year, coalesce(c.days, 0) AS close_trading_days, coalesce(n.days, 0) AS trading_days,
  c.growth AS close_return, n.growth AS cumulative_return, c.place AS close_rank, n.place AS return_rank
FROM n FULL JOIN c USING (ticker, year)
"""

PROFITABILITY_PORTFOLIOS_SQL = f"""
WITH r AS ({MONTHLY_RETURNS_SQL}),
m AS (SELECT DISTINCT month, CAST(month || '-01' AS DATE) AS first_day FROM r),
v AS (
  SELECT month, f.*, row_number() OVER (PARTITION BY month, gvkey, datadate, curcd, datafmt, consol, indfmt ORDER BY loaded_at DESC) AS rn
  FROM m JOIN annual_filings f ON f.loaded_at < m.first_day),
k AS (
  SELECT month, tic AS ticker, datadate, CAST(gvkey AS BIGINT) AS gvkey, {_number('ni')} AS ni, {_number('"at"')} AS total
  FROM v WHERE rn = 1 AND costat = 'A' AND curcd = 'USD' AND datafmt = 'STD' AND consol = 'C' AND indfmt = 'INDL'),
s AS (
  SELECT month, ticker, arg_max(ni / total, (datadate, -gvkey)) AS roa
  FROM k WHERE ni IS NOT NULL AND total <> 0 GROUP BY month, ticker),
q AS (
  SELECT month, roa, monthly_return, rank() OVER (PARTITION BY month ORDER BY roa) - 1 AS below, count(*) OVER (PARTITION BY month) AS n
  FROM r JOIN s USING (month, ticker))
SELECT month, CAST(5 * below // n + 1 AS INTEGER) AS quintile, count(*) AS tickers, avg(roa) AS mean_roa, avg(monthly_return) AS mean_return
FROM q GROUP BY ALL
"""
