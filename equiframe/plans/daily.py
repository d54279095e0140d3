"""The enriched daily table: current feed versions, parsed values, calendar keys and series metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe import schemas
from equiframe.config import cut_lineage
from equiframe.functions.calendar import month_key
from equiframe.functions.numbers import DECIMAL_PATTERN, parse_decimal
from equiframe.operators.series import own_series_metrics, series_metrics
from equiframe.operators.versions import latest_versions
from equiframe.sources.raw import read_table
from equiframe.sources.store import replace_table


def current_quotes(feed: DataFrame) -> DataFrame:
    """Latest version of each security-day (permno, date), all columns as sent."""
    return latest_versions(feed, schemas.QUOTE_KEY, "loaded_at")


def parse_quotes(current: DataFrame) -> DataFrame:
    """Typed daily rows: parsed price and return, calendar keys; text values are kept as sent."""
    return current.select(
        "date",
        F.year("date").cast("int").alias("year"),
        month_key("date").alias("month"),
        "ticker",
        F.col("comnam").alias("company_name"),
        "permno",
        parse_decimal("prc").alias("price"),
        parse_decimal("ret").alias("daily_return"),
    )


def current_rows(feed: DataFrame) -> DataFrame:
    """Parsed current security-days, stored once in the shared checkpoint folder.

    Every later step (ticker-day counts, the chunked scan, rows without a ticker) starts from these rows;
    the stored copy is read by all of them instead of repeating the version selection per branch. The rows are dealt by security
    first, so they are sorted once; copies are too few to be worth a sort of every input file before the shuffle.
    """
    return cut_lineage(parse_quotes(current_quotes(feed.drop("vol").repartition("permno"))))


def sharing_securities(feed: DataFrame) -> DataFrame:
    """The permno of every security that was ever sent under a ticker of another security."""
    pairs = feed.where(F.col("ticker").isNotNull()).select("ticker", "permno").distinct()
    shared = (pairs.groupBy("ticker").agg(F.min("permno").alias("_low"), F.max("permno").alias("_high"))
              .where(F.col("_low") < F.col("_high")).select("ticker"))
    return pairs.join(shared, "ticker", "left_semi").select("permno").distinct()


def enrich_daily(feed: DataFrame) -> DataFrame:
    """Daily rows with series metrics plus the helper columns used by the period roll-ups.

    Most tickers belong to one security. Dealt by permno, its rows are shuffled once: for the selection of versions and for the
    series. Only securities that share a ticker have series that meet, so only their rows are stored and dealt by ticker.
    """
    feed = feed.drop("vol")
    sharing = cut_lineage(sharing_securities(feed))
    alone = feed.join(sharing, "permno", "left_anti").repartition("permno")
    together = feed.join(sharing, "permno", "left_semi")
    return own_series_metrics(parse_quotes(current_quotes(alone))).unionByName(series_metrics(current_rows(together)))


def daily_table(enriched: DataFrame) -> DataFrame:
    """The twelve published daily columns."""
    return schemas.conform(enriched, schemas.DAILY_STOCK)


def daily_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily table's row set without the series metrics: enough for counts, keys, universes and
    distributions of parsed prices and returns, at a fraction of the cost.

    Nothing is stored: jobs that read the rows several times take ``current_rows`` instead.
    """
    return parse_quotes(current_quotes(read_table(spark, source_dir, "quote_feed").drop("vol")))


def daily_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched daily table, computed but not stored."""
    return daily_table(enrich_daily(read_table(spark, source_dir, "quote_feed")))


def build_daily_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw quote feed -> enriched daily table (one row per current security-day), stored as ``daily_stock_clean``."""
    return replace_table(spark, "daily_stock_clean", daily_series(spark, source_dir), schemas.DAILY_STOCK)


_NUM = DECIMAL_PATTERN

# Reference SQL (DuckDB, tables registered as views by name) for the current feed versions.
CURRENT_QUOTES_SQL = """
SELECT permno, date, ticker, comnam, prc, ret, vol, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY permno, date ORDER BY loaded_at DESC) AS rn FROM quote_feed)
WHERE rn = 1
"""

# Reference SQL for the daily table, written with plain windows over each whole series; it states the
# result, not the distributed plan.
DAILY_SERIES_SQL = f"""
WITH cur AS ({CURRENT_QUOTES_SQL}),
p AS (
  SELECT date, CAST(year(date) AS INTEGER) AS year, strftime(date, '%Y-%m') AS month, ticker,
         comnam AS company_name, permno,
         CASE WHEN regexp_matches(prc, '{_NUM}') THEN CAST(regexp_extract(prc, '{_NUM}', 1) AS DOUBLE) END AS price,
         CASE WHEN regexp_matches(ret, '{_NUM}') THEN CAST(regexp_extract(ret, '{_NUM}', 1) AS DOUBLE) END
           AS daily_return
  FROM cur),
s AS (
  SELECT *,
    first_value(price) OVER (PARTITION BY ticker ORDER BY date, permno
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_price,
    CASE WHEN daily_return IS NOT NULL THEN
      product(1 + daily_return) OVER (PARTITION BY ticker ORDER BY date, permno
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS idx,
    count(daily_return) OVER (PARTITION BY ticker ORDER BY date, permno
                              ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n20,
    stddev_pop(daily_return) OVER (PARTITION BY ticker ORDER BY date, permno
                                   ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sd20
  FROM p),
t AS (
  SELECT *, max(idx) OVER (PARTITION BY ticker ORDER BY date, permno
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM s)
SELECT date, year, month, ticker, company_name, permno, price, daily_return,
  CASE WHEN ticker IS NOT NULL AND first_price <> 0 THEN price / first_price * 100 END AS normalized_price,
  CASE WHEN ticker IS NOT NULL THEN idx END AS cumulative_return_index,
  CASE WHEN ticker IS NOT NULL AND idx IS NOT NULL AND peak <> 0 THEN idx / peak - 1 END AS drawdown,
  CASE WHEN ticker IS NOT NULL AND n20 = 20 THEN sd20 * sqrt(252) END AS rolling_20d_volatility
FROM t
"""
