"""Dashboard tables for the labelled tickers, leader tables and size checks.

Every report reads the analytical tables as built (metrics are never recomputed for a selection), so a
year filter neither rebases an index nor restarts a rolling window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe import schemas
from equiframe.functions.calendar import month_start
from equiframe.functions.text import compact_text, percent_text
from equiframe.operators.histogram import equal_width_bins
from equiframe.operators.rank import top_rows
from equiframe.plans.daily import DAILY_SERIES_SQL, current_rows, daily_rows, daily_series
from equiframe.plans.fundamentals import FUNDAMENTALS_SQL, current_fundamentals
from equiframe.plans.panel import COMPANY_YEAR_SQL, Bundle, build_bundle
from equiframe.plans.periods import MONTHLY_RETURNS_SQL
from equiframe.sources.raw import read_raw, read_table

DEFAULT_SNAPSHOT_YEAR = 2024
PRICE_VIEW = "Price Trend"


def labelled(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows whose ticker has a label (exact match); a semi-join adds no columns and never fans out."""
    return df.join(labels.select("ticker"), "ticker", "left_semi")


def _year(df: DataFrame, year: int | None) -> DataFrame:
    return df if year is None else df.where(F.col("year") == F.lit(year))


# ---- views over the labelled tickers -------------------------------------------------------------

def volatility_series(daily: DataFrame, labels: DataFrame, year: int | None = None) -> DataFrame:
    rows = labelled(_year(daily, year), labels).where(F.col("rolling_20d_volatility").isNotNull())
    return rows.select("ticker", "date", "permno", "rolling_20d_volatility")


def drawdown_series(daily: DataFrame, labels: DataFrame, year: int | None = None) -> DataFrame:
    return labelled(_year(daily, year), labels).select("ticker", "date", "permno", "drawdown")


def monthly_trend(monthly: DataFrame, labels: DataFrame, year: int | None = DEFAULT_SNAPSHOT_YEAR) -> DataFrame:
    rows = labelled(_year(monthly, year), labels)
    return rows.select("ticker", month_start("month").alias("month_start"), "monthly_return")


def trend_series(daily: DataFrame, labels: DataFrame, view_mode: str = PRICE_VIEW, year: int | None = None) -> DataFrame:
    """Daily trend line of the labelled tickers: rebased price in price view, else the return index."""
    value = F.col("normalized_price") if view_mode == PRICE_VIEW else F.col("cumulative_return_index")
    return labelled(_year(daily, year), labels).select("ticker", "date", "permno", value.alias("value"))


def labelled_scorecard(panel: DataFrame, labels: DataFrame) -> DataFrame:
    """Company-year scorecard of the labelled tickers as percent text, by year and then best return first."""
    return (labelled(panel, labels)
            .orderBy("year", F.col("cumulative_return").desc_nulls_last(), "ticker")
            .select("year", "ticker", *[percent_text(c).alias(c) for c in
                                        ("cumulative_return", "annualized_volatility", "max_drawdown", "roa")]))


def return_vs_fundamentals(panel: DataFrame, labels: DataFrame) -> DataFrame:
    return labelled(panel, labels).select("ticker", "year", "gvkey", "fiscal_date", "cumulative_return", "roa",
                                          "net_profit_margin", "sales", "total_assets", "leverage_ratio")


def _within_year(date_col: str, year: int):
    """The calendar year as a date range, which reaches the Parquet scan (a year() test does not)."""
    return ((F.col(date_col) >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
            & (F.col(date_col) < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))))


def fundamentals_snapshot(fundamentals: DataFrame, labels: DataFrame,
                          year: int = DEFAULT_SNAPSHOT_YEAR) -> DataFrame:
    rows = labelled(fundamentals.where(_within_year("fiscal_date", year)), labels)
    return rows.select("ticker", "gvkey", "fiscal_date", "sales", "net_income", "roa")


def available_tickers(labels: DataFrame, daily: DataFrame) -> DataFrame:
    """Labelled tickers that trade, in label order (the choices a dashboard offers)."""
    traded = daily.where(F.col("ticker").isNotNull()).select("ticker").distinct()
    return labels.join(traded, "ticker", "left_semi").select("ticker", "company_short", "position").orderBy("position")


def return_histogram(daily: DataFrame, labels: DataFrame, year: int | None = None, bins: int = 30) -> DataFrame:
    rows = labelled(_year(daily, year), labels).where(F.col("daily_return").isNotNull())
    return equal_width_bins(rows, ["ticker"], "daily_return", bins)


def annual_comparison(panel: DataFrame, labels: DataFrame) -> DataFrame:
    """Return, volatility and drawdown per labelled (ticker, year); filing fan-out collapses by the mean."""
    return (labelled(panel, labels).groupBy("ticker", "year")
            .agg(F.avg("cumulative_return").alias("cumulative_return"),
                 F.avg("annualized_volatility").alias("annualized_volatility"),
                 F.avg("max_drawdown").alias("max_drawdown")))


def compact_amounts(fundamentals: DataFrame) -> DataFrame:
    return fundamentals.select("gvkey", "fiscal_date", *[compact_text(c).alias(c) for c in
                                                         ("total_assets", "total_liabilities", "net_income", "sales")])


def daily_preview(daily: DataFrame, n: int = 5) -> DataFrame:
    """The first rows in (ticker, date, permno) order, missing tickers last; a top-k, not a full sort."""
    return daily.orderBy(F.col("ticker").asc_nulls_last(), F.col("date").asc(), F.col("permno").asc()).limit(n)


def table_row_counts(bundle: Bundle) -> DataFrame:
    counts = [bundle.daily.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("daily_stock").alias("table_name"), "row_count"),
              bundle.fundamentals.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("fundamentals").alias("table_name"), "row_count"),
              bundle.company_years.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("company_year").alias("table_name"), "row_count")]
    return schemas.conform(counts[0].unionByName(counts[1]).unionByName(counts[2]), schemas.ROW_COUNTS)


# ---- leaders -------------------------------------------------------------------------------------

def annual_return_leaders(summary: DataFrame) -> DataFrame:
    """Firms with the year's best compounded return (return rank 1), ties included."""
    return (top_rows(summary, ["year"], "cumulative_return")
            .select("year", "ticker", "company_short_stock", "cumulative_return").distinct())


def roa_leaders(panel: DataFrame) -> DataFrame:
    """Filings with the year's highest return on assets (ROA rank 1), ties included."""
    return top_rows(panel, ["year"], "roa").select("year", "ticker", "gvkey", "fiscal_date", "roa").distinct()


def least_volatile_by_year(summary: DataFrame) -> DataFrame:
    return (top_rows(summary, ["year"], "annualized_volatility", lowest=True)
            .select("year", "ticker", "annualized_volatility").distinct())


# ---- jobs over a source folder -------------------------------------------------------------------

def _bundle(spark: SparkSession, source_dir: str) -> tuple[Bundle, DataFrame]:
    raw = read_raw(spark, source_dir)
    return build_bundle(raw), raw.ticker_labels


def volatility_series_job(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return volatility_series(daily_series(spark, source_dir), read_table(spark, source_dir, "ticker_labels"), year)


def drawdown_series_job(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return drawdown_series(daily_series(spark, source_dir), read_table(spark, source_dir, "ticker_labels"), year)


def monthly_trend_job(spark: SparkSession, source_dir: str, year: int = DEFAULT_SNAPSHOT_YEAR) -> DataFrame:
    bundle, labels = _bundle(spark, source_dir)
    return monthly_trend(bundle.monthly, labels, year)


def trend_series_job(spark: SparkSession, source_dir: str, view_mode: str = PRICE_VIEW) -> DataFrame:
    return trend_series(daily_series(spark, source_dir), read_table(spark, source_dir, "ticker_labels"), view_mode)


def labelled_scorecard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bundle, labels = _bundle(spark, source_dir)
    return labelled_scorecard(bundle.company_years, labels)


def return_vs_fundamentals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bundle, labels = _bundle(spark, source_dir)
    return return_vs_fundamentals(bundle.company_years, labels)


def fundamentals_snapshot_job(spark: SparkSession, source_dir: str, year: int = DEFAULT_SNAPSHOT_YEAR) -> DataFrame:
    return fundamentals_snapshot(current_fundamentals(spark, source_dir), read_table(spark, source_dir, "ticker_labels"), year)


def available_tickers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return available_tickers(read_table(spark, source_dir, "ticker_labels"), daily_rows(spark, source_dir))


def return_histogram_job(spark: SparkSession, source_dir: str, year: int | None = None) -> DataFrame:
    return return_histogram(current_rows(read_table(spark, source_dir, "quote_feed")), read_table(spark, source_dir, "ticker_labels"), year)


def annual_comparison_job(spark: SparkSession, source_dir: str) -> DataFrame:
    bundle, labels = _bundle(spark, source_dir)
    return annual_comparison(bundle.company_years, labels)


def compact_amounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return compact_amounts(current_fundamentals(spark, source_dir))


def daily_preview_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_preview(daily_series(spark, source_dir))


def table_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_row_counts(_bundle(spark, source_dir)[0])


def annual_return_leaders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return annual_return_leaders(_bundle(spark, source_dir)[0].summary)


def roa_leaders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return roa_leaders(_bundle(spark, source_dir)[0].company_years)


def least_volatile_by_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return least_volatile_by_year(_bundle(spark, source_dir)[0].summary)


# ---- reference SQL (DuckDB, raw tables registered as views by name) ------------------------------


_LABELLED = "ticker IN (SELECT ticker FROM ticker_labels)"

VOLATILITY_SERIES_SQL = f"""
WITH d AS ({DAILY_SERIES_SQL})
SELECT ticker, date, permno, rolling_20d_volatility FROM d
WHERE {_LABELLED} AND rolling_20d_volatility IS NOT NULL
"""

DRAWDOWN_SERIES_SQL = f"""
WITH d AS ({DAILY_SERIES_SQL})
SELECT ticker, date, permno, drawdown FROM d WHERE {_LABELLED}
"""

LABELLED_MONTHS_SQL = f"""
SELECT m.ticker, CAST(m.month || '-01' AS DATE) AS month_start, m.monthly_return
FROM ({MONTHLY_RETURNS_SQL}) m WHERE m.ticker IN (SELECT ticker FROM ticker_labels)
"""

MONTHLY_TREND_SQL = f"""
WITH m AS ({MONTHLY_RETURNS_SQL})
SELECT ticker, CAST(month || '-01' AS DATE) AS month_start, monthly_return FROM m
WHERE year = {DEFAULT_SNAPSHOT_YEAR} AND {_LABELLED}
"""

TREND_SERIES_SQL = f"""
WITH d AS ({DAILY_SERIES_SQL})
SELECT ticker, date, permno, normalized_price AS value FROM d WHERE {_LABELLED}
"""


def _pct(c: str) -> str:
    return f"CASE WHEN {c} IS NOT NULL THEN printf('%.1f', {c} * 100) || '%' END AS {c}"


LABELLED_SCORECARD_SQL = f"""
WITH p AS ({COMPANY_YEAR_SQL})
SELECT year, ticker, {_pct('cumulative_return')}, {_pct('annualized_volatility')}, {_pct('max_drawdown')},
       {_pct('roa')}
FROM p WHERE {_LABELLED}
ORDER BY year, p.cumulative_return DESC NULLS LAST, ticker
"""

RETURN_VS_FUNDAMENTALS_SQL = f"""
WITH p AS ({COMPANY_YEAR_SQL})
SELECT ticker, year, gvkey, fiscal_date, cumulative_return, roa, net_profit_margin, sales, total_assets,
       leverage_ratio
FROM p WHERE {_LABELLED}
"""

FUNDAMENTALS_SNAPSHOT_SQL = f"""
WITH f AS ({FUNDAMENTALS_SQL})
SELECT ticker, gvkey, fiscal_date, sales, net_income, roa FROM f
WHERE year = {DEFAULT_SNAPSHOT_YEAR} AND {_LABELLED}
"""

AVAILABLE_TICKERS_SQL = f"""
WITH d AS ({DAILY_SERIES_SQL})
SELECT ticker, company_short, position FROM ticker_labels
WHERE ticker IN (SELECT ticker FROM d WHERE ticker IS NOT NULL)
ORDER BY position
"""

RETURN_HISTOGRAM_SQL = f"""
WITH d AS ({DAILY_SERIES_SQL}),
r AS (SELECT ticker, daily_return AS v FROM d WHERE {_LABELLED} AND daily_return IS NOT NULL),
b AS (SELECT ticker, min(v) AS lo, max(v) AS hi FROM r GROUP BY ticker),
x AS (SELECT r.ticker, lo, hi,
             CAST(CASE WHEN hi = lo THEN 0 ELSE least(floor((v - lo) / (hi - lo) * 30), 29) END AS INTEGER) AS bin
      FROM r JOIN b ON r.ticker = b.ticker)
SELECT ticker, bin, lo + bin * (hi - lo) / 30 AS lower, lo + (bin + 1) * (hi - lo) / 30 AS upper,
       count(*) AS returns
FROM x GROUP BY ticker, bin, lo, hi
"""

ANNUAL_COMPARISON_SQL = f"""
WITH p AS ({COMPANY_YEAR_SQL})
SELECT ticker, year, avg(cumulative_return) AS cumulative_return,
       avg(annualized_volatility) AS annualized_volatility, avg(max_drawdown) AS max_drawdown
FROM p WHERE {_LABELLED} GROUP BY ticker, year
"""


def _compact_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL "
            f"WHEN abs({c}) >= 1000000 THEN format('{{:,.1f}}', {c} / 1000000) || 'M' "
            f"WHEN abs({c}) >= 1000 THEN format('{{:,.1f}}', {c} / 1000) || 'K' "
            f"ELSE format('{{:,.1f}}', {c}) END AS {c}")


COMPACT_AMOUNTS_SQL = f"""
WITH f AS ({FUNDAMENTALS_SQL})
SELECT gvkey, fiscal_date, {_compact_sql('total_assets')}, {_compact_sql('total_liabilities')},
       {_compact_sql('net_income')}, {_compact_sql('sales')}
FROM f
"""

DAILY_PREVIEW_SQL = f"""
WITH d AS ({DAILY_SERIES_SQL})
SELECT * FROM d ORDER BY ticker ASC NULLS LAST, date, permno LIMIT 5
"""

TABLE_ROW_COUNTS_SQL = f"""
SELECT 'daily_stock' AS table_name, count(*) AS row_count FROM ({DAILY_SERIES_SQL})
UNION ALL SELECT 'fundamentals', count(*) FROM ({FUNDAMENTALS_SQL})
UNION ALL SELECT 'company_year', count(*) FROM ({COMPANY_YEAR_SQL})
"""

ANNUAL_RETURN_LEADERS_SQL = f"""
WITH p AS ({COMPANY_YEAR_SQL})
SELECT DISTINCT year, ticker, company_short_stock, cumulative_return FROM p WHERE return_rank = 1
"""

ROA_LEADERS_SQL = f"""
WITH p AS ({COMPANY_YEAR_SQL})
SELECT DISTINCT year, ticker, gvkey, fiscal_date, roa FROM p WHERE roa_rank = 1
"""

LEAST_VOLATILE_BY_YEAR_SQL = f"""
WITH p AS ({COMPANY_YEAR_SQL}),
m AS (SELECT year, min(annualized_volatility) AS v FROM p GROUP BY year)
SELECT DISTINCT p.year, p.ticker, p.annualized_volatility
FROM p JOIN m ON p.year = m.year AND p.annualized_volatility = m.v
"""
