"""The company-year panel: yearly market summary joined to that year's filings, ranked within each year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe import schemas
from equiframe.config import cut_lineage
from equiframe.operators.rank import dense_rank_desc
from equiframe.operators.series import series_metrics
from equiframe.plans.daily import current_rows, daily_table, enrich_daily
from equiframe.plans.fundamentals import FUNDAMENTALS_SQL, clean_fundamentals
from equiframe.plans.periods import YEARLY_SUMMARY_SQL, monthly_returns, yearly_summary
from equiframe.sources.raw import RawTables, read_raw
from equiframe.sources.store import replace_table


def company_years(summary: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Each summary row once per filing of equal ticker and calendar year (once with nulls if none)."""
    filings = (fundamentals.withColumnRenamed("company_name", "company_name_fundamentals")
               .withColumnRenamed("company_short", "company_short_fundamentals"))
    return (summary.join(filings, ["ticker", "year"], "left")
            .withColumn("return_vs_roa_gap", F.col("cumulative_return") - F.col("roa")))


def ranked(years: DataFrame) -> DataFrame:
    """Stored company years with dense ranks, highest first, over all rows of the year; null for a null measure."""
    panel = dense_rank_desc(years, ["year"], "cumulative_return", "return_rank")
    panel = dense_rank_desc(panel, ["year"], "roa", "roa_rank")
    return schemas.conform(panel, schemas.COMPANY_YEAR)


def company_year_panel(summary: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """The ranked panel of a yearly summary and the filings.

    The ranks read the joined rows several times; a stored copy guarantees that every read sees the same values (float
    aggregates may differ in the last bit between evaluations) and computes them once.
    """
    return ranked(cut_lineage(company_years(summary, fundamentals)))


def ticker_years(daily: DataFrame) -> DataFrame:
    return (daily.where(F.col("ticker").isNotNull()).groupBy("ticker", "year")
            .agg(F.min("date").alias("_first_date"), F.max("date").alias("_last_date")))


class Bundle:
    """The four analytical tables of one build, plus the enriched daily rows and the yearly summary.

    Tables are planned on first use, so a job pays only for what it reads. The parsed current rows and
    the yearly summary are stored once in the shared checkpoint folder, so the panel, selections and spans
    read them instead of repeating the version selection and the roll-up.
    """

    def __init__(self, raw: RawTables | None = None, enriched: DataFrame | None = None, *,
                 daily: DataFrame | None = None, monthly: DataFrame | None = None,
                 fundamentals: DataFrame | None = None, summary: DataFrame | None = None,
                 panel: DataFrame | None = None):
        self._raw = raw
        self._frames = {"rows": enriched, "enriched": enriched, "daily": daily, "monthly": monthly, "fundamentals": fundamentals,
                        "summary": summary, "spans": summary, "company_years": panel, "panel": panel}

    def _get(self, name: str, build) -> DataFrame:
        if self._frames[name] is None:
            self._frames[name] = build()
        return self._frames[name]

    @property
    def rows(self) -> DataFrame:
        """Parsed current security-days, with or without series metrics."""
        return self._get("rows", lambda: current_rows(self._raw.quote_feed))

    @property
    def enriched(self) -> DataFrame:
        # Stored rows are not selected again.
        return self._get("enriched", lambda: enrich_daily(self._raw.quote_feed) if self._frames["rows"] is None else series_metrics(self.rows))

    @property
    def daily(self) -> DataFrame:
        return self._get("daily", lambda: daily_table(self.enriched))

    @property
    def monthly(self) -> DataFrame:
        return self._get("monthly", lambda: monthly_returns(self.rows))

    @property
    def fundamentals(self) -> DataFrame:
        return self._get("fundamentals", lambda: clean_fundamentals(self._raw.annual_filings, self._raw.ticker_labels))

    @property
    def summary(self) -> DataFrame:
        return self._get("summary", lambda: cut_lineage(yearly_summary(self.enriched, self._raw.ticker_labels)))

    @property
    def spans(self) -> DataFrame:
        """First and last date of each traded ticker-year, stored: all that a selection of daily rows needs."""
        return self._get("spans", lambda: cut_lineage(ticker_years(self.rows)))

    @property
    def company_years(self) -> DataFrame:
        """The panel's rows, stored, for jobs that don't need the ranks."""
        return self._get("company_years", lambda: cut_lineage(company_years(self.summary, self.fundamentals)))

    @property
    def panel(self) -> DataFrame:
        return self._get("panel", lambda: ranked(self.company_years))


def build_bundle(raw: RawTables, enriched: DataFrame | None = None) -> Bundle:
    """Lazy plans of all four tables sharing one enriched daily frame."""
    return Bundle(raw, enriched)


def build_company_year_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw feed, filings and labels -> the 32-column company-year panel, stored as ``company_year_panel``."""
    return replace_table(spark, "company_year_panel", build_bundle(read_raw(spark, source_dir)).panel, schemas.COMPANY_YEAR)


# Reference SQL (DuckDB) for the company-year panel.
COMPANY_YEAR_SQL = f"""
WITH s AS ({YEARLY_SUMMARY_SQL}),
f AS ({FUNDAMENTALS_SQL}),
j AS (
  SELECT s.ticker, s.year, s.company_name_stock, s.trading_days, s.start_price, s.end_price, s.cumulative_return,
    s.average_daily_return, s.daily_return_volatility, s.positive_return_ratio, s.best_day_return,
    s.worst_day_return, s.max_drawdown, s.annualized_volatility, s.company_short_stock,
    f.company_name AS company_name_fundamentals, f.company_short AS company_short_fundamentals,
    f.fiscal_date, f.gvkey, f.fiscal_year_end_month, f.total_assets, f.total_liabilities,
    f.income_before_extras, f.net_income, f.sales, f.leverage_ratio, f.roa, f.net_profit_margin,
    f.asset_turnover, s.cumulative_return - f.roa AS return_vs_roa_gap
  FROM s LEFT JOIN f ON s.ticker = f.ticker AND s.year = f.year)
SELECT *,
  CASE WHEN cumulative_return IS NOT NULL THEN CAST(dense_rank() OVER (
    PARTITION BY year ORDER BY cumulative_return DESC NULLS LAST) AS INTEGER) END AS return_rank,
  CASE WHEN roa IS NOT NULL THEN CAST(dense_rank() OVER (
    PARTITION BY year ORDER BY roa DESC NULLS LAST) AS INTEGER) END AS roa_rank
FROM j
"""
