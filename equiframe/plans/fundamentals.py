"""The cleaned fundamentals table: current standard filings with parsed amounts and four ratios."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe import schemas
from equiframe.functions.numbers import DECIMAL_PATTERN, parse_decimal, parse_digits
from equiframe.functions.ratios import safe_ratio
from equiframe.operators.versions import latest_versions
from equiframe.sources.raw import read_table
from equiframe.sources.store import replace_table

# The standard-filing screen: flag column and its accepted value, in the order failures are reported.
STANDARD_FLAGS = [("costat", "A"), ("curcd", "USD"), ("datafmt", "STD"), ("consol", "C"), ("indfmt", "INDL")]

# Raw amount column -> cleaned column.
AMOUNTS = [("at", "total_assets"), ("lt", "total_liabilities"), ("ib", "income_before_extras"),
           ("ni", "net_income"), ("sale", "sales")]


def current_filings(filings: DataFrame) -> DataFrame:
    """Latest version of each filing key; a restatement replaces the earlier figures."""
    return latest_versions(filings, schemas.FILING_KEY, "loaded_at")


def is_standard(flags=STANDARD_FLAGS) -> Column:
    """True when every flag holds its accepted value; a null flag fails."""
    return reduce(lambda a, b: a & b, [F.coalesce(F.col(c) == v, F.lit(False)) for c, v in flags])


def attach_short_names(df: DataFrame, labels: DataFrame, name: str = "company_short") -> DataFrame:
    """Left-join the short company name of the exactly equal ticker.

    No broadcast hint: the label table is a scan, so the planner broadcasts it only while its
    file-size estimate is under the broadcast threshold and falls back to a shuffle join beyond.
    """
    short = labels.select("ticker", F.col("company_short").alias(name))
    return df.join(short, "ticker", "left")


def clean_fundamentals(filings: DataFrame, labels: DataFrame) -> DataFrame:
    """Raw filings -> the sixteen-column fundamentals table."""
    return standard_fundamentals(current_filings(filings), labels)


def filing_ratios(filings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Standard filings with parsed amounts and their ratios; the columns ``keep`` stay as they are."""
    parsed = filings.where(is_standard()).select(
        F.col("tic").alias("ticker"),
        F.col("conm").alias("company_name"),
        F.col("datadate").alias("fiscal_date"),
        F.year("datadate").cast("int").alias("year"),
        parse_digits("gvkey").alias("gvkey"),
        F.col("fyr").cast("int").alias("fiscal_year_end_month"),
        *[parse_decimal(raw).alias(clean) for raw, clean in AMOUNTS],
        *keep,
    )
    return parsed.select(
        "*",
        safe_ratio("total_liabilities", "total_assets").alias("leverage_ratio"),
        safe_ratio("net_income", "total_assets").alias("roa"),
        safe_ratio("net_income", "sales").alias("net_profit_margin"),
        safe_ratio("sales", "total_assets").alias("asset_turnover"),
    )


def standard_fundamentals(current: DataFrame, labels: DataFrame) -> DataFrame:
    """Current filings -> the sixteen-column fundamentals table."""
    return schemas.conform(attach_short_names(filing_ratios(current), labels), schemas.FUNDAMENTALS)


def current_fundamentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current standard filings with their ratios."""
    return clean_fundamentals(read_table(spark, source_dir, "annual_filings"),
                              read_table(spark, source_dir, "ticker_labels"))


def build_fundamentals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current standard filings with their ratios, stored as ``fundamentals_clean``."""
    return replace_table(spark, "fundamentals_clean", current_fundamentals(spark, source_dir), schemas.FUNDAMENTALS)


_NUM = DECIMAL_PATTERN


def _num(raw: str) -> str:
    return f"CASE WHEN regexp_matches(\"{raw}\", '{_NUM}') THEN CAST(regexp_extract(\"{raw}\", '{_NUM}', 1) AS DOUBLE) END"


# Reference SQL (DuckDB) for the current filing versions (nulls in the key compare equal).
CURRENT_FILINGS_SQL = """
SELECT gvkey, datadate, tic, conm, costat, curcd, datafmt, consol, indfmt, fyr, "at", lt, ib, ni, sale, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY gvkey, datadate, curcd, datafmt, consol, indfmt
                                   ORDER BY loaded_at DESC) AS rn FROM annual_filings)
WHERE rn = 1
"""

# Reference SQL (DuckDB) for the fundamentals table.
FUNDAMENTALS_SQL = f"""
WITH cur AS ({CURRENT_FILINGS_SQL}),
k AS (
  SELECT tic AS ticker, conm AS company_name, datadate AS fiscal_date, CAST(year(datadate) AS INTEGER) AS year,
         CAST(gvkey AS BIGINT) AS gvkey, fyr AS fiscal_year_end_month,
         {_num('at')} AS total_assets, {_num('lt')} AS total_liabilities, {_num('ib')} AS income_before_extras,
         {_num('ni')} AS net_income, {_num('sale')} AS sales
  FROM cur
  WHERE costat = 'A' AND curcd = 'USD' AND datafmt = 'STD' AND consol = 'C' AND indfmt = 'INDL')
SELECT k.ticker, company_name, l.company_short, fiscal_date, year, gvkey, fiscal_year_end_month,
  total_assets, total_liabilities, income_before_extras, net_income, sales,
  CASE WHEN total_assets <> 0 THEN total_liabilities / total_assets END AS leverage_ratio,
  CASE WHEN total_assets <> 0 THEN net_income / total_assets END AS roa,
  CASE WHEN sales <> 0 THEN net_income / sales END AS net_profit_margin,
  CASE WHEN total_assets <> 0 THEN sales / total_assets END AS asset_turnover
FROM k LEFT JOIN ticker_labels l ON k.ticker = l.ticker
"""
