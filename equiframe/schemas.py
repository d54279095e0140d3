"""Declared schemas of the raw inputs and of the four published tables."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

_TYPES = {"bigint": LongType(), "int": IntegerType(), "double": DoubleType(), "string": StringType(),
          "date": DateType(), "timestamp": TimestampType(), "boolean": BooleanType(),
          "array<string>": ArrayType(StringType())}


def _fields(spec: str) -> StructType:
    """StructType from 'name type, name type, ...' (nullable columns); usable before a session exists."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


QUOTE_FEED = _fields(
    "permno bigint, date date, ticker string, comnam string, prc string, ret string, vol bigint, "
    "loaded_at timestamp")

ANNUAL_FILINGS = _fields(
    "gvkey string, datadate date, tic string, conm string, costat string, curcd string, datafmt string, "
    "consol string, indfmt string, fyr int, at string, lt string, ib string, ni string, sale string, "
    "loaded_at timestamp")

TICKER_LABELS = _fields("ticker string, company_short string, position bigint")

VIEW_REQUESTS = _fields(
    "request_id bigint, requested_at timestamp, tickers array<string>, year int, view_mode string")

# Key of one security-day version and of one filing version (nulls in the filing key compare equal).
QUOTE_KEY = ["permno", "date"]
FILING_KEY = ["gvkey", "datadate", "curcd", "datafmt", "consol", "indfmt"]

DAILY_STOCK = _fields(
    "date date, year int, month string, ticker string, company_name string, permno bigint, price double, "
    "daily_return double, normalized_price double, cumulative_return_index double, drawdown double, "
    "rolling_20d_volatility double")

MONTHLY_RETURNS = _fields(
    "ticker string, month string, company_name string, year int, month_name string, monthly_return double, "
    "avg_price double")

FUNDAMENTALS = _fields(
    "ticker string, company_name string, company_short string, fiscal_date date, year int, gvkey bigint, "
    "fiscal_year_end_month int, total_assets double, total_liabilities double, income_before_extras double, "
    "net_income double, sales double, leverage_ratio double, roa double, net_profit_margin double, "
    "asset_turnover double")

YEARLY_SUMMARY = _fields(
    "ticker string, year int, company_name_stock string, trading_days bigint, start_price double, "
    "end_price double, cumulative_return double, average_daily_return double, daily_return_volatility double, "
    "positive_return_ratio double, best_day_return double, worst_day_return double, max_drawdown double, "
    "annualized_volatility double, company_short_stock string")

COMPANY_YEAR = _fields(
    "ticker string, year int, company_name_stock string, trading_days bigint, start_price double, "
    "end_price double, cumulative_return double, average_daily_return double, daily_return_volatility double, "
    "positive_return_ratio double, best_day_return double, worst_day_return double, max_drawdown double, "
    "annualized_volatility double, company_short_stock string, company_name_fundamentals string, "
    "company_short_fundamentals string, fiscal_date date, gvkey bigint, fiscal_year_end_month int, "
    "total_assets double, total_liabilities double, income_before_extras double, net_income double, "
    "sales double, leverage_ratio double, roa double, net_profit_margin double, asset_turnover double, "
    "return_vs_roa_gap double, return_rank int, roa_rank int")

ROW_COUNTS = _fields("table_name string, row_count bigint")

# Published table name -> schema, in publishing order.
PUBLISHED = {
    "daily_stock_clean": DAILY_STOCK,
    "monthly_returns": MONTHLY_RETURNS,
    "fundamentals_clean": FUNDAMENTALS,
    "company_year_panel": COMPANY_YEAR,
}


def conform(df, schema: StructType):
    """Select the schema's columns in order, cast to the declared types."""
    from pyspark.sql import functions as F
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
