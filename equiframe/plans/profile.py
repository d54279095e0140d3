"""Profiles of the raw tables and of the symbols that securities traded under."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampType

from equiframe import schemas
from equiframe.functions.calendar import utc_date
from equiframe.functions.numbers import DECIMAL_PATTERN, parse_decimal
from equiframe.plans.daily import CURRENT_QUOTES_SQL, current_quotes
from equiframe.sources.raw import read_table

PROFILE = schemas._fields(
    "table_name string, column_name string, row_count bigint, null_count bigint, blank_count bigint, distinct_count bigint, "
    "number_count bigint, min_number double, mean_number double, max_number double, first_date date, last_date date")
TICKER_HISTORY = schemas._fields("permno bigint, first_date date, last_date date, ticker string, trading_days bigint")

# Columns that hold amounts, and columns that hold dates; the others get no range.
NUMBERS = {"quote_feed": ["prc", "ret", "vol"], "annual_filings": ["fyr", "at", "lt", "ib", "ni", "sale"]}
DATES = {"quote_feed": ["date", "loaded_at"], "annual_filings": ["datadate", "loaded_at"]}


def column_profile(df: DataFrame, name: str, numbers: list[str], dates: list[str], rsd: float = 0.01) -> DataFrame:
    """One row per column of ``df``, from one pass over it.

    Distinct values are counted by mergeable sketches (relative deviation ``rsd``), so each task sends a few kilobytes per
    column however many values it met. Amounts sent as text count as numbers when they are plain decimals.
    """
    aggregates, rows = [F.count(F.lit(1)).alias("_rows")], []

    def put(value: Column, kind: str) -> Column:
        aggregates.append(value.cast(kind).alias(f"_{len(aggregates)}"))
        return F.col(f"_{len(aggregates) - 1}")

    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        number = day = F.lit(None)
        if field.name in numbers:
            number = c if isinstance(field.dataType, NumericType) else parse_decimal(c)
        if field.name in dates:
            day = utc_date(c) if isinstance(field.dataType, TimestampType) else c
        blank = F.trim(c) == "" if isinstance(field.dataType, StringType) else F.lit(False)
        measured = field.name in numbers
        rows.append(F.struct(
            F.lit(field.name).alias("column_name"), put(F.count_if(c.isNull()), "bigint").alias("null_count"),
            put(F.count_if(blank), "bigint").alias("blank_count"), put(F.approx_count_distinct(c, rsd), "bigint").alias("distinct_count"),
            (put(F.count(number), "bigint") if measured else F.lit(None).cast("bigint")).alias("number_count"),
            *[(put(f(number), "double") if measured else F.lit(None).cast("double")).alias(label)
              for f, label in [(F.min, "min_number"), (F.avg, "mean_number"), (F.max, "max_number")]],
            *[(put(f(day), "date") if field.name in dates else F.lit(None).cast("date")).alias(label)
              for f, label in [(F.min, "first_date"), (F.max, "last_date")]]))
    return schemas.conform(df.agg(*aggregates).select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"),
                                                      F.inline(F.array(*rows))), PROFILE)


def ticker_history(current: DataFrame) -> DataFrame:
    """The runs of equal ticker text of each security, by date; a missing ticker is a value of its own.

    A security has one row per trading day, so the calendar bounds what one window holds.
    """
    days = Window.partitionBy("permno").orderBy("date")
    before = F.lag(F.struct("ticker")).over(days)
    starts = before.isNull() | ~before["ticker"].eqNullSafe(F.col("ticker"))
    return schemas.conform(
        current.select("permno", "date", "ticker", starts.cast("int").alias("_starts"))
        .withColumn("_run", F.sum("_starts").over(days))
        .groupBy("permno", "_run")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.first("ticker").alias("ticker"),
             F.count(F.lit(1)).alias("trading_days")), TICKER_HISTORY)


def raw_data_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    quotes, filings = [column_profile(read_table(spark, source_dir, name), name, NUMBERS[name], DATES[name]) for name in NUMBERS]
    return quotes.unionByName(filings)


def ticker_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    feed = read_table(spark, source_dir, "quote_feed")
    return ticker_history(current_quotes(feed.select("permno", "date", "ticker", "loaded_at")))


def _profile_sql() -> str:
    parts = []
    for name, schema in (("quote_feed", schemas.QUOTE_FEED), ("annual_filings", schemas.ANNUAL_FILINGS)):
        for field in schema.fields:
            c, text = f'"{field.name}"', isinstance(field.dataType, StringType)
            blank = f"count(*) FILTER (WHERE trim({c}) = '')" if text else "0"
            number = (f"CASE WHEN regexp_matches({c}, '{DECIMAL_PATTERN}') THEN CAST(regexp_extract({c}, '{DECIMAL_PATTERN}', 1) AS DOUBLE) END"
                      if text else f"CAST({c} AS DOUBLE)")
            numbers = (f"count({number}), min({number}), avg({number}), max({number})" if field.name in NUMBERS[name]
                       else "CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)")
            day = f"CAST(timezone('UTC', {c}) AS DATE)" if isinstance(field.dataType, TimestampType) else c
            days = f"min({day}), max({day})" if field.name in DATES[name] else "CAST(NULL AS DATE), CAST(NULL AS DATE)"
            parts.append(f"SELECT '{name}', '{field.name}', count(*), count(*) - count({c}), {blank}, count(DISTINCT {c}), {numbers}, {days} FROM {name}")
    columns = ", ".join(field.name for field in PROFILE.fields)
    return f"WITH profile({columns}) AS (\n" + "\nUNION ALL ".join(parts) + "\n)\nSELECT * FROM profile"


# Reference SQL (DuckDB) for the column profile; its distinct counts are exact.
RAW_DATA_PROFILE_SQL = _profile_sql()

# Reference SQL (DuckDB) for the runs: within a run, a row's number less its number among the rows of that ticker is constant.
TICKER_HISTORY_SQL = f"""
WITH c AS ({CURRENT_QUOTES_SQL}),
n AS (
  SELECT permno, date, ticker, row_number() OVER (PARTITION BY permno ORDER BY date)
    - row_number() OVER (PARTITION BY permno, ticker ORDER BY date) AS run FROM c)
SELECT permno, min(date) AS first_date, max(date) AS last_date, ticker, count(*) AS trading_days
FROM n GROUP BY permno, ticker, run
"""
