"""Current-version tables: the latest version of each security-day and of each filing key, as stored tables.

An upsert merges arrivals into the stored table: only the hash buckets holding the arrivals' keys are
rewritten, an older version never replaces a newer one, and merging the same arrivals again changes
nothing, so merge order and replays do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equiframe import schemas
from equiframe.config import new_run_dir
from equiframe.plans.daily import CURRENT_QUOTES_SQL
from equiframe.plans.fundamentals import CURRENT_FILINGS_SQL
from equiframe.sources.raw import read_table
from equiframe.streaming.maintain import StreamTables, merge_versions

__all__ = ["CURRENT_FILINGS_SQL", "CURRENT_QUOTES_SQL", "upsert_filings", "upsert_quotes"]


def upsert_quotes(spark: SparkSession, arrivals: DataFrame, state_dir: str, label="batch") -> DataFrame:
    tables = StreamTables(spark, state_dir)
    with tables.batch(label):
        merge_versions(tables.quotes, arrivals, schemas.QUOTE_KEY, label)
    return tables.quotes.read()


def upsert_filings(spark: SparkSession, arrivals: DataFrame, state_dir: str, label="batch") -> DataFrame:
    tables = StreamTables(spark, state_dir)
    with tables.batch(label):
        merge_versions(tables.filings, arrivals, schemas.FILING_KEY, label)
    return tables.filings.read()


def current_quotes_job(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the whole quote feed into a stored current-quotes table and read it back."""
    return upsert_quotes(spark, read_table(spark, source_dir, "quote_feed"),
                         state_dir or new_run_dir(spark, "current"))


def current_filings_job(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge all filing rows into a stored current-filings table and read it back."""
    return upsert_filings(spark, read_table(spark, source_dir, "annual_filings"),
                          state_dir or new_run_dir(spark, "current"))
