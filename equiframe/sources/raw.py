"""Raw inputs: the quote feed, annual filings, ticker labels and dashboard requests.

Each table is read with its declared schema, so columns bind by name and types never depend on
inference. Parquet is the default format; CSV exports with a header are read as text and coerced
to the declared types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from equiframe import schemas
from equiframe.sources.csv_files import read_csv

RAW_SCHEMAS = {
    "quote_feed": schemas.QUOTE_FEED,
    "annual_filings": schemas.ANNUAL_FILINGS,
    "ticker_labels": schemas.TICKER_LABELS,
    "view_requests": schemas.VIEW_REQUESTS,
}


def read_table(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table ``{source_dir}/{name}.{fmt}`` with its declared schema."""
    schema = RAW_SCHEMAS[name]
    path = f"{source_dir.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    raise ValueError(f"unsupported format {fmt!r}")


@dataclass(frozen=True)
class RawTables:
    """The four raw inputs of one source folder."""

    quote_feed: DataFrame
    annual_filings: DataFrame
    ticker_labels: DataFrame
    view_requests: DataFrame | None = None


def read_raw(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> RawTables:
    return RawTables(
        quote_feed=read_table(spark, source_dir, "quote_feed", fmt),
        annual_filings=read_table(spark, source_dir, "annual_filings", fmt),
        ticker_labels=read_table(spark, source_dir, "ticker_labels", fmt),
        view_requests=read_table(spark, source_dir, "view_requests", fmt),
    )
