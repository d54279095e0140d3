"""CSV files with a header line that keep every value, type and null.

A missing value is written as nothing and an empty text as ``""``. Texts are quoted where needed, with quotes doubled, so
commas, quotes, backslashes, line breaks and outer spaces survive.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StringType, StructType

FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
TYPES = {"dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Spark numbers its files with five digits, so their names sort in the order of the rows only up to this many.
ORDERED_FILES = 100_000


def in_order(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows ascending by the given columns, missing values last, texts by code point.

    The rows are dealt by ranges of the whole key, so a value that many rows share is still spread over tasks. Files written
    from the result hold the rows in this order when they are read by name.
    """
    keys = [F.asc_nulls_last(c) for c in by]
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > ORDERED_FILES:
        return df.repartitionByRange(ORDERED_FILES, *keys).sortWithinPartitions(*keys)
    return df.orderBy(*keys)


def write_csv(df: DataFrame, path: str, by: Sequence[str] = ()) -> None:
    """Write ``df`` to a new folder of CSV files, ordered by the columns ``by`` if there are any."""
    columns = [F.to_json(f.name).alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f.name) for f in df.schema.fields]
    rows = (in_order(df, by) if by else df).select(*columns)
    rows.write.mode("errorifexists").options(**FORMAT, **TYPES).csv(path)


def _read_text(spark: SparkSession, paths: list[str], broken_lines: bool) -> DataFrame:
    # Spark gives what stands for null in place of both missing and empty texts, unless no text can be equal to it.
    return spark.read.options(**FORMAT, nullValue=uuid.uuid4().hex, multiLine=broken_lines, mode="FAILFAST").csv(paths)


def _groups(spark: SparkSession, path: str) -> list[tuple[list[str], bool]]:
    """Files with equal header lines, and whether a quoted text in them runs over several lines.

    Such a text leaves an odd number of quotes in a line. Without any, Spark can read large files in parts.
    """
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    files = (spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), place.alias("place"), odd.alias("odd"))
             .groupBy("file").agg(F.min_by("value", "place").alias("header"), F.max("odd").alias("odd")))
    headers = files.groupBy("header").agg(F.max("odd").alias("odd")).collect()
    if len(headers) == 1:
        return [([path], headers[0]["odd"])]
    return [([unquote(row["file"]) for row in files.where(F.col("header") == header["header"]).select("file").collect()], header["odd"])
            for header in headers]


def _typed(text: DataFrame, schema: StructType, date_format: str) -> DataFrame:
    names = {name.lower(): name for name in text.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in names]
    if missing:
        raise ValueError(f"missing columns {missing}")
    columns = []
    for f in schema.fields:
        c = F.col(f"`{names[f.name.lower()]}`")
        filled = F.nullif(F.trim(c), F.lit(""))
        kind = f.dataType.simpleString()
        if kind == "date":
            c = F.to_date(filled, date_format)
        elif kind == "timestamp":
            c = F.to_timestamp(filled)
        elif isinstance(f.dataType, ArrayType):
            c = F.from_json(filled, f.dataType)
        elif isinstance(f.dataType, IntegralType):
            # Whole numbers can be written as 12.0; a decimal keeps all digits of long ones.
            c = filled.cast("decimal(38,10)").cast(f.dataType)
        elif not isinstance(f.dataType, StringType):
            c = filled.cast(f.dataType)
        columns.append(c.alias(f.name))
    return text.select(*columns)


def read_csv(spark: SparkSession, path: str, schema: StructType, date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read a CSV file or folder with header lines into ``schema``.

    Columns are found by name in each file, whatever their order and case; others are left out. A missing column, an
    unreadable number or a date in another form is an error. Numbers that the schema has as text stay as they are.
    """
    parts = [_typed(_read_text(spark, paths, odd), schema, date_format) for paths, odd in _groups(spark, path)]
    if not parts:
        raise ValueError(f"{path}: no header line")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows
