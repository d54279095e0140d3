"""Helpers that several text operators use."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe.config import new_run_dir

# Words are maximal runs without ASCII white space (space, tab, line feed, vertical tab, form feed, return).
WORD_GAP = r"[ \t\n\x0B\f\r]+"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text in order; an empty array for a missing text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The copy survives lost executors, cuts the lineage and has a known size, so the planner broadcasts it
    only when it is below the session's threshold.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_rows(docs: DataFrame, text: str, judge: Callable[[], Callable[[list[str]], list[bool]]]) -> DataFrame:
    """Rows of ``docs`` whose text is accepted, with all their columns and without a shuffle.

    ``judge()`` is called once per task and returns a function from texts (missing ones as empty) to verdicts.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accepts = judge()
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            yield batch.filter(pa.array(accepts(texts), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
