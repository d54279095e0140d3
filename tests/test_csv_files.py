"""CSV files in and out: every value, type and null survives, in canonical order, whatever the columns' order and case."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from equiframe import schemas
from equiframe.config import cut_lineage
from equiframe.plans import panel
from equiframe.sources.csv_files import read_csv, write_csv
from tests.helpers import rows_of

TEXTS = [None, "", '"', '""', "a,b", 'say "hi"', "back\\slash", '\\"x', "end\\", "line\nbreak", "cr\rx", "crlf\r\ny", " lead",
         "trail ", "  ", "é北😀", "#c", "\t", "null", "NULL", '"quoted"', " x", "\r", "\n", "\\N", "Zz", "aa"]
SCHEMA = schemas._fields("name string, id bigint, day date, at timestamp, size double, tags array<string>, n int")


def _odd_rows():
    numbers = [None, 0.1, -0.0, 1e-300, 12345678.9, float("inf"), float("nan"), 1 / 3]
    return [(text, None if i == 3 else 9007199254740993 + i, None if i == 4 else dt.date(2024, 2, 29),
             None if i == 5 else dt.datetime(2024, 1, 2, 3, 4, 5, i), numbers[i % 8], [None, "", [], ["a,b", None, '"']][i % 4] or None, i)
            for i, text in enumerate(TEXTS)]


@pytest.mark.parametrize("texts", [TEXTS, [t for t in TEXTS if not {"\n", "\r"} & set(t or "")]], ids=["broken lines", "whole lines"])
def test_values_types_and_nulls_survive(spark, scratch, texts):
    rows = [row for row in _odd_rows() if row[0] in texts]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    write_csv(df, scratch)
    loaded = read_csv(spark, scratch, SCHEMA)
    assert loaded.schema == SCHEMA
    assert sorted(map(repr, rows_of(loaded))) == sorted(map(repr, rows_of(df)))


def test_files_in_name_order_hold_ascending_rows_with_nulls_last(spark, scratch):
    names = [t for t in TEXTS if "\n" not in (t or "") and "\r" not in (t or "")] * 3
    df = spark.createDataFrame([(i % 5 or None, name) for i, name in enumerate(names)], "n int, name string")
    df = df.unionByName(spark.range(4000).select(F.lit(7).alias("n"), F.lit("same").alias("name")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_csv(df, scratch, ["name", "n"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted(glob.glob(scratch.removeprefix("file:") + "/part-*"))
    assert len(files) > 1
    found = [tuple(r) for f in files for r in read_csv(spark, f, df.schema).collect()]
    last = (1, "")
    assert found == sorted(rows_of(df), key=lambda r: [last if v is None else (0, v) for v in reversed(r)])


def test_each_file_can_have_its_own_column_order_and_case(spark, tmp_path):
    # Made-up exports of one table by two programs.
    (tmp_path / "a.csv").write_text('ID,Name,extra\n1,"x\ny",0\n')
    (tmp_path / "b.csv").write_text("name,id\n,2\n\"\",3\n")
    loaded = read_csv(spark, str(tmp_path), schemas._fields("id bigint, name string"))
    assert sorted(rows_of(loaded), key=str) == [(1, "x\ny"), (2, None), (3, "")]


def test_table_without_rows(spark, scratch, tmp_path):
    write_csv(spark.createDataFrame([], SCHEMA), scratch, ["id"])
    assert read_csv(spark, scratch, SCHEMA).count() == 0
    (tmp_path / "none.csv").write_text("")
    with pytest.raises(ValueError):
        read_csv(spark, str(tmp_path), SCHEMA)
