import pytest
from pyspark.sql.types import LongType, StructField, StructType

from equiframe import schemas
from equiframe.plans.daily import enrich_daily
from equiframe.sources.raw import read_csv


def _write(path, text):
    with open(path, "w") as f:
        f.write(text)


def test_csv_binds_columns_by_header_name(spark, tmp_path):
    # Made-up feed export with the columns in another order and a quoted comma in a company name.
    path = tmp_path / "feed.csv"
    _write(path, 'ret,prc,ticker,date,permno,comnam,vol,loaded_at\n'
                 '0.01,10.5,AAA,2024-01-02,7,"ALPHA, INC",100,2024-01-02T22:00:00Z\n'
                 'C,,AAA,2024-01-03,7,"ALPHA, INC",,2024-01-03T22:00:00Z\n')
    df = read_csv(spark, str(path), schemas.QUOTE_FEED)
    assert df.schema.simpleString() == schemas.QUOTE_FEED.simpleString()
    rows = sorted(df.collect(), key=lambda r: r.date)
    assert rows[0].comnam == "ALPHA, INC" and rows[0].prc == "10.5" and rows[0].permno == 7
    daily = {r.date.isoformat(): r for r in enrich_daily(df).collect()}
    assert daily["2024-01-02"].daily_return == 0.01 and daily["2024-01-03"].price is None


def test_csv_missing_column_is_an_error(spark, tmp_path):
    path = tmp_path / "feed.csv"
    _write(path, "ticker,date\nAAA,2024-01-02\n")
    with pytest.raises(ValueError):
        read_csv(spark, str(path), schemas.QUOTE_FEED)


def test_csv_malformed_date_fails(spark, tmp_path):
    path = tmp_path / "feed.csv"
    _write(path, "permno,date,ticker,comnam,prc,ret,vol,loaded_at\n7,2024-13-45,AAA,A,1,0.1,1,2024-01-02T22:00:00Z\n")
    with pytest.raises(Exception):
        read_csv(spark, str(path), schemas.QUOTE_FEED).collect()


def test_csv_keeps_all_digits_of_long_numbers(spark, tmp_path):
    path = tmp_path / "ids.csv"
    _write(path, "id\n9007199254740993\n 12.0 \n\"\"\n")
    rows = read_csv(spark, str(path), StructType([StructField("id", LongType())])).collect()
    assert [r["id"] for r in rows] == [9007199254740993, 12, None]
