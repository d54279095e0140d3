import datetime as dt

from pyspark.sql import functions as F

from equiframe.functions import  month_label, month_start, parse_decimal, utc_date
from equiframe.functions.numbers import parse_digits
from equiframe.plans.periods import _exact_mean


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_decimal_reads_plain_numbers_only(spark):
    # Feed codes and malformed text as the cleaning step meets them.
    texts = ["19.28", " 1.5 ", "-3", "+.5", "5.", "1e3", "-2.5E-2", "", "C", "B", "NaN", "n/a", " 0.5%",
             "1,234.5", "(12.5)", "1d", "Infinity", None]
    expected = [19.28, 1.5, -3.0, 0.5, 5.0, 1000.0, -0.025, None, None, None, None, None, None,
                None, None, None, None, None]
    assert _one(spark, texts, parse_decimal) == expected


def test_parse_digits_keeps_number_of_padded_identifier(spark):
    assert _one(spark, ["001019", "12", "", "12a", None], parse_digits) == [1019, 12, None, None, None]


def test_calendar_helpers(spark):
    df = spark.createDataFrame([(dt.date(2023, 9, 30), "2023-09")], "d date, m string")
    row = df.select(month_label("d").alias("a"), month_start("m").alias("b")).first()
    assert row.a == "Sep 2023" and row.b == dt.date(2023, 9, 1)


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2024, 1, 2, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_long_identifiers_keep_their_digits(spark):
    texts = ["001234", "9223372036854775807", "9223372036854775808", "12a", None, ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_digits("t").alias("n")).collect()
    assert [r["n"] for r in rows] == [1234, 9223372036854775807, None, None, None, None]


def test_mean_of_very_large_prices(spark):
    rows = spark.createDataFrame([("a", 1e21), ("a", 3e21), ("b", 1.005), ("b", 1.015)], "k string, p double")
    got = {r["k"]: r["m"] for r in rows.groupBy("k").agg(_exact_mean("p").alias("m")).collect()}
    assert got == {"a": 2e21, "b": 1.01}
