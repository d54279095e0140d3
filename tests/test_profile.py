import datetime as dt

import duckdb
import pandas as pd

from equiframe import schemas
from equiframe.plans import profile
from equiframe.plans.daily import current_quotes
from tests.conftest import quote_rows
from tests.helpers import frame_rows, same_rows


def _reference(data_root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["quote_feed", "annual_filings"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/sf0.001/{t}.parquet')")
    frame = con.execute(sql).df()
    return [tuple(v.date() if isinstance(v, pd.Timestamp) else v for v in r) for r in frame_rows(frame)]


def test_profile_matches_reference_sql(spark, data_root):
    place = [f.name for f in profile.PROFILE.fields].index("distinct_count")
    got = {r[:2]: r for r in map(tuple, profile.raw_data_profile_job(spark, f"{data_root}/sf0.001").collect())}
    want = {r[:2]: r for r in _reference(data_root, profile.RAW_DATA_PROFILE_SQL)}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert abs(got[key][place] - row[place]) <= 0.05 * row[place], key
        assert same_rows([got[key][:place] + got[key][place + 1:]], [row[:place] + row[place + 1:]])


def test_profile_reads_the_table_once_and_keeps_rows_of_an_empty_one(spark):
    empty = spark.createDataFrame([], schemas.QUOTE_FEED)
    rows = profile.column_profile(empty, "quote_feed", profile.NUMBERS["quote_feed"], profile.DATES["quote_feed"]).collect()
    assert [r["column_name"] for r in rows] == empty.columns
    prc = next(r for r in rows if r["column_name"] == "prc")
    assert (prc["row_count"], prc["null_count"], prc["distinct_count"], prc["number_count"], prc["mean_number"]) == (0, 0, 0, 0, None)
    plan = profile.column_profile(spark.range(5).selectExpr("id", "id as vol"), "t", ["vol"], [])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Range (") == 1


def test_runs_of_tickers_by_hand(spark):
    # Made-up history: a symbol that comes back, a gap, outer spaces, and days without a symbol.
    rows = [("A", "01-04"), ("A", "01-05"), ("B", "01-06"), ("A", "01-07"), ("A", "02-10"), ("A ", "02-11"), (None, "02-12"), (None, "02-15")]
    current = current_quotes(quote_rows(spark, [(t, f"2021-{day}", "1", "0", 7) for t, day in rows] + [(None, "2021-01-04", "1", "0", 8)]))
    got = sorted(tuple(r) for r in profile.ticker_history(current).collect())
    days = [(dt.date(2021, int(a[:2]), int(a[3:])), dt.date(2021, int(b[:2]), int(b[3:]))) for a, b in [
        ("01-04", "01-05"), ("01-06", "01-06"), ("01-07", "02-10"), ("02-11", "02-11"), ("02-12", "02-15")]]
    assert got == [(7, *d, t, n) for d, t, n in zip(days, ["A", "B", "A", "A ", None], [2, 1, 2, 1, 2])] + [
        (8, dt.date(2021, 1, 4), dt.date(2021, 1, 4), None, 1)]


def test_ticker_history_matches_reference_sql(spark, data_root):
    got = [tuple(r) for r in profile.ticker_history_job(spark, f"{data_root}/sf0.001").collect()]
    assert same_rows(got, _reference(data_root, profile.TICKER_HISTORY_SQL))
