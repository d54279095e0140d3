"""Fiscal years, the market and correlations: small cases worked out by hand, then whole tables against the reference SQL."""

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from equiframe import schemas
from equiframe.operators.rank import average_rank
from equiframe.plans import comparisons
from equiframe.plans.daily import current_quotes, parse_quotes
from tests.conftest import quote_rows
from tests.helpers import frame_rows, same_rows


def _daily(spark, rows):
    return parse_quotes(current_quotes(quote_rows(spark, rows)))


def test_fiscal_year_by_hand(spark):
    daily = _daily(spark, [
        ("AAA", "2020-06-30", "1", "0.9"),                                      # before the fiscal year
        ("AAA", "2020-07-01", "1", "0.5"), ("AAA", "2020-12-31", "1", "-0.5"), ("AAA", "2021-01-04", "1", ""),
        ("AAA", "2021-06-15", "1", "0.2"),
        ("AAA", "2021-06-16", "1", "7"), ("AAA", "2021-12-30", "1", "-1")])      # after its last day
    filings = spark.createDataFrame([(1, dt.date(2021, 6, 15), "AAA", 0.1), (2, dt.date(2021, 6, 15), "AAA", None),
                                     (3, dt.date(2021, 6, 15), None, 0.1), (4, dt.date(2019, 2, 28), "AAA", 0.1),
                                     (5, dt.date(2020, 12, 31), "AAA", 0.0)], "gvkey long, fiscal_date date, ticker string, roa double")
    got = {r["gvkey"]: r for r in comparisons.fiscal_year_performance(daily, filings).collect()}
    one = got[1]
    assert one["trading_days"] == 4
    assert one["cumulative_return"] == pytest.approx(1.5 * 0.5 * 1.2 - 1)
    assert one["max_drawdown"] == pytest.approx(-0.5)
    assert one["annualized_volatility"] == pytest.approx(float(np.std([0.5, -0.5, 0.2])) * math.sqrt(252))
    assert one["calendar_return"] == -1 and one["return_vs_roa_gap"] == pytest.approx(one["cumulative_return"] - 0.1)
    assert got[2]["cumulative_return"] == one["cumulative_return"] and got[2]["return_vs_roa_gap"] is None
    for empty in (got[3], got[4]):
        assert empty["trading_days"] == 0 and empty["cumulative_return"] is None and empty["calendar_return"] is None
    assert got[5]["cumulative_return"] == got[5]["calendar_return"] == pytest.approx(1.9 * 1.5 * 0.5 - 1)


def test_rows_of_ordinary_tickers_are_scanned_without_being_stored(spark, monkeypatch):
    """Made-up days: as an ordinary and as a heavily shared ticker, the same rows give the same performance."""
    days = [dt.date(2019, 1, 31) + dt.timedelta(days=29 * i) for i in range(30)]
    daily = _daily(spark, [(ticker, day.isoformat(), "1", str((i * 7 % 11 - 5) / 100)) for ticker in ("AAA", "BBB") for i, day in enumerate(days)])
    ends = spark.createDataFrame([(t, d) for t in ("AAA", "BBB") for d in (dt.date(2020, 1, 31), dt.date(2020, 2, 29), days[20])], "ticker string, end date")
    real, stored = comparisons.cut_lineage, []
    monkeypatch.setattr(comparisons, "cut_lineage", lambda df: stored.append(df.count()) or real(df))
    ordinary = comparisons.performance_to(daily, ends).collect()
    assert len(ordinary) == 6 and stored == [0]
    monkeypatch.setattr(comparisons, "long_series", lambda rows: rows.select("ticker").distinct())
    assert same_rows(ordinary, comparisons.performance_to(daily, ends).collect()) and stored[1] > 0


def test_daily_rows_are_not_repeated_per_filing(spark):
    ends = spark.createDataFrame([("AAA", dt.date(2021, 6, 30))] * 50 + [(None, dt.date(2021, 6, 30))], "ticker string, end date")
    windows = comparisons.year_windows(ends).collect()
    assert sorted(r["month"] for r in windows) == [f"2020-{m:02d}" for m in range(7, 13)] + [f"2021-{m:02d}" for m in range(1, 7)]


def test_market_by_hand(spark):
    daily = _daily(spark, [
        ("AAA", "2021-01-04", "1", "0.1"), ("AAA", "2021-01-05", "1", "0.3"), ("AAA", "2021-01-06", "1", ""),
        ("TWO", "2021-01-04", "1", "0.1", 1), ("TWO", "2021-01-04", "1", "-0.2", 2),    # one symbol, two securities
        (None, "2021-01-05", "1", "-0.1"), ("ONE", "2021-01-06", "1", "0.4"), ("NUL", "2021-01-06", "1", "C")])
    got = {r["ticker"]: r for r in comparisons.market_comparison(daily).collect()}
    first, second = 0.0, 0.1
    assert got["AAA"]["cumulative_return"] == pytest.approx(1.1 * 1.3 - 1)
    assert got["AAA"]["market_return"] == pytest.approx((1 + first) * (1 + second) - 1)
    assert got["AAA"]["beta"] == pytest.approx((0.3 - 0.1) / (second - first))
    assert got["TWO"]["market_return"] == pytest.approx(first) and got["TWO"]["beta"] is None
    assert got["TWO"]["excess_return"] == pytest.approx(1.1 * 0.8 - 1)
    assert got["ONE"]["excess_return"] == pytest.approx(0) and got["ONE"]["beta"] is None
    assert got["NUL"]["cumulative_return"] == 0
    assert [got["NUL"][c] for c in ("market_return", "excess_return", "beta")] == [None] * 3


@pytest.mark.parametrize("buckets", [2, 64])
def test_average_ranks_match_pandas(spark, buckets):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 300), "id": range(300), "v": rng.integers(-5, 30, 300) / 4})
    pdf.loc[::17, "v"] = None
    rows = [(int(g), int(i), None if math.isnan(v) else v) for g, i, v in pdf.itertuples(index=False)]
    got = average_rank(spark.createDataFrame(rows, "g int, id int, v double"), ["g"], "v", "rank", buckets).toPandas().sort_values("id")
    want = pdf.groupby("g")["v"].rank(method="average")
    assert np.array_equal(got["rank"].to_numpy(float), want.to_numpy(float), equal_nan=True)


def test_correlations_with_ties_and_constants(spark):
    rows = [(2020, 0.1, 0.3, 0.5), (2020, 0.2, 0.3, 0.5), (2020, 0.2, 0.1, 0.5), (2020, None, 0.9, 0.1), (2020, 0.4, None, None),
            (2021, 0.1, 0.2, None), (2022, 0.1, None, None), (2023, 1.0, -2.0, 1.0), (2023, 3.0, -6.0, 3.0)]
    got = {(r["year"], r["measure"]): tuple(r)[2:] for r in comparisons.return_correlations(
        spark.createDataFrame(rows, "year int, cumulative_return double, roa double, net_profit_margin double")).collect()}
    frame = pd.DataFrame({"y": [0.1, 0.2, 0.2], "x": [0.3, 0.3, 0.1]})
    assert got[2020, "roa"] == pytest.approx((3, frame.corr().iloc[0, 1], frame.rank().corr().iloc[0, 1]))
    assert got[2020, "net_profit_margin"] == (3, None, None) and got[2021, "roa"] == (1, None, None)
    assert got[2023, "roa"] == pytest.approx((2, -1, -1)) and got[2023, "net_profit_margin"] == pytest.approx((2, 1, 1))
    assert set(got) == {(2020, "roa"), (2020, "net_profit_margin"), (2021, "roa"), (2023, "roa"), (2023, "net_profit_margin")}


@pytest.mark.parametrize("job,sql", [
    (comparisons.market_comparison_job, comparisons.MARKET_COMPARISON_SQL),
    (comparisons.fiscal_year_performance_job, comparisons.FISCAL_YEAR_PERFORMANCE_SQL),
    (comparisons.return_fundamentals_correlation_job, comparisons.RETURN_FUNDAMENTALS_CORRELATION_SQL)],
    ids=["market", "fiscal year", "correlation"])
def test_whole_tables_match_reference_sql(spark, data_root, job, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["quote_feed", "annual_filings", "ticker_labels"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/sf0.001/{t}.parquet')")
    want = [tuple(v.date() if isinstance(v, pd.Timestamp) else v for v in r) for r in frame_rows(con.execute(sql).df())]
    assert same_rows([tuple(r) for r in job(spark, f"{data_root}/sf0.001").collect()], want)


def test_empty_tables(spark):
    daily = parse_quotes(current_quotes(spark.createDataFrame([], schemas.QUOTE_FEED)))
    assert comparisons.market_comparison(daily).count() == 0
    assert comparisons.fiscal_year_performance(daily, spark.createDataFrame([], schemas.FUNDAMENTALS)).count() == 0
    assert comparisons.return_correlations(spark.createDataFrame([], schemas.COMPANY_YEAR)).count() == 0
