"""Hand-worked cases for the daily series, the yearly summary, fundamentals and the panel."""

import datetime as dt
import math

from equiframe import schemas
from equiframe.operators.series import series_metrics
from equiframe.plans.daily import daily_table, enrich_daily, parse_quotes, current_quotes
from equiframe.plans.fundamentals import clean_fundamentals
from equiframe.plans.panel import company_year_panel
from equiframe.plans.periods import monthly_returns, yearly_summary
from tests.conftest import quote_rows
from tests.helpers import same_rows

FEED = [
    ("AAA", "2023-12-27", "100", "-0.10"), ("AAA", "2023-12-28", "110", "0.10"), ("AAA", "2023-12-29", "", "C"),
    ("AAA", "2024-01-02", "88", "-0.20"), ("AAA", "2024-01-03", "110", "0.25"),
    ("BBB", "2024-01-02", "", "C"), ("BBB", "2024-01-03", "45", "-0.10"),
    ("CCC", "2023-06-01", "10", "NaN"),
    ("DDD", "2024-01-02", "20", "0.50"), ("DDD", "2024-01-03", "0", "-1"),
    ("EEE", "2024-01-03", "9", "-0.10"),
]

DAILY = [  # ticker, date, normalized_price, cumulative_return_index, drawdown
    ("AAA", "2023-12-27", 100.0, 0.9, 0.0), ("AAA", "2023-12-28", 110.0, 0.99, 0.0),
    ("AAA", "2023-12-29", None, None, None), ("AAA", "2024-01-02", 88.0, 0.792, -0.2),
    ("AAA", "2024-01-03", 110.0, 0.99, 0.0), ("BBB", "2024-01-02", None, None, None),
    ("BBB", "2024-01-03", None, 0.9, 0.0), ("CCC", "2023-06-01", 100.0, None, None),
    ("DDD", "2024-01-02", 100.0, 1.5, 0.0), ("DDD", "2024-01-03", 0.0, 0.0, -1.0),
    ("EEE", "2024-01-03", 100.0, 0.9, 0.0),
]

YEARLY = [  # ticker, year, days, start, end, return, mean, volatility, positive share, max drawdown
    ("AAA", 2023, 3, 100.0, 110.0, -0.01, 0.0, 0.1, 1 / 3, 0.0),
    ("AAA", 2024, 2, 88.0, 110.0, 0.0, 0.025, 0.225, 0.5, 0.0),
    ("BBB", 2024, 2, 45.0, 45.0, -0.1, -0.1, 0.0, 0.0, -0.1),
    ("CCC", 2023, 1, 10.0, 10.0, 0.0, None, None, 0.0, 0.0),
    ("DDD", 2024, 2, 20.0, 0.0, -1.0, -0.25, 0.75, 0.5, -1.0),
    ("EEE", 2024, 1, 9.0, 9.0, -0.1, -0.1, 0.0, 0.0, 0.0),
]


def _filings(spark):
    def f(tic, day, indfmt, at, lt, ni, sale, gvkey):
        return (gvkey, dt.date.fromisoformat(day), tic, f"{tic} CORP", "A", "USD", "STD", "C", indfmt, 12,
                at, lt, "0", ni, sale, dt.datetime(2025, 1, 1))
    rows = [f("AAA", "2023-09-30", "INDL", "200", "150", "20", "100", "000001"),
            f("AAA", "2023-09-30", "FS", "200", "150", "", "", "000001"),
            f("AAA", "2024-01-31", "INDL", "400", "100", "-40", "0", "000001"),
            f("BBB", "2024-03-31", "INDL", "100", "50", "10", "50", "000002"),
            f("BBB", "2024-12-31", "INDL", "100", "50", "20", "50", "000003")]
    return spark.createDataFrame(rows, schemas.ANNUAL_FILINGS)


def _labels(spark):
    return spark.createDataFrame([("AAA", "Alpha", 1)], schemas.TICKER_LABELS)


def test_daily_series_edge_rules(spark):
    daily = daily_table(enrich_daily(quote_rows(spark, FEED)))
    got = [(r.ticker, r.date.isoformat(), r.normalized_price, r.cumulative_return_index, r.drawdown)
           for r in daily.collect()]
    assert same_rows(got, DAILY)


def test_yearly_summary_edge_rules(spark):
    enriched = enrich_daily(quote_rows(spark, FEED))
    got = [(r.ticker, r.year, r.trading_days, r.start_price, r.end_price, r.cumulative_return,
            r.average_daily_return, r.daily_return_volatility, r.positive_return_ratio, r.max_drawdown)
           for r in yearly_summary(enriched, _labels(spark)).collect()]
    assert same_rows(got, YEARLY)


def test_fundamentals_ratios_and_screen(spark):
    got = [(r.ticker, r.fiscal_date.isoformat(), r.gvkey, r.leverage_ratio, r.roa, r.net_profit_margin,
            r.asset_turnover, r.company_short)
           for r in clean_fundamentals(_filings(spark), _labels(spark)).collect()]
    assert same_rows(got, [("AAA", "2023-09-30", 1, 0.75, 0.1, 0.2, 0.5, "Alpha"),
                           ("AAA", "2024-01-31", 1, 0.25, -0.1, None, 0.0, "Alpha"),
                           ("BBB", "2024-03-31", 2, 0.5, 0.1, 0.2, 0.5, None),
                           ("BBB", "2024-12-31", 3, 0.5, 0.2, 0.4, 0.5, None)])


def test_panel_fans_out_and_ranks(spark):
    enriched = enrich_daily(quote_rows(spark, FEED))
    labels = _labels(spark)
    panel = company_year_panel(yearly_summary(enriched, labels), clean_fundamentals(_filings(spark), labels))
    got = [(r.ticker, r.year, r.gvkey, r.return_rank, r.roa_rank) for r in panel.collect()]
    assert sorted(got, key=str) == sorted([
        ("AAA", 2023, 1, 2, 1), ("CCC", 2023, None, 1, None), ("AAA", 2024, 1, 1, 3), ("BBB", 2024, 2, 2, 2),
        ("BBB", 2024, 3, 2, 1), ("DDD", 2024, None, 3, None), ("EEE", 2024, None, 2, None)], key=str)
    assert panel.schema.simpleString() == schemas.COMPANY_YEAR.simpleString()


def test_rolling_volatility_needs_twenty_present_returns(spark):
    start = dt.date(2020, 1, 1)
    rows = []
    for i in range(41):
        ret = "" if i == 20 else ("0.01" if i % 2 == 0 else "-0.01")
        rows.append(("VOL", (start + dt.timedelta(days=i)).isoformat(), "10", ret))
    for chunk_rows in (20, 1 << 17):
        enriched = series_metrics(parse_quotes(current_quotes(quote_rows(spark, rows))), chunk_rows=chunk_rows)
        vols = [r.rolling_20d_volatility for r in enriched.orderBy("date").collect()]
        defined = [i + 1 for i, v in enumerate(vols) if v is not None]
        assert defined == [20, 41]
        assert abs(vols[19] - 0.01 * math.sqrt(252)) < 1e-9 and abs(vols[40] - 0.01 * math.sqrt(252)) < 1e-9


def test_monthly_returns_compound_to_the_year(spark):
    enriched = enrich_daily(quote_rows(spark, FEED))
    months = {(r.ticker, r.year): r.monthly_return for r in monthly_returns(enriched).collect()}
    years = {(r.ticker, r.year): r.cumulative_return for r in yearly_summary(enriched, _labels(spark)).collect()}
    for key, value in years.items():
        assert abs(months[key] - value) < 1e-12
    row = [r for r in monthly_returns(enriched).collect() if r.ticker == "AAA" and r.month == "2023-12"][0]
    assert row.month_name == "Dec 2023" and abs(row.avg_price - 105.0) < 1e-12
