"""Approximate profiles checked against exact answers computed by brute force, within their error bounds."""

import math

from equiframe.plans import quality
from equiframe.plans.daily import daily_rows


def test_ticker_count_within_five_percent(spark, data_root):
    sf = f"{data_root}/sf0.01"
    rows = daily_rows(spark, sf).select("year", "ticker").toPandas()
    exact = rows.dropna().groupby("year").ticker.nunique().to_dict()
    for r in quality.approx_ticker_count_by_year_job(spark, sf).collect():
        assert abs(r.tickers - exact.get(r.year, 0)) <= 0.05 * max(exact.get(r.year, 0), 1)


def test_return_quantiles_are_returns_within_one_percent_of_rank(spark, data_root):
    sf = f"{data_root}/sf0.01"
    rows = daily_rows(spark, sf).select("ticker", "year", "daily_return").toPandas().dropna()
    groups = {k: sorted(g.daily_return) for k, g in rows.groupby(["ticker", "year"])}
    got = quality.approx_daily_return_quantiles_job(spark, sf).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.ticker, r.year)]
        n = len(values)
        for q, v in [(0.05, r.p05), (0.5, r.p50), (0.95, r.p95)]:
            assert v in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n)
