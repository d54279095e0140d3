"""Properties of the series and ratios over generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from equiframe import schemas
from equiframe.operators.series import series_metrics
from equiframe.plans.daily import current_quotes, parse_quotes
from equiframe.plans.fundamentals import clean_fundamentals
from tests.conftest import quote_rows

RETURN = st.one_of(st.none(), st.floats(min_value=-0.95, max_value=0.95, allow_nan=False).map(lambda x: round(x, 4)))


def _feed(spark, series):
    rows = []
    day0 = dt.date(2023, 12, 20)
    for ticker, returns in series.items():
        for i, r in enumerate(returns):
            # Two securities share each symbol on even days.
            for permno in ([1, 2] if i % 2 == 0 else [1]):
                rows.append((ticker, (day0 + dt.timedelta(days=i)).isoformat(), "10",
                             "" if r is None else repr(r), hash(ticker) % 1000 * 10 + permno))
    return quote_rows(spark, rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.sampled_from(["AAA", "BBB"]), st.lists(RETURN, min_size=1, max_size=40), min_size=1))
def test_drawdown_bounded_and_partitioning_irrelevant(spark, series):
    rows = parse_quotes(current_quotes(_feed(spark, series)))
    one = series_metrics(rows.repartition(1), chunk_rows=20)
    many = series_metrics(rows.repartition(7), chunk_rows=20)
    got = sorted(tuple(r) for r in one.select("permno", "date", "cumulative_return_index", "drawdown",
                                              "rolling_20d_volatility").collect())
    again = sorted(tuple(r) for r in many.select("permno", "date", "cumulative_return_index", "drawdown",
                                                 "rolling_20d_volatility").collect())
    assert got == again
    for _, _, index, drawdown, _ in got:
        assert index is None or index > 0
        assert drawdown is None or -1.0 <= drawdown <= 1e-12


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-500, 5000), st.integers(-500, 500), st.integers(0, 3000)), min_size=1, max_size=12))
def test_roa_is_margin_times_turnover(spark, amounts):
    rows = []
    for i, (at, ni, sale) in enumerate(amounts):
        rows.append((f"{i:06d}", dt.date(2024, 1, 31), "AAA", "A CORP", "A", "USD", "STD", "C", "INDL", 12,
                     str(at), "10", "0", str(ni), str(sale), dt.datetime(2024, 3, 1)))
    labels = spark.createDataFrame([], schemas.TICKER_LABELS)
    for r in clean_fundamentals(spark.createDataFrame(rows, schemas.ANNUAL_FILINGS), labels).collect():
        if r.roa is not None and r.net_profit_margin is not None and r.asset_turnover is not None:
            assert abs(r.roa - r.net_profit_margin * r.asset_turnover) <= 1e-9 * max(1.0, abs(r.roa))
        if r.total_assets == 0:
            assert r.roa is None and r.leverage_ratio is None and r.asset_turnover is None
