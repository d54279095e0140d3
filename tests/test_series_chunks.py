"""The chunked series scan against a sequential scan written with pandas, on rows that include a
heavily shared symbol, missing tickers, missing returns, a total loss and a negative return factor."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest

from equiframe.config import cut_lineage
from equiframe.operators.series import own_series_metrics, series_metrics
from equiframe.plans.daily import current_quotes, current_rows, enrich_daily, parse_quotes, sharing_securities
from tests.conftest import quote_rows
from tests.helpers import rows_of, same_rows


def _feed(spark):
    rng = random.Random(7)
    rows = []
    day0 = dt.date(2021, 12, 1)
    for d in range(70):
        day = (day0 + dt.timedelta(days=d)).isoformat()
        for permno in range(1, 6):  # one symbol shared by five securities
            ret = rng.choice(["", "C", "0.012", "-0.02", "0.031", "-0.007", "0.004"])
            if d == 40 and permno == 3:
                ret = "-1"
            if d == 55 and permno == 2:
                ret = "-1.5"
            rows.append(("HOT", day, str(10 + rng.randint(0, 9)), ret, permno))
        rows.append(("ONE", day, "" if d == 0 else "5", rng.choice(["0.01", "-0.01", "", "0.02"]), 9))
        if d % 7 == 0:
            rows.append((None, day, "3", "0.5", 11))
    return quote_rows(spark, rows)


def _sequential(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, g in pdf[pdf.ticker.notna()].sort_values(["ticker", "date", "permno"]).groupby("ticker", sort=False):
        g = g.copy()
        first = g.price.iloc[0]
        g["np"] = g.price / first * 100 if first == first and first != 0 else np.nan
        prod, peak, idx, dd = 1.0, None, [], []
        for r in g.daily_return:
            if r == r:
                prod *= 1 + r
                peak = prod if peak is None else max(peak, prod)
                idx.append(prod)
                dd.append(prod / peak - 1 if peak != 0 else np.nan)
            else:
                idx.append(np.nan)
                dd.append(np.nan)
        g["idx"], g["dd"] = idx, dd
        rets = list(g.daily_return)
        vol = []
        for i in range(len(rets)):
            w = rets[max(0, i - 19): i + 1]
            vol.append(float(np.std(w)) * math.sqrt(252) if len(w) == 20 and all(x == x for x in w) else np.nan)
        g["vol"] = vol
        out.append(g)
    return pd.concat(out)


@pytest.mark.parametrize("chunk_rows", [3, 20, 33, 1 << 17])    # a day of the shared symbol has five rows
def test_chunked_scan_matches_sequential_scan(spark, chunk_rows):
    rows = parse_quotes(current_quotes(_feed(spark)))
    got = series_metrics(rows, chunk_rows=chunk_rows).toPandas()
    want = _sequential(rows.toPandas())
    merged = got[got.ticker.notna()].merge(want, on=["permno", "date"], suffixes=("", "_w"))
    assert len(merged) == len(want)
    for mine, theirs in [("normalized_price", "np"), ("cumulative_return_index", "idx"), ("drawdown", "dd"),
                         ("rolling_20d_volatility", "vol")]:
        a, b = merged[mine].to_numpy(float), merged[theirs].to_numpy(float)
        assert np.array_equal(np.isnan(a), np.isnan(b)), mine
        ok = ~np.isnan(a)
        assert np.allclose(a[ok], b[ok], rtol=1e-9, atol=1e-12), mine
    unnamed = got[got.ticker.isna()]
    assert len(unnamed) > 0 and unnamed.cumulative_return_index.isna().all()


def test_securities_with_their_own_tickers_are_shuffled_once(spark):
    """Made-up feed: securities 1 and 2 share a ticker, 2 had another one before; 3 is alone, once without a ticker."""
    days = [f"2020-{month:02d}-{day:02d}" for month in range(1, 5) for day in range(1, 12)]
    feed = [(ticker, day, str(10 + i % 7), None if i == 30 else str((i * 7 % 11 - 5) / 100), permno)
            for i, day in enumerate(days) for permno, ticker in ((1, "AB"), (2, "AB" if i > 20 else "B"), (3, None if i == 5 else "C"))]
    feed += [("C", days[3], "12", "0.5", 3, dt.datetime(2021, 1, 1)), feed[0]]
    quotes = cut_lineage(quote_rows(spark, feed))
    assert {r["permno"] for r in sharing_securities(quotes).collect()} == {1, 2}
    got = enrich_daily(quotes)
    assert same_rows(rows_of(got), rows_of(series_metrics(current_rows(quotes)).select(*got.columns)))

    alone = own_series_metrics(parse_quotes(current_quotes(quotes.repartition("permno"))))
    assert alone._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
