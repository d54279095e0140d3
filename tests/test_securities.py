"""Filings and their own securities: small cases worked out by hand."""

import datetime as dt
import math

import numpy as np
import pytest

from equiframe import schemas
from equiframe.plans import securities
from equiframe.plans.daily import current_quotes, parse_quotes
from tests.conftest import quote_rows

FILINGS = "gvkey long, fiscal_date date, year int, ticker string, company_name string, roa double"


def _daily(spark, rows):
    return parse_quotes(current_quotes(quote_rows(spark, rows)))


def test_links_follow_the_security(spark):
    # Security 1 changes its symbol within the year and has a day without one; 2 shares its symbol and name; 3 only the symbol.
    daily = _daily(spark, [
        ("AAA", "2021-01-04", "1", "C", 1), ("AAA", "2021-01-05", "1", "0.5", 1), (None, "2021-01-06", "1", "-0.5", 1),
        ("BBB", "2021-01-07", "1", "0.1", 1), ("AAA", "2020-12-31", "1", "9", 1),
        ("AAA", "2021-03-01", "1", "-1", 2), ("aaa", "2021-03-01", "1", "0.2", 3)])
    day = dt.date(2021, 6, 30)
    filings = spark.createDataFrame([(10, day, 2021, "AAA", "AAA CORP", 0.1), (11, day, 2021, "AAA", "AAA CORP ", 0.2),
                                     (12, day, 2021, None, "None CORP", 0.3), (13, day, 2021, "BBB", "BBB CORP", None),
                                     (14, day, 2019, "AAA", "AAA CORP", 0.4)], FILINGS)
    got = {(r["gvkey"], r["permno"]): r for r in securities.security_filing_links(daily, filings).collect()}
    assert set(got) == {(10, 1), (10, 2), (11, None), (12, None), (13, 1), (14, None)}
    one = got[10, 1]
    assert (one["matches"], one["trading_days"]) == (2, 4)
    assert one["cumulative_return"] == pytest.approx(1.5 * 0.5 * 1.1 - 1) and one["max_drawdown"] == pytest.approx(-0.5)
    assert one["annualized_volatility"] == pytest.approx(float(np.std([0.5, -0.5, 0.1])) * math.sqrt(252))
    assert got[10, 2]["cumulative_return"] == -1 and got[10, 2]["max_drawdown"] is None
    assert got[13, 1]["cumulative_return"] == one["cumulative_return"] and got[13, 1]["ticker"] == "BBB"
    assert (got[12, None]["matches"], got[12, None]["trading_days"], got[12, None]["roa"]) == (0, None, 0.3)


def _version(gvkey, loaded, **changes):
    row = dict(gvkey=gvkey, datadate=dt.date(2020, 12, 31), tic="AAA", conm="AAA CORP", costat="A", curcd="USD", datafmt="STD",
               consol="C", indfmt="INDL", fyr=12, at="10", lt="5", ib="1", ni="1", sale="4", loaded_at=loaded) | changes
    return tuple(row[f.name] for f in schemas.ANNUAL_FILINGS.fields)


def test_reaction_windows(spark):
    daily = _daily(spark, [
        ("AAA", "2021-02-26", "1", "7", 1), ("AAA", "2021-02-27", "1", "0.1", 1), ("ZZZ", "2021-02-28", "1", "0.3", 1),
        ("AAA", "2021-03-01", "1", "0.2", 1), ("AAA", "2021-03-02", "1", "", 1), ("AAA", "2021-03-03", "1", "7", 1),
        ("MMM", "2021-02-27", "1", "0.3", 2), ("MMM", "2021-03-02", "1", "0.9", 2)])
    # The restatement arrives later, and a copy in another currency earlier: neither moves the date.
    filings = spark.createDataFrame([
        _version("000010", dt.datetime(2021, 3, 1, 23, 59)), _version("000010", dt.datetime(2021, 9, 1), ni="2"),
        _version("000010", dt.datetime(2021, 1, 1), curcd="CAD"), _version("000011", dt.datetime(2022, 3, 1))], schemas.ANNUAL_FILINGS)
    links = spark.createDataFrame([(10, dt.date(2020, 12, 31), 1, 0.5), (11, dt.date(2020, 12, 31), 1, None), (12, dt.date(2020, 12, 31), None, 0.1)],
                                  "gvkey long, fiscal_date date, permno long, roa double")
    got = {r["gvkey"]: r for r in securities.filing_reaction(daily, links, securities.first_arrivals(filings), days=2).collect()}
    assert set(got) == {10, 11}
    assert got[10]["arrival_date"] == dt.date(2021, 3, 1)
    assert got[10]["return_before"] == pytest.approx(1.1 * 1.3 - 1) and got[10]["market_before"] == pytest.approx(1.2 * 1.3 - 1)
    assert got[10]["return_after"] == pytest.approx(0.2) and got[10]["market_after"] == pytest.approx(0.2)
    assert got[11]["arrival_date"] == dt.date(2022, 3, 1)
    assert [got[11][c] for c in ("return_before", "market_before", "return_after", "market_after")] == [None] * 4


def test_empty_tables(spark):
    daily = parse_quotes(current_quotes(spark.createDataFrame([], schemas.QUOTE_FEED)))
    links = securities.security_filing_links(daily, spark.createDataFrame([], schemas.FUNDAMENTALS))
    assert links.count() == 0
    assert securities.filing_reaction(daily, links, securities.first_arrivals(spark.createDataFrame([], schemas.ANNUAL_FILINGS))).count() == 0
