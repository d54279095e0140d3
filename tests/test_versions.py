import datetime as dt

from equiframe import schemas
from equiframe.operators.versions import latest_versions
from equiframe.plans.current import upsert_quotes
from equiframe.plans.quality import lateness_profile, quote_issues, screen_outcomes
from tests.conftest import quote_rows


def _versions(spark):
    t = dt.datetime
    return quote_rows(spark, [
        ("AAA", "2024-01-02", "10", "0.01", 1, t(2024, 1, 2, 22)),
        ("AAA", "2024-01-02", "10", "0.01", 1, t(2024, 1, 2, 22)),   # exact repeat
        ("AAA", "2024-01-02", "11", "0.02", 1, t(2024, 3, 1, 9)),    # correction, two months late
        ("BBB", "2024-01-02", "n/a", "B", 2, t(2024, 1, 2, 22)),
        (None, "2024-01-03", "5", "0.1", 3, t(2024, 1, 3, 22)),
    ])


def test_latest_version_wins_and_copies_collapse(spark):
    rows = {(r.permno, r.date): (r.prc, r.ret) for r in latest_versions(_versions(spark), schemas.QUOTE_KEY).collect()}
    assert rows == {(1, dt.date(2024, 1, 2)): ("11", "0.02"), (2, dt.date(2024, 1, 2)): ("n/a", "B"),
                    (3, dt.date(2024, 1, 3)): ("5", "0.1")}


def test_upserts_in_any_order_or_twice_give_the_same_table(spark, scratch):
    feed = _versions(spark)
    late = feed.where("loaded_at > '2024-02-01'")
    early = feed.where("loaded_at <= '2024-02-01'")
    a = upsert_quotes(spark, late, f"{scratch}/a")
    upsert_quotes(spark, early, f"{scratch}/a")
    a = upsert_quotes(spark, early, f"{scratch}/a")
    b = upsert_quotes(spark, feed, f"{scratch}/b")
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(a) == key(b) == key(latest_versions(feed, schemas.QUOTE_KEY).select(*schemas.QUOTE_FEED.names))


def test_quarantine_lists_each_problem(spark):
    issues = sorted((r.permno, r.issue, r.raw_value) for r in quote_issues(latest_versions(_versions(spark), schemas.QUOTE_KEY)).collect())
    assert issues == [(2, "price_unreadable", "n/a"), (2, "return_unreadable", "B"), (3, "ticker_missing", None)]


def test_lateness_profile_counts_copies_and_corrections(spark):
    got = {r.lateness_days: (r.rows, r.corrections) for r in lateness_profile(_versions(spark)).collect()}
    assert got == {0: (4, 0), 59: (1, 1)}


def test_filing_screen_reports_first_failing_flag(spark):
    base = ["000001", dt.date(2024, 1, 31), "AAA", "A CORP", "A", "USD", "STD", "C", "INDL", 12,
            "1", "1", "1", "1", "1", dt.datetime(2024, 3, 1)]
    rows = []
    for i, (flag, bad) in enumerate([(None, None), (4, "I"), (5, "CAD"), (6, "SUMM_STD"), (7, "P"), (8, "FS"),
                                     (4, None), (8, None)]):
        row = list(base)
        row[1] = dt.date(2024, 1, 31) + dt.timedelta(days=i)
        if flag is not None:
            row[flag] = bad
        rows.append(tuple(row))
    got = {r.outcome: r.filings for r in screen_outcomes(spark.createDataFrame(rows, schemas.ANNUAL_FILINGS)).collect()}
    assert got == {"kept": 1, "costat": 2, "curcd": 1, "datafmt": 1, "consol": 1, "indfmt": 2}
