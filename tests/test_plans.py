"""Plan shape: everything stays in the JVM, and no window holds a whole symbol or a whole year."""

import contextlib
import io
import re

from equiframe.operators.series import series_metrics
from equiframe.plans import daily, panel
from equiframe.sources.raw import read_raw


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_daily_series_plan(spark, data_root):
    plan = _plan(daily.daily_series(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    windows = [k for k in re.findall(r"\(\d+\) Window\n.*?Arguments: (.*?)\n", plan, re.S)]
    assert windows, "expected window operators"
    for args in windows:
        keys = args.split("], [")[1] if "], [" in args else ""
        assert keys.strip(), f"window without partition keys: {args}"
        names = {k.split("#")[0].strip() for k in keys.split(",")}
        if "permno" in args and "date" in args and "ticker" in names and "_chunk" not in names:
            raise AssertionError(f"series window keyed by ticker alone: {args}")


def test_daily_rows_are_shuffled_once_after_they_are_placed(spark, data_root):
    """With every join by shuffle, the windows and the join with the carries use the same partitioning."""
    rows = daily.current_rows(read_raw(spark, f"{data_root}/sf0.001").quote_feed)
    saved = {key: spark.conf.get(key) for key in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        lines = [line.split() for line in series_metrics(rows)._jdf.queryExecution().executedPlan().toString().splitlines()]
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    text = [" ".join(line) for line in lines]
    # The main branch is the first input of every join: follow it from the join with the carries down to the placement.
    start = next(i for i, line in enumerate(text) if "SortMergeJoin" in line and "_chunk" in line and "LeftOuter" in line)
    end = next(i for i, line in enumerate(text) if i > start and "SortMergeJoin" in line and "Inner" in line)
    assert sum("Exchange hashpartitioning" in line for line in text[start:end]) == 1
    assert sum(" Sort [" in line for line in text[start:end]) == 1


def test_rows_of_ordinary_series_are_not_shuffled_by_day(spark, data_root):
    """Only series of several chunks are placed by their days, and the planner knows how few these are."""
    rows = daily.current_rows(read_raw(spark, f"{data_root}/sf0.001").quote_feed)
    assert not re.search(r"hashpartitioning\(ticker#\d+, date#\d+", _plan(series_metrics(rows)))
