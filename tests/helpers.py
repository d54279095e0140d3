"""Comparison of Spark results with reference rows (tolerance on doubles, order optional)."""

import math

import pandas as pd


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (1, "")
    if isinstance(v, float):
        return (0, f"{v:.6f}")
    return (0, str(v))


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def same_rows(actual, expected, tol=1e-6, ordered=False):
    """True when both row lists hold the same rows (doubles within ``tol``); messages otherwise."""
    a, e = list(actual), list(expected)
    if not ordered:
        a = sorted(a, key=lambda r: tuple(_key(v) for v in r))
        e = sorted(e, key=lambda r: tuple(_key(v) for v in r))
    assert len(a) == len(e), f"{len(a)} rows vs {len(e)} expected"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None or (isinstance(v, float) and math.isnan(v)):
                    assert (u is None or math.isnan(u)) and (v is None or math.isnan(v)), f"row {i}: {x} vs {y}"
                else:
                    assert abs(u - v) <= tol * max(1.0, abs(v)), f"row {i}: {x} vs {y}"
            else:
                assert u == v, f"row {i}: {x} vs {y}"
    return True


def frame_rows(pdf: pd.DataFrame):
    return [tuple(None if v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)) else v for v in r)
            for r in pdf.itertuples(index=False)]
