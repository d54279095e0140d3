"""Groups of alike firms: near the best possible division, with settled centres."""

from itertools import product

import numpy as np
import pytest

from equiframe import schemas
from equiframe.operators.groups import alike_groups
from equiframe.plans import peers

PANEL = "year int, ticker string, cumulative_return double, annualized_volatility double, leverage_ratio double, roa double"


def _least_squares(points, k):
    """The smallest sum of squared distances over every division into at most k groups."""
    best = np.inf
    for groups in product(range(k), repeat=len(points)):
        groups = np.array(groups)
        best = min(best, sum(((points[groups == g] - points[groups == g].mean(0)) ** 2).sum() for g in set(groups)))
    return best


def test_small_populations_are_divided_best(spark):
    rng = np.random.default_rng(7)
    points = {year: rng.random((8, 2)) for year in (2020, 2021, 2022)}
    df = spark.createDataFrame([(y, p.tolist()) for y, ps in points.items() for p in ps], "year int, profile array<double>")
    got = alike_groups(df, "year", "profile", 3).toPandas()
    for year, ps in points.items():
        mine = got[got.year == year]
        assert (mine.distance ** 2).sum() <= 1.1 * _least_squares(ps, 3) and set(mine.group_id) == {1, 2, 3}


def test_centres_settle_over_all_rows_beyond_the_sample(spark):
    rng = np.random.default_rng(3)
    points = rng.random((4000, 4))
    df = spark.createDataFrame([(1, p.tolist()) for p in points], "year int, profile array<double>")
    got = alike_groups(df, "year", "profile", 4, sample_points=200).toPandas()
    found, groups = np.stack(got.profile.to_list()), got.group_id.to_numpy()
    centres = np.stack([found[groups == g].mean(0) for g in range(1, 5)])
    distances = np.sqrt(((found[:, None] - centres[None]) ** 2).sum(2))
    own = distances[np.arange(len(found)), groups - 1]
    assert np.abs(own - got.distance.to_numpy()).max() < 1e-9
    assert (distances.min(1) >= 0.99 * own).all()


def test_representatives(spark):
    # Two filings of A are averaged; H lacks a measure. B and C have the same profile, as D and E do: fewer profiles than groups.
    rows = [(2020, "A", 1.0, 1.0, 0.0, 1.0), (2020, "A", 1.0, 1.0, 2.0, 1.0), (2020, "C", 2.0, 2.0, 2.0, 2.0), (2020, "B", 2.0, 2.0, 2.0, 2.0),
            (2020, "E", 3.0, 3.0, 3.0, 3.0), (2020, "D", 3.0, 3.0, 3.0, 3.0), (2020, "H", 1.0, 1.0, 1.0, None), (2021, "Z", 1.0, 1.0, 1.0, 1.0)]
    got = peers.representative_firms(spark.createDataFrame(rows, PANEL)).toPandas().set_index(["year", "ticker"])
    assert got.index[got.is_representative].sort_values().to_list() == [(2020, "A"), (2020, "B"), (2020, "D"), (2021, "Z")]
    assert got.distance.to_list() == pytest.approx([0] * 6)
    assert got.group_id[2020, "B"] == got.group_id[2020, "C"] != got.group_id[2020, "D"] == got.group_id[2020, "E"]
    shares = {r["ticker"]: r["profile"] for r in peers.firm_profiles(spark.createDataFrame(rows, PANEL)).where("year = 2020").collect()}
    assert shares == {"A": [0.0] * 4, "B": [0.2] * 4, "C": [0.2] * 4, "D": [0.6] * 4, "E": [0.6] * 4}


def test_empty_panel(spark):
    assert peers.representative_firms(spark.createDataFrame([], schemas.COMPANY_YEAR)).count() == 0
