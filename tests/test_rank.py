import random

import pandas as pd

from equiframe.operators.rank import dense_rank_desc, top_rows


def test_dense_rank_matches_pandas_with_ties_and_nulls(spark):
    rng = random.Random(3)
    rows = [(rng.choice([2020, 2021, 2022]), i, rng.choice([None, *[round(rng.uniform(-1, 1), 2) for _ in range(40)]]))
            for i in range(400)]
    df = spark.createDataFrame(rows, "year int, id int, v double")
    pdf = pd.DataFrame(rows, columns=["year", "id", "v"]).sort_values("id").reset_index(drop=True)
    want = pdf.groupby("year")["v"].rank(method="dense", ascending=False)
    for buckets in (2, 5, 64):
        got = (dense_rank_desc(df, ["year"], "v", "rank", buckets=buckets)
               .toPandas().sort_values("id").reset_index(drop=True))
        assert got["rank"].isna().equals(want.isna())
        assert (got["rank"].dropna().astype(int) == want.dropna().astype(int)).all()


def test_top_rows_keeps_ties(spark):
    df = spark.createDataFrame([(1, "a", 3.0), (1, "b", 3.0), (1, "c", 1.0), (2, "d", None), (2, "e", -1.0)],
                               "g int, k string, v double")
    assert sorted(r.k for r in top_rows(df, ["g"], "v").collect()) == ["a", "b", "e"]
    assert sorted(r.k for r in top_rows(df, ["g"], "v", lowest=True).collect()) == ["c", "e"]
