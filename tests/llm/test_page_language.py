import re

import numpy as np

from equiframe.llm import page_language
from equiframe.llm.page_language import identify, learn_trigrams, page_languages
from equiframe.llm.shared import read_table


def test_languages_of_the_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    html = {r["page_id"]: r["html"] for r in read_table(spark, folder, "pages").collect()}
    rows = page_languages(spark, folder).collect()
    assert len(rows) == len(html)
    right = [r["lang"] == re.search(r'<html lang="(\w+)"', html[r["page_id"]])[1] for r in rows]
    assert sum(right) / len(right) > 0.9
    assert all(0 < r["confidence"] <= 1 for r in rows)


def test_rare_languages_are_learnt_from_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(page_language, "LEARN_DOCUMENTS", 20)
    # Texts in made-up "languages".
    rows = [(f"lo mi na {i}", "aa") for i in range(3000)] + [("kerst zwop", "bb"), ("kerst zwip", "BB"), ("ulu ulu", "cc")]
    names, table = learn_trigrams(spark.createDataFrame(rows, "text string, lang string"))
    assert names == ["aa", "bb", "cc"]
    assert all(np.ptp(column) > 0 for column in table.T)


def test_every_language_is_known(spark):
    # Made-up language codes and texts.
    codes = [f"{a}{b}" for a in "abcdefghijklmnop" for b in "abcdefghijklmnop"]
    names, table = learn_trigrams(spark.createDataFrame([(f"{c} {c * 3}", c) for c in codes], "text string, lang string"))
    assert names == codes and table.shape[1] == 256


def test_declared_language_behind_long_attributes(spark):
    known = spark.createDataFrame([("lo mi na " * 30, "aa"), ("kerst zwop " * 30, "bb")], "text string, lang string")
    html = [f'<html class="{"x" * 2000}" lang="bb"><p>lo', '<html class="x"><p lang="bb">lo']
    rows = identify(spark.createDataFrame([(i, None, h) for i, h in enumerate(html)], "page_id long, url string, html string"), known)
    assert {r["page_id"]: r["declared"] for r in rows.collect()} == {0: "bb", 1: None}


def test_odd_pages(spark):
    # Texts in made-up "languages" of few words each.
    known = spark.createDataFrame([("lo mi na " * 30, "aa"), ("kerst zwop " * 30, "bb"), (None, "cc"), ("x", None)],
                                  "text string, lang string")
    pages = [(1, "http://h.aa/", "<p>kerst zwop kerst zwop kerst"), (2, None, None), (3, "bad", "<html lang=bb><p>"),
             (4, "http://h.aa/bb/", ""), (4, "http://h.aa/bb/", "")]
    rows = identify(spark.createDataFrame(pages, "page_id long, url string, html string"), known).collect()
    assert len(rows) == 5 and {r["lang"] for r in rows if r["page_id"] == 1} == {"bb"}
    assert {r["addressed"] for r in rows if r["page_id"] == 4} == {"bb"}
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert identify(empty, known).count() == 0
    assert identify(spark.createDataFrame(pages, empty.schema), known.limit(0)).count() == 5
