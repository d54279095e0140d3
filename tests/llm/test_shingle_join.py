import random

import numpy as np

from equiframe.llm import shingle_join
from equiframe.llm.components import connected_components
from equiframe.llm.shared import read_table
from equiframe.llm.shingle_join import Hasher, close_pairs, document_components, near_duplicates
from tests.llm.brute import components, shingles


def result(rows):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}


def test_whole_tables_match_all_pairs(spark, data_root):
    for name in ("sf0.001", "sf0.01"):
        texts = {r["doc_id"]: r["text"] for r in read_table(spark, f"{data_root}/{name}", "documents").collect()}
        assert result(document_components(spark, f"{data_root}/{name}").collect()) == components(texts)


def test_large_meetings_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK", 20)
    draw = np.random.default_rng(5)
    base = draw.integers(3, 9, shingle_join.GROUPS)
    counts = [np.maximum(base + draw.integers(-1, 2, len(base)), 0).astype("<i4").tobytes() for _ in range(330)]
    family = [1] * 300 + list(range(300, 330))      # one large family and 30 single sets
    placed = spark.createDataFrame([(7, 0, i, f) for i, f in enumerate(family)], "shingle long, pivot long, node long, family long")
    nodes = spark.createDataFrame([(i, bytearray(c)) for i, c in enumerate(counts)], "node long, counts binary")
    meetings = {}
    for r in shingle_join._in_blocks(placed, nodes).collect():
        meetings.setdefault((r["shingle"], r["pivot"]), set()).add(r["node"])
    assert max(map(len, meetings.values())) < 100
    met = {(a, b) for m in meetings.values() for a in m for b in m if a < b}
    assert all((a, b) in met for b in range(300, 330) for a in range(b))


def test_families_near_the_threshold(spark, monkeypatch):
    draw = random.Random(7)
    words = [f"w{i}" for i in range(3000)]
    texts = {0: None, 1: "", 2: " \n", 3: "One two", 4: "one TWO", 5: "one two three", 6: "É a b c d", 7: "é a b c d"}
    for family in range(12):
        start = draw.choices(words, k=draw.choice([5, 12, 60, 200]))
        for _ in range(14):
            copy = list(start)
            for _ in range(draw.randrange(0, 1 + len(copy) // 40 + 1)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts[len(texts)] = " ".join(copy)
            start = copy if draw.random() < 0.5 else start
    texts[900] = texts[901] = "passage " * 3 + " ".join(words[:40])
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, node int")
    assert result(near_duplicates(docs).collect()) == components(texts)
    monkeypatch.setattr(shingle_join, "BLOCK", 3)
    assert result(near_duplicates(docs).collect()) == components(texts)


def test_sets_have_as_many_hashes_as_shingles():
    texts = ["a b c d e f a b c d e f", "", "x", "é\xa0y z", "a b c d e", "a b c d"] + ["q w e r t y " * 400_000]
    assert [len(s) for s in Hasher().sets(texts)] == [len(shingles(t)) for t in texts]
    one, two = Hasher().sets(["a b c d e f", "g\nA B  C d E\tf"])
    assert len(np.intersect1d(one, two)) == 2


def test_tree_finds_all_pairs_that_the_bound_allows():
    draw = np.random.default_rng(3)
    points = draw.integers(0, 6, (150, shingle_join.GROUPS)).astype("<i4")
    points[75:] = np.maximum(points[:75] + draw.integers(-1, 2, (75, shingle_join.GROUPS)), 0)
    family = draw.integers(0, 100, 150)
    size = points.sum(1)
    want = {(i, j) for i in range(150) for j in range(i) if family[i] != family[j]
            and 9 * np.minimum(points[i], points[j]).sum() >= 4 * (size[i] + size[j])}
    found = [(max(p), min(p)) for p in close_pairs(points, family)]
    assert set(found) == want and len(found) == len(want) > 10


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(5, "a b c d e f")] * 3 + [(None, "a b c d e f"), (4, "")], "doc_id long, text string")
    got = sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str)
    assert got == sorted([(5, 2, 5)] * 3 + [(None, 2, 5), (4, 0, 4)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0
