import random

from hypothesis import given, settings
from hypothesis import strategies as st

from equiframe.llm.shared import read_table
from equiframe.llm.toxic_passages import Model, document_toxicity, learn, maximal_segments, score_documents


def best_by_trying(scores):
    """Highest sum of any stretch of scores."""
    return max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=0)


def split_recursively(scores, start=0):
    """Maximal segments by definition: the best stretch, then the same left and right of it."""
    options = [(sum(scores[a:b]), -(b - a), -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not options or max(options)[0] <= 0:
        return []
    total, _, a, b = max(options)
    a = -a
    return split_recursively(scores[:a], start) + [(total, start + a, start + b)] + split_recursively(scores[b:], start + b)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([-1, 3, 7]), max_size=14))
def test_segments_match_their_definition(scores):
    hits = [(i, s, i, i + 1) for i, s in enumerate(scores) if s > 0]
    got = [(round(s, 6), hits[a][0], hits[b][0] + 1) for s, a, b in maximal_segments(hits, -1)]
    want = split_recursively(scores)
    assert [round(s, 6) for s, _, _ in got] == [s for s, _, _ in want]
    assert max((s for s, _, _ in got), default=0) == max(best_by_trying(scores), 0)


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = document_toxicity(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").collect()
    for held in (True, False):
        toxic = [r["predicted"] for r in rows if r["toxic"] == 1 and r["held_out"] == held]
        other = [r["predicted"] for r in rows if r["toxic"] == 0 and r["held_out"] == held]
        assert sum(toxic) / len(toxic) > 0.88
        assert sum(other) / len(other) < 0.01


def test_odd_rows_and_passages(spark):
    # Insults invented for the test: "grumbol" marks the toxic documents.
    draw = random.Random(1)
    plain = [" ".join(draw.choices(["lamp", "road", "tree", "blue", "walk", "seven"], k=40)) for _ in range(200)]
    texts = [t + " you Grumbol! " + t if i % 4 == 0 else t for i, t in enumerate(plain)]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (3, None), (0, 1)],
                                   "doc_id long, toxic int")
    model = learn(docs, labels)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a grumbol"), (3, "a grumbol"), (4, "tree " * 50_000), (None, "blue")],
                                "doc_id long, text string")
    got = [(r["doc_id"], r["score"] >= 0.5, [(p["start"], p["end"]) for p in r["passages"]])
           for r in score_documents(odd, model).collect()]
    assert sorted(got, key=str) == sorted([(1, False, []), (2, False, []), (3, True, [(2, 9)]), (3, True, [(2, 9)]),
                                           (4, False, []), (None, False, [])], key=str)
    assert learn(docs, labels.limit(0)) == Model()
    assert score_documents(docs.limit(0), model).count() == 0


def test_later_passages_count_as_much_as_the_first():
    # Made-up words stand for insults.
    model = Model(words={"blarg": 3.0, "snorf": 2.0})
    hits, _ = model.hits("blarg snorf blarg " + "plain " * 200 + "blarg snorf blarg")
    assert [round(s, 6) for s, _, _ in maximal_segments(hits, model.drift)] == [6.5, 6.5]
