from equiframe.llm.quality_ledger import BASE, STRICT, ablation, passes, quality_verdicts, rule_ledger
from equiframe.llm.shared import read_table
from tests.llm.brute import quality

ODD = ["", None, "one", "a b c a b c", "x x x x x", " \t lead\x0b and\x0ctrail \r\n", "a\nb\na\n\n \na", "é ü é ü é ü é",
       "#$% a|b <c>", "long " * 5000, "  nbsp is a word", "a b c d a b c e a b c"]


def measured(rows):
    return {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
            for r in rows}


def test_odd_texts_match_plain_version(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD)], "doc_id long, text string, n_words string")
    assert measured(rule_ledger(docs).collect()) == {i: quality(t) for i, t in enumerate(ODD)}


def test_whole_table_matches_plain_version(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.001", "documents")
    want = {r["doc_id"]: quality(r["text"]) for r in docs.collect()}
    rows = quality_verdicts(spark, f"{data_root}/sf0.001").collect()
    assert measured(rows) == want
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_verdicts_follow_quality_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = quality_verdicts(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").collect()
    good = [r["kept"] for r in rows if r["quality"] == 1 and r["n_words"] >= 50]
    bad = [r["kept"] for r in rows if r["quality"] == 0]
    assert sum(good) / len(good) > 0.95
    assert sum(bad) / len(bad) < 0.1


def test_ablation_counts_what_only_one_rule_removes(spark):
    ledger = spark.createDataFrame([(0b01,), (0b01,), (0b11,), (0b10,), (0b00,), (0b101,)], "failed_rules long")
    got = {r["rule"]: (r["failing"], r["removed_by_it_alone"]) for r in ablation(ledger, BASE).collect()}
    assert got == {"few_words": (4, 3), "repeated_phrases": (2, 1)}
    assert ledger.where(passes(STRICT)).count() == 1


def test_empty_table(spark):
    assert rule_ledger(spark.createDataFrame([], "doc_id long, text string")).count() == 0
