import corpus_pipeline
from equiframe.llm.shared import read_table, stored
from tests.llm.brute import components, personal_data


def test_every_stage_acts_on_what_the_last_one_kept(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = read_table(spark, folder, "documents")
    columns, before = docs.columns, {r["doc_id"]: r["text"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder), "test-stage")
        after = {r["doc_id"]: r["text"] for r in docs.collect()}
        assert docs.count() == len(after) and set(after) <= set(before)
        if name != "source mix":
            assert docs.columns == columns
        if name == "near duplicates":
            assert set(after) == {k for k, (_, c) in components(before).items() if k == c}
        elif name == "personal data":
            assert set(after) == set(before) and not any(personal_data(t) for t in after.values())
        else:
            assert {k: before[k] for k in after} == after
            assert name == "source mix" or len(after) > 0.8 * len(before)
        before = after
    assert docs.where("copies between 1 and 3").count() == docs.count()


def test_stages_accept_odd_rows(spark, data_root):
    schema = read_table(spark, f"{data_root}/sf0.001", "documents").schema
    rows = [(1, None, None, None, None), (1, None, None, None, None), (None, "a b c d e f", "en", "s", 11), (2, "", "en", "s", 0),
            (3, "one two three four five six", "en", "t", 27), (3, "one two three four five six", "en", "t", 27)]
    for data in (rows, []):
        docs = spark.createDataFrame(data, schema)
        for _, stage in corpus_pipeline.STAGES:
            docs = stored(stage(spark, docs, f"{data_root}/sf0.001"), "test-stage")
        assert {r["doc_id"] for r in docs.collect()} <= {1, 2, 3, None}
