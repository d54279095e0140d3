import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from equiframe.llm.personal_data import document_personal_data, find_personal_data, learn_reliabilities, redact
from equiframe.llm.shared import read_table
from tests.llm.brute import personal_data

# Addresses and numbers invented for these tests.
ODD = [None, "", "a@b", "a@b.c", "x a.b+c@d-e.f.g. y", "a@b.com%c@d.org", "a@b.c..d@e.f", "@@a@b.c@d.e", "é😀 a@b.cc ü 1.2.3.4",
       "1.2.3.4.5.6.7.8.9", "256.1.1.1 001.02.3.255", "1.2.3", "4111 1111 1111 1111", "4111-1111-1111-1111 2", "4111  111111111111",
       "4111111111111111", "7 4111111111111111", " 4111111111111111 ", "x4111111111111111-", "+1 (555) 010-9999", "+49 30 1234567890 12",
       "++1 23456789", "+1 2", "a" * 100_000, "1" * 50_000, "1." * 30_000, "a@" + "b." * 30_000 + "c", "1 " * 30_000, "+" * 9 + "1" * 9]


def base(rows):
    return {r["doc_id"]: [f"{s['kind']}:{s['start']}:{s['end']}" for s in r["base"]] for r in rows}


def test_odd_texts_match_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD)], "doc_id long, text string, base string")
    got = base(find_personal_data(docs).collect())
    for i, text in enumerate(ODD):
        assert got[i] == personal_data(text), (text or "")[:60]


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet="a.@1+ -(4%é😀", max_size=40), min_size=60, max_size=60))
def test_random_texts_match_plain_patterns(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = base(find_personal_data(docs).collect())
    assert [(t, got[i]) for i, t in enumerate(texts) if got[i] != personal_data(t)] == []


def test_whole_table(spark, data_root):
    want = {r["doc_id"]: personal_data(r["text"]) for r in read_table(spark, f"{data_root}/sf0.01", "documents").collect()}
    for r in document_personal_data(spark, f"{data_root}/sf0.01").collect():
        expected = want[r["doc_id"]]
        assert r["base_sha256"] == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]] == [
            sum(s.startswith(k) for s in expected) for k in ("email", "ip", "card", "phone")]
        assert set(expected) <= set(r["spans"].split(",")) | {""}


def test_labelers_add_what_their_agreement_supports(spark):
    # Contact lines invented for the test.
    known = [f"phone: +1 555 010 {i:04d} mail: user{i}@example.com" for i in range(60)]
    loose = ["phone: (555) 010-1234", "score 555 010 1234", "mail: someone (at) example (dot) com"]
    docs = spark.createDataFrame(list(enumerate(loose + known)), "doc_id long, text string")
    rows = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["added"]] for r in find_personal_data(docs).collect()}
    assert rows[0] == [("phone", 7, 21)]
    assert rows[1] == []
    assert rows[2] == [("email", 6, 36)]


def test_reliabilities_follow_the_votes():
    rows = [{"kind": "phone", "base": True, "shape": 1, "gazetteer": 1, "context": c, "n": 500} for c in (0, 1)]
    rows += [{"kind": "phone", "base": False, "shape": 0, "gazetteer": 0, "context": 0, "n": 900}]
    _, rates = learn_reliabilities(rows)
    assert rates["phone"][0][0] > 0.9 > rates["phone"][2][0]
    assert rates["phone"][0][1] < 0.1


def test_redaction_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, "to a@b.cc or 1.2.3.4!", "x"), (1, None, None), (None, "clean", "y")],
                                 "doc_id long, text string, row string")
    got = sorted(map(tuple, redact(docs).collect()), key=str)
    assert got == sorted([(1, "to [email] or [ip]!", "x"), (1, None, None), (None, "clean", "y")], key=str)
    assert redact(docs.limit(0)).count() == 0
