import os

from tokenizers import Tokenizer

from equiframe.llm import token_counts
from equiframe.llm.shared import read_table
from equiframe.llm.token_counts import count_tokens, document_token_counts, frequent_words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", None, "plain words", "  two  spaces   and\n\n\nlines \t\n", "it's we'll DON'T 's", "<|endoftext|>",
       "a <|endoftext|><|endoftext|> b", "naïve café 北京 12345 ½ ²", "\x1c\x1d\x85  　 x", "😀👩‍👩‍👧", "a" * 20000,
       "​﻿ ᠎", "x\x00y", " ", "\n", "tab\t tab", "é ا ब्", "٣ ④ Ⅷ",
       " one", "one ", "a  b", "a \n b", "a\n \nb", "a \n", "x " + "long" * 40 + " y " + "long" * 40, "a \x1c b", "a\u2028 b \u00a0 c",
       "a <|endoftext|> b  <|endoftext|>  c <|endo ftext|>", " ", "   ", "it 's 'll we 'll"]


def library_counts(texts):
    tokenizer = Tokenizer.from_file(PATH)
    return [len(e.ids) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_odd_texts_match_the_tokenizer(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)], "doc_id long, text string, n_tokens int")
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, PATH).collect()}
    assert got == {i: (len((t or "").encode()), n) for i, (t, n) in enumerate(zip(ODD, library_counts(ODD)))}


def test_whole_table_matches_the_tokenizer(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.001", "documents").collect()
    want = dict(zip([r["doc_id"] for r in docs], library_counts([r["text"] for r in docs])))
    got = document_token_counts(spark, f"{data_root}/sf0.001").collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == want
    assert all(r["over_limit"] == (r["n_tokens"] > 512) for r in got)


def test_counts_do_not_depend_on_the_sample(spark, monkeypatch):
    texts = [f"word{i} the of word{i % 7} end" for i in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(token_counts, "SAMPLE_TEXTS", 20)
    words = frequent_words(docs, "text")
    assert {"the", "of", "end"} <= set(words) and len(words) < 100
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, PATH).collect()}
    assert got == dict(enumerate(library_counts(texts)))


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
