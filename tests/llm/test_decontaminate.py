import random
import time

from equiframe.llm import decontaminate
from equiframe.llm.decontaminate import Index, banded_distance, benchmark_leaks, find_leaks, without_leaks
from equiframe.llm.shared import read_table

ITEM = "The quick brown fox jumps over the lazy dog while seven wizards quietly mix strong jam for the queen's next voyage."


def edited(text, edits, draw):
    text = list(text)
    for _ in range(edits):
        i = draw.randrange(1, len(text) - 1)
        text[i:i + draw.randrange(2)] = draw.choice(["", "x"])
    return "".join(text)


def rows(df):
    return sorted((r["doc_id"], r["item_id"]) for r in df.collect())


def test_copies_within_the_edit_budget_are_found(spark, monkeypatch):
    draw = random.Random(5)
    filler = "some other words that nobody would take for a question at all "
    texts = [filler + edited(ITEM, n, draw) + filler for n in (0, 1, 2, 3, 4, 5)]
    texts += [ITEM.upper().replace(" ", "\n  "), ITEM[:60], ITEM[:60] + filler + ITEM[60:], None, "", filler * 3000 + ITEM]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    items = [(7, ITEM), (8, "short"), (9, None), (10, filler * 2)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = [(i, 7) for i in (0, 1, 2, 3, 4, 5, 6, 11)] + [(11, 10)]
    assert rows(find_leaks(docs, benchmark)) == sorted(want)
    monkeypatch.setattr(decontaminate, "INDEX_BYTES", 100)      # one block per item or so
    assert rows(find_leaks(docs, benchmark)) == sorted(want)
    assert sorted(r["doc_id"] for r in without_leaks(docs, benchmark).collect()) == [7, 8, 9, 10]
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert without_leaks(docs, benchmark.limit(0)).count() == len(texts)


def test_alignment_matches_full_table():
    draw = random.Random(2)
    for _ in range(200):
        item = "".join(draw.choices("abc", k=12)).encode()
        text = "".join(draw.choices("abc", k=20)).encode()
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
            row = new
        assert banded_distance(item, text, -len(item), len(item) + len(text)) == min(row)


def test_whole_table_has_every_verbatim_item(spark, data_root):
    folder = f"{data_root}/sf0.01"
    items = {r["item_id"]: " ".join(r["text"].lower().split()) for r in read_table(spark, folder, "benchmark").collect()}
    docs = {r["doc_id"]: " ".join((r["text"] or "").lower().split()) for r in read_table(spark, folder, "documents").collect()}
    want = {(d, i) for d, text in docs.items() for i, item in items.items() if item in text}
    found = benchmark_leaks(spark, folder).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found if r["edits"] == 0} == want and want
    assert len(found) == len({(r["doc_id"], r["item_id"]) for r in found})


def test_index_of_nothing():
    assert list(Index([], []).find(["some text that is long enough", ""])) == []


def test_short_items_count_in_bytes(spark):
    docs = spark.createDataFrame([(1, "前言。今天天气很好。后记。"), (2, "今天下雨。")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "今天天气很好"), (8, "下雨")], "item_id long, text string")
    assert [tuple(r) for r in find_leaks(docs, items).collect()] == [(1, 7, 0)]


def nearest(item, text):
    """Fewest edits between the item and any stretch of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_search_matches_every_alignment():
    """Texts that repeat lines, dashes and edited copies, against the full table of every item and text."""
    draw = random.Random(8)
    line = "| --- | ---------------------------------------- | total |"
    items = [ITEM, f"sum of it {line} as said before", "-" * 60, "a row of marks " + "-=" * 30]
    pieces = ["some other words ", "-" * 80 + "\n", line + "\n", "-=" * 25, "x" * 40]
    texts = []
    for n in range(60):
        parts = draw.choices(pieces, k=draw.randrange(1, 6)) * draw.choice([1, 1, 3])
        if n % 3:
            copy = edited(draw.choice(items), draw.randrange(5), draw)
            parts[draw.randrange(len(parts)):0] = [copy] * draw.choice([1, 2])
        texts.append("".join(parts))
    index = Index(list(range(len(items))), items)
    plain = [decontaminate._plain(t) for t in texts]
    want = {(t, i): d for t, text in enumerate(plain) for i, item in enumerate(index.items)
            if (d := nearest(item, text)) <= index.edits[i]}
    assert {(t, i): d for t, i, d in index.find(texts)} == want and len(want) > 30


def test_long_dashed_texts_take_no_longer():
    item = "Fill in the table below. " + "-" * 60 + " Which of the columns has the largest sum of all?"
    text = ("-" * 80 + "\n") * 13_000      # about a megabyte
    index = Index([1], [item])
    start = time.perf_counter()
    assert [t for t, _, _ in index.find([text, text + item])] == [1]
    assert time.perf_counter() - start < 4      # for two texts, on a busy machine
