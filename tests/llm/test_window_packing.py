import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from equiframe.llm.shared import read_table
from equiframe.llm.window_packing import Piece, WindowPacker, pack_windows, packed_documents
from equiframe.llm.word_ids import WordIds

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, "Plain words, twice: plain WORDS!", "it's we'll DON'T 's ' \" it' _x_ a_b", "<|endoftext|> a<|endoftext|>b <|ENDOFTEXT|>",
       "endoftext|> <|startoftext|", "naïve café ́x 北京 12345 ½ ²", "\x1c\x1d\x85 　 x\x1cy a b\tc", "😀👩‍👩‍👧 क़ क़", "a" * 5000,
       "x\x00y", " ", "\n\n", "Σίσυφος ΟΔΟΣ. İstanbul", "$$$ word### 50% a|b", "word " * 9000, "tie", "tie"]


def library_ids(texts):
    tokenizer = Tokenizer.from_file(PATH)
    return [[*e.ids, 1] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def check_packing(rows, ids, window):
    """Every id lies in one piece, sequences have no gaps and are full or a power of two long."""
    sequences, covered = {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        covered.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
        assert r["doc_tokens"] == len(ids[r["doc_id"]])
        piece = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(piece, "<u4").tobytes())
    for places, total in [*((p, None) for p in sequences.values()), *((covered[d], len(ids[d])) for d in ids)]:
        end = 0
        for start, length in sorted(places):
            assert start == end and length > 0
            end += length
        assert end == total if total is not None else end == window or (end < window and end & (end - 1) == 0)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id int, text string, length string")
    check_packing(pack_windows(docs, PATH, window=64).collect(), dict(enumerate(library_ids(ODD))), 64)


def test_whole_table(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.001", "documents").collect()
    rows = packed_documents(spark, f"{data_root}/sf0.001").collect()
    check_packing(rows, dict(zip([r["doc_id"] for r in docs], library_ids([r["text"] for r in docs]))), 2048)


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr("equiframe.llm.word_ids.KNOWN_WORDS", 8)
    words = WordIds(open(PATH, encoding="utf-8").read())
    texts = ["one two three four", "five six seven, eight", "one two nine ten"]
    assert [list(np.frombuffer(b, "<u4")) + [1] for t in texts for b in words.of([t])] == library_ids(texts)


def test_empty_table(spark):
    assert pack_windows(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def plain_level(fills, length, window):
    """The level with the least sum of squares, by trying each; a new window only if it is better than all others."""
    def squares(levels):
        return sum(levels.count(x) ** 2 for x in set(levels) if x < window)

    choices = [level for level in set(fills) if level + length <= window]
    tried = []
    for level in [*choices, 0]:
        after = list(fills)
        if level:
            after.remove(level)
        tried.append((squares([*after, level + length]), -level, level))
    return min(tried)[2]


def test_levels_match_trying_each():
    rng = random.Random(3)
    packer = WindowPacker(12)
    for i in range(600):
        length = rng.choice([3, 4, 5, 7, 11])
        fills = [level for level in range(13) for _ in packer.levels[level]]
        assert packer.level_for(length) == plain_level(fills, length, 12)
        list(packer.add(Piece(i, 0, b"abcd" * length, length)))


@pytest.mark.parametrize("lengths", [[7] * 500, [5, 9, 2, 12, 30] * 40, [1]])
def test_few_open_windows_and_no_padding(lengths):
    packer = WindowPacker(12, most_open=20)
    done = []
    for i, length in enumerate(lengths):
        done += packer.add(Piece(i, 0, b"abcd" * length, length))
        assert packer.counts.sum() <= 20
    done += packer.finish()
    totals = [sum(p.length for p in pieces) for pieces in done]
    assert sum(totals) == sum(lengths) and all(t == 12 or t & (t - 1) == 0 for t in totals)
