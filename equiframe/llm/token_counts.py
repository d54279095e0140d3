"""Token counts by a byte-level BPE tokenizer without tokenizing every word again.

A text is cut at single spaces between words; the tokenizer never merges across these places, so the counts of the
words add up. The token counts of frequent words are broadcast; other words are encoded once per worker and kept in a
bounded cache, so words never leave the task that read them. Which words are frequent is learnt from a bounded sample of
texts: the counts are exact with any list.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from equiframe.llm.shared import read_table

# A space with other characters than white space on both sides begins a new word. It belongs to that word.
WORD_START = re.compile(r" (?=\S)(?<!\s )")

SPACE_BYTE = "\u0120"       # how byte-level vocabularies write a space
FREQUENT_WORDS = 50_000     # words whose counts are broadcast
SAMPLE_TEXTS = 20_000       # texts, on average, that the frequent words are learnt from
TASK_WORDS = 200_000        # words that a task counts at once before it drops the rarest half
CACHED_WORDS = 400_000      # words that a worker keeps, with the broadcast ones
KEPT_CHARS = 64             # longer words are encoded each time, so that the cache stays small
CHUNK_CHARS = 1_000_000     # characters cut into words at once


def _chunks(texts: Iterable[str]) -> Iterator[list[str]]:
    """Texts in groups of about ``CHUNK_CHARS`` characters, so that few words are in memory at once."""
    group, chars = [], 0
    for text in texts:
        group.append(text)
        chars += len(text)
        if chars >= CHUNK_CHARS:
            yield group
            group, chars = [], 0
    if group:
        yield group


class WordCounter:
    """Counts tokens of texts from known word lengths; encodes words that it meets for the first time."""

    def __init__(self, definition: str, frequent: dict[str, int]) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.after_space = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.after_space[[i for token, i in vocabulary.items() if token.startswith(SPACE_BYTE)]] = True
        self.frequent = frequent
        self.cache = dict(frequent)

    def encoded(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text by the tokenizer itself."""
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def lengths(self, words: list[str]) -> dict[str, int]:
        """Number of tokens of each word with a space before it.

        Words without a space inside are encoded as one text, in which a token that begins with a space begins a word.
        """
        plain = [word for word in words if " " not in word]
        spaced = [word for word in words if " " in word]
        found = dict(zip(spaced, self.encoded([" " + word for word in spaced])))
        if plain:
            text = self.tokenizer.encode_batch_fast([" " + " ".join(plain)], add_special_tokens=False)[0]
            starts = np.flatnonzero(self.after_space[text.ids])
            found.update(zip(plain, np.diff(starts, append=len(text.ids)).tolist(), strict=True))
        return found

    def counts(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        cut = [WORD_START.split(text) for text in texts]
        first = self.encoded([words.pop(0) for words in cut])   # the only word without a space before it
        met = set().union(*cut)
        new = list(met - self.cache.keys())
        if len(self.cache) + len(new) > CACHED_WORDS:
            self.cache = dict(self.frequent)
            new = list(met - self.cache.keys())
        self.cache.update(self.lengths(new))
        totals = [n + sum(map(self.cache.__getitem__, words)) for n, words in zip(first, cut)]
        for word in new:
            if len(word) > KEPT_CHARS:
                del self.cache[word]
        return totals


@lru_cache(maxsize=1)
def _worker_counter(shared: Broadcast) -> WordCounter:
    """One counter per worker process, so that its words serve all tasks of a job there."""
    return WordCounter(*shared.value)


def frequent_words(docs: DataFrame, text: str, limit: int = FREQUENT_WORDS) -> list[str]:
    """The most frequent words that follow a space, in a sample of about ``SAMPLE_TEXTS`` texts.

    The sample bounds the words that are counted, whatever the size of the corpus.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for group in _chunks(batch["text"]):
                for text in group:
                    seen.update(WORD_START.split(text)[1:])
                if len(seen) > TASK_WORDS:
                    seen = Counter(dict(seen.most_common(TASK_WORDS // 2)))
        top = [(word, n) for word, n in seen.most_common(limit) if len(word) <= KEPT_CHARS]
        if top:
            yield pd.DataFrame(top, columns=["word", "n"])

    share = min(1.0, SAMPLE_TEXTS / max(docs.count(), 1))
    counted = (docs.select(F.coalesce(text, F.lit("")).alias("text")).sample(share, seed=0)
               .mapInPandas(count, "word string, n long")
               .groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"))
    return [row["word"] for row in counted.orderBy(F.desc("n"), "word").limit(limit).collect()]


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row, as the tokenizer itself counts them.

    A missing text counts as empty (0 and 0). Repeated rows are each counted. Strings of special tokens inside a
    text count as that token. Only ``key`` of the input columns is returned.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as source:
        definition = source.read()
    frequent = frequent_words(docs, text)
    shared = spark.sparkContext.broadcast((definition, WordCounter(definition, {}).lengths(frequent)))
    key_type = docs.schema[key].dataType.simpleString()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _worker_counter(shared)
        for batch in batches:
            counts = [n for group in _chunks(batch["text"]) for n in counter.counts(group)]
            yield pd.DataFrame({"key": batch["key"], "n_bytes": batch["n_bytes"], "n_tokens": counts})

    body = F.coalesce(text, F.lit(""))
    return (docs.select(F.col(key).alias("key"), body.alias("text"),
                        F.octet_length(body).cast("long").alias("n_bytes"))
            .mapInPandas(count, f"key {key_type}, n_bytes long, n_tokens long")
            .withColumnRenamed("key", key))


def document_token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None,
                          context_length: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``context_length`` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(read_table(spark, source_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > context_length)
