"""Toxic passages as the highest-scoring stretches of a text.

Every word has a log-odds score, learnt from labelled documents with a Dirichlet prior. A linear scan finds all maximal
scoring segments of a text: the passages where toxic words outweigh the ordinary ones between them. How surprising a
segment's score is in an ordinary text of that length follows an extreme-value distribution, whose parameters come
from the labelled ordinary documents; that significance is turned into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe.llm.shared import keep_rows, read_table, stored

LEARN_DOCUMENTS = 20_000    # labelled documents that the model learns from at most
PRIOR = 0.5                 # weight of the prior, in documents per term
STEMS = (4, 5, 6)           # lengths of word beginnings that stand for words not seen before
_WORD = re.compile(r"[^\W_]+(?:['’][^\W_]+)*")


@dataclass(frozen=True)
class Model:
    """Scores of toxic terms and the constants that turn a segment's score into a probability."""

    words: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    ordinary: frozenset[str] = frozenset()
    drift: float = -0.05        # score of every other word
    decay: float = 1.0          # extreme-value parameters of ordinary texts
    scale: float = 1e-4
    slope: float = 1.0          # significance to probability
    offset: float = -3.0

    def score(self, word: str) -> float:
        """Log-odds of a lower-case word; an unknown word takes that of its longest known beginning."""
        if (known := self.words.get(word)) is not None:
            return known
        if word not in self.ordinary:
            for n in reversed(STEMS):
                if len(word) > n and (stem := self.stems.get(word[:n])) is not None:
                    return stem
        return self.drift

    def hits(self, text: str) -> tuple[list[tuple[int, float, int, int]], int]:
        """Words with a positive score (position, score, start, end), and the number of words.

        Each repetition of a word in a passage counts half of the one before. A passage is over when the words after it have
        used up its score, so no segment reaches from it to the next one.
        """
        known: dict[str, float] = {}
        repeated: dict[str, float] = {}     # scores of the passage's words when they come again
        found, count, total, last = [], 0, 0.0, -1
        for match in _WORD.finditer(text):
            word = match[0]
            value = known.get(word)
            if value is None:
                value = known[word] = self.score(word.lower())
            if value > 0:
                total += self.drift * (count - last - 1)
                if total <= 0:
                    total = 0.0
                    repeated.clear()
                value = repeated.get(word, value)
                found.append((count, value, match.start(), match.end()))
                repeated[word] = value / 2
                total, last = total + value, count
            count += 1
        return found, count

    def significance(self, score: float, words: int) -> float:
        """Negative log of how many such segments an ordinary text of this length is expected to hold."""
        return self.decay * score - math.log(self.scale * max(words, 1))

    def probability(self, score: float, words: int) -> float:
        if score <= 0:
            return 0.0
        return 1 / (1 + math.exp(-max(min(self.slope * self.significance(score, words) + self.offset, 500), -500)))


def maximal_segments(hits: list[tuple[int, float, int, int]], drift: float) -> list[tuple[float, int, int]]:
    """All maximal scoring segments as (score, first hit, last hit), in text order.

    ``hits`` are the positive words; each word between two of them scores ``drift``. Segments never overlap, and no part
    of one scores more than the whole. Every segment is merged at most once, so the scan is linear.
    """
    segments: list[tuple[float, float, int, int, int]] = []     # total before, total after, first, last, link
    total, last = 0.0, -1
    for i, (place, value, _, _) in enumerate(hits):
        before = total + drift * (place - last - 1)
        total, last = before + value, place
        first = i
        link = len(segments) - 1
        while True:
            # The nearest earlier segment that begins below this one.
            while link >= 0 and segments[link][0] >= before:
                link = segments[link][4]
            if link < 0 or segments[link][1] >= total:
                break
            before, _, first, _, parent = segments[link]
            del segments[link:]
            link = parent
        segments.append((before, total, first, i, link))
    return [(after - before, first, end) for before, after, first, end, _ in segments]


def _telling(terms: pd.DataFrame, share: float, tested: int) -> dict[str, float]:
    """Log-odds, with a Dirichlet prior at the overall share, of the terms whose excess cannot be chance.

    ``toxic`` and ``other`` count documents (or words) per term. A term is kept when the log-likelihood ratio of its own
    share against the overall one exceeds what the best of ``tested`` harmless terms would reach.
    """
    toxic, other = terms["toxic"].to_numpy(float), terms["other"].to_numpy(float)
    own = (toxic + PRIOR * share) / (toxic + other + PRIOR)
    odds = np.log(own / (1 - own)) - math.log(share / (1 - share))
    ratio = toxic * np.log(own / share) + other * np.log((1 - own) / (1 - share))
    return {t: float(o) for t, o, r in zip(terms["term"], odds, ratio) if o > 1 and r > math.log(tested + 1)}


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and how many other documents of the task each word stands."""
    counts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[int(toxic)].update({w.lower() for w in _WORD.findall(text)})
    words = sorted(counts[0].keys() | counts[1].keys())
    if words:
        yield pd.DataFrame({"word": words, "other": [counts[0][w] for w in words], "toxic": [counts[1][w] for w in words]})


def _learn_terms(sample: DataFrame, n_toxic: int, n_other: int) -> Model:
    """Terms that stand in toxic documents far more often than in others."""
    counts = stored(sample.mapInPandas(_count_terms, "word string, other long, toxic long")
                    .groupBy("word").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")), "toxic-words")
    share = n_toxic / (n_toxic + n_other)
    likely = (F.col("toxic") >= 3) & (F.col("toxic") > 2 * share * F.col("other"))
    # The sample bounds the words, so all that tell something are gathered.
    words = _telling(counts.withColumnRenamed("word", "term").where(likely).toPandas(), share, counts.count())

    # A beginning stands for unseen words when many different words with it occur in toxic documents only.
    beginnings = counts.select("word", (F.col("other") <= F.col("toxic") * 0.25).cast("int").alias("toxic"), F.explode(
        F.array_compact(F.array(*[F.when(F.length("word") > n, F.substring("word", 1, n)) for n in STEMS]))).alias("term"))
    kinds = stored(beginnings.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")),
                   "toxic-stems")
    total = kinds.agg(F.sum("toxic").alias("t"), F.sum("other").alias("o"), F.count(F.lit(1)).alias("n")).first()
    if not total["t"] or not total["o"]:
        return Model(words)
    share = total["t"] / (total["t"] + total["o"])
    stems = _telling(kinds.where(likely).toPandas(), share, total["n"])
    if not stems:
        return Model(words)
    # Known harmless words that begin like toxic ones.
    known = counts.sparkSession.createDataFrame([(t,) for t in stems], "term string")
    harmless = beginnings.where("toxic = 0").join(known, "term", "left_semi").select("word").distinct()
    return Model(words, stems, frozenset(r["word"] for r in harmless.collect()))


def _best(model: Model, text: str) -> tuple[float, int]:
    """Score of the best segment of a text (0 without one), and the number of words."""
    hits, words = model.hits(text)
    return max((s for s, _, _ in maximal_segments(hits, model.drift)), default=0.0), words


def _calibrate(model: Model, sample: DataFrame) -> Model:
    """Fit the extreme-value distribution to ordinary documents and the probability to all of them."""
    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_best(model, text) for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "score": [round(s, 2) for s, _ in found],
                                "words": [n for _, n in found]})

    rows = sample.mapInPandas(best, "toxic int, score double, words long").toPandas()
    toxic, score = rows["toxic"].to_numpy(), rows["score"].to_numpy()
    words = np.maximum(rows["words"].to_numpy(float), 1)
    # Ordinary texts: the number of segments above s in n words falls as scale * n * exp(-decay * s).
    plain = toxic == 0
    reached = score[plain & (score > 0)]
    decay = 1 / max(reached.mean(), 0.5) if len(reached) else 1.0
    scale = (len(reached) + 1) / (words[plain].sum() + 1)
    model = Model(model.words, model.stems, model.ordinary, model.drift, decay, scale)
    known = score > 0
    x = decay * score[known] - np.log(scale * words[known])
    y = toxic[known].astype(float)
    weight = np.zeros(2)
    # Logistic regression on one variable, held near slope 1 by a weak prior.
    design = np.column_stack([x, np.ones_like(x)])
    start = np.array([1.0, 0.0])
    weight = start.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weight, -500, 500)))
        slope = design.T @ (p - y) + 0.1 * (weight - start)
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weight -= step / max(1.0, np.abs(step).max() / 2)
    return Model(model.words, model.stems, model.ordinary, model.drift, decay, scale, float(weight[0]), float(weight[1]))


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", toxic: str = "toxic") -> Model:
    """Learn from at most ``LEARN_DOCUMENTS`` labelled documents, chosen by the hash of their key.

    Rows without a key or a label are ignored. Without documents of both kinds the model finds nothing.
    """
    chosen = (labels.where(F.col(toxic).isNotNull() & F.col(key).isNotNull())
              .groupBy(F.col(key).alias("key")).agg(F.max(F.col(toxic).cast("int")).alias("toxic"))
              .orderBy(F.xxhash64("key"), "key").limit(LEARN_DOCUMENTS))
    # At most LEARN_DOCUMENTS small rows, so the broadcast is bounded.
    sample = stored(docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
                    .join(F.broadcast(chosen), "key").select("text", "toxic"), "toxic-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return Model()
    return _calibrate(_learn_terms(sample, sizes[1], sizes[0]), sample)


def score_documents(docs: DataFrame, model: Model, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``score`` (0 to 1) and the significant ``passages`` of every row, from its text alone.

    A passage has start and end (characters, end exclusive) and its own score. Missing and empty texts score 0; repeated
    rows are each scored. Only ``key`` of the input columns is returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = shared.value
        for batch in batches:
            scores, passages = [], []
            for body in batch["text"]:
                hits, words = found.hits(body)
                segments = [(found.probability(s, words), hits[a][2], hits[b][3])
                            for s, a, b in maximal_segments(hits, found.drift)]
                scores.append(max((s for s, _, _ in segments), default=0.0))
                passages.append([{"start": a, "end": b, "score": s} for s, a, b in segments if s >= 0.5])
            yield pd.DataFrame({"key": batch["key"], "score": scores, "passages": passages})

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
            .mapInPandas(run, f"key {kind}, score double, passages array<struct<start:int,end:int,score:double>>")
            .withColumnRenamed("key", key))


def without_toxic(docs: DataFrame, model: Model, text: str = "text", most: float = 0.5) -> DataFrame:
    """The documents that score below ``most``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge():
        found = shared.value
        return lambda texts: [found.probability(*_best(found, body)) < most for body in texts]

    return keep_rows(docs, text, judge)


def held_out(key: Column) -> Column:
    """A fifth of all documents, by the CRC of their key, which the model never learns from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document by a model learnt from the labelled documents that are not held out."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    model = learn(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_documents(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
