"""Mixing sources to target weights by balanced sampling (the cube method).

Each source has a target number of words; a document is taken floor(rate) times, and once more with the fractional
part of its source's rate. Which documents are taken once more is decided so that both the number of documents and
the number of words of a source stay what the fractions promise: three undecided documents at a time move along the
direction that changes neither total, until one of them is decided. Chunks of a source are decided independently and
leave at most two undecided documents each, which later levels decide; the last two are rounded to the
nearest total.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equiframe.llm.shared import read_table, stored, words_of

CHUNK_ROWS = 2048       # documents that one step of the flight decides together
MAX_REPEATS = 3         # no document is taken more often than this
SURE = 1e-9             # a probability this close to 0 or 1 is decided


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Per source: documents, ``source_size`` and ``target``.

    Sources in code point order (missing last) weigh 1, 2, 3, repeating. They share all words by weight, but none gets
    more than ``MAX_REPEATS`` times its own; the excess goes to the others by weight. That is one water level: each
    source gets the smaller of its limit and level x weight. The table has one row per source.
    """
    totals = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").isNull(), "source")
    by_limit = everything.orderBy("full_at", "place")
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    return (totals
            .withColumn("place", F.row_number().over(by_name) - 1)
            .withColumn("weight", weight.cast("double"))
            .withColumn("limit", F.col("source_size") * float(MAX_REPEATS))
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            # The level if all sources before this one (in order of filling up) are full and the others are not.
            .withColumn("level", (F.sum("source_size").over(everything)
                                  - F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, 0))
                                  + F.col("limit"))
                        / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "n_docs", "source_size",
                    F.least("limit", F.coalesce(F.col("level"), F.lit(0.0)) * F.col("weight")).alias("target")))


def _flight(rates: np.ndarray, sizes: np.ndarray, draws: np.random.Generator) -> np.ndarray:
    """Decide all but at most two of the given documents, keeping their number and their words.

    ``rates`` lie between 0 and 1. Large documents go first, so that small ones are left.
    """
    out = rates.copy()
    pool: list[int] = []
    for i in range(len(out)):
        if not SURE < out[i] < 1 - SURE:
            continue
        pool.append(i)
        if len(pool) < 3:
            continue
        a, b, c = pool
        step = np.array([sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a]], dtype=float)
        if not step.any():
            step = np.array([1.0, -1.0, 0.0])
        step /= np.abs(step).max()
        p = out[pool]
        moving = step != 0
        q, u = p[moving], step[moving]
        up = np.min(np.where(u > 0, (1 - q) / u, -q / u))
        down = np.min(np.where(u > 0, q / u, (q - 1) / u))
        forward = draws.random() * (up + down) < down
        out[pool] = p + (up if forward else -down) * step
        pool = [j for j in pool if SURE < out[j] < 1 - SURE]
    return out


def _land(rates: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the last undecided documents to the choice whose words are nearest to what their rates promise."""
    left = np.flatnonzero((rates > SURE) & (rates < 1 - SURE))
    promised = float(rates[left] @ sizes[left])
    choices = [[(k >> j) & 1 for j in range(len(left))] for k in range(1 << len(left))]
    out = rates.copy()
    out[left] = min(choices, key=lambda c: (abs(float(np.dot(c, sizes[left])) - promised), c)) if len(left) else []
    return out


def _decide(last: bool):
    """One level for one chunk of one source; ``last`` also rounds what is left."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "key"], ascending=[False, True], kind="stable")
        sizes, rates = rows["size"].to_numpy(float), rows["rate"].to_numpy(float)
        rates = _flight(rates, sizes, np.random.default_rng(zlib.crc32(repr((key[0], int(key[1]))).encode())))
        return rows.assign(rate=_land(rates, sizes) if last else rates)

    return run


def mix(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id") -> DataFrame:
    """How often each document is taken so that every source comes near its target.

    Returns ``key``, ``size``, ``source_size``, ``target`` and ``copies`` (0 to ``MAX_REPEATS``) for every row. Missing
    sources form one source; documents of size 0 may be taken but add nothing; repeated rows are decided one by one.
    The same rows give the same result, however they are partitioned.
    """
    sizes = stored(docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
                               size.cast("long").alias("size")), "mix-sizes")
    targets = stored(source_targets(sizes), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"),
                                                    F.lit(float(MAX_REPEATS)))).otherwise(0.0)
    chunks = F.ceil(F.col("n_docs") / CHUNK_ROWS)
    rows = (sizes.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source"))
            .select("key", "s.source", "size", "source_size", "target", rate.alias("all"),
                    F.pmod(F.xxhash64("key"), chunks).alias("chunk"))
            .withColumn("whole", F.floor("all").cast("long"))
            .withColumn("rate", F.col("all") - F.col("whole")).drop("all"))
    most = targets.agg(F.max(chunks)).first()[0] or 1
    decided = []
    while True:
        last = most == 1
        level = rows.groupBy("source", "chunk").applyInPandas(_decide(last), rows.schema)
        if last:
            decided.append(level)
            break
        level = stored(level, "mix-level")
        open_rate = (F.col("rate") > SURE) & (F.col("rate") < 1 - SURE)
        decided.append(level.where(~open_rate))
        # At most two documents of each chunk are left, so a thousand chunks fit one chunk of the next level.
        most = -(-most // (CHUNK_ROWS // 2))
        rows = level.where(open_rate).withColumn("chunk", F.pmod(F.col("chunk"), F.lit(most)))
    result = decided[0]
    for part in decided[1:]:
        result = result.unionByName(part)
    return result.select(F.col("key").alias(key), "size", "source_size", "target",
                         (F.col("whole") + F.round("rate").cast("long")).alias("copies"))


def take(docs: DataFrame, size: Column, source: str = "source", key: str = "doc_id") -> DataFrame:
    """The documents that the mix takes, with all their columns and how often each is taken (``copies``).

    Rows with one key are taken as often as the first of them.
    """
    copies = (mix(docs, size, source, key).groupBy(F.col(key).alias("_taken")).agg(F.max("copies").alias("copies"))
              .where("copies > 0"))
    return docs.drop("copies").join(stored(copies, "mix-copies"), F.col(key).eqNullSafe(F.col("_taken"))).drop("_taken")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of all documents by words: each document's size, its source's size and target, and the words taken."""
    docs = read_table(spark, source_dir, "documents")
    return mix(docs, F.size(words_of(F.col("text")))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
