"""How quality filters interact: what each removes in any order, and its fair share of all removals.

Every document is judged by all filters once; its failures are bits of one number. Documents are then only counted, by
group and failure bits, so the work after this does not depend on how many there are. What a set of filters removes is
known from these counts. The potential of a set is built from its removals and the potentials of all sets with one filter
less; a filter's Shapley value is the potential of all filters minus the potential without it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe.llm.shared import read_table, stored, words_of

FILTERS = "ABCDE"           # the last one removes copies; the others look at the text alone
COPIES = 1 << (len(FILTERS) - 1)
SYMBOLS = r"[#$%&*|]"
COUNTS = ["documents", "good", "toxic"]


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails: few words, repeated words, capital letters, symbols."""
    words = words_of(text)
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    tests = [
        n_words < 100,
        100 * n_distinct.cast("long") < 80 * n_words.cast("long"),
        100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 10 * F.length(text).cast("long"),
        text.rlike(SYMBOLS),
    ]
    return reduce(Column.bitwiseOR, [F.when(test, 1 << place).otherwise(0) for place, test in enumerate(tests)])


def failure_counts(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", part: str = "lang") -> DataFrame:
    """``part``, ``failed`` (bits) and how many documents, good ones and toxic ones have them.

    Of equal texts, all but the one with the smallest key fail the filter for copies. Instead of joining this verdict back
    to the documents, all are counted as copies, and the first of each text is then moved to those that are none. Texts
    are compared by their SHA-256.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    judged = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                         text_failures(body).alias("failed"), F.unhex(F.sha2(body, 256)).alias("content"))
    marks = labels.groupBy(F.col("doc_id").alias("key")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    case = F.struct("part", "failed", F.coalesce(F.col("quality") == 1, F.lit(False)).alias("good"),
                    F.coalesce(F.col("toxic") == 1, F.lit(False)).alias("toxic"))
    cases = stored(judged.join(marks, "key", "left").select("key", "content", case.alias("case")), "filter-cases")

    copies = cases.groupBy("case").agg(F.count(F.lit(1)).alias("n"))
    first = (cases.groupBy("content").agg(F.min_by("case", F.struct("key")).alias("case"))
             .groupBy("case").agg(F.count(F.lit(1)).alias("n")))
    marked = F.col("case.failed").bitwiseOR(F.lit(COPIES))
    moved = (copies.select("case", marked.alias("failed"), "n")
             .unionByName(first.select("case", marked.alias("failed"), (-F.col("n")).alias("n")))
             .unionByName(first.select("case", "case.failed", "n")))
    return (moved.groupBy(F.col("case.part").alias("part"), "failed")
            .agg(F.sum("n").alias("documents"), F.sum(F.when(F.col("case.good"), F.col("n")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("case.toxic"), F.col("n")).otherwise(0)).alias("toxic"))
            .where("documents > 0"))


def removals(counts: np.ndarray) -> np.ndarray:
    """For every set of filters, how many documents fail at least one of them (last axis: failure bits in, sets out)."""
    sets = np.arange(counts.shape[-1])
    return counts @ ((sets[:, None] & sets) > 0).astype(np.int64)


def potentials(removed: np.ndarray) -> np.ndarray:
    """The potential of every set of filters, times the number of filter orders so that it is whole."""
    sets = removed.shape[-1]
    scale = factorial(sets.bit_length() - 1)
    found = np.zeros_like(removed)
    for members in range(1, sets):
        inside = [1 << i for i in range(members.bit_length()) if members >> i & 1]
        found[..., members] = (scale * removed[..., members] + sum(found[..., members ^ one] for one in inside)) // len(inside)
    return found


def audit_steps(counts: np.ndarray) -> pd.DataFrame:
    """All orders and steps of one part, from its counts (``COUNTS`` x failure bits)."""
    removed = removals(counts)
    potential = potentials(removed[0])
    grand = counts.shape[1] - 1
    failing = removed[0][[1 << i for i in range(len(FILTERS))]]
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, place in enumerate(order, 1):
            after = before | 1 << place
            lost = removed[:, after] - removed[:, before]
            rows.append(("".join(FILTERS[i] for i in order), step, counts[0].sum() - removed[0, after],
                         lost[0], failing[place] - lost[0], counts[0, 1 << place], lost[1], lost[2],
                         potential[grand] - potential[grand ^ 1 << place]))
            before = after
    return pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
                                       "toxic_lost", "shapley"])


def audit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", part: str = "lang") -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does there.

    Returns ``part``, ``filter_order``, ``step``, ``kept``, ``removed``, ``redundant`` (failing, but removed before),
    ``unique_fails`` (failing this filter only), ``good_lost``, ``toxic_lost`` and ``shapley`` (removals summed over all
    orders). A missing text counts as empty and a missing part as the empty string. Documents without a label are neither
    good nor toxic. Of rows that repeat a key and a text, all but one are copies. An empty table has no rows.
    """
    size = 1 << len(FILTERS)
    by_part = (failure_counts(docs, labels, text, key, part).groupBy("part")
               .agg(F.collect_list(F.struct("failed", *COUNTS)).alias("cells")))      # at most 32 cells

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, cells in zip(batch["part"], batch["cells"]):
                counts = np.zeros((len(COUNTS), size), np.int64)
                for cell in cells:
                    counts[:, cell["failed"]] = [cell[c] for c in COUNTS]
                found = audit_steps(counts)
                found.insert(0, "part", name)
                yield found

    return by_part.mapInPandas(steps, "part string, filter_order string, step int, kept long, removed long, redundant long, "
                                      "unique_fails long, good_lost long, toxic_lost long, shapley long")


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit of all documents by language."""
    return audit(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
