"""Language of web pages from their text, their declared language, their address and what their host usually writes.

The text gives a likelihood per language from character trigrams learnt from documents of known language. A page's declared
markup language and the language in its address are witnesses: how far they can be believed is counted over all pages. The
prior is the host's own mix of languages, smoothed towards that of its domain and of the whole table. All four are added as
log-probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe.llm.page_text import host_of, main_text, page_blocks
from equiframe.llm.shared import read_table, stored

LEARN_DOCUMENTS = 5_000     # documents that the trigram model learns from, besides those of rare languages
LEARN_EACH = 100            # documents that it learns from per language at least, where there are so many
SLOTS = 1 << 16             # table of trigrams
TRUST = 0.1                 # weight of one trigram; neighbouring trigrams say nearly the same
SMOOTHING = 5.0             # pages that a broader prior counts for


def _trigrams(text: str) -> np.ndarray:
    """Slots of the lower-case trigrams of a text with single spaces."""
    codes = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    return ((codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D))
            >> np.uint64(13)).astype(np.int64) % SLOTS


def learn_trigrams(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages, and the log-probability of every trigram slot in each of them (slots x languages)."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    place = F.xxhash64(text)
    # One row per language code.
    found = (known.groupBy(F.lower(lang).alias("lang")).agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
             .collect())
    names = sorted(r["lang"] for r in found)
    if not names:
        return names, np.full((SLOTS, 0), 0.5)
    # Texts are taken by their hash, up to a limit per language that at least one text reaches.
    share = LEARN_DOCUMENTS / known.count()
    last = {r["lang"]: max(r["first"], min(int(max(share, LEARN_EACH / r["n"]) * 2 ** 64), 2 ** 64 - 1) - 2 ** 63) for r in found}
    limits = F.create_map(*[F.lit(v).cast(t) for r in last.items() for v, t in zip(r, ("string", "long"))])
    chosen = known.where(place <= F.try_element_at(limits, F.lower(lang)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, body in zip(batch["lang"], batch["text"]):
                if name in names:
                    slots = _trigrams(body)
                    np.add.at(totals.setdefault(name, np.zeros(SLOTS, np.int64)), slots, 1)
        for name, n in totals.items():
            slots = np.flatnonzero(n)
            yield pd.DataFrame({"lang": name, "slot": slots, "n": n[slots]})

    rows = (chosen.select(F.lower(lang).alias("lang"), F.col(text).alias("text")).mapInPandas(count, "lang string, slot int, n long")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())     # at most SLOTS rows per language
    counts = np.full((SLOTS, len(names)), 0.5)
    counts[rows["slot"].to_numpy(np.int64), [names.index(n) for n in rows["lang"]]] += rows["n"].to_numpy(float)
    return names, np.log(counts / counts.sum(0))


def _log_shares(counts: DataFrame, by: list[str], languages: int, broader: Column) -> DataFrame:
    """Per group, the smoothed share of each language as an array, from rows (group, guess, n)."""
    per_language = F.array(*[F.sum(F.when(F.col("guess") == i, F.col("n")).otherwise(0)) for i in range(languages)])
    return counts.groupBy(*by).agg(per_language.alias("n"), F.first(broader).alias("broad")).select(*by, F.zip_with(
        "n", "broad", lambda n, b: (n + SMOOTHING * b) / (F.aggregate("n", F.lit(0).cast("long"), lambda x, y: x + y) + SMOOTHING)
    ).alias("share"))


def identify(pages: DataFrame, known: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``key``, ``url``, ``declared``, ``addressed``, ``lang`` and ``confidence`` of every page.

    ``known`` holds texts with their languages. A page without text is judged by the other evidence, at worst by what most
    pages are written in. Repeated pages are each judged and each count. Without known languages ``lang`` is missing.
    """
    names, table = learn_trigrams(known)
    if not names:
        return pages.select(F.col(key), F.col(url), *[F.lit(None).cast("string").alias(c) for c in
                                                      ("declared", "addressed", "lang")], F.lit(0.0).alias("confidence"))
    shared = pages.sparkSession.sparkContext.broadcast(table)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [TRUST * shared.value[_trigrams(main_text(page_blocks(page), None))].sum(0) for page in batch["html"]]
            yield batch.drop(columns="html").assign(scores=[(s - s.max()).tolist() for s in scores])

    host = host_of(F.col(url))
    named = F.array(*[F.lit(n) for n in names])
    tag = F.regexp_extract(F.coalesce(html, F.lit("")), r"(?i)<html\b[^>]*", 0)
    declared = F.lower(F.regexp_extract(tag, r"(?i)\blang\s*=\s*[\"']?([a-z]{2,3})", 1))
    path = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?i)://[^/]*/([a-z]{2})(?:[/?#]|$)", 1))
    addressed = F.when(path != "", path).otherwise(F.regexp_extract(host, r"\.([a-z]{2})$", 1))
    kind = pages.schema[key].dataType.simpleString()
    scored = stored(
        pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"),
                     F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"), declared.alias("declared"),
                     addressed.alias("addressed"), F.coalesce(html, F.lit("")).alias("html"))
        .mapInPandas(score, f"key {kind}, url string, host string, domain string, declared string, addressed string, "
                            "scores array<double>")
        .withColumn("guess", F.array_position("scores", F.array_max("scores")).cast("int") - 1)
        # Languages that are not told apart count as one.
        .withColumn("declared_as", F.array_position(named, F.col("declared")).cast("int"))
        .withColumn("addressed_as", F.array_position(named, F.col("addressed")).cast("int")), "page-scores")

    size = len(names)
    flat = F.array(*[F.lit(1.0 / size)] * size)
    counts = scored.groupBy("host", "domain", "guess").agg(F.count(F.lit(1)).alias("n"))
    overall = _log_shares(counts, [], size, flat).first()
    overall = F.array(*[F.lit(float(s)) for s in (overall["share"] if overall and overall["share"] else [1 / size] * size)])
    domains = _log_shares(counts, ["domain"], size, overall)
    hosts = stored(_log_shares(counts.join(domains, "domain"), ["host"], size, F.col("share")), "host-languages")

    def witness(column: str) -> Column:
        """Log-probability of what a witness says, per language, from how often it says so for each guess."""
        said = {(r[column], r["guess"]): r["count"] for r in scored.groupBy(column, "guess").count().collect()}
        totals = [sum(n for (_, g), n in said.items() if g == i) for i in range(size)]
        rows = [F.array(*[F.lit(float(np.log((said.get((v, i), 0) + 0.5) / (totals[i] + 0.5 * (size + 1))))) for i in range(size)])
                for v in range(size + 1)]
        return F.element_at(F.array(*rows), F.col(column) + 1)

    def add(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: x + y)

    total = add(add(F.col("scores"), F.transform("share", lambda s: F.log(s))), add(witness("declared_as"), witness("addressed_as")))
    best = F.array_max("total")
    return (scored.join(hosts, "host").withColumn("total", total)
            .select(F.col("key").alias(key), "url", F.nullif("declared", F.lit("")).alias("declared"),
                    F.nullif("addressed", F.lit("")).alias("addressed"),
                    F.element_at(named, F.array_position("total", best).cast("int")).alias("lang"),
                    (1 / F.aggregate(F.transform("total", lambda t: F.exp(t - best)), F.lit(0.0), lambda a, b: a + b))
                    .alias("confidence")))


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every page; the trigram model learns from the documents."""
    return identify(read_table(spark, source_dir, "pages"), read_table(spark, source_dir, "documents"))
