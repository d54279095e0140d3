"""From raw documents to a training mix: clean, deduplicate, decontaminate, redact, then mix the sources.

Each stage takes what the one before kept. ``run`` stores every stage's result below the shared checkpoint folder, so a lost
executor never repeats more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe.llm import balanced_mix, decontaminate, personal_data, shingle_join, toxic_passages
from equiframe.llm.shared import read_table, stored, words_of


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labelled ones, does not reject."""
    model = toxic_passages.learn(docs, read_table(spark, source_dir, "labels"))
    return toxic_passages.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return shingle_join.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontaminate.without_leaks(docs, read_table(spark, source_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind, and ``n_chars`` brought in line."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents that the mix takes, with how often each is taken."""
    return balanced_mix.take(docs, F.size(words_of(F.col("text"))))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
