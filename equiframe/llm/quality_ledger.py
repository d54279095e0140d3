"""Quality rules kept as a ledger: each document is measured once, and policies are applied to stored bits.

Every rule writes one bit of ``failed_rules``. A policy is a versioned set of rules, so a new policy, or the
question what a rule costs, needs only bit arithmetic on the ledger and never the texts again. All steps are
built-in SQL functions on single rows; nothing is shuffled except the few distinct bit patterns of an ablation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe.llm.shared import read_table, words_of

# Rules in bit order. A condition that holds marks the document as failing the rule.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "exclamations": "10 * n_exclamations > n_words",
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned choice of rules; a document is kept when it fails none of them."""

    name: str
    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << i for i, rule in enumerate(RULES) if rule in self.rules)


BASE = Policy("base", 1, ("few_words", "repeated_phrases"))
STRICT = Policy("strict", 1, tuple(RULES))


def _windows_sorted() -> Column:
    """Hashes of all three-word windows with their position in the low ``_bits`` bits, in ascending order."""
    window = F.transform("_words", lambda w, i: F.call_function(
        "shiftleft", F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)), F.col("_bits")).bitwiseOR(i.cast("long")))
    return F.sort_array(F.slice(window, 1, F.greatest(F.size("_words") - 2, F.lit(0))))


def rule_ledger(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One ledger row per document: its measurements and ``failed_rules``.

    A missing or empty text has zero for every measurement (and so fails ``few_words``). Repeated rows are each
    measured. Only ``key`` and the ledger's own columns are returned, so further input columns cannot clash.
    Three-word windows are compared by hash, with 64 bits less those that number the document's words: 54 bits
    for a thousand words.
    """
    def same(neighbour: int) -> Column:
        """Whether a window's hash equals that of its neighbour in sorted order (none beyond the ends)."""
        return lambda x, i: F.coalesce(
            F.call_function("shiftrightunsigned", x.bitwiseXOR(F.get("_sorted", i + neighbour)), F.col("_bits")) == 0,
            F.lit(False))

    before, after = same(-1), same(1)
    body = F.coalesce(F.col(text), F.lit(""))
    measured = (
        docs.select(F.col(key).alias("_key"), body.alias("_text"), words_of(F.col(text)).alias("_words"))
        .withColumn("_lines", F.filter(F.split("_text", "\n", -1), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]")))
        .withColumn("_bits", F.length(F.bin(F.size("_words"))))
        .withColumn("_sorted", _windows_sorted())
        .withColumn("_repeats", F.filter("_sorted", lambda x, i: before(x, i) | after(x, i)))
        .withColumn("_starts", F.sort_array(F.transform(
            "_repeats", lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1))))
        .select(
            F.col("_key").alias(key),
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.concat_ws("", "_words")).cast("long").alias("word_chars"),
            (F.length("_text") - F.length(F.regexp_replace("_text", "[#*$%&|<>]+", ""))).cast("long")
            .alias("n_symbols"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            # A repeated window covers three words, less those that the next repeated window covers.
            F.aggregate(F.transform("_starts", lambda p, i: F.least(
                F.lit(3).cast("long"), F.coalesce(F.get("_starts", i + 1) - p, F.lit(3).cast("long")))),
                F.lit(0).cast("long"), lambda a, b: a + b).alias("n_repeat_words"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.length("_text") - F.length(F.replace("_text", F.lit("!"), F.lit("")))).cast("long")
            .alias("n_exclamations")))
    failed = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
              for i, condition in enumerate(RULES.values())]
    bits = failed[0]
    for bit in failed[1:]:
        bits = bits.bitwiseOR(bit)
    return measured.withColumn("failed_rules", bits)


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents failing it, and documents that only this rule removes.

    The ledger is first counted per bit pattern (at most 2^rules rows), whatever its length.
    """
    patterns = (ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy.mask)).alias("bits"))
                .agg(F.count(F.lit(1)).alias("n")))
    rules = [F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
             for i, name in enumerate(RULES) if name in policy.rules]
    return (patterns.select("bits", "n", F.inline(F.array(*rules)))
            .groupBy("rule")
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("removed_by_it_alone")))


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements and verdicts for every document: ``base_failed`` and, under the strict policy, ``kept``."""
    ledger = rule_ledger(read_table(spark, source_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), (passes(BASE) & passes(STRICT)).alias("kept"), "failed_rules")
