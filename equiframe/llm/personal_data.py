"""Personal data in texts: exact patterns, and further spans on which weak labelers agree.

Exact patterns give the base spans: e-mail and IP addresses, payment cards and international phone numbers. Looser patterns
give candidates such as a number without its country code or an address written with "(at)". Three labelers vote on every
span: its shape, a gazetteer, and the words before it. How reliable each labeler is comes from expectation-maximisation over
the counts of all vote patterns in the corpus, with the base spans as known cases; a span classifier trained on the resulting
probabilities decides on the candidates. Everything runs as built-in SQL functions on single rows; the only shuffle is that of
vote pattern counts, at most a few hundred rows whatever the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equiframe.llm.shared import read_table

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("shape", "gazetteer", "context")
ACCEPT = 0.9                # probability from which a candidate counts as personal data
ROUNDS = 30                 # rounds of expectation-maximisation

# The quantifiers never give back what they took, so long runs of one kind of character take linear time.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@(?=[A-Za-z0-9-]++\.[A-Za-z0-9-])"
         r"[A-Za-z0-9.-]*?(?=\.(?![A-Za-z0-9-])|[^A-Za-z0-9.-]|\z)")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# What stands between runs of digits with single spaces or hyphens: such runs are the card candidates.
BETWEEN_CARDS = r"[^0-9]{2,}+|[^0-9 -]|\A[^0-9]|[^0-9]\z"

# Looser patterns of the candidates.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?(?:\(at\)|\[at\]|\{at\}) ?[A-Za-z0-9-]{1,63}+"
             r" ?(?:\.|\(dot\)|\[dot\]|\{dot\}) ?[A-Za-z]{2,24}+",
    "phone": r"(?<![0-9+.-])(?:\([0-9]{2,4}\)|0[0-9]{1,4}|[0-9]{3})[ ./-][0-9]{3,4}[ .-][0-9]{3,5}(?![0-9.-])",
}
# Words before a span that name its kind, in the four languages of the corpus, and common ends of host names.
CUES = {
    "email": r"(?i)(?:e-?mail|mail|contact|contacto|kontakt|write to|correo|courriel)[^\n]{0,12}$",
    "phone": r"(?i)(?:phone|tel|telefon|t[eé]l[eé]phone|tel[eé]fono|call|fax|mobile|mobil|handy|m[oó]vil)[^\n]{0,12}$",
    "card": r"(?i)(?:card|visa|mastercard|amex|karte|carte|tarjeta)[^\n]{0,12}$",
    "ip": r"(?i)(?:\bip\b|host|server|address|adresse|direcci[oó]n)[^\n]{0,12}$",
}
HOST_ENDS = "com|org|net|edu|gov|info|io|de|fr|es|uk|eu|ch|at|it|nl"
CONTEXT = 32                # characters before a span that its labeler reads


def _spans(text: Column, gaps: Column, found: Column, valid) -> Column:
    """Spans (start, end, value) of the found strings that are valid, from the strings between them."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(F.coalesce(part["gap"], F.lit("")))
        value = F.coalesce(part["found"], F.lit(""))
        end = begin + F.length(value)
        span = F.struct(begin.alias("start"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("at"), F.when((value != "") & valid(value), F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    parts = F.arrays_zip(gaps.alias("gap"), found.alias("found"))
    return F.aggregate(parts, start, step, lambda state: state["spans"])


def _matches(text: Column, pattern: str, valid=lambda value: F.lit(True)) -> Column:
    """Spans of all matches from left to right that are valid."""
    return _spans(text, F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), valid)


def _small_part(part: Column) -> Column:
    """Whether a number without a sign is at most 255."""
    digits = F.ltrim(part, F.lit("0"))
    return (F.length(digits) <= 3) & (F.lpad(digits, 3, "0") <= "255")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _card(value: Column) -> Column:
    return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))


def base_spans(text: Column) -> dict[str, Column]:
    """Exact spans per kind: leftmost matches that do not overlap, without those that fail their kind's test."""
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    between = F.concat(F.array(F.lit("")), F.regexp_extract_all(text, F.lit(BETWEEN_CARDS), F.lit(0)))
    return {
        "email": F.when(F.contains(text, F.lit("@")), _matches(text, EMAIL)).otherwise(none),
        "ip": F.when(text.rlike(r"[0-9]\.[0-9]"),
                     _matches(text, IP, lambda v: F.forall(F.split(v, r"\."), _small_part))).otherwise(none),
        "card": F.when(text.rlike(r"[0-9][ -]?[0-9]"),
                       _spans(text, between, F.split(text, BETWEEN_CARDS, -1), _card)).otherwise(none),
        "phone": F.when(F.contains(text, F.lit("+")),
                        _matches(text, PHONE, lambda v: F.length(_digits(v)).between(9, 15))).otherwise(none),
    }


def _voted(text: Column, kind: str, spans: Column, base: bool) -> Column:
    """Spans with the votes of the three labelers (1 for, 0 against)."""
    def votes(span: Column) -> Column:
        value = span["value"]
        before = F.substring(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)),
                             F.least(span["start"], F.lit(CONTEXT)))
        size = F.length(_digits(value))
        shape, known = {
            "email": (F.length(value) <= 100, value.rlike(rf"(?i)(?:{HOST_ENDS})$")),
            "ip": (~value.rlike(r"(?:^|\.)0[0-9]"), ~value.rlike(r"^(?:0|127|255)\.")),
            "card": (size == 16, value.rlike("^[3-6]")),
            "phone": (size.between(9, 13), value.rlike(r"^(?:\+[1-9]|\([2-9]|0[1-9])")),
        }[kind]
        return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        F.lit(base).alias("base"), shape.cast("int").alias("shape"), known.cast("int").alias("gazetteer"),
                        before.rlike(CUES[kind]).cast("int").alias("context"))

    return F.transform(spans, votes)


def _all_spans(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``key`` and per row the voted base spans and candidates, in order of kind and start."""
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), body.alias("text"))
    base = base_spans(F.col("text"))
    rows = rows.select("*", *[base[k].alias(f"_{k}") for k in KINDS])
    loose = {"email": F.when(F.col("text").rlike(r"(?i)[(\[{]at[)\]}]"), _matches(F.col("text"), LOOSE["email"])),
             "phone": F.when(F.col("text").rlike(r"[0-9][ .-][0-9]{3}"), _matches(F.col("text"), LOOSE["phone"]))}
    rows = rows.select("*", *[column.alias(f"_loose_{k}") for k, column in loose.items()])

    def clear(span: Column) -> Column:
        """Whether no base span of any kind overlaps a candidate."""
        return ~F.exists(F.concat(*[f"_{k}" for k in KINDS]), lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

    return rows.select(
        "key",
        F.concat(*[_voted(F.col("text"), k, F.col(f"_{k}"), True) for k in KINDS]).alias("base"),
        F.concat(*[F.coalesce(_voted(F.col("text"), k, F.filter(f"_loose_{k}", clear), False), F.array())
                   for k in loose]).alias("candidates"))


@dataclass(frozen=True)
class SpanClassifier:
    """Which vote patterns (kind and votes) mark a candidate as personal data."""

    accepted: frozenset[tuple]

    def accepts(self, span: Column) -> Column:
        chosen = [F.concat_ws(":", F.lit(p[0]), *[F.lit(str(v)) for v in p[1:]]) for p in sorted(self.accepted)]
        if not chosen:
            return F.lit(False)
        return F.concat_ws(":", span["kind"], *[span[name].cast("string") for name in LABELERS]).isin(*chosen)


def learn_reliabilities(patterns: list[dict]) -> tuple[SpanClassifier, dict[str, list[tuple[float, float]]]]:
    """Expectation-maximisation over counted vote patterns (kind, base, votes, n).

    Per kind, a labeler says yes with one probability on true spans and with another on false ones; base spans are true.
    Counts are smoothed, so rare kinds keep cautious estimates. The classifier is the same log-odds sum with the final
    estimates; returned with them, per kind and labeler.
    """
    accepted, reliabilities = set(), {}
    for kind in KINDS:
        rows = [p for p in patterns if p["kind"] == kind]
        truth = [1.0 if p["base"] else (1 + sum(p[name] for name in LABELERS)) / (len(LABELERS) + 2) for p in rows]
        rates, share = [(0.8, 0.2)] * len(LABELERS), 0.5
        for _ in range(ROUNDS):
            yes = sum(t * p["n"] for t, p in zip(truth, rows))
            no = sum((1 - t) * p["n"] for t, p in zip(truth, rows))
            rates = [((sum(t * p["n"] * p[name] for t, p in zip(truth, rows)) + 8) / (yes + 10),
                      (sum((1 - t) * p["n"] * p[name] for t, p in zip(truth, rows)) + 2) / (no + 10)) for name in LABELERS]
            open_rows = [(t, p["n"]) for t, p in zip(truth, rows) if not p["base"]]
            share = (sum(t * n for t, n in open_rows) + 1) / (sum(n for _, n in open_rows) + 2)
            truth = [1.0 if p["base"] else _probability([p[name] for name in LABELERS], rates, share) for p in rows]
        reliabilities[kind] = rates
        # No candidate is accepted against the context: without a cue, a number is only a number.
        accepted |= {(kind, *[p[name] for name in LABELERS]) for t, p in zip(truth, rows)
                     if not p["base"] and t >= ACCEPT and (p["context"] or kind == "email")}
    return SpanClassifier(frozenset(accepted)), reliabilities


def _probability(votes: list[int], rates: list[tuple[float, float]], share: float) -> float:
    true, false = share, 1 - share
    for vote, (on_true, on_false) in zip(votes, rates):
        true *= on_true if vote else 1 - on_true
        false *= on_false if vote else 1 - on_false
    return true / (true + false)


def find_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, the exact ``base`` spans and the accepted ``added`` spans of every row.

    Spans have kind, start and end (characters, end exclusive), by kind and start. A missing or empty text has none.
    Repeated rows are each searched. Only ``key`` of the input columns is returned.
    """
    rows = _all_spans(docs, text, key)
    counted = (rows.select(F.explode(F.concat("base", "candidates")).alias("span")).select("span.*")
               .groupBy("kind", "base", *LABELERS).agg(F.count(F.lit(1)).alias("n")))
    # At most 4 kinds x 2 x 2^3 rows.
    classifier, _ = learn_reliabilities([r.asDict() for r in counted.collect()])
    return rows.select(F.col("key").alias(key), "base", F.filter("candidates", classifier.accepts).alias("added"))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def _in_order(*arrays: str) -> Column:
    """All spans by kind as listed in ``KINDS``, then start."""
    rank = F.create_map(*[part for i, k in enumerate(KINDS) for part in (F.lit(k), F.lit(i))])
    keyed = F.transform(F.concat(*arrays), lambda s: F.struct(
        rank[s["kind"]].alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.sort_array(keyed)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every found span replaced by its kind in brackets, all other columns unchanged.

    Rows are rewritten in place, so repeated and missing keys do not matter; a missing text stays missing.
    """
    columns = docs.columns
    held = docs.select(F.struct(*columns).alias("row"), F.col(text).alias("text"))
    found = find_personal_data(held, "text", "row")
    body = F.col(f"row.{text}")
    spans = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        piece = F.concat(F.substring(body, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0))),
                         F.when(s["start"] >= state["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise(""))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.array_append(state["parts"], piece).alias("parts"))

    clean = F.aggregate(spans, start, step, lambda state: F.concat(
        F.concat_ws("", state["parts"]), F.substring(body, state["at"] + 1, F.length(body))))
    clean = F.when(F.size(spans) > 0, clean).otherwise(body)
    return found.select(*[clean.alias(c) if c == text else F.col("row").getField(c).alias(c) for c in columns])


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of exact spans per kind, their digest, and all spans of every document."""
    found = find_personal_data(read_table(spark, source_dir, "documents"))
    kinds = F.col("base.kind")
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        _listed(_in_order("base", "added")).alias("spans"))
