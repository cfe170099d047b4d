"""Quality rules kept as a ledger: each rule is evaluated once per document and stored as one bit.

The ledger holds the measurements and a bitmask of the rules that a document
fails. A policy is a named, versioned set of rules; applying one, or asking what
each of its rules removes on its own, only reads the bitmask.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.llm.tables import computed, packed, unpacked, words

SYMBOLS = r"[#*$%&|<>]"

# name: condition on the measurements under which a document fails. The position is the rule's bit; append only.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "5 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 3 and 2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "capitals": "2 * n_capitals > word_chars",
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document, under a version that results can be traced to."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base-1", ("few_words", "repeated_phrases"))
WEB_TEXT = Policy("web-text-1", tuple(RULES))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the measurements of `MEASURES` and `failed`, the bitmask of failed rules.

    Words are runs between ASCII white space. `n_repeat_words` counts the words
    inside three-word phrases that occur twice or more in the text, the first
    occurrence included; phrases are compared by 64-bit hash within one
    document. Everything is computed inside the document's own row, so nothing
    is shuffled. A null text has no words; rows stay one for one, repeated rows
    included. Input columns named like a result are replaced.
    """
    df = docs.select(packed(docs).alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    df = df.select(
        "row", "text", words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    w, n = F.col("words"), F.size("words")
    phrases = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    df = df.select(
        "row",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count("text", SYMBOLS).alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _count("text", "[A-Z]").alias("n_capitals"),
        F.when(n >= 3, phrases).otherwise(F.array().cast("array<bigint>")).alias("phrases"),
    )
    # Most texts repeat no phrase; only the others are sorted to find which positions repeat.
    repeats = F.size(F.array_distinct("phrases")) < F.size("phrases")
    placed = F.sort_array(F.transform("phrases", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("placed", F.when(repeats, placed)).drop("phrases")
    p = F.col("placed")
    twice = F.filter(p, lambda x, k: F.get(p, k - 1)["h"].eqNullSafe(x["h"]) | F.get(p, k + 1)["h"].eqNullSafe(x["h"]))
    df = df.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x["i"]))).drop("placed")
    s = F.col("starts")
    covered = F.transform(s, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(s, k + 1) - at, F.lit(3))).cast("long"))
    df = df.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0).cast("long")))
    df = df.select("row", computed(*MEASURES))
    failed = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    produced = (*MEASURES, "failed")
    return df.withColumn("failed", failed).select(*unpacked(docs, produced), *produced)


def _count(text: str, characters: str) -> Column:
    """How many characters of a text belong to a class."""
    return (F.length(text) - F.length(F.regexp_replace(text, characters, ""))).cast("long")


def passes(policy: Policy, failed: str = "failed") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(policy.mask).cast("long")) == 0


def ablations(ledger_rows: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that only it rejects.

    The ledger is first counted per bitmask, so at most 2**rules rows are
    compared. A rule that no document fails has zeros, as has an empty ledger.
    """
    spark = ledger_rows.sparkSession
    bits = spark.createDataFrame([(rule, 1 << list(RULES).index(rule)) for rule in policy.rules], "rule string, bit long")
    counts = ledger_rows.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask).cast("long")).alias("failed")).agg(F.count("*").alias("n"))
    counts = counts.select(F.explode(F.array(*[F.lit(1 << list(RULES).index(r)).cast("long") for r in policy.rules])).alias("bit"), "failed", "n")
    fails = counts.where(F.col("failed").bitwiseAND(F.col("bit")) != 0)
    totals = fails.groupBy("bit").agg(F.sum("n").alias("n_failed"), F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_only"))
    return bits.join(totals, "bit", "left").select("rule", F.coalesce("n_failed", F.lit(0)).alias("n_failed"), F.coalesce("n_only", F.lit(0)).alias("n_only"))
