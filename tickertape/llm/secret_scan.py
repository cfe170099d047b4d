"""Secrets in text: fixed patterns, and strings that look random to a pair of character Markov models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.llm.spans import NO_SPANS, apart, matches, spans
from tickertape.llm.tables import computed, packed, unpacked

# Kinds in order; "random" is what the models add.
KINDS = ("assign", "access", "hex", "random")
PATTERNS = {
    "assign": r"""(?:[Pp][Aa][Ss][Ss][Ww](?:[Oo][Rr])?[Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{16,}+",
    "hex": "[0-9a-f]{24,}+",
    # Long runs, with or without digits; what the models judge.
    "random": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+",
}
LEAST_ASSIGNED = 6
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])(?:[0-9]{10,}+|[A-Za-z0-9][A-Za-z0-9_-]{9,14}+)(?![A-Za-z0-9+/_=-])"
# Words with up to two digits, numbers, and words that end in a number.
ORDINARY = r"^[^0-9]*+(?:[0-9][^0-9]*+){0,2}$|^[A-Za-z_-]*+[0-9_-]++$"

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Place 0 stands for every other character.
STATES = len(ALPHABET) + 1
# Weight, in pairs, of the overall frequencies within each first character's row.
PRIOR = 10.0


def _patterns(docs: DataFrame, text: str) -> DataFrame:
    """`row`, `text` and the spans of each pattern, under its kind."""
    df = docs.select(packed(docs).alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    t = F.col("text")
    df = df.select("row", "text", *[matches(t, p).alias(k) for k, p in PATTERNS.items()])
    df = df.select("row", "text", *[spans(t, F.col(k), p, k).alias(k) for k, p in PATTERNS.items()])
    return df.withColumn("assign", F.filter("assign", lambda s: F.length(_assigned(s["value"])) >= LEAST_ASSIGNED))


def _assigned(value: Column) -> Column:
    return F.regexp_extract(value, r"""[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$""", 1)


def _steps(string: Column) -> Column:
    """Each pair of neighbouring characters as one number."""
    at = F.transform(F.split(string, ""), lambda c: F.call_function("instr", F.lit(ALPHABET), c))
    return F.zip_with(F.slice(at, 1, F.size(at) - 1), F.slice(at, 2, F.size(at)), lambda a, b: a * STATES + b)


def labelled_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Labelled strings (value, random) out of the documents themselves.

    Random strings are the values that the fixed patterns find; ordinary ones
    are words and identifiers of 10 to 15 characters, and numbers of 10 digits or more. Longer ones are what the models
    judge, and a random key among them would teach its own pairs as ordinary.
    """
    df = _patterns(docs, text)
    values = F.concat(F.transform("assign", lambda s: _assigned(s["value"])), F.transform("access", lambda s: s["value"]), F.transform("hex", lambda s: s["value"]))
    secret = df.select(F.explode(F.filter(values, lambda v: F.length(v) >= 16)).alias("value"), F.lit(True).alias("random"))
    plain = docs.select(F.explode(F.regexp_extract_all(F.coalesce(F.col(f"`{text}`"), F.lit("")), F.lit(IDENTIFIER), F.lit(0))).alias("value"))
    plain = plain.where(F.col("value").rlike(ORDINARY)).select("value", F.lit(False).alias("random"))
    return secret.unionByName(plain)


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios (random over ordinary) of every pair of neighbouring characters.

    `samples` has (value string, random boolean). Pairs are counted by Spark;
    there are at most 68 * 68 of them per label. A rare first character borrows from
    how often each second one occurs at all. A label without samples has a uniform model.
    """
    steps = samples.where(F.length("value") > 1).groupBy("value", "random").agg(F.count("*").alias("n"))
    steps = steps.select("random", "n", F.explode(_steps(F.col("value"))).alias("step")).groupBy("random", "step").agg(F.sum("n").alias("n"))
    counts = {True: np.zeros((STATES, STATES)), False: np.zeros((STATES, STATES))}
    for r in steps.collect():
        counts[r["random"]].flat[r["step"]] = r["n"]

    def likelihoods(n: np.ndarray) -> np.ndarray:
        overall = (n.sum(axis=0) + 1) / (n.sum() + STATES)
        return np.log((n + PRIOR * overall) / (n.sum(axis=1, keepdims=True) + PRIOR))

    return (likelihoods(counts[True]) - likelihoods(counts[False])).ravel().tolist()


def likelihood_ratio(value: Column, ratios: list[float]) -> Column:
    """The mean log-likelihood ratio per pair of characters; 0 for a string of one character or none."""
    table = F.split(F.lit(" ".join(f"{r:.6f}" for r in ratios)), " ").cast("array<double>")
    total = F.aggregate(_steps(value), F.lit(0.0), lambda a, s: a + F.get(table, s))
    return F.when(F.length(value) > 1, total / (F.length(value) - 1)).otherwise(F.lit(0.0))


def fit(samples: DataFrame) -> tuple[list[float], float]:
    """The ratios of `train` on four fifths of the values, and the threshold that tells the others apart best.

    The threshold has the least sum of two shares: random values below it and
    ordinary ones that reach it; of equal ones it is the lowest, but at least 0, where a string is as likely ordinary as random. It is 0 if either kind is missing among the held-out values.
    """
    part = F.pmod(F.xxhash64("value"), F.lit(5))
    ratios = train(samples.where(part > 0))
    held = samples.where(part == 0).distinct().select("random", F.round(likelihood_ratio(F.col("value"), ratios), 2).alias("ratio"))
    counts = held.groupBy("random", "ratio").agg(F.count("*").alias("n")).collect()
    ratio, n, random = (np.array([r[c] for r in counts]) for c in ("ratio", "n", "random"))
    if len(set(random.tolist())) < 2:
        return ratios, 0.0
    wrong = lambda t: n[random & (ratio < t)].sum() / n[random].sum() + n[~random & (ratio >= t)].sum() / n[~random].sum()
    return ratios, max(0.0, float(min(sorted({*ratio.tolist(), *(ratio + 0.01).tolist()}), key=wrong)))


def find(docs: DataFrame, ratios: list[float] | None = None, text: str = "text", threshold: float | None = None) -> DataFrame:
    """`docs` with `base` and `secrets`: the spans of the fixed patterns, and those plus the random-looking strings.

    A string of 16 or more letters, digits and `+/_=-` counts as random if its mean log-likelihood ratio reaches `threshold` and it overlaps no
    fixed span. Spans are ordered by start, then by kind as in `KINDS`. Without
    `ratios` the models are trained, and the threshold is set, on samples from the same
    documents; with `ratios` the threshold is 0 unless given. Null and
    empty texts have no spans; rows stay one for one. Input columns named like a
    result are replaced.
    """
    ratios, fitted = fit(labelled_samples(docs, text)) if ratios is None else (ratios, 0.0)
    threshold = fitted if threshold is None else threshold
    df = _patterns(docs, text).select("row", F.concat("assign", "access", "hex").alias("base"), "random")
    random = F.filter(apart(F.col("random"), F.col("base")), lambda s: likelihood_ratio(s["value"], ratios) >= threshold)
    order = F.array(*[F.lit(k) for k in KINDS])
    by_start = lambda found: F.array_sort(found, lambda a, b: F.when(a["start"] == b["start"], F.array_position(order, a["kind"]) - F.array_position(order, b["kind"])).otherwise(a["start"] - b["start"]).cast("int"))
    df = df.select("row", "base", F.when(F.size("random") > 0, random).otherwise(F.array().cast(NO_SPANS)).alias("random"))
    df = df.select("row", computed(by_start(F.col("base")).alias("base"), by_start(F.concat("base", "random")).alias("secrets")))
    return df.select(*unpacked(docs, ("base", "secrets")), "base", "secrets")
