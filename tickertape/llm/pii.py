"""Personal data found by labelers that vote, weighed by how reliable they prove to be.

Strict patterns find the sure spans; they always stay. Looser patterns propose
more: spelled-out e-mail addresses, phone numbers without a country code, IPv6
addresses, card numbers of other lengths or with a wrong digit. On every span three
labelers vote personal (1), not personal (-1) or nothing (0): one on its form (check digits,
group lengths), one by a gazetteer (top-level domains, card issuers, assigned
address blocks, area codes) and one on the words in front. Expectation-maximisation over
the counts of vote patterns estimates how reliable each is on each kind. A naive Bayes
classifier trained on the resulting probabilities then judges the proposals.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.llm.spans import NO_SPANS, apart, digits, let, matches, of_kind, passes_luhn, spans
from tickertape.llm.tables import computed, packed, unpacked

KINDS = ("email", "ip", "card", "phone")

# The strict patterns. Possessive repeats and the \G guard only spare backtracking; the matches are those of
# [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+ and so on, leftmost and non-overlapping.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "phone": r"(?<![0-9+(.-])\(?0?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9.-])",
}
# Characters that a text must hold for a loose pattern to be worth trying.
HINTS = {"email": r"[(\[]at[)\]]", "ip": "[0-9A-Fa-f]:[0-9A-Fa-f]", "phone": r"[0-9][)\x20.-]\x20?[0-9]"}

# Common top-level domains.
TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "it", "nl", "eu", "ch", "at", "us", "ca", "au", "jp", "example")
# Per kind, how values begin (e-mail: end) that someone can have been given: domains; address blocks open to
# hosts; card issuers' prefixes; area codes, which have no leading 0 or 1 besides the trunk prefix.
GIVEN = {
    "email": rf"(?i)[.\x20)\]](?:{'|'.join(TOP_LEVEL_DOMAINS)})$",
    "ip": r"^(?:[1-9][0-9]?|1[0-9]{2}|2[01][0-9]|22[0-3])\.|^(?i:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe80):",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[04-9]|6[0245])",
    "phone": r"^(?:\+|\(?0?[2-9])",
}
# The form that values of a kind are written in; cards are told by their check digit instead.
FORMS = {
    "email": r"^[A-Za-z0-9][A-Za-z0-9._%+-]*(?:@|\x20?[(\[]at[)\]]\x20?)[A-Za-z0-9-]{2,}",
    "ip": r"\.|[A-Fa-f].*:|:.*[A-Fa-f]",
    "phone": r"^\+|^\(|[\x20.-][0-9]{4}$",
}
_BEHIND = r"\b[^0-9A-Za-z]*(?:\w+[^0-9A-Za-z]*){0,2}$"
# Words in front that speak for a kind, and those that speak for some other number or name.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach|ask)" + _BEHIND,
    "ip": r"(?i)\b(?:ip|ipv[46]|address|host|client|from|login|user)" + _BEHIND,
    "card": r"(?i)\b(?:card|credit|debit|visa|mastercard|amex|pay|paid|charged?)" + _BEHIND,
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|reach|ring|dial)" + _BEHIND,
}
COUNTER_CUES = r"(?i)\b(?:isbn|issn|version|invoice|order|total|pages?|section|chapter|no|number|id|ref|part|serial|item|batch|tracking|hash|key)\b[^0-9A-Za-z]*$"

ROUNDS = 50
# What is assumed before the data speak: how often the labelers for form, gazetteer and words in front are right, and the
# share of all votes that this is worth, with a least number.
RIGHT, PRIOR_SHARE, PRIOR_VOTES = (0.8, 0.8, 0.95), 0.2, 20.0
# Characters of a text that are looked through for one place.
PAGE = 1000
THRESHOLD = 0.9


def _valid(span: Column) -> Column:
    """What a strict match must also satisfy."""
    n = F.length(digits(span["value"]))
    parts = F.forall(F.split(span["value"], r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3)
    small = F.forall(F.split(span["value"], r"\."), lambda p: F.right(F.concat(F.lit("000"), p), F.lit(3)).cast("int") <= 255)
    return (
        F.when(span["kind"] == "ip", parts & small)
        .when(span["kind"] == "card", n.between(16, 19) & passes_luhn(digits(span["value"])))
        .when(span["kind"] == "phone", n.between(8, 15))
        .otherwise(F.lit(True))
    )


def _proposals(docs: DataFrame, text: str) -> DataFrame:
    """`row`, `text`, the strict spans per kind (`email`, ...) and `proposed`, the loose ones apart from them."""
    df = docs.select(packed(docs).alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    t = F.col("text")
    found = [F.when(t.contains("@") if k == "email" else t.rlike("[0-9]"), matches(t, p)).otherwise(F.array().cast("array<string>")).alias(f"strict_{k}")
             for k, p in STRICT.items()]
    found += [F.when(t.rlike(HINTS[k]), matches(t, p)).otherwise(F.array().cast("array<string>")).alias(f"loose_{k}") for k, p in LOOSE.items()]
    df = df.select("row", "text", *found)
    every = [spans(t, F.col(f"strict_{k}"), p, k).alias(k) for k, p in STRICT.items()]
    loose = F.concat(*[spans(t, F.col(f"loose_{k}"), p, k) for k, p in LOOSE.items()])
    df = df.select("row", "text", computed(*every, loose.alias("loose")))
    numbers = F.filter("card", lambda s: ~_valid(s) & F.length(digits(s["value"])).between(13, 19))
    strict = [F.filter(k, _valid).alias(k) for k in KINDS]
    df = df.select("row", "text", *strict, F.concat("loose", numbers).alias("loose"))
    return df.select("row", "text", *KINDS, apart(F.col("loose"), F.concat(*KINDS)).alias("proposed"))


def _by_kind(span: Column, choices: dict[str, Column]) -> Column:
    """The choice for the kind of a span."""
    out = F
    for kind, choice in choices.items():
        out = out.when(span["kind"] == kind, choice)
    return out


def _votes(span: Column) -> list[Column]:
    """The labelers: form, gazetteer, words in front."""
    vote = lambda holds: F.when(holds, 1).otherwise(-1)
    form = {k: vote(span["value"].rlike(p)) for k, p in FORMS.items()} | {"card": vote(passes_luhn(digits(span["value"])))}
    cue = _by_kind(span, {k: span["before"].rlike(p) for k, p in CUES.items()})
    return [
        _by_kind(span, form),
        _by_kind(span, {k: vote(span["value"].rlike(p)) for k, p in GIVEN.items()}),
        F.when(span["before"].rlike(COUNTER_CUES), -1).when(cue, 1).otherwise(0),
    ]


def _features(span: Column) -> list[Column]:
    """A few coarse values each, so that all combinations can be counted: what the labelers go by, and the number of digits."""
    named = [F.concat_ws(":", span["kind"], F.lit(name), vote) for name, vote in zip(("form", "given", "cue"), _votes(span), strict=True)]
    return [span["kind"], *named, F.concat_ws(":", span["kind"], F.lit("digits"), F.least(F.floor(F.length(digits(span["value"])) / 3), F.lit(6)))]


def expectation_maximisation(counts: dict[tuple[int, ...], float], rounds: int = ROUNDS) -> dict[tuple[int, ...], float]:
    """The probability of each vote pattern to be personal data.

    The model holds, per class and labeler, how often its votes are 1 rather than -1; a
    labeler that does not vote says nothing. `RIGHT` holds what they start from.
    """
    if not counts:
        return {}
    prior = [[1 - r for r in RIGHT], list(RIGHT)]
    share, yes, worth = 0.5, [list(p) for p in prior], max(PRIOR_VOTES, PRIOR_SHARE * sum(counts.values()))
    belief: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in counts:
            odds = math.log(share / (1 - share))
            for j, v in enumerate(votes):
                if v:
                    odds += math.log(yes[1][j] / yes[0][j]) if v > 0 else math.log((1 - yes[1][j]) / (1 - yes[0][j]))
            belief[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        weight = lambda votes, k: counts[votes] * (belief[votes] if k else 1 - belief[votes])
        share = (sum(weight(v, 1) for v in sorted(counts)) + 1) / (sum(counts.values()) + 2)
        for k in (0, 1):
            for j in range(len(RIGHT)):
                cast = [v for v in sorted(counts) if v[j]]
                yes[k][j] = (sum(weight(v, k) for v in cast if v[j] > 0) + worth * prior[k][j]) / (sum(weight(v, k) for v in cast) + worth)
    return belief


def train(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """Log-odds per feature value, from all strict spans and proposals of the documents.

    Spans are counted per combination of kind, votes and features by Spark. There are
    at most a few thousand combinations, whatever the input, so the counts fit
    on one machine. Without any span the model is empty.
    """
    df = _proposals(docs, text)
    one = lambda s: F.struct(s["kind"].alias("kind"), F.array(*_votes(s)).alias("votes"), F.array(*_features(s)).alias("features"))
    seen = F.transform(F.concat(*KINDS, "proposed"), one)
    rows = df.select(F.explode(seen).alias("s")).groupBy("s.kind", "s.votes", "s.features").agg(F.count("*").alias("n")).collect()
    model: dict[str, float] = {}
    for kind in KINDS:
        own = [r for r in rows if r["kind"] == kind]
        counts: dict[tuple[int, ...], float] = defaultdict(float)
        for r in own:
            counts[tuple(r["votes"])] += r["n"]
        belief = expectation_maximisation(counts)
        yes, no, total = defaultdict(lambda: 1.0), defaultdict(lambda: 1.0), [2.0, 2.0]
        for r in own:
            p = belief[tuple(r["votes"])]
            total[0] += r["n"] * (1 - p)
            total[1] += r["n"] * p
            for f in r["features"][1:]:
                yes[f] += r["n"] * p
                no[f] += r["n"] * (1 - p)
        model |= {f: math.log(yes[f] / total[1]) - math.log(no[f] / total[0]) for f in sorted(yes)}
        if own:
            model[kind] = math.log(total[1] / total[0])
    return model


def find(docs: DataFrame, model: dict[str, float] | None = None, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """`docs` with `base` and `pii`: the strict spans, and those plus the proposals that the classifier accepts.

    Spans are ordered by kind as in `KINDS`, then by start; those of different
    kinds may overlap. Without a `model` one is trained on the same documents.
    Null and empty texts have no spans; rows stay one for one. Input columns
    named like a result are replaced.
    """
    model = train(docs, text) if model is None else model
    df = _proposals(docs, text).drop("text")
    if model:
        weights = F.create_map(*[F.lit(x) for pair in model.items() for x in pair])
        needed = math.log(threshold / (1 - threshold))
        odds = lambda s: F.aggregate(F.array(*_features(s)), F.lit(0.0), lambda a, f: a + F.coalesce(F.try_element_at(weights, f), F.lit(0.0)))
        accepted = F.filter("proposed", lambda s: odds(s) >= needed)
    else:
        accepted = F.array().cast(NO_SPANS)
    df = df.select("row", *KINDS, accepted.alias("accepted"))
    by_start = lambda both: F.array_sort(both, lambda a, b: a["start"] - b["start"])
    every = F.concat(*[by_start(F.concat(F.col(k), of_kind(F.col("accepted"), k))) for k in KINDS])
    df = df.select("row", computed(F.concat(*KINDS).alias("base"), every.alias("pii")))
    return df.select(*unpacked(docs, ("base", "pii")), "base", "pii")


def redacted(text: Column, found: Column) -> Column:
    """`text` with each span replaced by `<KIND>`; of overlapping spans the first to start, and then the longest, counts."""
    order = F.array_sort(found, lambda a, b: F.when(a["start"] == b["start"], b["end"] - a["end"]).otherwise(a["start"] - b["start"]))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(pages: Column) -> Column:
        # Looking for a place in a long string starts at its beginning; so pieces are taken from the pages they lie on.
        def piece(start: Column, end: Column) -> Column:
            first, last = (F.floor(x / PAGE).cast("int") for x in (start, end))
            return F.substring(F.array_join(F.slice(pages, first + 1, last - first + 1), ""), start - first * PAGE + 1, end - start)

        def step(acc: Column, s: Column) -> Column:
            parts = F.concat(acc["parts"], F.array(piece(acc["at"], s["start"]), F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))))
            free = s["start"] >= acc["at"]
            return F.struct(F.when(free, s["end"]).otherwise(acc["at"]).alias("at"), F.when(free, parts).otherwise(acc["parts"]).alias("parts"))

        return F.aggregate(order, nothing, step, lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))

    return F.when(F.size(found) > 0, let(matches(text, f"(?s).{{1,{PAGE}}}"), cut)).otherwise(text)
