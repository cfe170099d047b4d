"""Lexicon sentiment: one case per rule, and a plain-Python scorer over real rows."""

from __future__ import annotations

import math

import pytest

from tickertape.functions.text import scoring_text
from tickertape.operators import sentiment
from tickertape.sources.tables import read_table

LEXICON = [("good", 2.0), ("bad", -2.0), ("great", 3.0), ("isn't", -0.5)]
MODIFIERS = [
    ("very", "booster", 0.293), ("slightly", "dampener", -0.293), ("not", "negator", -0.74),
    ("never", "negator", -0.74), ("but", "contrast", 1.5),
]


def compound(s: float) -> float:
    return round(s / math.sqrt(s * s + 15), 4)


def python_score(text: str, lexicon: dict, modifiers: dict) -> float:
    """The scoring rules written directly in Python, for comparison."""
    text = text.strip()
    raw = text.split()

    def strip(token):
        def keep(c):
            return c.isalpha() or c.isnumeric() or c == "'"

        start, end = 0, len(token)
        while start < end and not keep(token[start]):
            start += 1
        while end > start and not keep(token[end - 1]):
            end -= 1
        return token[start:end]

    stripped = [strip(t) for t in raw]
    lowered = [t.lower() for t in stripped]
    mixed = any(c.isupper() for c in text) and any(c.islower() for c in text)
    contrast = next((i for i, w in enumerate(lowered) if modifiers.get(w, ("",))[0] == "contrast"), None)
    total, found = 0.0, False
    for i, w in enumerate(lowered):
        if w not in lexicon:
            continue
        found = True
        v = lexicon[w]
        token = stripped[i]
        if mixed and any(c.isupper() for c in token) and not any(c.islower() for c in token):
            v = v + 0.733 if v > 0 else v - 0.733
        for k, scale in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - k < 0:
                continue
            kind, weight = modifiers.get(lowered[i - k], ("", 0.0))
            if kind in ("booster", "dampener"):
                v += -weight * scale if v < 0 else weight * scale
            if kind == "negator":
                v *= weight
        if contrast is not None:
            v *= 0.5 if i < contrast else (modifiers[lowered[contrast]][1] if i > contrast else 1.0)
        total += v
    if not found:
        return 0.0
    bangs = min(text.count("!"), 4)
    if total > 0:
        total += 0.292 * bangs
    elif total < 0:
        total -= 0.292 * bangs
    return compound(total)


@pytest.fixture()
def scorer(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double")
    mods = spark.createDataFrame(MODIFIERS, "token string, kind string, weight double")
    return sentiment.Lexicon(lex, mods)


CASES = [
    ("good", compound(2.0)),
    ("very good", compound(2.293)),
    ("very very good", compound(2.0 + 0.293 + 0.293 * 0.95)),
    ("slightly bad", compound(-2.0 + 0.293)),
    ("not good", compound(-1.48)),
    ("very not good", compound((2.0 * -0.74) - 0.293 * 0.95)),
    ("GOOD news", compound(2.733)),
    ("GOOD NEWS", compound(2.0)),
    ("good but bad", compound(1.0 - 3.0)),
    ("good!!", compound(2.0 + 0.584)),
    ("good!!!!!!", compound(2.0 + 4 * 0.292)),
    ("bad!", compound(-2.292)),
    ("(Great), “good”", compound(5.0)),
    ("it isn't", compound(-0.5)),
    ("nothing here!", 0.0),
    ("", 0.0),
]


@pytest.mark.parametrize("text, expected", CASES)
def test_rules(spark, scorer, text, expected):
    df = spark.createDataFrame([(text,)], "text string")
    assert scorer.score(df).first().sentiment == pytest.approx(expected, abs=1e-9)


def test_matches_python_on_articles(spark, sf001):
    articles = read_table(spark, sf001, "articles")
    lexicon = read_table(spark, sf001, "lexicon")
    mods = read_table(spark, sf001, "word_modifiers")
    scored = sentiment.score_article_sentiment(articles, lexicon, mods).collect()
    lex = {r.token.lower(): r.valence for r in lexicon.collect()}
    mod = {r.token.lower(): (r.kind, r.weight) for r in mods.collect()}
    assert scored
    bad = [(r.article_id, r.sentiment, python_score(r.text, lex, mod)) for r in scored
           if abs(r.sentiment - python_score(r.text, lex, mod)) > 1e-4]
    assert not bad, bad[:5]


def test_labels(spark):
    df = spark.createDataFrame([(1, 0.2), (2, -0.1), (3, 0.0), (4, None)], "article_id bigint, sentiment double")
    got = {r.article_id: r.sentiment_label for r in sentiment.sentiment_label(df).collect()}
    assert got == {1: "Positive", 2: "Negative", 3: "Neutral", 4: "Neutral"}


def test_scores_do_not_depend_on_the_size_of_the_lexicon(spark, sf001):
    """30,000 made-up words that no text holds change nothing."""
    articles = read_table(spark, sf001, "articles")
    lex, mods = read_table(spark, sf001, "lexicon"), read_table(spark, sf001, "word_modifiers")
    texts = articles.where("published_at IS NOT NULL").select(
        "id", scoring_text(articles["title"], articles["summary"]).alias("text")
    )
    extra = spark.createDataFrame([(-1, text) for text, _ in CASES] + [(-2, None)], "id bigint, text string")
    texts = texts.unionByName(extra)
    more = lex.unionByName(spark.range(30_000).selectExpr("concat('unheardof', id) AS token", "1.5D AS valence"))
    a = sorted((r.id, r.text or "", r.sentiment) for r in sentiment.Lexicon(lex, mods).score(texts).collect())
    b = sorted((r.id, r.text or "", r.sentiment) for r in sentiment.Lexicon(more, mods).score(texts).collect())
    assert a == b
