"""Lexicon sentiment of tagged articles, after the rule-based scorer of Hutto
and Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment Analysis of
Social Media Text" (ICWSM 2014).

The scored text is title and summary joined by a space, ends trimmed. It is
split on white space; each token has leading and trailing characters other
than letters, digits and apostrophes stripped and is looked up lower-cased.

For a lexicon word with valence v (in token order i):

* capitals: when the text mixes upper and lower case, an all-capital word
  gains 0.733 in magnitude;
* for k = 1, 2, 3 tokens back, in that order: a booster or dampener adds its
  weight times 1, 0.95 or 0.9 to v's magnitude, then a negator multiplies v
  by its weight (-0.74);
* contrast: words before the first "but" count half, words after it count
  the contrast weight (1.5);

s is the sum; when s is not 0 it gains 0.292 in magnitude per "!" (at most
4); the score is s / sqrt(s^2 + 15), rounded to 4 decimals, and 0 when the
text holds no lexicon word.

Design. The lexicon and modifier tables are joined to the words of each text
by equality, whatever their size. Only the words found, with their positions,
are regrouped per text; the texts themselves stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import WHITESPACE_RUN, scoring_text
from ..sources.tables import require_columns
from .returns import tagged_articles, ticker_items

# Rule constants of the scorer.
ALL_CAPS_GAIN = 0.733
DISTANCE_SCALES = (1.0, 0.95, 0.9)
BEFORE_CONTRAST = 0.5
EXCLAMATION_GAIN = 0.292
MAX_EXCLAMATIONS = 4
NORMALIZATION_ALPHA = 15.0

_EDGE_NON_WORD = r"^[^\p{L}\p{N}']+|[^\p{L}\p{N}']+$"


def distinct_words(text: Column) -> Column:
    """The distinct tokens of a text as the scorer looks them up: stripped and in lower case, none empty."""
    stripped = F.transform(F.split(text, WHITESPACE_RUN), lambda w: F.lower(F.regexp_replace(w, _EDGE_NON_WORD, "")))
    return F.array_distinct(F.array_remove(stripped, ""))


def _compound(total, has_words, bangs):
    emphasis = bangs * EXCLAMATION_GAIN
    s = F.when(total > 0, total + emphasis).when(total < 0, total - emphasis).otherwise(total)
    return F.when(has_words, F.round(s / F.sqrt(s * s + NORMALIZATION_ALPHA), 4)).otherwise(F.lit(0.0))


def _context_value(word, before, mixed, contrast):
    """One lexicon word's value. `before` holds the last few lexicon and modifier words ahead of it, by position."""
    scales = F.array(*[F.lit(x) for x in DISTANCE_SCALES])
    valence, pos = word["valence"], word["pos"]
    v = F.when(mixed & word["all_caps"], F.when(valence > 0, valence + ALL_CAPS_GAIN).otherwise(valence - ALL_CAPS_GAIN)).otherwise(valence)

    def context_step(acc, k):
        prev = F.get(F.filter(before, lambda w: w["pos"] == pos - k), 0)
        degree = F.coalesce(prev["degree"], F.lit(0.0)) * F.element_at(scales, k)
        boosted = acc + F.when(acc < 0, -degree).otherwise(degree)
        return boosted * F.coalesce(prev["negator"], F.lit(1.0))

    v = F.aggregate(F.sequence(F.lit(1), F.lit(len(DISTANCE_SCALES))), v, context_step)
    position = F.when(pos < contrast["pos"], F.lit(BEFORE_CONTRAST)).when(pos > contrast["pos"], contrast["weight"]).otherwise(F.lit(1.0))
    return v * position


class Lexicon:
    """Valences and word modifiers.

    The lexicon stays a table of any size: the tokens of each text are joined
    to it by equality, and only lexicon and modifier words are regrouped per text.
    Without a key texts are told apart by their hash, so equal texts are scored once.
    """

    def __init__(self, lexicon: DataFrame, modifiers: DataFrame):
        entries = lexicon.where(F.col("token").isNotNull() & F.col("valence").isNotNull()).select(
            F.lower("token").alias("token"), F.lit("valence").alias("kind"), F.col("valence").alias("weight")
        ).unionByName(
            modifiers.where(F.col("token").isNotNull()).select(F.lower("token").alias("token"), "kind", "weight")
        )
        field_of = {"valence": "valence", "booster": "degree", "dampener": "degree", "negator": "negator", "contrast": "contrast"}
        self.table = entries.groupBy("token").agg(
            *[
                F.first(F.when(F.col("kind").isin(*[k for k, v in field_of.items() if v == f]), F.col("weight")), ignorenulls=True).alias(f)
                for f in ("valence", "degree", "negator", "contrast")
            ]
        )

    def score(self, df: DataFrame, text_col: str | Column = "text", out_col: str = "sentiment", key_col: str | None = None) -> DataFrame:
        """`df` with `out_col`: the sentiment in [-1, 1] of `text_col`.

        A unique `key_col` spreads the rows evenly, also those of a text that very many share. A text given as an
        expression is not sent along with its row.
        """
        text = F.col(text_col) if isinstance(text_col, str) else text_col
        keyed = df.withColumn("_row", F.col(key_col) if key_col else F.md5(text)).withColumn(
            "_mixed", text.rlike(r"\p{Lu}") & text.rlike(r"\p{Ll}")
        ).withColumn(
            "_bangs", F.least(F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))), F.lit(MAX_EXCLAMATIONS))
        )
        tokens = keyed.select(
            "_row", "_mixed", F.posexplode(F.split(text, WHITESPACE_RUN)).alias("pos", "raw")
        ).withColumn("stripped", F.regexp_replace("raw", _EDGE_NON_WORD, ""))
        annotated = tokens.join(self.table, F.lower(F.col("stripped")) == self.table["token"]).select(
            "_row", "_mixed", "pos", "valence", "degree", "negator", "contrast",
            (F.col("stripped").rlike(r"\p{Lu}") & ~F.col("stripped").rlike(r"\p{Ll}")).alias("all_caps"),
        )
        # A word's context lies at most three places back in the sorted words, so each text takes one pass.
        per_text = annotated.groupBy("_row").agg(
            F.first("_mixed").alias("_mixed"),
            F.array_sort(F.collect_set(F.struct("pos", "valence", "degree", "negator", "all_caps"))).alias("words"),
            F.min(F.when(F.col("contrast").isNotNull(), F.struct("pos", F.col("contrast").alias("weight")))).alias("_contrast"),
            F.bool_or(F.col("valence").isNotNull()).alias("_has"),
        )
        reach = len(DISTANCE_SCALES)

        def value(w, i):
            before = F.slice("words", F.greatest(i - reach, F.lit(0)) + 1, F.least(i, F.lit(reach)))
            return F.when(w["valence"].isNull(), 0.0).otherwise(_context_value(w, before, F.col("_mixed"), F.col("_contrast")))

        totals = per_text.select(
            "_row", "_has", F.aggregate(F.transform("words", value), F.lit(0.0), lambda acc, x: acc + x).alias("_total")
        )
        joined = keyed.join(totals, "_row", "left")
        scored = joined.withColumn(
            out_col, _compound(F.coalesce("_total", F.lit(0.0)), F.coalesce("_has", F.lit(False)), F.col("_bangs"))
        )
        return scored.drop("_row", "_mixed", "_bangs", "_total", "_has")


def score_article_sentiment(articles: DataFrame, lexicon: DataFrame, modifiers: DataFrame) -> DataFrame:
    """The sentiment dataset: one row per tagged, dated article with its
    scoring text and score."""
    scorer = Lexicon(lexicon, modifiers)
    rows = tagged_articles(articles).select(F.col("id").alias("article_id"), "title", "summary", "tickers", "published_at")
    text = scoring_text(F.col("title"), F.col("summary"))
    return scorer.score(rows, text, "sentiment", key_col="article_id").select(*rows.columns, text.alias("text"), "sentiment")


def label_of(sentiment: Column) -> Column:
    """Positive above 0, Negative below 0, otherwise (0 or NULL) Neutral."""
    return F.when(sentiment > 0, "Positive").when(sentiment < 0, "Negative").otherwise("Neutral")


def sentiment_label(scored: DataFrame) -> DataFrame:
    return scored.select("article_id", "sentiment", label_of(F.col("sentiment")).alias("sentiment_label"))


def sentiment_by_ticker_day(scored: DataFrame) -> DataFrame:
    """Per (ticker, publication day): article count and mean, min and max score,
    each distinct ticker counted once per article."""
    per_ticker = scored.select(
        "article_id", "sentiment", F.to_date("published_at").alias("day"),
        F.explode(F.array_distinct(ticker_items(F.col("tickers")))).alias("ticker"),
    )
    return per_ticker.groupBy("ticker", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_articles"),
        F.avg("sentiment").alias("mean_sentiment"),
        F.min("sentiment").alias("min_sentiment"),
        F.max("sentiment").alias("max_sentiment"),
    )


def build_model_dataset(returns: DataFrame, scored: DataFrame, require=("sentiment", "ret_1d"), before=None) -> DataFrame:
    """Returns rows with their article's sentiment; rows missing sentiment or
    any column in `require` are dropped. Repeated returns rows stay repeated.

    `before`, an optional Observation, receives the joined row count before
    dropping missing values (as "rows")."""
    require_columns(returns, ("article_id",), "returns input")
    require_columns(scored, ("article_id",), "sentiment input")
    joined = returns.join(scored.select("article_id", "sentiment"), "article_id", "inner")
    if before is not None:
        joined = joined.observe(before, F.count(F.lit(1)).alias("rows"))
    return joined.select(*returns.columns, "sentiment").dropna(subset=list(require))
