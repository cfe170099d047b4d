"""Declared schemas of the stored and landed tables and of the derived datasets."""

from __future__ import annotations

from pyspark.sql.types import StructType

# Schemas are kept as DDL strings, which every reader and createDataFrame
# accept; `struct` turns one into a StructType once a session is active.


def _schema(ddl: str) -> str:
    return ddl


def struct(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


FEED_REGISTRY = _schema("name string, url string")
FEED_PAYLOADS = _schema("feed_url string, fetched_at timestamp_ntz, xml string")
NEWS_ENTRIES = _schema(
    "feed_url string, fetched_at timestamp_ntz, entry_pos int, link string, title string, "
    "author string, summary string, published string, updated string"
)
ARTICLES = _schema(
    "id bigint, source string, url string, title string, published_at timestamp_ntz, "
    "author string, summary string, text string, tickers string"
)
TICKER_DICTIONARY = _schema("ticker string, name string, aliases array<string>")
PRICE_BARS = _schema(
    "ticker string, date date, open double, high double, low double, close double, "
    "adj_close double, volume double, fetched_at timestamp_ntz"
)
LEXICON = _schema("token string, valence double")
WORD_MODIFIERS = _schema("token string, kind string, weight double")
TIMESTAMP_FIXES = _schema("id bigint, published_at timestamp_ntz, noted_at timestamp_ntz")

PRICES = _schema(
    "ticker string, date date, open double, high double, low double, close double, "
    "adj_close double, volume bigint"
)
RETURNS = _schema(
    "article_id bigint, ticker string, title string, summary string, published_at timestamp_ntz, "
    "p0_date date, p1_date date, p2_date date, p5_date date, ret_1d double, ret_2d double, ret_5d double"
)
SENTIMENT = _schema(
    "article_id bigint, title string, summary string, tickers string, published_at timestamp_ntz, "
    "text string, sentiment double"
)
MODEL_DATASET = _schema(
    "article_id bigint, ticker string, title string, summary string, published_at timestamp_ntz, "
    "p0_date date, p1_date date, p2_date date, p5_date date, ret_1d double, ret_2d double, ret_5d double, "
    "sentiment double"
)
# Tags written to stored articles; the latest write of an id holds.
TAGS = _schema("id bigint, tickers string")

TABLES = {
    "feed_registry": FEED_REGISTRY,
    "feed_payloads": FEED_PAYLOADS,
    "news_entries": NEWS_ENTRIES,
    "articles": ARTICLES,
    "ticker_dictionary": TICKER_DICTIONARY,
    "price_bars": PRICE_BARS,
    "lexicon": LEXICON,
    "word_modifiers": WORD_MODIFIERS,
    "timestamp_fixes": TIMESTAMP_FIXES,
}
