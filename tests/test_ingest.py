"""Feed-entry ingest, time parsing, feed documents and price cleaning on hand cases."""

from __future__ import annotations

import datetime as dt

import pytest
from tickertape.operators import prices

T = dt.datetime
D = dt.date
ENTRY_SCHEMA = (
    "feed_url string, fetched_at timestamp_ntz, entry_pos int, link string, title string, "
    "author string, summary string, published string, updated string"
)
ARTICLE_SCHEMA = (
    "id bigint, source string, url string, title string, published_at timestamp_ntz, author string, "
    "summary string, text string, tickers string"
)
FETCHED = T(2025, 10, 5, 12, 0, 0)


@pytest.fixture()
def registry(spark):
    return spark.createDataFrame(
        [("Wire ", "https://a/feed"), ("  ", "https://b/feed"), (None, "https://c/feed")], "name string, url string"
    )


def entries(spark, rows):
    return spark.createDataFrame(rows, ENTRY_SCHEMA)


# Feed documents invented for the test: one RSS, one Atom, one cut off, one
# error page, one empty and one with no items.
RSS = (
    '<?xml version="1.0"?><rss version="2.0"><channel><title>W</title>'
    "<item><title> A &amp; B </title><link>https://x/1</link><description><![CDATA[<p>hi</p>]]></description>"
    "<pubDate>Thu, 02 Oct 2025 23:30:00 -0400</pubDate><author>Ann</author></item>"
    "<item><title>Second</title><link>https://x/2</link></item></channel></rss>"
)
ATOM = (
    '<feed xmlns="http://www.w3.org/2005/Atom"><entry><title type="text">E</title>'
    '<link rel="self" href="https://x/self"/><link rel="alternate" href="https://x/3"/>'
    "<author><name>Bo</name></author><summary type=\"html\">&lt;b&gt;s&lt;/b&gt;</summary>"
    "<updated>2025-10-02T23:30:00+02:00</updated></entry></feed>"
)


BAR_SCHEMA = (
    "ticker string, date date, open double, high double, low double, close double, adj_close double, "
    "volume double, fetched_at timestamp_ntz"
)


def test_price_cleaning_and_first_bar(spark):
    nan, inf = float("nan"), float("inf")
    bars = spark.createDataFrame(
        [
            ("AAA", D(2025, 3, 3), nan, 1.0, 1.0, 1.0, 1.0, 1.0, T(2025, 3, 3, 22)),
            ("AAA", D(2025, 3, 4), 1.0, 1.0, 1.0, 2.0, None, nan, T(2025, 3, 4, 22)),
            ("AAA", D(2025, 3, 5), 1.0, 1.0, 1.0, 3.0, nan, inf, T(2025, 3, 5, 22)),
            ("AAA", D(2025, 3, 6), 1.0, 1.0, 1.0, 4.0, 4.0, 12.9, T(2025, 3, 6, 22)),
            ("AAA", D(2025, 3, 6), 1.0, 1.0, 1.0, 9.0, 9.0, 12.9, T(2025, 3, 9, 22)),
            ("AAA", D(2025, 3, 7), 1.0, 1.0, 1.0, 5.0, 5.0, -3.7, T(2025, 3, 7, 22)),
            ("aaa", D(2025, 3, 7), 1.0, 1.0, 1.0, 5.0, 5.0, 1.0, T(2025, 3, 7, 22)),
            ("AAA", D(2024, 3, 7), 1.0, 1.0, 1.0, 5.0, 5.0, 1.0, T(2024, 3, 7, 22)),
        ],
        BAR_SCHEMA,
    )
    dictionary = spark.createDataFrame([("AAA", "A", [])], "ticker string, name string, aliases array<string>")
    stored = {r.date.day: r for r in prices.ingest_price_bars(bars, dictionary).collect()}
    assert sorted(stored) == [4, 5, 6, 7]
    assert (stored[4].adj_close, stored[4].volume) == (2.0, 0)
    assert (stored[5].adj_close, stored[5].volume) == (3.0, 0)
    assert (stored[6].close, stored[6].volume) == (4.0, 12)
    assert stored[7].volume == -3
    reasons = sorted((r.ticker, r.date.day, r.reason) for r in prices.rejected_price_bars(bars, dictionary).collect())
    assert reasons == [("AAA", 3, "missing_price"), ("AAA", 6, "duplicate"), ("AAA", 7, "outside_window"), ("aaa", 7, "unknown_ticker")]
    revised = prices.revised_price_bars(bars, dictionary).collect()
    assert [(r.date.day, r.kept_close, r.latest_close, r.n_later) for r in revised] == [(6, 4.0, 9.0, 1)]


def test_missing_price_columns_fail_early(spark):
    bars = spark.createDataFrame([("AAA", D(2025, 3, 3), 1.0)], "ticker string, date date, close double")
    dictionary = spark.createDataFrame([("AAA", "A", [])], "ticker string, name string, aliases array<string>")
    with pytest.raises(ValueError, match="open"):
        prices.ingest_price_bars(bars, dictionary)

