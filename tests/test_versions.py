"""Stored dataset versions, corrections of stored articles, alerts from a stream, and deficient price files."""

from __future__ import annotations

import datetime as dt
import os
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tickertape.plans import jobs
from tickertape.sources.tables import read_table
from tickertape.streaming.alerts import AlertState, stream_news_volume_alerts

from .helpers import normalized

TABLES = ("articles", "price_bars", "ticker_dictionary", "lexicon", "word_modifiers", "timestamp_fixes")


def rows(df):
    return normalized(map(tuple, df.collect()))


def copied(spark, source: str, target: str, **changed) -> str:
    for name in TABLES:
        changed.get(name, lambda df: df)(spark.read.parquet(f"{source}/{name}.parquet")).write.parquet(f"{target}/{name}.parquet")
    return target


def expected_alerts(articles) -> Counter:
    daily: Counter = Counter()
    for r in articles:
        for t in {x.strip(" ") for x in (r.tickers or "").split(",")} - {""} if r.published_at else ():
            daily[t, r.published_at.date()] += 1
    first, found = min(d for _, d in daily), []
    for (t, day), n in daily.items():
        base = [daily.get((t, day - dt.timedelta(days=k)), 0) for k in range(1, 31)]
        if n >= 3 and n > statistics.mean(base) + 3 * statistics.stdev(base) and day >= first + dt.timedelta(days=30):
            found.append((t, day, n, statistics.mean(base), statistics.stdev(base)))
    return normalized(found, 6)


def test_alerts_come_change_and_go(spark, sf001, tmp_path):
    """Articles arrive in three files, in an order that has nothing to do with their dates; the stream is restarted before the last."""
    articles = read_table(spark, sf001, "articles")
    state, part = AlertState(spark, f"{tmp_path}/state"), F.pmod(F.xxhash64("id"), F.lit(3))
    seen = []
    for k in range(3):
        articles.where(part == k).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landed")
        stream_news_volume_alerts(spark, f"{tmp_path}/landed", state, f"{tmp_path}/checkpoint", max_files_per_trigger=1)
        seen.append(normalized(map(tuple, state.current().collect()), 6))
        assert seen[-1] == expected_alerts(articles.where(part <= k).collect())
    days = [{r[:2] for r in s} for s in seen]
    assert days[2] - days[0] and seen[2]
    state.update(articles.where(part == 2), 2)
    assert normalized(map(tuple, state.current().collect()), 6) == seen[2]


def test_late_articles_withdraw_an_alert(spark, tmp_path):
    """Articles made up for the test."""
    article = lambda i, day: (i, "s", str(i), "t", dt.datetime(2025, 3, day), None, None, None, "AAA")
    schema = "id bigint, source string, url string, title string, published_at timestamp_ntz, author string, summary string, text string, tickers string"
    state = AlertState(spark, f"{tmp_path}/state")
    old = (99, "s", "u", "t", dt.datetime(2025, 1, 1), None, None, None, "BBB")
    state.update(spark.createDataFrame([old, *[article(i, 20) for i in range(4)]], schema), 0)
    assert [(r.ticker, r.n_articles, r.base_sd) for r in state.current().collect()] == [("AAA", 4, 0.0)]
    state.update(spark.createDataFrame([article(100 + i, 10 + i % 9) for i in range(40)], schema), 1)
    assert [r for r in state.current().collect() if r.day == dt.date(2025, 3, 20)] == []


@pytest.mark.parametrize("job", [jobs.ingest_price_bars, jobs.stream_price_bars])
def test_one_deficient_price_file_is_refused(spark, sf0001, tmp_path, job):
    bars = spark.read.parquet(f"{sf0001}/price_bars.parquet")
    copied(spark, sf0001, str(tmp_path), price_bars=lambda df: df.where("ticker < 'M'").coalesce(1))
    assert job(spark, str(tmp_path)).count() > 0
    bars.where("ticker >= 'M'").drop("volume").coalesce(1).write.mode("append").parquet(os.path.join(tmp_path, "price_bars.parquet"))
    with pytest.raises(Exception, match="volume"):
        job(spark, str(tmp_path)).count()
