"""Tables stored as one file or as a folder of part files, and files that lack a column."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tickertape.operators import returns
from tickertape.plans import jobs


@pytest.fixture(scope="module")
def folders(spark, sf0001, tmp_path_factory):
    """The tables of `sf0001`, each as a folder of three part files."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in ("articles", "feed_payloads", "feed_registry", "news_entries", "price_bars", "ticker_dictionary"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job", [jobs.stream_price_bars, jobs.stream_news_entries, jobs.stream_feed_payloads, jobs.stream_tag_new_articles])
def test_streams_read_part_files(spark, sf0001, folders, job):
    single, parts = job(spark, sf0001).count(), job(spark, folders).count()
    assert single == parts > 0


@pytest.mark.parametrize("column", ["open", "volume"])
def test_stored_prices_without_a_column_are_refused(spark, sf0001, folders, tmp_path, column):
    for name in ("ticker_dictionary", "price_bars"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        table.drop(column).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    with pytest.raises(ValueError, match=column):
        jobs.ingest_price_bars(spark, str(tmp_path))


def test_an_infinite_close_does_not_spoil_the_market(spark):
    """Closes made up for the test."""
    rows = [(t, f"2025-01-0{d}", float(c)) for t, closes in {"A": (10, 11, 12), "B": (20, 22, 24), "C": (5, "inf", 6)}.items() for d, c in enumerate(closes, 1)]
    prices = spark.createDataFrame(rows, "ticker string, date string, close double").withColumn("date", F.to_date("date"))
    levels = [r["level"] for r in returns.market_index(prices).orderBy("date").collect()]
    assert levels == pytest.approx([1.0, 1.1, 1.1 * 12 / 11])
