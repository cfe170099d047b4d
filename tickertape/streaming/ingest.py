"""Incremental ingest with Structured Streaming.

Each job reads landed files as a file stream and handles every micro-batch
with `foreachBatch`, reusing the batch operators. Progress lives in the
stream's checkpoint, so a restarted job resumes after the last committed
batch. Batch output is written with the batch id as a partition that is
replaced on rewrite, and each batch is anti-joined only against what earlier
batches stored: a batch replayed after a failure yields the same rows, and
re-reading old input appends nothing.

No watermark is used: an article is accepted however late it arrives, and
deduplication is by key against the stored table, not by event time.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.ingest import append_new_articles, new_articles
from ..operators.prices import new_price_bars, scan_price_bars
from ..operators.tagging import found_tickers, untagged
from ..session import new_run_dir
from ..sources.feeds import classify_payloads, feed_entries, set_aside
from ..sources.store import AppendOnlyTable, KeyIndex
from ..sources.tables import PRICE_INPUT_COLUMNS, require_in_files, save_dataset

log = logging.getLogger(__name__)


def _file_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None, glob: str | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def _run(stream: DataFrame, process, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_news_entries(
    spark: SparkSession,
    entries_path: str,
    registry: DataFrame,
    articles: AppendOnlyTable,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
    available_now: bool = True,
    urls: KeyIndex | None = None,
):
    """Append new articles from landed entry files as they arrive; `urls` is the index of the stored urls (kept beside the articles by default)."""
    urls = urls or KeyIndex(spark, f"{articles.path}_urls", "url", articles)

    def process(batch: DataFrame, batch_id: int) -> None:
        log.info("entries batch %s: %d articles appended", batch_id, append_new_articles(batch, registry, articles, urls, batch_id))

    stream = _file_stream(spark, entries_path, schemas.NEWS_ENTRIES, max_files_per_trigger, glob)
    return _run(stream, process, checkpoint, available_now)


def stream_feed_payloads(
    spark: SparkSession,
    payloads_path: str,
    registry: DataFrame,
    articles: AppendOnlyTable,
    quarantine: AppendOnlyTable,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
    available_now: bool = True,
):
    """Parse landed feed documents as they arrive, set aside those that do not
    parse, and append their new articles."""

    def process(batch: DataFrame, batch_id: int) -> None:
        classified = save_dataset(classify_payloads(batch, registry), f"{new_run_dir(spark, 'payloads')}/classified")
        quarantine.append(set_aside(classified), batch_id)
        entries = feed_entries(classified)
        stored = articles.read(before_batch=batch_id)
        articles.append(new_articles(entries, registry, stored), batch_id)

    stream = _file_stream(spark, payloads_path, schemas.FEED_PAYLOADS, max_files_per_trigger, glob)
    return _run(stream, process, checkpoint, available_now)


def stream_price_bars(
    spark: SparkSession,
    bars_path: str,
    dictionary: DataFrame,
    prices: AppendOnlyTable,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
    available_now: bool = True,
    **window,
):
    """Store the first usable bar of each (ticker, date) as landed bar files
    arrive; stored bars are never revised."""

    def process(batch: DataFrame, batch_id: int) -> None:
        require_in_files(batch, PRICE_INPUT_COLUMNS, "price_bars")
        candidates = scan_price_bars(batch, dictionary, **window)
        prices.append(new_price_bars(candidates, prices.read(before_batch=batch_id)), batch_id)

    stream = _file_stream(spark, bars_path, schemas.PRICE_BARS, max_files_per_trigger, glob).withColumn("_file", F.col("_metadata.file_path"))
    return _run(stream, process, checkpoint, available_now)


def stream_tag_new_articles(
    spark: SparkSession,
    articles_path: str,
    dictionary: DataFrame,
    tags: AppendOnlyTable,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
    available_now: bool = True,
):
    """Tag untagged articles as they are appended to the article table; the
    tag table receives (id, tickers, changed) per processed article."""

    def process(batch: DataFrame, batch_id: int) -> None:
        found = found_tickers(untagged(batch), dictionary)
        tags.append(
            found.select("id", F.col("found").alias("tickers"), (F.col("found") != F.coalesce("tickers", F.lit(""))).alias("changed")),
            batch_id,
        )

    stream = _file_stream(spark, articles_path, schemas.ARTICLES, max_files_per_trigger, glob)
    return _run(stream, process, checkpoint, available_now)
