"""Runnable jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the tables (one Parquet
file per table, named after it) and returns a DataFrame. Jobs that store
results (appended articles and bars, new snapshots, derived datasets, stream
checkpoints) write under a fresh folder below the session's
`spark.checkpoint.dir`; their returned rows are read back from what was
written, so they reflect the stored state and carry no long lineage.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import scoring_text
from ..operators import changes, ingest, maintenance, mentions, model, panel, prices, regression, returns, sentiment, stats, tagging, walk_forward
from ..session import new_run_dir
from ..sources import dictionary as dictionary_source
from ..sources import feeds
from ..sources.store import AppendOnlyTable
from ..sources.tables import (
    ARTICLE_KEY_COLUMNS,
    PRICE_INPUT_COLUMNS,
    landed_files,
    load_dataset,
    read_parquet,
    read_table,
    require_columns as check_columns,
    save_dataset,
    table_path,
    write_counted,
)
from ..sources.versions import DatasetVersions
from ..streaming import alerts as alert_stream
from ..streaming import ingest as streams

log = logging.getLogger(__name__)


def _t(spark, tables_dir, name) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _report(job: str, **counts) -> None:
    log.info("%s: %s", job, ", ".join(f"{k}={v}" for k, v in counts.items()))


# -- shared building blocks ----------------------------------------------------

def stored_prices(spark, tables_dir, as_of=prices.DEFAULT_AS_OF, lookback_days=prices.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    return prices.ingest_price_bars(_t(spark, tables_dir, "price_bars"), _t(spark, tables_dir, "ticker_dictionary"), as_of, lookback_days)


def _returns(spark, tables_dir) -> DataFrame:
    return returns.build_forward_returns(_t(spark, tables_dir, "articles"), stored_prices(spark, tables_dir))


def _scored(spark, tables_dir) -> DataFrame:
    return sentiment.score_article_sentiment(
        _t(spark, tables_dir, "articles"), _t(spark, tables_dir, "lexicon"), _t(spark, tables_dir, "word_modifiers")
    )


def _model_rows(spark, tables_dir) -> DataFrame:
    return sentiment.build_model_dataset(_returns(spark, tables_dir), _scored(spark, tables_dir))


def materialized_model(spark, tables_dir, name="model") -> DataFrame:
    """The model dataset written once to the run folder and read back, so jobs
    that aggregate it several ways do not recompute its lineage."""
    return save_dataset(_model_rows(spark, tables_dir), f"{new_run_dir(spark, name)}/model_dataset")


def _cases(spark, tables_dir) -> DataFrame:
    return stats.complete_cases_by_horizon(materialized_model(spark, tables_dir, "cases"))


# -- prices ------------------------------------------------------------------

def clean_prices(spark, tables_dir):
    return prices.clean_prices(_t(spark, tables_dir, "price_bars"))


def ingest_price_bars(spark, tables_dir):
    """Clean landed bars into a new stored prices table and return the stored bars.
    Reports the bars stored and all others, which `rejected_price_bars` lists."""
    candidates = stored_prices(spark, tables_dir)
    store = AppendOnlyTable(spark, f"{new_run_dir(spark, 'prices')}/prices", schemas.PRICES)
    inserted = store.append(prices.new_price_bars(candidates, store.read()), store.next_batch_id())
    _report("ingest_price_bars", inserted=inserted, skipped=_t(spark, tables_dir, "price_bars").count() - inserted)
    return store.read()


def scan_price_bars(spark, tables_dir):
    return stored_prices(spark, tables_dir, dt.date(2025, 7, 1), 90)


def rejected_price_bars(spark, tables_dir):
    return prices.rejected_price_bars(_t(spark, tables_dir, "price_bars"), _t(spark, tables_dir, "ticker_dictionary"))


def revised_price_bars(spark, tables_dir):
    return prices.revised_price_bars(_t(spark, tables_dir, "price_bars"), _t(spark, tables_dir, "ticker_dictionary"))


def price_fetch_report(spark, tables_dir):
    """What the landed bars gave for every ticker of the universe."""
    return prices.price_fetch_report(_t(spark, tables_dir, "price_bars"), _t(spark, tables_dir, "ticker_dictionary"))


def latest_prices(spark, tables_dir):
    return prices.latest_prices(stored_prices(spark, tables_dir), "VNTX", 5)


def stream_price_bars(spark, tables_dir):
    """Run the bar ingest as an available-now file stream; return the stored bars."""
    run = new_run_dir(spark, "price-stream")
    store = AppendOnlyTable(spark, f"{run}/prices", schemas.PRICES)
    streams.stream_price_bars(
        spark, landed_files(tables_dir, "price_bars"), _t(spark, tables_dir, "ticker_dictionary"), store, f"{run}/checkpoint"
    )
    return store.read()


# -- dictionary and tagging ----------------------------------------------------

def load_ticker_dictionary(spark, tables_dir):
    validated = dictionary_source.load_ticker_dictionary(_t(spark, tables_dir, "ticker_dictionary"))
    invalid = dictionary_source.invalid_entries(validated)
    path = f"{new_run_dir(spark, 'dictionary')}/invalid_entries"
    count = write_counted(invalid, path)
    if count:
        log.warning("ticker dictionary: %d entries can never match; they are listed in %s", count, path)
    return validated


def ticker_patterns(spark, tables_dir):
    return tagging.ticker_patterns(_t(spark, tables_dir, "ticker_dictionary"))


def normalize_text(spark, tables_dir):
    return tagging.normalized_articles(_t(spark, tables_dir, "articles"))


def tag_tickers(spark, tables_dir):
    return tagging.tag_tickers(_t(spark, tables_dir, "articles"), _t(spark, tables_dir, "ticker_dictionary"))


def store_tags(spark, processed: DataFrame, folder: str, job: str) -> DataFrame:
    """Append the tags of the changed articles to the tag table `folder`/tags, and
    report how many articles were processed and updated.

    Articles are not written again: `tagging.with_latest_tags` reads them with
    their latest tags. Returns the processed rows as stored.
    """
    n_processed = write_counted(processed, f"{folder}/processed")
    stored = spark.read.schema(processed.schema).parquet(f"{folder}/processed")
    tags = AppendOnlyTable(spark, f"{folder}/tags", schemas.TAGS)
    updated = tags.append(stored.where("changed").select("id", "tickers"), tags.next_batch_id())
    _report(job, processed=n_processed, updated=updated)
    return stored


def enrich_articles(spark, tables_dir):
    """Tag untagged articles and store the changed tags; one row per stored article."""
    articles = _t(spark, tables_dir, "articles")
    processed = tagging.enrich(articles, _t(spark, tables_dir, "ticker_dictionary"))
    return tagging.with_untouched(store_tags(spark, processed, new_run_dir(spark, "enrich"), "enrich_articles"), articles)


def retag_all_articles(spark, tables_dir):
    """Tag every article anew and store the changed tags."""
    processed = tagging.retag_all_articles(_t(spark, tables_dir, "articles"), _t(spark, tables_dir, "ticker_dictionary"))
    return store_tags(spark, processed, new_run_dir(spark, "retag"), "retag_all_articles")


def enrich_articles_batch(spark, tables_dir, n: int = 1000):
    """Tag at most `n` untagged articles and store the changed tags; returns what was found."""
    processed = tagging.enrich(_t(spark, tables_dir, "articles"), _t(spark, tables_dir, "ticker_dictionary"), limit=n)
    stored = store_tags(spark, processed, new_run_dir(spark, "enrich-batch"), "enrich_articles_batch")
    return stored.select("id", F.col("found").alias("tickers"), "changed")


def enrich_run_metrics(spark, tables_dir):
    processed = tagging.enrich(_t(spark, tables_dir, "articles"), _t(spark, tables_dir, "ticker_dictionary"))
    return tagging.enrich_run_metrics(processed)


def stream_tag_new_articles(spark, tables_dir):
    """Tag untagged articles as the article table is read as a stream; return (id, tickers)."""
    run = new_run_dir(spark, "tag-stream")
    tags = AppendOnlyTable(spark, f"{run}/tags", "id bigint, tickers string, changed boolean")
    streams.stream_tag_new_articles(
        spark, landed_files(tables_dir, "articles"), _t(spark, tables_dir, "ticker_dictionary"), tags, f"{run}/checkpoint"
    )
    return tags.read().select("id", "tickers")


# -- articles -------------------------------------------------------------------

def explode_tickers(spark, tables_dir):
    return returns.explode_tickers(_t(spark, tables_dir, "articles"))


def latest_articles(spark, tables_dir):
    return maintenance.latest_articles(_t(spark, tables_dir, "articles"), 10)


def latest_tagged(spark, tables_dir):
    return maintenance.latest_tagged(_t(spark, tables_dir, "articles"), 3)


def articles_by_source(spark, tables_dir):
    return maintenance.articles_by_source(_t(spark, tables_dir, "articles"))


def tagged_count(spark, tables_dir):
    return maintenance.tagged_count(_t(spark, tables_dir, "articles"))


def coverage_report(spark, tables_dir):
    return maintenance.coverage_report(_t(spark, tables_dir, "articles"), stored_prices(spark, tables_dir))


def mention_counts_by_ticker_day(spark, tables_dir):
    return maintenance.mention_counts_by_ticker_day(_t(spark, tables_dir, "articles"))


def backdate_latest(spark, tables_dir, k: int = 5, days: int = 1, truncate_seconds: bool = False):
    articles = _t(spark, tables_dir, "articles")
    moved, updated = maintenance.backdate_latest(articles, k, days, truncate_seconds)
    run = new_run_dir(spark, "backdate")
    stored_moved = save_dataset(moved, f"{run}/moved")
    save_dataset(updated, f"{run}/articles")
    return stored_moved


def correct_timestamps(spark, tables_dir):
    corrections, updated = maintenance.correct_timestamps(_t(spark, tables_dir, "articles"), _t(spark, tables_dir, "timestamp_fixes"))
    run = new_run_dir(spark, "fixes")
    save_dataset(updated, f"{run}/articles")
    return save_dataset(corrections, f"{run}/corrections")


def stream_news_volume_alerts(spark, tables_dir):
    """Read the articles as a stream and return the days on which a ticker was in the news far more than before."""
    run = new_run_dir(spark, "alert-stream")
    state = alert_stream.AlertState(spark, run)
    alert_stream.stream_news_volume_alerts(spark, landed_files(tables_dir, "articles"), state, f"{run}/checkpoint")
    return state.current()


# -- feed entries ---------------------------------------------------------------

def published_time(spark, tables_dir):
    from ..functions.times import published_time as published

    entries = _t(spark, tables_dir, "news_entries").dropDuplicates(list(ingest.ENTRY_KEY))
    return entries.select(*ingest.ENTRY_KEY, published(F.col("published"), F.col("updated"), F.col("fetched_at")).alias("published_at"))


def to_articles(spark, tables_dir):
    return ingest.to_articles(_t(spark, tables_dir, "news_entries"), _t(spark, tables_dir, "feed_registry"))


def first_entry_per_url(spark, tables_dir):
    return ingest.first_entry_per_url(to_articles(spark, tables_dir))


def url_title_conflicts(spark, tables_dir):
    return ingest.url_title_conflicts(to_articles(spark, tables_dir))


def _article_store(spark, tables_dir, name) -> AppendOnlyTable:
    return AppendOnlyTable(spark, f"{new_run_dir(spark, name)}/articles", schemas.ARTICLES, base=_t(spark, tables_dir, "articles"))


def _append_entries(entries: DataFrame, registry: DataFrame, store: AppendOnlyTable, job: str) -> DataFrame:
    """Append the entries' new articles; report them and the registered feeds' other entries."""
    inserted = store.append(ingest.new_articles(entries, registry, store.read()), store.next_batch_id())
    _report(job, inserted=inserted, skipped=ingest.registered(entries, registry).count() - inserted)
    return store.appended()


def ingest_news_entries(spark, tables_dir):
    """Append new articles from the landed entries; return the appended rows."""
    entries, registry = _t(spark, tables_dir, "news_entries"), _t(spark, tables_dir, "feed_registry")
    return _append_entries(entries, registry, _article_store(spark, tables_dir, "entries"), "ingest_news_entries")


def rejected_entries(spark, tables_dir):
    return ingest.rejected_entries(
        _t(spark, tables_dir, "news_entries"), _t(spark, tables_dir, "feed_registry"), _t(spark, tables_dir, "articles")
    )


def ingest_run_metrics(spark, tables_dir):
    entries = _t(spark, tables_dir, "news_entries")
    registry = _t(spark, tables_dir, "feed_registry")
    inserted = ingest.new_articles(entries, registry, _t(spark, tables_dir, "articles"))
    return ingest.ingest_run_metrics(entries, registry, inserted)


def stream_news_entries(spark, tables_dir):
    run = new_run_dir(spark, "entry-stream")
    store = AppendOnlyTable(spark, f"{run}/articles", schemas.ARTICLES, base=_t(spark, tables_dir, "articles"))
    streams.stream_news_entries(
        spark, landed_files(tables_dir, "news_entries"), _t(spark, tables_dir, "feed_registry"), store, f"{run}/checkpoint"
    )
    return store.appended()


def parse_feeds(spark, tables_dir):
    return feeds.parse_feeds(_t(spark, tables_dir, "feed_payloads"), _t(spark, tables_dir, "feed_registry"))


def unparsable_payloads(spark, tables_dir):
    bad = feeds.unparsable_payloads(_t(spark, tables_dir, "feed_payloads"), _t(spark, tables_dir, "feed_registry"))
    return save_dataset(bad, f"{new_run_dir(spark, 'quarantine')}/unparsable_payloads")


def ingest_feed_payloads(spark, tables_dir):
    """Parse landed documents once, set aside those that are no feeds, and append the others' new articles."""
    registry = _t(spark, tables_dir, "feed_registry")
    run = new_run_dir(spark, "payloads")
    classified = save_dataset(feeds.classify_payloads(_t(spark, tables_dir, "feed_payloads"), registry), f"{run}/classified")
    write_counted(feeds.set_aside(classified), f"{run}/unparsable_payloads")
    return _append_entries(feeds.feed_entries(classified), registry, _article_store(spark, tables_dir, "payloads"), "ingest_feed_payloads")


def stream_feed_payloads(spark, tables_dir):
    run = new_run_dir(spark, "payload-stream")
    store = AppendOnlyTable(spark, f"{run}/articles", schemas.ARTICLES, base=_t(spark, tables_dir, "articles"))
    quarantine = AppendOnlyTable(spark, f"{run}/unparsable", "feed_url string, fetched_at timestamp_ntz, reason string, n_chars int")
    streams.stream_feed_payloads(
        spark, landed_files(tables_dir, "feed_payloads"), _t(spark, tables_dir, "feed_registry"), store, quarantine, f"{run}/checkpoint"
    )
    return store.appended()


# -- returns --------------------------------------------------------------------

def build_forward_returns(spark, tables_dir):
    """Build and store the returns dataset (replacing any earlier copy); return it.
    Built rows and dropped article-ticker rows are reported."""
    pairs = Observation()
    rets = returns.build_forward_returns(_t(spark, tables_dir, "articles"), stored_prices(spark, tables_dir), pairs=pairs)
    path = f"{new_run_dir(spark, 'returns')}/returns"
    built = write_counted(rets, path)
    considered = int(pairs.get.get("rows", 0))
    _report("build_forward_returns", pairs=considered, built=built, dropped=considered - built)
    return spark.read.schema(schemas.RETURNS).parquet(path)


def returns_run_metrics(spark, tables_dir):
    return returns.returns_run_metrics(_t(spark, tables_dir, "articles"), stored_prices(spark, tables_dir))


def returns_preview(spark, tables_dir):
    return returns.returns_preview(_returns(spark, tables_dir), 10)


def asof_backward(spark, tables_dir):
    pairs = returns.article_ticker_pairs(_t(spark, tables_dir, "articles"))
    return returns.asof_backward(pairs, stored_prices(spark, tables_dir))


def asof_forward(spark, tables_dir):
    pairs = returns.article_ticker_pairs(_t(spark, tables_dir, "articles"))
    return returns.asof_forward(pairs, stored_prices(spark, tables_dir), (1, 2, 5))


def excess_forward_returns(spark, tables_dir):
    """Forward returns net of the equal-weighted universe return over the same bars."""
    bars = stored_prices(spark, tables_dir)
    rets = returns.build_forward_returns(_t(spark, tables_dir, "articles"), bars)
    return returns.excess_forward_returns(rets, bars)


def forward_returns_at_horizons(spark, tables_dir):
    return returns.forward_returns_at_horizons(_t(spark, tables_dir, "articles"), stored_prices(spark, tables_dir), (1, 3, 10, 30))


# -- sentiment and the model dataset ------------------------------------------------

def score_article_sentiment(spark, tables_dir):
    return save_dataset(_scored(spark, tables_dir), f"{new_run_dir(spark, 'sentiment')}/sentiment")


def sentiment_label(spark, tables_dir):
    return sentiment.sentiment_label(_scored(spark, tables_dir))


def sentiment_by_ticker_day(spark, tables_dir):
    return sentiment.sentiment_by_ticker_day(_scored(spark, tables_dir))


def build_model_dataset(spark, tables_dir):
    rets = _returns(spark, tables_dir)
    check_columns(rets, ARTICLE_KEY_COLUMNS, "returns input")
    before = Observation()
    model_rows = sentiment.build_model_dataset(rets, _scored(spark, tables_dir), before=before)
    path = f"{new_run_dir(spark, 'model')}/model_dataset"
    after = write_counted(model_rows, path)
    _report("build_model_dataset", before=int(before.get.get("rows", 0)), after=after)
    return spark.read.schema(schemas.MODEL_DATASET).parquet(path)


def save_and_load_datasets(spark, tables_dir):
    """Write returns, sentiment and model datasets (replacing earlier copies)
    and read the model dataset back."""
    run = new_run_dir(spark, "datasets")
    rets = save_dataset(_returns(spark, tables_dir), f"{run}/returns")
    scored = save_dataset(_scored(spark, tables_dir), f"{run}/sentiment")
    save_dataset(sentiment.build_model_dataset(rets, scored), f"{run}/model_dataset")
    return load_dataset(spark, f"{run}/model_dataset", schemas.MODEL_DATASET)


# The tables that the model dataset is built from.
MODEL_TABLES = ("articles", "price_bars", "ticker_dictionary", "lexicon", "word_modifiers")


def load_or_join_model_dataset(spark, tables_dir, refresh: bool = False, datasets_dir: str | None = None):
    """The stored model dataset of `datasets_dir`, however old, unless `refresh` asks for a new one.

    A refresh, or a first run in a new folder (none given), builds returns and sentiment from the current tables.
    A given folder that lacks the model dataset gets it from its stored returns and sentiment; FileNotFoundError names
    one that is missing. New datasets replace the old ones together.
    """
    versions = DatasetVersions(spark, datasets_dir or new_run_dir(spark, "datasets"))
    if not refresh and "model_dataset" in versions:
        return versions.load("model_dataset", schemas.MODEL_DATASET)
    inputs = [table_path(tables_dir, name) for name in MODEL_TABLES]
    if refresh or datasets_dir is None:
        return _publish_model(versions, _t(spark, tables_dir, "articles"), spark, tables_dir, inputs)["model_dataset"]
    rets, scored = versions.load("returns", schemas.RETURNS), versions.load("sentiment", schemas.SENTIMENT)
    return versions.publish({"model_dataset": sentiment.build_model_dataset(rets, scored)}, inputs)["model_dataset"]


def _returns_and_sentiment(articles, spark, tables_dir) -> dict[str, DataFrame]:
    return {
        "returns": returns.build_forward_returns(articles, stored_prices(spark, tables_dir)),
        "sentiment": sentiment.score_article_sentiment(articles, _t(spark, tables_dir, "lexicon"), _t(spark, tables_dir, "word_modifiers")),
    }


def _publish_model(versions, articles, spark, tables_dir, inputs=()):
    """Store returns and sentiment of the given articles and the model dataset joined from them, each written once."""
    parts = {name: versions.save(name, df) for name, df in _returns_and_sentiment(articles, spark, tables_dir).items()}
    return versions.publish({"model_dataset": sentiment.build_model_dataset(parts["returns"], parts["sentiment"])}, inputs)


def refresh_after_corrections(spark, tables_dir, datasets_dir: str | None = None):
    """Apply the time corrections and the current dictionary to the stored articles, bring the datasets up to date, and
    return each model row that this adds, removes or changes.

    Only articles whose time or tickers change get new rows; all others keep theirs. The corrected articles
    and the datasets are stored in `datasets_dir` (a new folder by default) and replaced together; the next run starts from them.
    """
    versions = DatasetVersions(spark, datasets_dir or new_run_dir(spark, "corrections"))
    if "articles" in versions:
        articles = versions.load("articles", schemas.ARTICLES)
    else:
        articles = _t(spark, tables_dir, "articles")
        _publish_model(versions, articles, spark, tables_dir)
    old = {name: versions.load(name, schema) for name, schema in (("returns", schemas.RETURNS), ("sentiment", schemas.SENTIMENT), ("model_dataset", schemas.MODEL_DATASET))}
    _, timed = maintenance.correct_timestamps(articles, _t(spark, tables_dir, "timestamp_fixes"))
    tags = tagging.retag_all_articles(articles, _t(spark, tables_dir, "ticker_dictionary")).where("changed").select("id", "tickers", F.lit(0).alias("batch_id"))
    corrected = versions.save("articles", tagging.with_latest_tags(timed, tags))
    changed = changes.differences(articles, corrected, ["id"], ["published_at", "tickers"]).select(F.col("id").alias("article_id"))
    changed = save_dataset(changed, f"{new_run_dir(spark, 'corrected')}/changed")

    def replaced(name: str, new: DataFrame) -> DataFrame:
        return old[name].join(changed, "article_id", "left_anti").unionByName(new)

    new = _returns_and_sentiment(corrected.join(changed, F.col("id") == F.col("article_id"), "left_semi"), spark, tables_dir)
    parts = {name: versions.save(name, replaced(name, df)) for name, df in new.items()}
    rows = sentiment.build_model_dataset(parts["returns"].join(changed, "article_id", "left_semi"), parts["sentiment"])
    stored = versions.publish({"model_dataset": replaced("model_dataset", rows)})
    compared = [c for c in stored["model_dataset"].columns if c not in ("article_id", "ticker", "title", "summary")]
    found = changes.differences(old["model_dataset"], stored["model_dataset"], ["article_id", "ticker"], compared)
    _report("refresh_after_corrections", articles_changed=changed.count())
    return found.select(
        "article_id", "ticker", "change", F.col("old.published_at").alias("old_published_at"), F.col("new.published_at").alias("new_published_at"),
        F.col("old.ret_1d").alias("old_ret_1d"), F.col("new.ret_1d").alias("new_ret_1d"))


def complete_cases_by_horizon(spark, tables_dir):
    return stats.complete_cases_by_horizon(_model_rows(spark, tables_dir))


def direction_target(spark, tables_dir):
    return model.direction_target(_model_rows(spark, tables_dir)).select("article_id", "ticker", "ret_1d", "target")


def require_columns(spark, tables_dir):
    """Check the column requirements of price input and of returns and sentiment
    input; one row per (input, column) with whether it is present. Landed
    files are asked for their own columns. Inputs that fail raise ValueError before any work when the jobs run."""
    checks = [
        ("price_bars", read_parquet(spark, table_path(tables_dir, "price_bars")), PRICE_INPUT_COLUMNS),
        ("returns", _returns(spark, tables_dir), ARTICLE_KEY_COLUMNS),
        ("sentiment", _scored(spark, tables_dir), ARTICLE_KEY_COLUMNS),
    ]
    rows = []
    for name, df, required in checks:
        present = {c.lower() for c in df.columns}
        rows += [(name, c, c in present) for c in required]
    return spark.createDataFrame(rows, "input string, column string, present boolean")


# -- statistics -----------------------------------------------------------------

def dataset_summary(spark, tables_dir):
    return stats.dataset_summary(_model_rows(spark, tables_dir))


def dataset_summary_approx(spark, tables_dir):
    return stats.dataset_summary(_model_rows(spark, tables_dir), approximate=True)


def label_counts(spark, tables_dir):
    return stats.label_counts(_model_rows(spark, tables_dir))


def sentiment_correlation(spark, tables_dir):
    return stats.sentiment_correlation(_cases(spark, tables_dir))


def sentiment_trend(spark, tables_dir):
    return stats.sentiment_trend(_cases(spark, tables_dir))


def return_box_stats(spark, tables_dir):
    return stats.return_box_stats(_cases(spark, tables_dir))


def return_box_stats_approx(spark, tables_dir):
    return stats.return_box_stats(_cases(spark, tables_dir), approximate=True)


def return_mean_ci(spark, tables_dir):
    return stats.return_mean_ci(_cases(spark, tables_dir))


def sentiment_by_source(spark, tables_dir):
    """Per feed source: how its articles' sentiment and next-day returns line up."""
    return stats.sentiment_by_source(materialized_model(spark, tables_dir, "by-source"), _t(spark, tables_dir, "articles"))


def sentiment_return_report(spark, tables_dir):
    return stats.sentiment_return_report(materialized_model(spark, tables_dir, "report"))


# -- panel -------------------------------------------------------------------

def build_ticker_day_panel(spark, tables_dir):
    """Build and store the table of tickers by trading day; return it."""
    rows = panel.ticker_day_panel(stored_prices(spark, tables_dir), _scored(spark, tables_dir))
    return save_dataset(rows, f"{new_run_dir(spark, 'panel')}/ticker_day_panel")


def sentiment_event_study(spark, tables_dir):
    """How prices move against the market from 5 bars before to 10 after good, bad and neutral news."""
    return panel.sentiment_event_study(build_ticker_day_panel(spark, tables_dir))


def sentiment_portfolio_returns(spark, tables_dir):
    """Day by day, what buying tickers with good news and shorting those with bad news would have earned."""
    return panel.portfolio_returns(build_ticker_day_panel(spark, tables_dir))


def comentioned_tickers(spark, tables_dir):
    """Tickers that the news names together, against chance, and whether their prices move together."""
    # Returns over the market need no news, so none is scored.
    bars, no_news = stored_prices(spark, tables_dir), spark.createDataFrame([], schemas.SENTIMENT)
    returns_only = save_dataset(panel.ticker_day_panel(bars, no_news), f"{new_run_dir(spark, 'comentions')}/returns")
    return mentions.comentioned_tickers(_t(spark, tables_dir, "articles"), returns_only)


def peer_news_spillover(spark, tables_dir):
    """Which tickers' news moves the prices of tickers often named with them, on days when those have no news."""
    return mentions.peer_news_spillover(_t(spark, tables_dir, "articles"), build_ticker_day_panel(spark, tables_dir))


def news_return_regression(spark, tables_dir):
    """Whether the tone and amount of news predict the next return beside recent returns, volatility and volume."""
    return regression.news_return_regression(build_ticker_day_panel(spark, tables_dir))


def word_return_effects(spark, tables_dir):
    """Which words in the news precede unusual next-day returns, beside their value in the lexicon."""
    rows = build_ticker_day_panel(spark, tables_dir)
    articles = returns.tagged_articles(_t(spark, tables_dir, "articles")).select("tickers", "published_at", scoring_text(F.col("title"), F.col("summary")).alias("text"))
    return mentions.word_return_effects(articles, rows, _t(spark, tables_dir, "lexicon"))


def dictionary_match_audit(spark, tables_dir):
    """How each ticker is found in the stored articles: by symbol, name or alias, or perhaps by an ordinary word."""
    return tagging.dictionary_match_audit(_t(spark, tables_dir, "articles"), _t(spark, tables_dir, "ticker_dictionary"))


def walk_forward_direction_model(spark, tables_dir):
    """Train a next-day direction model on the past of each month and test it on the month."""
    return walk_forward.walk_forward(build_ticker_day_panel(spark, tables_dir))


# -- model -------------------------------------------------------------------

def _targets(spark, tables_dir) -> DataFrame:
    return model.direction_target(materialized_model(spark, tables_dir, "direction"))


def train_test_split(spark, tables_dir):
    return model.train_test_split(_model_rows(spark, tables_dir)).select("article_id", "ticker", "split")


def fit_direction_model(spark, tables_dir):
    fitted = model.fit_direction_model(_targets(spark, tables_dir))
    return model.model_row(spark, fitted)


def predict_direction(spark, tables_dir):
    rows = _targets(spark, tables_dir)
    fitted = model.fit_direction_model(rows)
    return model.predict_direction(rows, fitted).select("article_id", "ticker", "target", "probability", "prediction")


def model_accuracy(spark, tables_dir):
    return model.model_accuracy(predict_direction(spark, tables_dir))


def model_auc(spark, tables_dir):
    return model.model_auc(predict_direction(spark, tables_dir))


def train_direction_model(spark, tables_dir):
    return model.train_direction_model(materialized_model(spark, tables_dir, "train"))


# -- refresh -----------------------------------------------------------------

def incremental_refresh(spark, tables_dir):
    from .refresh import refresh_once

    return refresh_once(spark, tables_dir, new_run_dir(spark, "refresh"))
