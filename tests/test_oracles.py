"""Jobs against independent DuckDB statements of their results (sf0.01 tables)."""

from __future__ import annotations

import pytest

from tickertape.plans import jobs, oracles

from .conftest import duck_views
from .helpers import assert_same_rows, spark_rows

CASES = {
    "ingest_price_bars": (jobs.stored_prices, oracles.STORED_PRICE_BARS_SQL),
    "scan_price_bars": (jobs.scan_price_bars, oracles.WINDOWED_PRICE_BARS_SQL),
    "latest_prices": (jobs.latest_prices, oracles.LATEST_VNTX_BARS_SQL),
    "clean_prices": (jobs.clean_prices, oracles.CLEAN_PRICES_SQL),
    "rejected_price_bars": (jobs.rejected_price_bars, oracles.REJECTED_PRICE_BARS_SQL),
    "revised_price_bars": (jobs.revised_price_bars, oracles.REVISED_PRICE_BARS_SQL),
    "explode_tickers": (jobs.explode_tickers, oracles.EXPLODE_TICKERS_SQL),
    "build_forward_returns": (jobs.build_forward_returns, oracles.FORWARD_RETURNS_SQL),
    "returns_preview": (jobs.returns_preview, oracles.RETURNS_PREVIEW_SQL),
    "asof_backward": (jobs.asof_backward, oracles.ASOF_BACKWARD_SQL),
    "asof_forward": (jobs.asof_forward, oracles.ASOF_FORWARD_SQL),
    "returns_run_metrics": (jobs.returns_run_metrics, oracles.RETURNS_RUN_METRICS_SQL),
    "articles_by_source": (jobs.articles_by_source, oracles.ARTICLES_BY_SOURCE_SQL),
    "tagged_count": (jobs.tagged_count, oracles.TAGGED_COUNT_SQL),
    "latest_articles": (jobs.latest_articles, oracles.LATEST_ARTICLES_SQL),
    "latest_tagged": (jobs.latest_tagged, oracles.LATEST_TAGGED_SQL),
    "mention_counts_by_ticker_day": (jobs.mention_counts_by_ticker_day, oracles.MENTION_COUNTS_SQL),
    "coverage_report": (jobs.coverage_report, oracles.COVERAGE_REPORT_SQL),
    "correct_timestamps": (jobs.correct_timestamps, oracles.CORRECTED_TIMESTAMPS_SQL),
    "normalize_text": (jobs.normalize_text, oracles.NORMALIZED_TEXT_SQL),
    "tag_tickers": (jobs.tag_tickers, oracles.TAGGED_TICKERS_SQL),
    "url_title_conflicts": (jobs.url_title_conflicts, oracles.URL_TITLE_CONFLICTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    actual = job(spark, sf001)
    expected = duck_views(sf001).execute(sql).fetchall()
    assert_same_rows(spark_rows(actual), expected, label=name)
