"""What tagging and ingest jobs write, and the counts that they report."""

from __future__ import annotations

import logging
import re

import pytest
from tickertape.plans import jobs


@pytest.mark.parametrize("job, others", [(jobs.ingest_news_entries, "skipped"), (jobs.ingest_price_bars, "skipped"), (jobs.ingest_feed_payloads, "skipped"), (jobs.enrich_articles, "processed")])
def test_counts_are_reported(spark, sf0001, caplog, job, others):
    with caplog.at_level(logging.INFO, "tickertape.plans.jobs"):
        result = job(spark, sf0001)
    counts = {k: int(n) for k, n in re.findall(r"(\w+)=(\d+)", caplog.messages[-1])}
    rows = result.where("changed").count() if "changed" in result.columns else result.count()
    assert counts.get("inserted", counts.get("updated")) == rows and counts[others] > 0
