"""News-volume alerts kept current while articles arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.alerts import volume_alerts, with_full_base
from ..operators.maintenance import mention_counts_by_ticker_day
from ..sources.store import AppendOnlyTable, ReplacedRows
from .ingest import _file_stream, _run

COUNTS = "ticker string, day date, n_articles bigint"
ALERTS = f"{COUNTS}, base_mean double, base_sd double"


class AlertState:
    """The daily counts that each batch has added, and the alerts, replaced ticker by ticker."""

    def __init__(self, spark: SparkSession, path: str):
        self.counts = AppendOnlyTable(spark, f"{path}/counts", COUNTS)
        self.alerts = ReplacedRows(spark, f"{path}/alerts", ALERTS, "ticker", "string")

    def update(self, articles: DataFrame, batch_id: int) -> None:
        """Add a batch of articles. An article counts on its publication day however late it comes, so all
        alerts of the tickers it names are worked out again: they can appear, change or go.

        A batch that is replayed replaces what it had stored."""
        self.counts.append(mention_counts_by_ticker_day(articles), batch_id)
        named = self.counts.log().where(F.col("batch_id") == batch_id).select("ticker").distinct()
        so_far = self.counts.read(before_batch=batch_id + 1).join(named, "ticker", "left_semi")
        daily = so_far.groupBy("ticker", "day").agg(F.sum("n_articles").alias("n_articles"))
        self.alerts.replace(named, volume_alerts(daily), batch_id)

    def current(self) -> DataFrame:
        """The alerts that stand after all batches so far."""
        first_day = self.counts.read().agg(F.min("day")).first()[0]
        return with_full_base(self.alerts.read(), first_day)


def stream_news_volume_alerts(
    spark: SparkSession, articles_path: str, state: AlertState, checkpoint: str,
    max_files_per_trigger: int | None = None, glob: str | None = None, available_now: bool = True,
):
    """Keep the alerts of `state` current as article files arrive; a restart resumes after the last finished batch."""
    stream = _file_stream(spark, articles_path, schemas.ARTICLES, max_files_per_trigger, glob)
    return _run(stream, state.update, checkpoint, available_now)
