"""Days on which a ticker is in the news far more than before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASE_DAYS = 30
LEAST_ARTICLES = 3
DEVIATIONS = 3


def volume_alerts(daily: DataFrame) -> DataFrame:
    """Days whose number of articles is at least 3 and above the mean of the 30 days before by more than 3 standard
    deviations: ticker, day, n_articles, base_mean, base_sd.

    `daily` has a row (ticker, day, n_articles) per day with news; other days count as 0. A window holds
    one ticker's days. Whether 30 days of news lie before a day at all is for the caller to see (see `with_full_base`).
    """
    before = Window.partitionBy("ticker").orderBy(F.unix_date("day")).rangeBetween(-BASE_DAYS, -1)
    total, squares = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in (F.col("n_articles"), F.col("n_articles") * F.col("n_articles")))
    # Whole numbers up to the last step, so a base of equal days has a deviation of exactly 0.
    spread = F.sqrt((BASE_DAYS * squares - total * total) / (BASE_DAYS * (BASE_DAYS - 1)))
    rows = daily.select("ticker", "day", "n_articles", (total / BASE_DAYS).alias("base_mean"), spread.alias("base_sd"))
    return rows.where((F.col("n_articles") >= LEAST_ARTICLES) & (F.col("n_articles") > F.col("base_mean") + DEVIATIONS * F.col("base_sd")))


def with_full_base(alerts: DataFrame, first_day) -> DataFrame:
    """The alerts at least 30 days after the first day with news of any ticker."""
    return alerts.where(F.col("day") >= F.date_add(F.lit(first_day).cast("date"), BASE_DAYS))
