"""Daily price bars: cleaning, the stored-bar ingest and its audits.

Landed bars arrive one row per bar per fetch, with NaN prices, missing
adjusted closes, odd volumes and re-sent bars. The stored prices table keeps
one bar per (ticker, date): the first usable bar fetched. Later copies never
revise it.

Deduplication is an aggregation (`min_by` on fetch time) rather than a ranking
window, so Spark combines map-side before the shuffle on (ticker, date).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import is_present, safe_double, safe_long
from ..sources.tables import PRICE_INPUT_COLUMNS, require_columns

PRICE_FIELDS = ("open", "high", "low", "close")
STORED_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "adj_close", "volume")

DEFAULT_AS_OF = dt.date(2026, 1, 1)
DEFAULT_LOOKBACK_DAYS = 365


def _usable(bars: DataFrame):
    cond = F.lit(True)
    for c in PRICE_FIELDS:
        cond = cond & is_present(F.col(c))
    return cond


def clean_prices(bars: DataFrame) -> DataFrame:
    """Every usable landed bar, cleaned; no universe, window or deduplication.

    A bar is usable when open, high, low and close are present and not NaN
    (infinity passes). adj_close falls back to close; volume is 0 when NULL,
    NaN or infinite and is otherwise truncated toward zero.
    """
    require_columns(bars, PRICE_INPUT_COLUMNS, "price input")
    adj = safe_double(F.col("adj_close")) if "adj_close" in bars.columns else F.lit(None).cast("double")
    return bars.where(_usable(bars)).select(
        "ticker",
        "date",
        "fetched_at",
        *[F.col(c).cast("double").alias(c) for c in PRICE_FIELDS],
        F.coalesce(adj, F.col("close")).alias("adj_close"),
        safe_long(F.col("volume")).alias("volume"),
    )


def window_bounds(as_of: dt.date, lookback_days: int):
    """[start, end): bars dated on or after as_of - lookback_days and before as_of."""
    return as_of - dt.timedelta(days=lookback_days), as_of


def universe(dictionary: DataFrame) -> DataFrame:
    """Dictionary symbols, compared case-sensitively (the ticker is the
    dictionary's key, so each appears once)."""
    return dictionary.select("ticker").where(F.col("ticker").isNotNull())


def _in_window(as_of: dt.date, lookback_days: int):
    start, end = window_bounds(as_of, lookback_days)
    return (F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end))


def scan_price_bars(
    bars: DataFrame,
    dictionary: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Stored-style bars of the universe over a trailing window.

    One row per (ticker, date): the usable bar with the earliest fetch time,
    cleaned. The date filter reaches the Parquet scan; the universe is a
    semi-join against the dictionary symbols.
    """
    require_columns(bars, PRICE_INPUT_COLUMNS, "price input")
    windowed = bars.where(_in_window(as_of, lookback_days))
    known = windowed.join(universe(dictionary), "ticker", "left_semi")
    cleaned = clean_prices(known)
    # Rows equal in (ticker, date, fetched_at) are copies, so taking each field
    # at the earliest fetch time yields one whole bar; per-field min_by keeps
    # fixed-width buffers, so Spark uses hash aggregation with map-side combine.
    fields = [c for c in STORED_COLUMNS if c not in ("ticker", "date")]
    first = cleaned.groupBy("ticker", "date").agg(*[F.min_by(c, "fetched_at").alias(c) for c in fields])
    return first.select(*STORED_COLUMNS)


ingest_price_bars = scan_price_bars


def new_price_bars(candidates: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Bars whose (ticker, date) is not stored yet; stored bars are never revised."""
    if stored is None:
        return candidates
    return candidates.join(stored.select("ticker", "date"), ["ticker", "date"], "left_anti")


def rejected_price_bars(
    bars: DataFrame,
    dictionary: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Landed bars the ingest does not store, each with the first reason that applies:
    unknown_ticker, outside_window, missing_price, then duplicate."""
    known = universe(dictionary).select("ticker", F.lit(True).alias("_known"))
    flagged = bars.join(known, "ticker", "left").select(
        "ticker",
        "date",
        "fetched_at",
        F.when(F.col("_known").isNull(), F.lit("unknown_ticker"))
        .when(~_in_window(as_of, lookback_days) | F.col("date").isNull(), F.lit("outside_window"))
        .when(~_usable(bars), F.lit("missing_price"))
        .alias("reason"),
    )
    # Copies are first counted per fetch, so a much-repeated bar is a few rows
    # when each fetch is compared with the one that is stored.
    counted = flagged.where(F.col("reason").isNull()).groupBy("ticker", "date", "fetched_at").agg(F.count(F.lit(1)).alias("n"))
    kept = counted.groupBy("ticker", "date").agg(F.min("fetched_at").alias("_kept_at"))
    extra = F.col("n") - (F.col("fetched_at") == F.col("_kept_at")).cast("int")
    duplicates = counted.join(kept, ["ticker", "date"]).where(extra > 0).select(
        "ticker", "date", "fetched_at", F.explode(F.array_repeat(F.lit("duplicate"), extra.cast("int"))).alias("reason")
    )
    return flagged.where(F.col("reason").isNotNull()).unionByName(duplicates)


def revised_price_bars(
    bars: DataFrame,
    dictionary: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Stored bars whose later landed copies carry a different close.

    Per stored (ticker, date): the kept close and fetch time, the latest later
    copy's close and fetch time, and the number of later copies; listed when at
    least one later copy's close differs from the kept one.
    """
    windowed = bars.where(_in_window(as_of, lookback_days))
    known = windowed.join(universe(dictionary), "ticker", "left_semi")
    cleaned = clean_prices(known)
    # Copies of one fetch are equal, so they are counted first; the rest is one aggregation per bar.
    fetches = cleaned.groupBy("ticker", "date", "fetched_at").agg(F.min("close").alias("close"), F.count(F.lit(1)).alias("n"))
    per_bar = fetches.groupBy("ticker", "date").agg(
        F.min_by("close", "fetched_at").alias("kept_close"),
        F.min("fetched_at").alias("kept_fetched_at"),
        F.max_by("close", "fetched_at").alias("latest_close"),
        F.max("fetched_at").alias("latest_fetched_at"),
        (F.sum("n") - F.min_by("n", "fetched_at")).alias("n_later"),
        (F.min("close") < F.max("close")).alias("_differs"),
    )
    return per_bar.where("_differs").drop("_differs")


def latest_prices(prices: DataFrame, ticker: str = "VNTX", k: int = 5) -> DataFrame:
    """The k newest stored bars of one ticker (case-sensitive)."""
    return prices.where(F.col("ticker") == ticker).orderBy(F.desc("date")).limit(k).select(*STORED_COLUMNS)


def price_fetch_report(
    bars: DataFrame,
    dictionary: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """One row per ticker of the universe: bars landed, stored and rejected by
    reason, first and last stored date, trading days missing in between, and
    bars that only match when case is ignored (`n_other_case`).

    Everything is counted per ticker before it is joined.
    """
    tickers = universe(dictionary)
    stored = scan_price_bars(bars, dictionary, as_of, lookback_days).select("ticker", "date")
    landed = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("n_landed"))
    reasons = ("outside_window", "missing_price", "duplicate")
    rejected = rejected_price_bars(bars, dictionary, as_of, lookback_days).groupBy("ticker").agg(
        *[F.count_if(F.col("reason") == reason).alias(f"n_{reason}") for reason in reasons]
    )
    # One row per trading day, numbered, whatever the number of bars.
    days = stored.select("date").distinct().withColumn("day", F.row_number().over(Window.orderBy("date")))
    spans = stored.join(days, "date").groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_stored"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        (F.max("day") - F.min("day") + 1 - F.count(F.lit(1))).alias("n_missing_days"),
    )
    other = landed.join(tickers, "ticker", "left_anti").groupBy(F.lower("ticker").alias("_lower")).agg(F.sum("n_landed").alias("n_other_case"))
    joined = tickers.withColumn("_lower", F.lower("ticker")).join(other, "_lower", "left")
    for counts in (landed, rejected, spans):
        joined = joined.join(counts, "ticker", "left")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)
    return joined.select(
        "ticker", count("n_landed"), count("n_stored"), *[count(f"n_{reason}") for reason in reasons],
        "first_date", "last_date", count("n_missing_days"), count("n_other_case"),
    )
