"""As-of lookups and forward returns after tagged articles.

For an article published on `day` about a ticker:

* p0 is the ticker's last bar dated on or before `day` (time of day ignored);
* pN is the first bar dated on or after `day + N` calendar days, so Friday
  news uses Monday's close for both N = 1 and N = 2;
* ret_N = (close(pN) - close(p0)) / close(p0); a zero base gives no row.

Neither lookup limits how far away the bar may be.

Design. Both lookups are answered on the price side and then joined once.
Per ticker, every bar is spread over the calendar days up to the next bar,
giving a dense calendar with one row per (ticker, day) between its first and
last bar. Each row holds its base bar and the first bar on or after that day,
so `lead(..., N)` over the dense calendar is the N-calendar-day target.
Articles then meet prices in a single equi-join on (ticker, day): there is no
range or nested-loop join, and articles never enter a window, so a heavily
covered ticker cannot skew one. Calendar windows are partitioned by ticker
and hold one row per day, bounded by the calendar span rather than the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import simple_return

DEFAULT_HORIZONS = (1, 2, 5)


# -- articles -------------------------------------------------------------

def tagged_articles(articles: DataFrame) -> DataFrame:
    """Stored articles that carry tickers and a publication time."""
    return articles.where(
        F.col("published_at").isNotNull() & F.col("tickers").isNotNull() & (F.col("tickers") != "")
    )


def ticker_items(tickers):
    """The comma-separated list split, items trimmed of spaces, empty items dropped."""
    return F.filter(F.transform(F.split(tickers, ","), lambda t: F.trim(t)), lambda t: t != "")


def explode_tickers(articles: DataFrame, *keep: str) -> DataFrame:
    """One row per ticker item of each tagged article: id, pos, ticker (+ `keep`).

    Repeated items are kept; case is kept; pos counts kept items from 0.
    """
    tagged = articles.where(F.col("tickers").isNotNull() & (F.col("tickers") != ""))
    return tagged.select("id", *keep, F.posexplode(ticker_items(F.col("tickers"))).alias("pos", "ticker"))


def dated_article_tickers(articles: DataFrame, *keep: str) -> DataFrame:
    """Article-ticker rows of tagged, dated articles with the publication day."""
    rows = explode_tickers(tagged_articles(articles), "published_at", *keep)
    return rows.withColumn("day", F.to_date("published_at"))


# -- prices ----------------------------------------------------------------

def price_calendar(prices: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS, price_col: str = "close") -> DataFrame:
    """Dense per-ticker calendar from the first to the last bar.

    Columns: ticker, day, p0_date, p0_close (last bar on or before day),
    on_date, on_close (first bar on or after day), and for each horizon N
    p{N}_date, p{N}_close (first bar on or after day + N). Requires one bar per
    (ticker, date), as the stored prices table guarantees.
    """
    if any(int(h) <= 0 for h in horizons):
        raise ValueError("horizons must be positive calendar-day counts")
    by_date = Window.partitionBy("ticker").orderBy("date")
    bars = prices.select("ticker", "date", F.col(price_col).alias("close")).select(
        "*",
        F.lead("date").over(by_date).alias("next_date"),
        F.lead("close").over(by_date).alias("next_close"),
    )
    last_day = F.coalesce(F.date_sub("next_date", 1), F.col("date"))
    spread = bars.select(
        "ticker",
        F.explode(F.sequence(F.col("date"), last_day)).alias("day"),
        F.col("date").alias("p0_date"),
        F.col("close").alias("p0_close"),
        "next_date",
        "next_close",
    )
    on_bar = F.col("day") == F.col("p0_date")
    calendar = spread.select(
        "ticker",
        "day",
        "p0_date",
        "p0_close",
        F.when(on_bar, F.col("p0_date")).otherwise(F.col("next_date")).alias("on_date"),
        F.when(on_bar, F.col("p0_close")).otherwise(F.col("next_close")).alias("on_close"),
    )
    by_day = Window.partitionBy("ticker").orderBy("day")
    leads = []
    for n in horizons:
        leads += [
            F.lead("on_date", int(n)).over(by_day).alias(f"p{n}_date"),
            F.lead("on_close", int(n)).over(by_day).alias(f"p{n}_close"),
        ]
    return calendar.select("*", *leads)


def ticker_span(prices: DataFrame, price_col: str = "close") -> DataFrame:
    """Per ticker: first and last bar dates and their closes."""
    return prices.groupBy("ticker").agg(
        F.min("date").alias("first_date"),
        F.min_by(price_col, "date").alias("first_close"),
        F.max("date").alias("last_date"),
        F.max_by(price_col, "date").alias("last_close"),
    )


# -- as-of lookups -----------------------------------------------------------

def article_ticker_pairs(articles: DataFrame) -> DataFrame:
    """Distinct (id, ticker) pairs of tagged, dated articles, with the day."""
    return dated_article_tickers(articles).select("id", "ticker", "day").distinct()


def asof_backward(pairs: DataFrame, prices: DataFrame) -> DataFrame:
    """Each pair's last bar dated on or before its day: id, ticker, day, p0_date, p0_close."""
    calendar = price_calendar(prices, horizons=())
    inside = pairs.join(calendar.select("ticker", "day", "p0_date", "p0_close"), ["ticker", "day"])
    after_last = (
        pairs.join(ticker_span(prices), "ticker")
        .where(F.col("day") > F.col("last_date"))
        .select("id", "ticker", "day", F.col("last_date").alias("p0_date"), F.col("last_close").alias("p0_close"))
    )
    return inside.select("id", "ticker", "day", "p0_date", "p0_close").unionByName(after_last)


def asof_forward(pairs: DataFrame, prices: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS) -> DataFrame:
    """Each pair's first bar dated on or after day + N, per horizon N:
    id, ticker, horizon, target_date, pn_date, pn_close."""
    targets = pairs.select(
        "id", "ticker", F.explode(F.array(*[F.lit(int(h)) for h in horizons])).alias("horizon"), "day"
    ).withColumn("target_date", F.date_add("day", F.col("horizon")))
    spanned = targets.join(ticker_span(prices), "ticker").where(F.col("target_date") <= F.col("last_date"))
    before_first = spanned.where(F.col("target_date") < F.col("first_date")).select(
        "id", "ticker", "horizon", "target_date",
        F.col("first_date").alias("pn_date"), F.col("first_close").alias("pn_close"),
    )
    calendar = price_calendar(prices, horizons=()).select(
        "ticker", F.col("day").alias("target_date"), F.col("on_date").alias("pn_date"), F.col("on_close").alias("pn_close")
    )
    inside = spanned.where(F.col("target_date") >= F.col("first_date")).select(
        "id", "ticker", "horizon", "target_date"
    ).join(calendar, ["ticker", "target_date"])
    columns = ["id", "ticker", "horizon", "target_date", "pn_date", "pn_close"]
    return inside.select(*columns).unionByName(before_first.select(*columns))


# -- forward returns ----------------------------------------------------------

def _priced_rows(rows: DataFrame, prices: DataFrame, horizons: Sequence[int], price_col: str) -> DataFrame:
    """Article-ticker rows joined to their calendar day, zero bases removed,
    with ret_{N} for each horizon."""
    calendar = price_calendar(prices, horizons, price_col)
    joined = rows.join(calendar, ["ticker", "day"]).where(F.col("p0_close") != 0)
    rets = [simple_return(F.col(f"p{n}_close"), F.col("p0_close")).alias(f"ret_{n}") for n in horizons]
    return joined.select("*", *rets)


def _any_return(horizons: Sequence[int]):
    cond = F.lit(False)
    for n in horizons:
        cond = cond | F.col(f"ret_{n}").isNotNull()
    return cond


def build_forward_returns(articles: DataFrame, prices: DataFrame, price_col: str = "close", pairs=None) -> DataFrame:
    """The returns dataset: one row per tagged, dated article and ticker item
    (repeats kept) with p0 and 1-, 2- and 5-day forward returns; rows without
    a base bar, with a zero base, or with no return at any horizon are dropped.

    `pairs`, an optional Observation, receives the number of article-ticker
    rows considered (as "rows") when the result is computed."""
    horizons = DEFAULT_HORIZONS
    rows = dated_article_tickers(articles, "title", "summary")
    if pairs is not None:
        rows = rows.observe(pairs, F.count(F.lit(1)).alias("rows"))
    priced = _priced_rows(rows, prices, horizons, price_col).where(_any_return(horizons))
    return priced.select(
        F.col("id").alias("article_id"),
        "ticker",
        "title",
        "summary",
        "published_at",
        "p0_date",
        *[F.col(f"p{n}_date") for n in horizons],
        *[F.col(f"ret_{n}").alias(f"ret_{n}d") for n in horizons],
    )


def forward_returns_at_horizons(
    articles: DataFrame, prices: DataFrame, horizons: Sequence[int] = (1, 3, 10, 30), price_col: str = "close"
) -> DataFrame:
    """Forward returns at any positive horizons, one row per article row and
    horizon: article_id, ticker, horizon, p0_date, pn_date, ret."""
    horizons = tuple(int(h) for h in horizons)
    rows = dated_article_tickers(articles)
    priced = _priced_rows(rows, prices, horizons, price_col).where(_any_return(horizons))
    per_horizon = F.array(
        *[
            F.struct(F.lit(n).alias("horizon"), F.col(f"p{n}_date").alias("pn_date"), F.col(f"ret_{n}").alias("ret"))
            for n in horizons
        ]
    )
    return priced.select(
        F.col("id").alias("article_id"), "ticker", "p0_date", F.inline(per_horizon)
    ).select("article_id", "ticker", "horizon", "p0_date", "pn_date", "ret")


def returns_run_metrics(articles: DataFrame, prices: DataFrame, price_col: str = "close") -> DataFrame:
    """Counts of one returns build over article-ticker rows (repeats included):
    pairs, no_prices, no_base, zero_base, no_later and kept, which add up."""
    horizons = DEFAULT_HORIZONS
    rows = dated_article_tickers(articles)
    calendar = price_calendar(prices, horizons, price_col)
    with_span = rows.join(ticker_span(prices, price_col), "ticker", "left")
    joined = with_span.join(calendar, ["ticker", "day"], "left")
    base_close = F.when(F.col("day") > F.col("last_date"), F.col("last_close")).otherwise(F.col("p0_close"))
    any_later = F.lit(False)
    for n in horizons:
        any_later = any_later | F.col(f"p{n}_close").isNotNull()
    status = (
        F.when(F.col("first_date").isNull(), "no_prices")
        .when(F.col("day") < F.col("first_date"), "no_base")
        .when(base_close == 0, "zero_base")
        .when(~any_later, "no_later")
        .otherwise("kept")
    )
    counted = joined.select(status.alias("status"))
    reasons = ("no_prices", "no_base", "zero_base", "no_later", "kept")
    return counted.agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"),
        *[F.count_if(F.col("status") == r).cast("bigint").alias(r) for r in reasons],
    )


def returns_preview(returns: DataFrame, n: int = 10) -> DataFrame:
    """The first rows of the returns dataset in stored order (ticker, published_at, article_id)."""
    return returns.orderBy("ticker", "published_at", "article_id").limit(n)


# -- market-adjusted returns ------------------------------------------------------

def market_index(prices: DataFrame, price_col: str = "close") -> DataFrame:
    """Equal-weighted universe index: date, market_return (mean of the tickers'
    returns since their previous bar) and level (cumulative product of
    1 + market_return, 1.0 before the first return).

    Daily returns use windows partitioned by ticker; the cumulative level runs
    over the per-date table, which has one row per trading day whatever the
    size of the data. Returns that are not finite are left out
    of the mean: one would spoil the level of every later day.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    daily = prices.select(
        "date", simple_return(F.col(price_col), F.lag(price_col).over(by_date)).alias("r")
    ).where(F.col("r").isNotNull() & ~F.isnan("r") & (F.abs("r") < float("inf")))
    market = daily.groupBy("date").agg(F.avg("r").alias("market_return"))
    dates = prices.select("date").distinct()
    per_day = dates.join(market, "date", "left").fillna(0.0, ["market_return"])
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "date", "market_return", F.exp(F.sum(F.log1p("market_return")).over(running)).alias("level")
    )


def excess_forward_returns(returns: DataFrame, prices: DataFrame, horizons=DEFAULT_HORIZONS, price_col: str = "close") -> DataFrame:
    """Forward returns net of the equal-weighted universe over the same bars:
    one row per returns row and horizon with a return, with article_id,
    ticker, horizon, p0_date, pn_date, ret, market_ret = level(pN) / level(p0)
    - 1 and excess_ret = ret - market_ret."""
    index = market_index(prices, price_col).select("date", "level")
    per_horizon = F.array(
        *[F.struct(F.lit(h).alias("horizon"), F.col(f"p{h}_date").alias("pn_date"), F.col(f"ret_{h}d").alias("ret"))
          for h in horizons]
    )
    rows = returns.select("article_id", "ticker", "p0_date", F.inline(per_horizon)).where(F.col("ret").isNotNull())
    base = index.select(F.col("date").alias("p0_date"), F.col("level").alias("level0"))
    later = index.select(F.col("date").alias("pn_date"), F.col("level").alias("leveln"))
    joined = rows.join(base, "p0_date", "left").join(later, "pn_date", "left")
    market = F.try_divide(F.col("leveln"), F.col("level0")) - 1
    return joined.select(
        "article_id", "ticker", "horizon", "p0_date", "pn_date", "ret",
        market.alias("market_ret"), (F.col("ret") - market).alias("excess_ret"),
    )
