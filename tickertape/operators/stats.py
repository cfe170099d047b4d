"""Sentiment-versus-return statistics over the model dataset.

Statistics run over article x ticker rows, so an article with two tickers
counts twice. Per-horizon statistics first reshape the dataset to
(horizon, sentiment, ret) rows that have both values; `horizon` is then just
one more grouping column. All aggregates combine map-side.

Spark runs in ANSI mode, where `corr` on a constant column fails; the
correlation is therefore built from `regr_*` sums with `try_divide`, and both
the correlation and the trend line are gated on the inputs not being
constant (rounding can otherwise leave a near-zero variance).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import running_totals
from .returns import DEFAULT_HORIZONS
from .sentiment import label_of

LABELS = ("Negative", "Neutral", "Positive")
TREND_POINTS = 100
CI_Z = 1.96
WHISKER_IQR = 1.5
QUARTILES = (0.25, 0.5, 0.75)


def complete_cases_by_horizon(model: DataFrame, horizons=DEFAULT_HORIZONS) -> DataFrame:
    """One row per model row and horizon with both sentiment and that return:
    article_id, ticker, published_at, horizon, sentiment, ret."""
    per_horizon = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"ret_{h}d").alias("ret")) for h in horizons])
    return (
        model.select("article_id", "ticker", "published_at", "sentiment", F.inline(per_horizon))
        .where(F.col("sentiment").isNotNull() & F.col("ret").isNotNull())
        .select("article_id", "ticker", "published_at", "horizon", "sentiment", "ret")
    )


def _horizon_grid(spark, horizons=DEFAULT_HORIZONS) -> DataFrame:
    return spark.createDataFrame([(int(h),) for h in horizons], "horizon int")


def _label_grid(spark, horizons=DEFAULT_HORIZONS) -> DataFrame:
    return spark.createDataFrame([(int(h), lab) for h in horizons for lab in LABELS], "horizon int, sentiment_label string")


def dataset_summary(model: DataFrame, approximate: bool = False) -> DataFrame:
    """Rows, distinct tickers (exact, or within about 2% when approximate) and
    the first and last publication time."""
    distinct = F.approx_count_distinct("ticker", 0.02) if approximate else F.count_distinct("ticker")
    return model.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        distinct.cast("bigint").alias("n_tickers"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    )


def sentiment_correlation(cases: DataFrame, horizons=DEFAULT_HORIZONS) -> DataFrame:
    """Pearson r of sentiment and return per horizon (always every horizon);
    NULL when n < 3 or either variable is constant."""
    stats = cases.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxy("ret", "sentiment").alias("sxy"),
        F.regr_sxx("ret", "sentiment").alias("sxx"),
        F.regr_syy("ret", "sentiment").alias("syy"),
        (F.min("sentiment") < F.max("sentiment")).alias("x_varies"),
        (F.min("ret") < F.max("ret")).alias("y_varies"),
    )
    r = F.when(
        (F.col("n") >= 3) & F.col("x_varies") & F.col("y_varies"),
        F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))),
    )
    grid = _horizon_grid(cases.sparkSession, horizons)
    return grid.join(F.broadcast(stats), "horizon", "left").select(
        "horizon", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), r.alias("pearson_r")
    )


def label_counts(model: DataFrame) -> DataFrame:
    """Model rows per sentiment label, largest first; absent labels omitted."""
    labelled = model.select(label_of(F.col("sentiment")).alias("sentiment_label"))
    return (
        labelled.groupBy("sentiment_label")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .orderBy(F.desc("n_rows"), "sentiment_label")
    )


def sentiment_trend(cases: DataFrame, points: int = TREND_POINTS) -> DataFrame:
    """Least-squares line of return on sentiment per horizon, evaluated at
    `points` even steps from the smallest to the largest sentiment."""
    fit = cases.groupBy("horizon").agg(
        F.regr_slope("ret", "sentiment").alias("slope"),
        F.regr_intercept("ret", "sentiment").alias("intercept"),
        F.min("sentiment").alias("lo"),
        F.max("sentiment").alias("hi"),
    )
    varies = F.col("lo") < F.col("hi")
    gated = fit.select(
        "horizon", "lo", "hi",
        F.when(varies, F.col("slope")).alias("slope"),
        F.when(varies, F.col("intercept")).alias("intercept"),
    )
    line = gated.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    return line.select(
        "horizon", "point", "slope", "intercept", x.alias("x"), (F.col("intercept") + F.col("slope") * x).alias("y")
    )


def _labelled(cases: DataFrame) -> DataFrame:
    return cases.select("horizon", label_of(F.col("sentiment")).alias("sentiment_label"), "ret")


def return_mean_ci(cases: DataFrame, horizons=DEFAULT_HORIZONS) -> DataFrame:
    """Per horizon and label (always all nine): n, mean return and the 95%
    normal half-width 1.96 * s / sqrt(n) (s with divisor n - 1)."""
    stats = _labelled(cases).groupBy("horizon", "sentiment_label").agg(
        F.count(F.lit(1)).alias("n"), F.avg("ret").alias("mean_ret"), F.stddev_samp("ret").alias("sd")
    )
    grid = _label_grid(cases.sparkSession, horizons)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return grid.join(F.broadcast(stats), ["horizon", "sentiment_label"], "left").select(
        "horizon", "sentiment_label", n.alias("n"), "mean_ret",
        F.when(n > 1, F.lit(CI_Z) * F.col("sd") / F.sqrt(n)).alias("ci_half"),
    )


def _exact_quartiles(counted: DataFrame) -> DataFrame:
    """Exact interpolated quartiles per (horizon, label), at position (n - 1) * p
    of the sorted returns. `counted` has one row per distinct return with its
    count `times`, so a return that many articles share is one row of the
    distributed running count."""
    keys = ["horizon", "sentiment_label"]
    counts = counted.groupBy(*keys).agg(F.sum("times").alias("n"))
    running = running_totals(counted, keys, "ret", value_col="times")
    wanted = counts.select(
        *keys, "n",
        F.explode(F.array(*[F.lit(p) for p in QUARTILES])).alias("p"),
    ).select(*keys, "n", "p", (F.col("p") * (F.col("n") - 1)).alias("at"))
    needed = wanted.select(*keys, F.explode(F.array_distinct(F.array(F.floor("at"), F.ceil("at")))).alias("pos"))
    holds = (F.col("pos") < F.col("_running")) & (F.col("pos") >= F.col("_running") - F.col("times"))
    values = running.join(F.broadcast(needed), keys).where(holds).select(*keys, "pos", "ret")
    lo = values.select(*keys, F.col("pos").alias("lo_pos"), F.col("ret").alias("lo_ret"))
    hi = values.select(*keys, F.col("pos").alias("hi_pos"), F.col("ret").alias("hi_ret"))
    located = (
        wanted.withColumn("lo_pos", F.floor("at")).withColumn("hi_pos", F.ceil("at"))
        .join(lo, [*keys, "lo_pos"]).join(hi, [*keys, "hi_pos"])
    )
    q = F.col("lo_ret") + (F.col("at") - F.col("lo_pos")) * (F.col("hi_ret") - F.col("lo_ret"))
    names = ("q1", "median", "q3")
    return located.groupBy(*keys, "n").agg(
        *[F.max(F.when(F.col("p") == p, q)).alias(name) for p, name in zip(QUARTILES, names)]
    )


def _approx_quartiles(labelled: DataFrame, accuracy: int) -> DataFrame:
    keys = ["horizon", "sentiment_label"]
    q = F.percentile_approx("ret", list(QUARTILES), accuracy)
    return labelled.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        *keys, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )


def return_box_stats(cases: DataFrame, approximate: bool = False, accuracy: int = 10_000, horizons=DEFAULT_HORIZONS) -> DataFrame:
    """Box-plot statistics per horizon and label (always all nine): n, q1,
    median, q3 and whiskers at the furthest returns within 1.5 IQR of the box,
    never inside it. Quartiles are exact, or approximate (each a return of the
    group whose rank is within n / accuracy of the exact position)."""
    keys = ["horizon", "sentiment_label"]
    labelled = _labelled(cases)
    if approximate:
        quartiles = _approx_quartiles(labelled, accuracy)
    else:
        labelled = labelled.groupBy(*keys, "ret").agg(F.count(F.lit(1)).alias("times"))
        quartiles = _exact_quartiles(labelled)
    fences = quartiles.select(
        *keys, "q1", "q3",
        (F.col("q1") - WHISKER_IQR * (F.col("q3") - F.col("q1"))).alias("low_fence"),
        (F.col("q3") + WHISKER_IQR * (F.col("q3") - F.col("q1"))).alias("high_fence"),
    )
    whiskers = (
        labelled.join(F.broadcast(fences), keys)
        .groupBy(*keys)
        .agg(
            F.min(F.when(F.col("ret") >= F.col("low_fence"), F.col("ret"))).alias("low_in"),
            F.max(F.when(F.col("ret") <= F.col("high_fence"), F.col("ret"))).alias("high_in"),
        )
    )
    grid = _label_grid(cases.sparkSession, horizons)
    joined = grid.join(F.broadcast(quartiles), keys, "left").join(F.broadcast(whiskers), keys, "left")
    return joined.select(
        *keys,
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "q1", "median", "q3",
        F.least(F.col("low_in"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("high_in"), F.col("q3")).alias("whisker_high"),
    )


def sentiment_return_report(model: DataFrame, horizons=DEFAULT_HORIZONS) -> DataFrame:
    """The whole sentiment-versus-return report as one tidy table:
    section, horizon, sentiment_label, point, metric, value.

    Sections: summary, correlation, label_counts, trend, box, mean_ci.
    """
    cases = complete_cases_by_horizon(model, horizons)
    null_int = F.lit(None).cast("int")
    null_str = F.lit(None).cast("string")

    def melt(df, section, metrics, horizon=null_int, label=null_str, point=null_int):
        cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        return df.select(
            F.lit(section).alias("section"), horizon.alias("horizon"), label.alias("sentiment_label"),
            point.alias("point"), F.inline(cells),
        )

    summary = dataset_summary(model).select(
        "n_rows", "n_tickers",
        F.unix_micros(F.col("first_published").cast("timestamp")).alias("first_published_us"),
        F.unix_micros(F.col("last_published").cast("timestamp")).alias("last_published_us"),
    )
    parts = [
        melt(summary, "summary", ["n_rows", "n_tickers", "first_published_us", "last_published_us"]),
        melt(sentiment_correlation(cases, horizons), "correlation", ["n", "pearson_r"], horizon=F.col("horizon")),
        melt(label_counts(model), "label_counts", ["n_rows"], label=F.col("sentiment_label")),
        melt(sentiment_trend(cases), "trend", ["slope", "intercept", "x", "y"], horizon=F.col("horizon"), point=F.col("point")),
        melt(return_box_stats(cases, horizons=horizons), "box", ["n", "q1", "median", "q3", "whisker_low", "whisker_high"],
             horizon=F.col("horizon"), label=F.col("sentiment_label")),
        melt(return_mean_ci(cases, horizons), "mean_ci", ["n", "mean_ret", "ci_half"],
             horizon=F.col("horizon"), label=F.col("sentiment_label")),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def sentiment_by_source(model: DataFrame, articles: DataFrame) -> DataFrame:
    """Per feed source: model rows, distinct articles, mean sentiment, mean
    1-day return and their Pearson correlation (NULL when fewer than 3 rows or
    either side is constant), largest source first."""
    sources = articles.select(F.col("id").alias("article_id"), "source")
    rows = model.where(F.col("sentiment").isNotNull() & F.col("ret_1d").isNotNull()).join(sources, "article_id")
    per_source = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("article_id").alias("n_articles"),
        F.avg("sentiment").alias("mean_sentiment"),
        F.avg("ret_1d").alias("mean_ret_1d"),
        F.regr_sxy("ret_1d", "sentiment").alias("sxy"),
        F.regr_sxx("ret_1d", "sentiment").alias("sxx"),
        F.regr_syy("ret_1d", "sentiment").alias("syy"),
        (F.min("sentiment") < F.max("sentiment")).alias("x_varies"),
        (F.min("ret_1d") < F.max("ret_1d")).alias("y_varies"),
    )
    r = F.when(
        (F.col("n_rows") >= 3) & F.col("x_varies") & F.col("y_varies"),
        F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))),
    )
    return per_source.select(
        "source", F.col("n_rows").cast("bigint"), F.col("n_articles").cast("bigint"),
        "mean_sentiment", "mean_ret_1d", r.alias("pearson_r"),
    ).orderBy(F.desc("n_rows"), "source")
