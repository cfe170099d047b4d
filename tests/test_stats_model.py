"""Statistics and the direction model on a hand-built model dataset."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from tickertape.operators import model, stats

PAIRS = [(-0.8, -0.02), (-0.5, -0.01), (-0.2, 0.01), (0.0, 0.0), (0.0, 0.02), (0.3, -0.01), (0.6, 0.03), (0.9, 0.04)]
SCHEMA = (
    "article_id bigint, ticker string, published_at timestamp_ntz, sentiment double, "
    "ret_1d double, ret_2d double, ret_5d double"
)


def model_rows(spark, pairs, partitions=3):
    rows = [(i, f"T{i % 3}", dt.datetime(2025, 1, 1) + dt.timedelta(hours=i), s, r, None, None) for i, (s, r) in enumerate(pairs)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


def by_key(rows, *keys):
    return {tuple(getattr(r, k) for k in keys): r for r in rows}


def test_mean_ci_and_box(spark):
    cases = stats.complete_cases_by_horizon(model_rows(spark, PAIRS))
    ci = by_key(stats.return_mean_ci(cases).collect(), "horizon", "sentiment_label")
    assert len(ci) == 9
    neg, neu, pos = ci[(1, "Negative")], ci[(1, "Neutral")], ci[(1, "Positive")]
    assert (neg.n, neu.n, pos.n) == (3, 2, 3)
    assert neg.mean_ret == pytest.approx(-0.006667, abs=1e-6) and neg.ci_half == pytest.approx(0.017286, abs=1e-6)
    assert neu.mean_ret == pytest.approx(0.01) and neu.ci_half == pytest.approx(0.0196, abs=1e-6)
    assert pos.mean_ret == pytest.approx(0.02) and pos.ci_half == pytest.approx(0.029939, abs=1e-6)
    assert ci[(2, "Neutral")].n == 0 and ci[(2, "Neutral")].mean_ret is None
    for approximate in (False, True):
        box = by_key(stats.return_box_stats(cases, approximate=approximate).collect(), "horizon", "sentiment_label")
        assert len(box) == 9 and box[(5, "Positive")].n == 0 and box[(5, "Positive")].q1 is None
        if not approximate:
            assert (box[(1, "Negative")].q1, box[(1, "Negative")].median, box[(1, "Negative")].q3) == pytest.approx((-0.015, -0.01, 0.0))
            assert (box[(1, "Neutral")].q1, box[(1, "Neutral")].median, box[(1, "Neutral")].q3) == pytest.approx((0.005, 0.01, 0.015))
            assert (box[(1, "Positive")].q1, box[(1, "Positive")].median, box[(1, "Positive")].q3) == pytest.approx((0.01, 0.03, 0.035))


def test_box_matches_numpy_on_many_rows(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.normal(0, 0.02, 997), 6)
    values[:40] = 0.0
    values[40:45] = 0.5
    pairs = [(0.5, float(v)) for v in values]
    box = stats.return_box_stats(stats.complete_cases_by_horizon(model_rows(spark, pairs, 7))).collect()
    row = by_key(box, "horizon", "sentiment_label")[(1, "Positive")]
    q1, med, q3 = np.percentile(values, [25, 50, 75])
    assert (row.q1, row.median, row.q3) == pytest.approx((q1, med, q3), abs=1e-12)
    iqr = q3 - q1
    assert row.whisker_low == pytest.approx(min(values[values >= q1 - 1.5 * iqr].min(), q1))
    assert row.whisker_high == pytest.approx(max(values[values <= q3 + 1.5 * iqr].max(), q3))


def test_correlation_and_trend(spark):
    cases = stats.complete_cases_by_horizon(model_rows(spark, PAIRS))
    corr = by_key(stats.sentiment_correlation(cases).collect(), "horizon")
    assert corr[(1,)].n == 8 and corr[(1,)].pearson_r == pytest.approx(0.817806, abs=1e-6)
    assert corr[(2,)].n == 0 and corr[(2,)].pearson_r is None
    trend = stats.sentiment_trend(cases).orderBy("point").collect()
    assert len(trend) == 100 and trend[0].slope == pytest.approx(0.031096, abs=1e-6)
    assert trend[0].intercept == pytest.approx(0.006334, abs=1e-6)
    assert trend[0].x == pytest.approx(-0.8) and trend[-1].x == pytest.approx(0.9)
    assert trend[-1].y == pytest.approx(0.006334 + 0.031096 * 0.9, abs=1e-5)


def test_degenerate_inputs(spark):
    two = stats.complete_cases_by_horizon(model_rows(spark, PAIRS[:2]))
    assert by_key(stats.sentiment_correlation(two).collect(), "horizon")[(1,)].pearson_r is None
    flat = stats.complete_cases_by_horizon(model_rows(spark, [(0.1, r) for _, r in PAIRS], 4))
    assert by_key(stats.sentiment_correlation(flat).collect(), "horizon")[(1,)].pearson_r is None
    line = stats.sentiment_trend(flat).collect()
    assert len(line) == 100 and all(r.slope is None and r.y is None for r in line)
    one = stats.complete_cases_by_horizon(model_rows(spark, [(0.4, 0.01), (-0.3, 0.02), (-0.1, 0.03)]))
    ci = by_key(stats.return_mean_ci(one).collect(), "horizon", "sentiment_label")
    assert ci[(1, "Positive")].n == 1 and ci[(1, "Positive")].ci_half is None
    assert ci[(1, "Neutral")].n == 0


def test_labels_and_summary(spark):
    rows = model_rows(spark, PAIRS + [(None, 0.01)])
    counts = [(r.sentiment_label, r.n_rows) for r in stats.label_counts(rows).collect()]
    assert counts == [("Negative", 3), ("Neutral", 3), ("Positive", 3)]
    summary = stats.dataset_summary(rows).first()
    assert (summary.n_rows, summary.n_tickers) == (9, 3)
    empty = stats.dataset_summary(rows.limit(0)).first()
    assert (empty.n_rows, empty.n_tickers, empty.first_published) == (0, 0, None)


def _numpy_fit(x, y):
    """Newton's method on sum log(1 + exp(-s (w x + b))) + w^2 / 2."""
    w = b = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-(w * x + b)))
        g = np.array([np.sum((p - y) * x) + w, np.sum(p - y)])
        h = np.array([[np.sum(p * (1 - p) * x * x) + 1, np.sum(p * (1 - p) * x)], [np.sum(p * (1 - p) * x), np.sum(p * (1 - p))]])
        step = np.linalg.solve(h, g)
        w, b = w - step[0], b - step[1]
        if np.abs(step).max() < 1e-14:
            break
    return w, b


def test_direction_model(spark):
    rows = model.direction_target(model_rows(spark, PAIRS))
    fitted = model.fit_direction_model(rows)
    x = np.array([s for s, _ in PAIRS])
    y = np.array([1.0 if r > 0 else 0.0 for _, r in PAIRS])
    w, b = _numpy_fit(x, y)
    assert fitted.coefficient == pytest.approx(w, abs=1e-5) and fitted.intercept == pytest.approx(b, abs=1e-5)
    assert fitted.coefficient == pytest.approx(0.7513, abs=1e-4) and fitted.intercept == pytest.approx(-0.0278, abs=1e-4)
    predicted = model.predict_direction(rows, fitted)
    assert model.model_accuracy(predicted).first().accuracy == pytest.approx(0.625)
    auc = model.model_auc(predicted).first()
    assert (auc.n_pos, auc.n_neg) == (4, 4) and auc.auc == pytest.approx(0.78125)


def test_auc_matches_pair_count_with_ties(spark):
    rng = np.random.default_rng(3)
    scores = np.round(rng.random(300), 2)
    targets = (rng.random(300) < scores).astype(int)
    df = spark.createDataFrame([(float(s), int(t)) for s, t in zip(scores, targets)], "probability double, target int").repartition(5)
    pos, neg = scores[targets == 1], scores[targets == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    assert model.model_auc(df).first().auc == pytest.approx(wins / (len(pos) * len(neg)))
    one_class = df.where("target = 1")
    assert model.model_auc(one_class).first().auc is None


def test_split_is_stable_across_partitionings(spark):
    rows = [(i, f"T{i % 7}", dt.datetime(2025, 1, 1), 0.1, 0.01, None, None) for i in range(20000)]
    df = spark.createDataFrame(rows, SCHEMA)
    a = {(r.article_id, r.ticker): r.split for r in model.train_test_split(df.repartition(3)).collect()}
    b = {(r.article_id, r.ticker): r.split for r in model.train_test_split(df.repartition(11)).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.3) < 0.01


def test_statistics_match_duckdb_on_model_dataset(spark, sf001):
    import duckdb

    from tickertape.plans import jobs

    model_df = jobs.materialized_model(spark, sf001, "stats-check")
    path = model_df.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW m AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(
        """CREATE VIEW c AS
           SELECT h AS horizon, sentiment, CASE h WHEN 1 THEN ret_1d WHEN 2 THEN ret_2d ELSE ret_5d END AS ret,
                  CASE WHEN sentiment > 0 THEN 'Positive' WHEN sentiment < 0 THEN 'Negative' ELSE 'Neutral' END AS label
           FROM m, (VALUES (1), (2), (5)) v(h)
           WHERE sentiment IS NOT NULL
             AND (CASE h WHEN 1 THEN ret_1d WHEN 2 THEN ret_2d ELSE ret_5d END) IS NOT NULL"""
    )
    cases = stats.complete_cases_by_horizon(model_df)
    box = by_key(stats.return_box_stats(cases).collect(), "horizon", "sentiment_label")
    for h, label, n, q1, med, q3 in con.execute(
        "SELECT horizon, label, count(*), quantile_cont(ret, 0.25), quantile_cont(ret, 0.5), quantile_cont(ret, 0.75) "
        "FROM c GROUP BY ALL"
    ).fetchall():
        row = box[(h, label)]
        assert row.n == n and (row.q1, row.median, row.q3) == pytest.approx((q1, med, q3), abs=1e-12)
    ci = by_key(stats.return_mean_ci(cases).collect(), "horizon", "sentiment_label")
    for h, label, mean, sd, n in con.execute("SELECT horizon, label, avg(ret), stddev_samp(ret), count(*) FROM c GROUP BY ALL").fetchall():
        assert ci[(h, label)].mean_ret == pytest.approx(mean, abs=1e-12)
        assert ci[(h, label)].ci_half == pytest.approx(1.96 * sd / math.sqrt(n), abs=1e-12)
    corr = by_key(stats.sentiment_correlation(cases).collect(), "horizon")
    trend = by_key(stats.sentiment_trend(cases).where("point = 0").collect(), "horizon")
    for h, r, slope, intercept in con.execute(
        "SELECT horizon, corr(sentiment, ret), regr_slope(ret, sentiment), regr_intercept(ret, sentiment) FROM c GROUP BY ALL"
    ).fetchall():
        assert corr[(h,)].pearson_r == pytest.approx(r, abs=1e-9)
        assert trend[(h,)].slope == pytest.approx(slope, abs=1e-9) and trend[(h,)].intercept == pytest.approx(intercept, abs=1e-9)


def test_sentiment_by_source(spark):
    rows = model_rows(spark, PAIRS + [(0.5, None)])
    articles = spark.createDataFrame([(i, "A" if i < 5 else "B") for i in range(9)], "id bigint, source string")
    out = {r.source: r for r in stats.sentiment_by_source(rows, articles).collect()}
    a, b = out["A"], out["B"]
    assert (a.n_rows, a.n_articles, b.n_rows) == (5, 5, 3)
    xs, ys = zip(*PAIRS[:5])
    assert a.mean_sentiment == pytest.approx(sum(xs) / 5) and a.mean_ret_1d == pytest.approx(sum(ys) / 5)
    assert a.pearson_r == pytest.approx(float(np.corrcoef(xs, ys)[0, 1]))
    assert list(out) == ["A", "B"]


def test_approximate_statistics_within_tolerance(spark, sf001):
    from tickertape.plans import jobs

    model_df = jobs.materialized_model(spark, sf001, "approx-check")
    exact = stats.dataset_summary(model_df).first()
    approx = stats.dataset_summary(model_df, approximate=True).first()
    assert abs(approx.n_tickers - exact.n_tickers) <= 0.05 * exact.n_tickers and approx.n_rows == exact.n_rows
    cases = stats.complete_cases_by_horizon(model_df)
    groups = {}
    for r in cases.select("horizon", "sentiment", "ret").collect():
        label = "Positive" if r.sentiment > 0 else "Negative" if r.sentiment < 0 else "Neutral"
        groups.setdefault((r.horizon, label), []).append(r.ret)
    for row in stats.return_box_stats(cases, approximate=True).collect():
        values = sorted(groups.get((row.horizon, row.sentiment_label), []))
        assert row.n == len(values)
        if not values:
            assert row.q1 is None
            continue
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert q in values
            ranks = [i for i, v in enumerate(values) if v == q]
            target = (len(values) - 1) * p
            assert min(abs(i - target) for i in ranks) <= 0.01 * len(values) + 1e-9


def test_box_with_a_return_that_many_rows_share(spark):
    values = [0.01] * 5000 + [i / 1000 for i in range(-60, 90)]
    cases = spark.createDataFrame([(1, 0.5, v) for v in values], "horizon int, sentiment double, ret double")
    box = stats.return_box_stats(cases).where("n > 0").first()
    assert [box.q1, box.median, box.q3] == pytest.approx(np.quantile(values, (0.25, 0.5, 0.75)).tolist())
    assert (box.n, box.whisker_low, box.whisker_high) == (len(values), 0.01, 0.01)
