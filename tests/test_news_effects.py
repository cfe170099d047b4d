"""Portfolio, pairs of tickers, words, pattern audit and walk-forward model against plain Python and NumPy."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tickertape.operators import  walk_forward
from tickertape.plans import jobs
from tickertape.sources.tables import read_table

from .helpers import normalized


@pytest.fixture(scope="module")
def tables(spark, sf001):
    rows = jobs.build_ticker_day_panel(spark, sf001)
    return rows, rows.toPandas().sort_values(["ticker", "date"]).reset_index(drop=True), read_table(spark, sf001, "articles")


def tickers_of(r) -> list[str]:
    return sorted({t.strip(" ") for t in (r.tickers or "").split(",")} - {""})


def test_pairs_of_tickers(spark, sf001, tables):
    _, data, articles = tables
    lists = [t for r in articles.collect() if (t := tickers_of(r))]
    single, both = Counter(t for x in lists for t in x), Counter(p for x in lists for p in combinations(x, 2))
    series = {t: g.dropna(subset="excess_ret").set_index("date").excess_ret for t, g in data.groupby("ticker")}
    expected = []
    for (a, b), n in both.items():
        days = sorted(set(series.get(a, {}).keys()) & set(series.get(b, {}).keys())) if a in series and b in series else []
        x, y = ([series[t][d] for d in days] for t in (a, b)) if days else ([], [])
        corr = float(np.corrcoef(x, y)[0, 1]) if len(days) >= 3 and len(set(x)) > 1 < len(set(y)) else None
        expected.append((a, b, n, single[a], single[b], n * len(lists) / (single[a] * single[b]), len(days), corr))
    assert normalized(map(tuple, jobs.comentioned_tickers(spark, sf001).collect()), 7) == normalized(expected, 7) and len(expected) > 5


def test_words(spark, sf001, tables):
    rows, data, articles = tables
    following = data.assign(x=data.groupby("ticker").excess_ret.shift(-1))
    bars = {t: (list(g.date), list(g.x)) for t, g in following.groupby("ticker")}
    used = defaultdict(dict)
    for r in articles.collect():
        if r.published_at is None:
            continue
        words = {re.sub(r"^[^\w']+|[^\w']+$", "", w.replace("_", "\0")).replace("\0", "_").lower() for w in f"{r.title or ''} {r.summary or ''}".split()} - {""}
        for t in tickers_of(r):
            dates, xs = bars.get(t, ([], []))
            k = sum(d <= r.published_at.date() for d in dates) - 1
            if k >= 0 and not np.isnan(xs[k]):
                for w in words:
                    used[w][t, k] = xs[k]
    lexicon = {r.token.lower(): r.valence for r in read_table(spark, sf001, "lexicon").collect()}
    t_value = lambda x: float(np.mean(x) / (np.std(x, ddof=1) / len(x) ** 0.5)) if len(set(x)) > 1 else None
    expected = {w: (len(x), float(np.mean(list(x.values()))), t_value(list(x.values())), lexicon.get(w)) for w, x in used.items() if "_" not in w}
    got = {r.word: tuple(r)[1:] for r in jobs.word_return_effects(spark, sf001).collect() if "_" not in r.word}
    assert set(got) == set(expected) and len(got) > 50
    assert normalized(got.values(), 6) == normalized(expected.values(), 6)


def test_monthly_models(spark, tables):
    rows, data, _ = tables
    data = data[data.n_articles > 0].dropna().assign(log_articles=lambda d: np.log(d.n_articles.astype(float)), target=lambda d: (d.next_ret > 0).astype(int), month=lambda d: [x.replace(day=1) for x in d.date])
    expected = {}
    for month, test in data.groupby("month"):
        train = data[[x < month for x in data.next_date]]
        if train.target.nunique() < 2:
            continue
        x, y = train[list(walk_forward.FEATURES)].to_numpy(float), train.target.to_numpy()
        sd = np.where(x.max(axis=0) > x.min(axis=0), x.std(axis=0, ddof=1), np.inf)
        z, w = np.c_[np.ones(len(x)), (x - x.mean(axis=0)) / sd], np.zeros(8)
        for _ in range(60):
            p = 1 / (1 + np.exp(-z @ w))
            w -= np.linalg.solve((z.T * (p * (1 - p))) @ z + np.diag([0] + [1] * 7), z.T @ (p - y) + np.r_[0, w[1:]])
        score = np.c_[np.ones(len(test)), (test[list(walk_forward.FEATURES)].to_numpy(float) - x.mean(axis=0)) / sd] @ w
        up, down = score[test.target == 1], score[test.target == 0]
        auc = float(np.mean((up[:, None] > down) + 0.5 * (up[:, None] == down))) if len(up) and len(down) else None
        expected[month] = (len(train), len(test), float(np.mean((score > 0) == test.target)), float(test.target.mean()), auc)
    got = {r.month: tuple(r)[1:] for r in walk_forward.walk_forward(rows).collect()}
    assert len(got) == len(expected) > 3
    assert normalized((m, *v) for m, v in got.items()) == normalized((m, *v) for m, v in expected.items())
