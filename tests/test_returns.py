"""Forward returns and as-of lookups on hand-built bars and articles."""

from __future__ import annotations

import datetime as dt

import pytest

from tickertape.operators import returns

D = dt.date
T = dt.datetime

# Made-up closes and articles for the test (October 2025; the 3rd is a Friday).
CLOSES = {
    "AAPL": {1: 100.0, 2: 102.0, 3: 101.0, 6: 104.0, 7: 103.0, 8: 106.0},
    "MSFT": {2: 200.0, 3: 190.0},
    "TSLA": {2: 0.0, 3: 50.0},
}

ARTICLES = [
    (1, "AAPL,MSFT", T(2025, 10, 2, 12, 0)),
    (2, "AAPL", T(2025, 10, 3, 23, 59)),
    (3, "AAPL", T(2025, 10, 4, 9, 0)),
    (4, "AAPL", T(2025, 10, 8, 9, 0)),
    (5, "AAPL", T(2025, 9, 30, 9, 0)),
    (6, "TSLA", T(2025, 10, 2, 9, 0)),
    (7, "NVDA", T(2025, 10, 2, 9, 0)),
]


@pytest.fixture()
def prices(spark):
    rows = [(t, D(2025, 10, d), c, c, c, c, c, 1) for t, days in CLOSES.items() for d, c in days.items()]
    return spark.createDataFrame(
        rows, "ticker string, date date, open double, high double, low double, close double, adj_close double, volume bigint"
    )


def article_frame(spark, rows):
    return spark.createDataFrame(
        [(i, "src", f"u{i}", f"title {i}", ts, "", "", "", tickers) for i, tickers, ts in rows],
        "id bigint, source string, url string, title string, published_at timestamp_ntz, author string, "
        "summary string, text string, tickers string",
    )


def test_hand_cases(spark, prices):
    out = returns.build_forward_returns(article_frame(spark, ARTICLES), prices)
    got = {(r.article_id, r.ticker): r for r in out.collect()}
    assert set(got) == {(1, "AAPL"), (1, "MSFT"), (2, "AAPL"), (3, "AAPL")}

    def check(key, dates, rets):
        r = got[key]
        assert (r.p0_date, r.p1_date, r.p2_date, r.p5_date) == tuple(D(2025, 10, d) if d else None for d in dates)
        for value, expected in zip((r.ret_1d, r.ret_2d, r.ret_5d), rets):
            if expected is None:
                assert value is None
            else:
                assert value == pytest.approx(expected, rel=1e-12)

    check((1, "AAPL"), (2, 3, 6, 7), (-1 / 102, 2 / 102, 1 / 102))
    check((1, "MSFT"), (2, 3, None, None), (-0.05, None, None))
    check((2, "AAPL"), (3, 6, 6, 8), (3 / 101, 3 / 101, 5 / 101))
    check((3, "AAPL"), (3, 6, 6, None), (3 / 101, 3 / 101, None))


def test_repeated_items_and_padding(spark, prices):
    rows = [(10, " AAPL, AAPL ,,", T(2025, 10, 2, 8, 0)), (11, ",, ", T(2025, 10, 2, 8, 0)), (12, None, T(2025, 10, 2, 8, 0))]
    out = returns.build_forward_returns(article_frame(spark, rows), prices).collect()
    assert [(r.article_id, r.ticker) for r in out] == [(10, "AAPL"), (10, "AAPL")]


def test_explode_positions(spark):
    rows = [(1, " AAA, BBB,", T(2025, 1, 2)), (2, "AAA,BBB,AAA", T(2025, 1, 2)), (3, ", ,", T(2025, 1, 2)), (4, "", T(2025, 1, 2))]
    out = sorted((r.id, r.pos, r.ticker) for r in returns.explode_tickers(article_frame(spark, rows)).collect())
    assert out == [(1, 0, "AAA"), (1, 1, "BBB"), (2, 0, "AAA"), (2, 1, "BBB"), (2, 2, "AAA")]


def test_asof_lookups_outside_the_bar_range(spark, prices):
    pairs = spark.createDataFrame(
        [(1, "AAPL", D(2025, 10, 20)), (2, "AAPL", D(2025, 9, 28)), (3, "NVDA", D(2025, 10, 2))],
        "id bigint, ticker string, day date",
    )
    back = {r.id: (r.p0_date, r.p0_close) for r in returns.asof_backward(pairs, prices).collect()}
    assert back == {1: (D(2025, 10, 8), 106.0)}
    fwd = {(r.id, r.horizon): (r.target_date, r.pn_date) for r in returns.asof_forward(pairs, prices).collect()}
    assert fwd == {
        (2, 1): (D(2025, 9, 29), D(2025, 10, 1)),
        (2, 2): (D(2025, 9, 30), D(2025, 10, 1)),
        (2, 5): (D(2025, 10, 3), D(2025, 10, 3)),
    }


def test_any_horizons_long_form(spark, prices):
    out = returns.forward_returns_at_horizons(article_frame(spark, ARTICLES[:1]), prices, (1, 4, 30)).collect()
    got = {(r.ticker, r.horizon): (r.pn_date, r.ret) for r in out}
    assert got[("AAPL", 1)] == (D(2025, 10, 3), pytest.approx(-1 / 102))
    assert got[("AAPL", 4)] == (D(2025, 10, 6), pytest.approx(2 / 102))
    assert got[("AAPL", 30)] == (None, None)
    assert got[("MSFT", 4)] == (None, None)


def test_run_metrics_add_up(spark, prices):
    m = returns.returns_run_metrics(article_frame(spark, ARTICLES), prices).first()
    assert (m.pairs, m.no_prices, m.no_base, m.zero_base, m.no_later, m.kept) == (8, 1, 1, 1, 1, 4)


def test_no_nested_loop_or_cartesian_join(spark, prices):
    plan = returns.build_forward_returns(article_frame(spark, ARTICLES), prices)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_excess_returns_against_hand_index(spark, prices):
    rets = returns.build_forward_returns(article_frame(spark, ARTICLES), prices)
    out = {(r.article_id, r.ticker, r.horizon): r for r in returns.excess_forward_returns(rets, prices).collect()}
    # Daily returns by date: AAPL every bar; MSFT on the 3rd; TSLA has a zero base on the 3rd.
    daily = {2: [0.02], 3: [-1 / 102, -0.05], 6: [3 / 101], 7: [-1 / 104], 8: [3 / 103]}
    level, levels = 1.0, {1: 1.0}
    for day in (2, 3, 6, 7, 8):
        level *= 1 + sum(daily[day]) / len(daily[day])
        levels[day] = level
    r = out[(1, "AAPL", 1)]
    assert r.market_ret == pytest.approx(levels[3] / levels[2] - 1)
    assert r.excess_ret == pytest.approx(-1 / 102 - (levels[3] / levels[2] - 1))
    assert out[(2, "AAPL", 5)].market_ret == pytest.approx(levels[8] / levels[3] - 1)
    assert (1, "MSFT", 2) not in out
