"""News against later returns, compared with direct computations on small made-up panels."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from tickertape.operators.regression import NEEDED, TERMS, news_return_regression

SCHEMA = "ticker string, date date, n_articles bigint, mean_sentiment double, ret double, excess_ret double, ret_5 double, volatility_20 double, volume_ratio double, next_ret double"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    out = []
    for day in range(12):
        for ticker in "ABCDE":
            n = rng.choice([0, 0, 1, 3])
            figures = [rng.gauss(0, 0.02) if rng.random() > 0.05 else None for _ in range(6)]
            out.append((ticker, dt.date(2025, 3, 1) + dt.timedelta(day), n, rng.choice([-0.4, 0.0, 0.5]) if n else None, *figures))
    return out


def test_regression_equals_least_squares(spark, rows):
    got = news_return_regression(spark.createDataFrame(rows, SCHEMA)).toPandas().set_index("term")
    df = pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")]).dropna(subset=list(NEEDED))
    df["mean_sentiment"] = df["mean_sentiment"].fillna(0.0)
    df["ln_articles"] = np.log1p(df["n_articles"])
    centred = df[[*TERMS, "next_ret"]] - df.groupby("date")[[*TERMS, "next_ret"]].transform("mean")
    x, y = centred[list(TERMS)].to_numpy(float), centred["next_ret"].to_numpy(float)
    effects = np.linalg.lstsq(x, y, rcond=None)[0]
    moved = pd.DataFrame(x * (y - x @ effects)[:, None]).groupby(df["date"].to_numpy()).sum().to_numpy()
    inverse = np.linalg.inv(x.T @ x)
    errors = np.sqrt(np.diag(inverse @ moved.T @ moved @ inverse))
    assert set(got["n_rows"]) == {len(df)} and set(got["n_dates"]) == {df["date"].nunique()}
    for name, expected in (("coefficient", effects), ("std_error", errors), ("t_value", effects / errors)):
        np.testing.assert_allclose(got.loc[list(TERMS), name].to_numpy(float), expected, rtol=1e-8)


def test_regression_without_a_single_fit(spark, rows):
    for few in (rows[:0], rows[:5]):
        got = news_return_regression(spark.createDataFrame(few, SCHEMA)).collect()
        assert [r["term"] for r in got] == list(TERMS) and all(r["coefficient"] is None and r["t_value"] is None for r in got)
