"""A direction model trained on the past only, month by month.

Each month has a logistic model of its own. All are fitted at once: a pass over the
rows gives every model's loss, gradient and curvature as sums, and one Newton step moves them all. The
rows stay where they are; per month about fifty numbers are added up.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import save_dataset
from .ranking import running_totals

FEATURES = ("mean_sentiment", "sentiment_5", "log_articles", "ret", "ret_5", "volatility_20", "volume_ratio")
MOST_STEPS = 100


def direction_rows(panel: DataFrame) -> DataFrame:
    """Panel rows with news and no missing figure: month, next_date, the features as `x`, and target (1 if the next return is above 0)."""
    rows = panel.where("n_articles > 0").dropna().withColumn("log_articles", F.log("n_articles"))
    return rows.select(F.trunc("date", "month").alias("month"), "next_date", F.array(*FEATURES).alias("x"), (F.col("next_ret") > 0).cast("int").alias("target"))


def _sums(rows: DataFrame, months: list[dt.date], values: Callable[[int, np.ndarray, np.ndarray], np.ndarray], most: bool = False) -> dict[int, np.ndarray]:
    """Per month, the sums (or greatest values) of what `values` makes of its training rows: those whose outcome was known before it began."""
    starts = np.array(months, "datetime64[D]")

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, len(FEATURES))
            known, y = batch["next_date"].to_numpy(zero_copy_only=False).astype("datetime64[D]"), batch["target"].to_numpy()
            for k, start in enumerate(starts):
                if (old := known < start).any():
                    new = values(k, x[old], y[old])
                    total[k] = new if k not in total else np.maximum(total[k], new) if most else total[k] + new
        for k, value in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([k] * len(value)), pa.array(np.arange(len(value))), pa.array(value)], ["month", "place", "value"])

    added = rows.mapInArrow(add, "month long, place long, value double").groupBy("month", "place").agg((F.max if most else F.sum)("value").alias("value"))
    out: dict[int, list] = {}
    for r in added.orderBy("month", "place").collect():
        out.setdefault(r["month"], []).append(r["value"])
    return {k: np.array(v) for k, v in out.items()}


def fit_monthly(rows: DataFrame, months: list[dt.date]) -> dict[int, tuple[int, np.ndarray]]:
    """Per index of `months` with both targets in training: the number of training rows, and intercept and weights for the features as they are.

    Each model minimises the summed log loss plus half the sum of squared weights over features that are centred and scaled by
    its training rows; a feature that is constant there has no weight. Newton steps are halved until the loss falls, and stop at the optimum.
    """
    moments = _sums(rows, months, lambda k, x, y: np.r_[len(y), y.sum(), x.sum(axis=0)])
    moments = {k: m for k, m in moments.items() if 0 < m[1] < m[0]}
    edges = _sums(rows, months, lambda k, x, y: np.r_[x.max(axis=0), -x.min(axis=0)], most=True)
    mean = {k: m[2:] / m[0] for k, m in moments.items()}
    squares = _sums(rows, months, lambda k, x, y: ((x - mean[k]) ** 2).sum(axis=0) if k in mean else np.zeros(len(FEATURES)))
    width = len(FEATURES)
    scale = {k: np.where(edges[k][:width] > -edges[k][width:], np.sqrt(squares[k] / (moments[k][0] - 1)), np.inf) for k in mean}
    penalty = np.r_[0, np.ones(width)]

    def loss_and_slopes(k: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        if k not in tried:
            return np.zeros(1)
        z = np.c_[np.ones(len(x)), (x - mean[k]) / scale[k]]
        score = z @ tried[k]
        p = 1 / (1 + np.exp(-np.clip(score, -700, 700)))
        return np.r_[(np.logaddexp(0, score) - y * score).sum(), z.T @ (p - y), ((z * (p * (1 - p))[:, None]).T @ z).ravel()]

    best = {k: (np.inf, np.zeros(width + 1), np.zeros(width + 1)) for k in mean}
    tried, done = {k: np.zeros(width + 1) for k in mean}, {}
    for _ in range(MOST_STEPS):
        if not tried:
            break
        for k, found in _sums(rows, months, loss_and_slopes).items():
            if k not in tried:
                continue
            w, (lowest, at, step) = tried[k], best[k]
            loss = found[0] + (penalty * w * w).sum() / 2
            if loss > lowest + 1e-12 * abs(lowest):
                step = step / 2
            else:
                slope = found[1 : width + 2] + penalty * w
                step = -np.linalg.solve(found[width + 2 :].reshape(width + 1, -1) + np.diag(penalty), slope)
                lowest, at = loss, w
            best[k], tried[k] = (lowest, at, step), at + step
            if np.abs(step).max() < 1e-10:
                done[k] = tried.pop(k)
    done |= tried
    raw = {k: w[1:] / scale[k] for k, w in done.items()}
    return {k: (int(moments[k][0]), np.r_[done[k][0] - raw[k] @ mean[k], raw[k]]) for k in done}


def walk_forward(panel: DataFrame) -> DataFrame:
    """Per month with test rows and both targets before it: rows trained on and tested, accuracy, share of rises, and area under the ROC curve.

    The AUC is the exact rank statistic with ties, NULL when the month has one target only.
    """
    spark = panel.sparkSession
    rows = save_dataset(direction_rows(panel), f"{new_run_dir(spark, 'walk-forward')}/rows")
    months = [r[0] for r in rows.select("month").distinct().orderBy("month").collect()]
    fitted = fit_monthly(rows, months)
    models = spark.createDataFrame([(months[k], n, float(w[0]), w[1:].tolist()) for k, (n, w) in sorted(fitted.items())], "month date, n_train bigint, intercept double, weights array<double>")
    score = F.aggregate(F.zip_with("x", "weights", lambda x, w: x * w), F.col("intercept"), lambda a, b: a + b)
    scored = rows.join(models, "month").select("month", "n_train", "target", score.alias("score"))
    per_score = scored.groupBy("month", "n_train", "score").agg(F.sum("target").alias("up"), F.sum(1 - F.col("target")).alias("down"))
    ranked = running_totals(per_score, ["month"], "score", value_col="down")
    total, up, down = F.sum(F.col("up") + F.col("down")), F.sum("up"), F.sum("down")
    right = F.sum(F.when(F.col("score") > 0, F.col("up")).otherwise(F.col("down")))
    wins = F.sum(F.col("up") * (F.col("_running") - F.col("down") / 2))
    return ranked.groupBy("month").agg(
        F.first("n_train").alias("n_train"), total.alias("n_test"), (right / total).alias("accuracy"), (up / total).alias("up_share"),
        F.when((up > 0) & (down > 0), wins / (up * down)).alias("auc"))
