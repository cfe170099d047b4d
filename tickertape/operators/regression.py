"""Whether the news of a ticker says anything about its next return that prices and volume don't."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TERMS = {
    "mean_sentiment": "coalesce(mean_sentiment, 0.0D)", "ln_articles": "ln(1 + n_articles)", "ret": "ret",
    "ret_5": "ret_5", "volatility_20": "volatility_20", "volume_ratio": "volume_ratio",
}
NEEDED = ("ret", "ret_5", "volatility_20", "volume_ratio", "next_ret")
SCHEMA = "term string, n_rows bigint, n_dates bigint, coefficient double, std_error double, t_value double"


def news_return_regression(panel: DataFrame) -> DataFrame:
    """A row per term: its least-squares effect on the next return within a date, with errors that may move together on a date.

    Only rows with all figures count. Effects and errors are null where the terms don't determine a single fit.

    One pass gives each date's centred products of all terms. They are enough for the errors too, since the products of
    terms and residuals follow from them. So no row is sent, and what is collected is one row per date.
    """
    rows = panel.dropna(subset=NEEDED).select("date", F.col("next_ret").alias("y"), *[F.expr(e).alias(f"x{k}") for k, e in enumerate(TERMS.values())])
    names, width = [*[f"x{k}" for k in range(len(TERMS))], "y"], len(TERMS)
    products = [(F.covar_pop(names[j], names[k]) * F.count("*")).alias(f"p{j}_{k}") for k in range(width + 1) for j in range(k + 1) if j < width]
    days = rows.groupBy("date").agg(F.count("*").alias("n"), *products).orderBy("date").toPandas()
    both = np.zeros((len(days), width, width + 1))
    for k in range(width + 1):
        for j in range(min(k + 1, width)):
            both[:, j, k] = days[f"p{j}_{k}"]
            if k < width:
                both[:, k, j] = both[:, j, k]
    within, target = both[:, :, :width], both[:, :, width]
    total = within.sum(axis=0)
    scale = np.sqrt(np.diag(total))
    found = [(None, None, None)] * width
    if scale.all() and np.linalg.matrix_rank(total / np.outer(scale, scale), tol=1e-10, hermitian=True) == width:
        inverse = np.linalg.inv(total / np.outer(scale, scale)) / np.outer(scale, scale)
        effects = inverse @ target.sum(axis=0)
        left = target - within @ effects
        errors = np.sqrt(np.diag(inverse @ (left.T @ left) @ inverse))
        found = [(float(b), float(e), float(b / e) if e else None) for b, e in zip(effects, errors, strict=True)]
    counts = int(days["n"].sum()), len(days)
    return panel.sparkSession.createDataFrame([(term, *counts, *f) for term, f in zip(TERMS, found, strict=True)], SCHEMA)
