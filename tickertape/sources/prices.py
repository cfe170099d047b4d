"""Wide daily price frames to long bars.

Price downloads come as wide frames indexed by date, in one of three column
layouts:

* flat: Date, Open, High, Low, Close, [Adj Close], Volume, for one ticker;
* (field, ticker): two-level columns such as "Close|AAPL";
* (ticker, field): two-level columns such as "AAPL|Close".

Two-level headers are flattened into names joined by `sep` ("|" by default).
All tickers of a frame are reshaped at once: the value columns are unpivoted
to (date, field, ticker, value) and pivoted back per (ticker, date) on the
known fields. Adj Close is always optional; a ticker lacking any of Open,
High, Low, Close or Volume, or a frame of another layout, is rejected before
any work.

`reshape_frames` takes any number of frames at once, stored as rows with their
header beside the values, so that no column names pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = {"Open": "open", "High": "high", "Low": "low", "Close": "close", "Adj Close": "adj_close", "Volume": "volume"}
REQUIRED = ("Open", "High", "Low", "Close", "Volume")
DATE = "Date"


def detect_layout(columns, sep: str = "|") -> str:
    """'flat', 'field_ticker' or 'ticker_field'; ValueError for anything else."""
    values = [c for c in columns if c.split(sep)[0] != DATE]
    if DATE not in [c.split(sep)[0] for c in columns]:
        raise ValueError("price frame has no Date column")
    if values and all(sep not in c for c in values):
        if all(c in FIELDS for c in values):
            return "flat"
        raise ValueError(f"unknown price columns: {sorted(set(values) - set(FIELDS))}")
    parts = [c.split(sep) for c in values]
    if parts and all(len(p) == 2 for p in parts):
        if all(p[0] in FIELDS for p in parts):
            return "field_ticker"
        if all(p[1] in FIELDS for p in parts):
            return "ticker_field"
    raise ValueError("unknown price frame layout")


def _fields_by_ticker(columns, layout: str, sep: str, ticker: str | None) -> dict:
    out: dict = {}
    for c in columns:
        if c.split(sep)[0] == DATE:
            continue
        if layout == "flat":
            field, t = c, ticker
        elif layout == "field_ticker":
            field, t = c.split(sep)
        else:
            t, field = c.split(sep)
        out.setdefault(t, {})[field] = c
    return out


def reshape_prices(frame: DataFrame, ticker: str | None = None, sep: str = "|") -> DataFrame:
    """Long bars (ticker, date, open, high, low, close, adj_close, volume), one
    row per ticker and date with all of open, high, low and close."""
    layout = detect_layout(frame.columns, sep)
    if layout == "flat" and not ticker:
        raise ValueError("a flat price frame needs the ticker it belongs to")
    by_ticker = _fields_by_ticker(frame.columns, layout, sep, ticker)
    for t, fields in by_ticker.items():
        missing = [f for f in REQUIRED if f not in fields]
        if missing:
            raise ValueError(f"price frame for {t} lacks field(s): {', '.join(missing)}")
    date_col = next(c for c in frame.columns if c.split(sep)[0] == DATE)
    cells = F.array(
        *[
            F.struct(F.lit(t).alias("ticker"), F.lit(FIELDS[f]).alias("field"), F.col(f"`{c}`").cast("double").alias("value"))
            for t, fields in by_ticker.items()
            for f, c in fields.items()
        ]
    )
    long = frame.select(F.to_date(F.col(f"`{date_col}`")).alias("date"), F.inline(cells))
    wide = long.groupBy("ticker", "date").pivot("field", list(FIELDS.values())).agg(F.first("value"))
    complete = F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("close").isNotNull()
    return wide.where(complete).select(
        "ticker", "date", "open", "high", "low", "close", "adj_close", F.col("volume").cast("bigint").alias("volume")
    )


def reshape_frames(frames: DataFrame, sep: str = "|") -> DataFrame:
    """Long bars of many wide frames: `frame` and the columns of `reshape_prices`, a row per frame, ticker and date with open, high, low and close.

    `frames` has a row per frame and date: `frame` (its name), `date`, `header` (the names of
    the value columns), `values` (in that order) and `ticker`, which only flat frames need.
    Each frame may have a layout of its own. The job fails on a header of unknown layout, on a flat
    frame without a ticker, and on a ticker that lacks a required field, naming the fields.
    """
    names = F.transform("header", lambda c: F.split(c, f"\\Q{sep}\\E"))
    known = lambda name: name.isin(*FIELDS)
    all_are = lambda size, at: F.forall("names", lambda p: (F.size(p) == size) & known(F.get(p, at)))
    layout = F.when(F.size("names") == 0, None).when(all_are(1, 0), "flat").when(all_are(2, 0), "field_ticker").when(all_are(2, 1), "ticker_field")
    df = frames.select("frame", "date", "ticker", "header", "values", names.alias("names")).withColumn("layout", layout)
    cells = F.transform("names", lambda p, k: F.struct(
        F.when(F.col("layout") == "flat", F.col("ticker")).when(F.col("layout") == "field_ticker", F.get(p, 1)).otherwise(F.get(p, 0)).alias("symbol"),
        F.when(F.col("layout") == "ticker_field", F.get(p, 1)).otherwise(F.get(p, 0)).alias("field"),
        F.get("values", k).alias("value")))
    wrong = lambda text: F.raise_error(F.concat(F.lit(text), F.coalesce(F.array_join("header", ", "), F.lit("no header"))))
    checked = F.when(F.col("layout").isNull(), wrong("unknown price frame layout: ")).when(
        (F.col("layout") == "flat") & F.col("ticker").isNull(), wrong("a flat price frame needs the ticker it belongs to: ")).otherwise(cells)
    of = lambda field: F.col("field") == field
    bars = df.select("frame", "date", F.inline(checked)).groupBy("frame", "symbol", "date").agg(
        F.collect_set("field").alias("fields"), *[F.max(F.when(of(f), F.col("value"))).alias(c) for f, c in FIELDS.items()])
    missing = F.array_except(F.array(*map(F.lit, REQUIRED)), "fields")
    lacks = F.raise_error(F.concat(F.lit("price frame for "), "symbol", F.lit(" lacks field(s): "), F.array_join(missing, ", ")))
    bars = bars.withColumn("symbol", F.when(F.size(missing) > 0, lacks).otherwise(F.col("symbol")))
    return bars.where("symbol is not null and open is not null and high is not null and low is not null and close is not null").select(
        "frame", F.col("symbol").alias("ticker"), F.to_date("date").alias("date"), "open", "high", "low", "close", "adj_close", F.col("volume").cast("bigint").alias("volume"))
