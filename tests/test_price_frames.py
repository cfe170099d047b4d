"""Many wide price frames of different layouts, reshaped at once."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from tickertape.sources.prices import reshape_frames

SCHEMA = "frame string, date date, header array<string>, values array<double>, ticker string"
DAY, NEXT = dt.date(2025, 3, 3), dt.date(2025, 3, 4)
FIELDS = ["Open", "High", "Low", "Close", "Volume"]


def test_each_layout_gives_its_bars(spark):
    two = [1.0, 2.0, 0.5, 1.5, 10.0, 3.0, 4.0, 2.5, 3.5, 20.0]
    frames = spark.createDataFrame([
        ("flat", DAY, [*FIELDS, "Adj Close"], [1.0, 2.0, 0.5, 1.5, 10.0, 1.4], "A.B"),
        ("by field", DAY, [f"{f}|{t}" for t in ("A.B", "C") for f in FIELDS], two, None),
        ("by ticker", DAY, [f"{t}|{f}" for t in ("A.B", "C") for f in FIELDS], two, None),
        ("by ticker", NEXT, [f"{t}|{f}" for t in ("A.B", "C") for f in FIELDS], [None] * 5 + two[5:], None),
    ], SCHEMA)
    a, c = ("A.B", DAY, 1.0, 2.0, 0.5, 1.5, None, 10), ("C", DAY, 3.0, 4.0, 2.5, 3.5, None, 20)
    expected = [("by field", *a), ("by field", *c), ("by ticker", *a), ("by ticker", *c), ("by ticker", "C", NEXT, *c[2:]), ("flat", *a[:6], 1.4, 10)]
    assert sorted(map(tuple, reshape_frames(frames).collect()), key=lambda r: r[:3]) == sorted(expected, key=lambda r: r[:3])
    assert reshape_frames(frames.limit(0)).count() == 0


@pytest.mark.parametrize(("header", "ticker", "said"), [
    (["Open|C", "High|C", "Low|C", "Close|C"], None, "price frame for C lacks field.s.: Volume"),
    (["Open", "High", "Close"], "C", "lacks field.s.: Low, Volume"),
    (FIELDS, None, "needs the ticker"),
    (["Open|C|x"], None, "unknown price frame layout"),
    (["Bid"], "C", "unknown price frame layout"),
    ([], "C", "unknown price frame layout"),
])
def test_bad_headers_fail(spark, header, ticker, said):
    frames = spark.createDataFrame([("f", DAY, header, [1.0] * len(header), ticker)], SCHEMA)
    with pytest.raises(PySparkException, match=said):
        reshape_frames(frames).collect()
