"""The shingle join against comparing all pairs, on rows made up for the test and on stored documents."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tickertape.llm import shingle_join


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_join.group(docs).collect() == []
    docs = spark.createDataFrame([(1, None), (None, "a b"), (2, "A  b"), (None, None)], "doc_id long, text string")
    assert sorted(map(str, map(tuple, shingle_join.group(docs).collect()))) == sorted(map(str, [(1, 0, 1), (None, 1, 2), (2, 1, 2), (None, 0, None)]))


def test_product_skips_no_pair():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 50)).astype(np.uint64)) for _ in range(700)]
    sizes = np.array([len(s) for s in sets])
    a, b = shingle_join.linked(sets, sizes, 60)
    plain_sets = [set(s.tolist()) for s in sets]
    expected = {(i, j) for i in range(700) for j in range(i) if 100 * len(plain_sets[i] & plain_sets[j]) >= 60 * len(plain_sets[i] | plain_sets[j])}
    assert {(max(p), min(p)) for p in zip(a.tolist(), b.tolist(), strict=True)} == expected and len(a) == len(expected) > 0
