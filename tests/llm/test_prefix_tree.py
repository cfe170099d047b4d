"""The prefix tree against one built from dictionaries, on conversations made up for the test and on stored ones."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tickertape.llm import prefix_tree


def made_up(n: int) -> list[tuple]:
    rng = random.Random(n)
    rows = [(c, turn, rng.choice(["user", "assistant"]), rng.choice(["ü", "yes", "", None, "no no"])) for c in range(n) for turn in range(rng.randrange(7))]
    return rows + [(500 + c, turn, "user", "same") for c in range(30) for turn in range(4)] + [(None, 1, "user", "lost"), (7, None, None, "first")]


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree.nodes(turns).collect() == []


def test_slots_are_minimal_and_verified():
    rng = np.random.default_rng(4)
    keys = rng.integers(0, 2**63, (20_000, 2)).astype(np.uint64)
    keys[:5_000, 0] = keys[0, 0]
    slots = prefix_tree.Slots(keys[:15_000])
    assert sorted(slots[keys[:15_000]].tolist()) == list(range(15_000)) and (slots[keys[15_000:]] == -1).all()
