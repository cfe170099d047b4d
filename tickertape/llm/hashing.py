"""Hashes of words and word sequences for whole batches of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 4_000_000

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_random = np.random.default_rng(20_011)
_CODES = _random.integers(0, 2**64, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C13)
_STEPS = _random.integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def in_parts(batch: pa.RecordBatch, text: str = "text", part_bytes: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """All rows of a batch in slices of about `part_bytes` of text, which bounds the memory that hashing takes.

    A longer text is a slice of its own.
    """
    ends = np.r_[0, np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[text]), 0), np.int64))]
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + part_bytes, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a string column, and the index of each word's text.

    Words are the runs of characters between ASCII white space; null texts have none.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    data, offsets = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    solid = ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = solid[heads]
    at, starts = np.flatnonzero(solid), np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.searchsorted(at, starts)
    lengths = np.diff(np.append(first, len(at)))
    powers = np.cumprod(np.full(int(lengths.max()), _BASE), dtype=np.uint64)
    place = np.arange(len(at)) - np.repeat(first, lengths)
    hashes = np.add.reduceat(_CODES[data[at]] * powers[place], first)
    return mixed(hashes + lengths.astype(np.uint64)), np.searchsorted(offsets, starts, "right") - 1


def sequences(words: np.ndarray, owner: np.ndarray, size: int, salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all runs of `size` words inside one text, and the index of each run's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += mixed(words[k : k + n] ^ _STEPS[salt]) * _STEPS[k + 1] if salt else words[k : k + n] * _STEPS[k + 1]
    inside = np.flatnonzero(owner[:n] == owner[size - 1 :])
    return mixed(total[inside]), inside
