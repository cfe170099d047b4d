"""Allow and block lists for URLs, held in a cascade of Bloom filters that answers exactly.

A rule is a key `host/path`. Its cascade is built against all keys that the
corpus can ask about: the first filter holds the listed keys, the second the
other corpus keys that pass the first by mistake, the third the listed keys
that pass the second, and so on until nothing passes by mistake. For the keys of
that corpus the answer is exact, and URLs are judged without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.llm.hashing import mixed
from tickertape.llm.tables import packed, stored, unpacked


@dataclass(frozen=True)
class Bloom:
    """A Bloom filter over pairs of 64-bit hashes."""

    bits: np.ndarray
    probes: int
    depth: int

    @classmethod
    def of(cls, keys: np.ndarray, rate: float, depth: int = 0) -> Bloom:
        """A filter for the rows of `keys`, which other keys pass at about the given rate."""
        probes = max(1, round(-math.log2(rate)))
        empty = cls(np.zeros(max(8, math.ceil(len(keys) * probes / math.log(2) / 8)), np.uint8), probes, depth)
        first, second = keys.T
        for at in empty._places(first, second):
            np.bitwise_or.at(empty.bits, at >> 3, np.left_shift(1, at & 7).astype(np.uint8))
        return empty

    def _places(self, first: np.ndarray, second: np.ndarray) -> Iterator[np.ndarray]:
        # Each level of a cascade needs places of its own, or the same keys pass every level.
        own = mixed(np.uint64([self.depth + 1]))
        a, b = mixed(first.astype(np.uint64) ^ own), mixed(second.astype(np.uint64) ^ own) | np.uint64(1)
        for k in range(self.probes):
            yield ((a + np.uint64(k) * b) % np.uint64(len(self.bits) * 8)).astype(np.int64)

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        found = np.ones(len(first), bool)
        for at in self._places(first, second):
            found &= (self.bits[at >> 3] >> (at & 7)) & 1 == 1
        return found


@dataclass(frozen=True)
class Cascade:
    """Levels of Bloom filters; a key is listed if the first level that lacks it has an odd index."""

    levels: tuple[Bloom, ...]

    def holds(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        listed = np.full(len(first), len(self.levels) % 2 == 1)
        open_ = np.ones(len(first), bool)
        for depth, level in enumerate(self.levels):
            at = np.flatnonzero(open_)
            out = at[~level.holds(first[at], second[at])]
            listed[out] = depth % 2 == 1
            open_[out] = False
        return listed


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keys(host: Column, path: Column, lengths: list[int]) -> Column:
    """All keys a URL could be listed under, the longest first: its host and parent domains, by beginnings of its path."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths])
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(F.array_compact(starts), lambda p: F.concat(h, p))))
    longest = F.array_sort(F.array_distinct(keys), lambda a, b: F.length(b) - F.length(a))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(longest)


def _hashed(keys: DataFrame) -> DataFrame:
    return keys.select(F.xxhash64("key").alias("first"), F.xxhash64("key", F.lit(1)).alias("second"))


def _collected(hashes: DataFrame) -> np.ndarray:
    """The distinct hashes as the rows of an array."""
    table = hashes.distinct().toArrow()
    return np.stack([table["first"].to_numpy(), table["second"].to_numpy()], axis=1)


def _passing(hashes: DataFrame, bloom: Bloom) -> DataFrame:
    """The hashes that the filter holds."""

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, second = batch["first"].to_numpy(), batch["second"].to_numpy()
            yield batch.filter(pa.array(bloom.holds(first, second)))

    return hashes.mapInArrow(passing, hashes.schema)


def cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade for the listed keys (key string) that is exact for every key of `universe` (key string). An empty list has no level and holds nothing.

    The first filter's rate is set so that about as many corpus keys pass by
    mistake as there are listed ones. So what is held in memory, two 64-bit hashes
    per key, follows the size of the list and not that of the corpus.
    """
    inside = _collected(_hashed(listed))
    if not len(inside):
        return Cascade(())
    level = Bloom.of(inside, min(0.5, len(inside) / (math.sqrt(2) * max(1, universe.count()))))
    passed = _collected(_passing(_hashed(universe), level))
    own = set(map(tuple, inside.tolist()))
    levels, outside = [level], np.array([x for x in passed.tolist() if tuple(x) not in own], np.int64).reshape(-1, 2)
    while len(outside):
        levels.append(Bloom.of(outside, 0.5, len(levels)))
        inside, outside = outside, inside[levels[-1].holds(*inside.T)]
    return Cascade(tuple(levels))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """`pages` with `host`, `path`, `rule` and `verdict`.

    `rules` has (host, path, verdict): a rule fits its host and all subdomains
    if the URL's path starts with the rule's. The longest rule that fits decides;
    without one, `rule` is null and the verdict is `default`. If two verdicts list
    the same rule, the first in alphabetical order wins. URLs that are null or lack
    `://` have an empty host and path and fit no rule. Rows stay one for one;
    input columns named like a result are replaced.
    """
    listed = rules.select(F.concat("host", "path").alias("key"), "verdict", F.length("path").alias("length"))
    lengths = [r[0] for r in listed.select("length").distinct().orderBy("length").collect()]
    df = pages.select(packed(pages).alias("row"), host_of(F.col(f"`{url}`")).alias("host"), path_of(F.col(f"`{url}`")).alias("path"))
    df = df.select("row", "host", "path", _keys(F.col("host"), F.col("path"), lengths).alias("keys"))
    universe = stored(df.select(F.explode("keys").alias("key")).distinct(), "url-keys")
    cascades = {r[0]: cascade(listed.where(F.col("verdict") == r[0]), universe) for r in rules.select("verdict").distinct().orderBy("verdict").collect()}

    @F.pandas_udf("struct<place:int,verdict:string>")
    def decided(first, second):
        import pandas as pd

        counts = first.map(len).to_numpy()
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (first, second))
        row, start = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
        place, verdict = np.full(len(counts), np.iinfo(np.int32).max), np.full(len(counts), None, object)
        for name, levels in cascades.items():
            hit = np.flatnonzero(levels.holds(a, b))
            at = np.full(len(counts), np.iinfo(np.int32).max)
            np.minimum.at(at, row[hit], hit - start[row[hit]])
            verdict[at < place] = name
            place = np.minimum(place, at)
        return pd.DataFrame({"place": place, "verdict": verdict})

    hashes = [F.transform("keys", lambda k: F.xxhash64(k)), F.transform("keys", lambda k: F.xxhash64(k, F.lit(1)))]
    df = df.withColumn("decided", decided(*hashes))
    return df.select(
        *unpacked(pages, ("host", "path", "rule", "verdict")), "host", "path",
        F.when(F.col("decided.verdict").isNotNull(), F.get("keys", F.col("decided.place"))).alias("rule"),
        F.coalesce("decided.verdict", F.lit(default)).alias("verdict"),
    )
