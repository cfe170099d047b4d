"""Find passages of benchmark items in documents (a prefix-filtered containment join).

An item is cut into windows of consecutive words. A text can only contain a window
if it contains the window's rarest shingle, so that one shingle is all that is
looked up. Where it occurs, the window's place in the text follows; the words
there are then compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.llm.tables import stored

WINDOW = 10
SHINGLE = 3
WINDOWS_PER_BLOCK = 200_000

# Words are runs of digits, letters a-z and characters beyond ASCII, after A-Z became lower case.
_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

Shingle = tuple[bytes, ...]


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, in UTF-8."""
    return (text or "").encode().translate(_BYTES).split()


def shingles(words: list[bytes], size: int) -> Iterable[Shingle]:
    return zip(*(words[k:] for k in range(size)), strict=False)


def windows(benchmark: DataFrame, size: int = WINDOW, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """All windows (window string, item string) of the items; an item shorter than `size` words is one window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, items = [], []
            for content, item in zip(batch["text"].to_pylist(), batch["item"].to_pylist(), strict=True):
                words = words_of(content)
                own = {b" ".join(w) for w in shingles(words, min(size, len(words)))} if words else set()
                found += sorted(own)
                items += [item] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()).cast(pa.string()), pa.array(items, pa.string())], ["window", "item"])

    return benchmark.select(F.col(f"`{text}`").alias("text"), F.col(f"`{item_id}`").cast("string").alias("item")).mapInArrow(cut, "window string, item string")


def _frequencies(docs: DataFrame, text: str, wanted: set[Shingle], sizes: list[int]) -> Counter:
    """How often each wanted shingle occurs in all documents."""
    known = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for content in batch[0]:
                words = words_of(content.as_py())
                for size in sizes:
                    total.update([s for s in shingles(words, size) if s in known.value])
        yield pa.RecordBatch.from_arrays([pa.array([b" ".join(s) for s in total], pa.binary()), pa.array(list(total.values()), pa.int64())], ["shingle", "n"])

    rows = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "shingle binary, n long").groupBy("shingle").agg(F.sum("n").alias("n")).collect()
    return Counter({tuple(bytes(r["shingle"]).split(b" ")): r["n"] for r in rows})


def _index(rows: list, frequency: Counter) -> dict[Shingle, list[tuple[int, list[bytes], list[str]]]]:
    """For each window's rarest shingle: its offset in the window, the window's words, and the items that have it."""
    index = defaultdict(list)
    for row in rows:
        words = row["window"].encode().split(b" ")
        size = min(SHINGLE, len(words))
        rarest, offset = min((frequency[s], k, s) for k, s in enumerate(shingles(words, size)))[2:0:-1]
        index[rarest].append((offset, words, row["items"]))
    return dict(index)


def hits(words: list[bytes], index: dict, sizes: list[int]) -> tuple[list[list[int]], set[str]]:
    """The words covered by windows, as disjoint ranges, and the items whose windows occur."""
    found, items = [], set()
    for size in sizes:
        for at, shingle in [(k, s) for k, s in enumerate(shingles(words, size)) if s in index]:
            for offset, window, of in index[shingle]:
                start = at - offset
                if start >= 0 and start + len(window) <= len(words) and words[start : start + len(window)] == window:
                    found.append([start, start + len(window)])
                    items.update(of)
    return joined(found), items


def joined(ranges: list[list[int]]) -> list[list[int]]:
    """The union of ranges as disjoint ranges in order."""
    out: list[list[int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def overlaps(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, text: str = "text", windows_per_block: int = WINDOWS_PER_BLOCK) -> DataFrame:
    """The columns `keep` of `docs` (default: all) with `n_words`, `hits` and `items`.

    `hits` are the ranges of words that lie in a window of some item (start and
    exclusive end), `items` the ids of the items whose windows occur, as sorted
    strings. Documents are read in place, twice: once to count how rare each
    shingle of the benchmark is, once to look the windows up. What is broadcast is at most
    `windows_per_block` windows of ten words (some 200 MB); a larger benchmark is
    gone through in such blocks. Null and empty texts have no words and no hits; an item without words has
    no windows; an item without an id marks words but is not named. Rows stay one for one; input columns named
    like a result are replaced.
    """
    produced = {"n_words", "hits", "items"}
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in produced]
    grouped = stored(windows(benchmark).groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items")), "benchmark-windows")
    blocks = max(1, -(-grouped.count() // windows_per_block))
    state = docs.select(
        F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{text}`").alias("text"),
        F.lit(0).cast("long").alias("n_words"), F.array().cast("array<array<int>>").alias("hits"), F.array().cast("array<string>").alias("items"),
    )
    for block in range(blocks):
        rows = grouped.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).collect()
        wanted = {s for r in rows for w in [r["window"].encode().split(b" ")] for s in shingles(w, min(SHINGLE, len(w)))}
        sizes = sorted({len(s) for s in wanted})
        index = docs.sparkSession.sparkContext.broadcast(_index(rows, _frequencies(docs, text, wanted, sizes)))
        state = _marked(state, index, sizes, last=block == blocks - 1)
        if block < blocks - 1:
            state = stored(state, "benchmark-hits")
    return state.select(*[F.col(f"row.`{c}`").alias(c) for c in keep], "n_words", "hits", "items")


def _marked(state: DataFrame, index, sizes: list[int], last: bool) -> DataFrame:
    """`state` with the hits of one block added; the text is dropped after the last."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ranges, items = [], [], []
            for content, old, named in zip(batch["text"], batch["hits"], batch["items"], strict=True):
                words = words_of(content.as_py())
                new, of = hits(words, index.value, sizes)
                counts.append(len(words))
                ranges.append(joined(old.as_py() + new) if len(old) else new)
                items.append(sorted(of.union(named.as_py())))
            columns = {"row": batch["row"]} | ({} if last else {"text": batch["text"]})
            columns |= {"n_words": pa.array(counts, pa.int64()), "hits": pa.array(ranges, pa.list_(pa.list_(pa.int32()))), "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return state.mapInArrow(mark, T.StructType([f for f in state.schema if not (last and f.name == "text")]))


def n_hit(hits: Column) -> Column:
    """How many words the ranges cover."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, r: n + r[1] - r[0])
