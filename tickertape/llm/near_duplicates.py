"""Group near-duplicate documents with order MinHash.

A sketch of a text keeps its few least shingles under one random order, in the
order of the text. Shingles carry their occurrence number, so a phrase said twice counts
twice. Two texts share a sketch with a probability that falls with their edits.
Texts that share one are candidates; aligning them within a band decides.

The method follows Marcais, DeBlasio, Pandey and Kingsford (2019). It finds most
links at little cost. The overlaps of whole shingle sets (see `shingle_join`) then
show every link that is left between two groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertape.llm.hashing import in_parts, mixed, sequences, word_hashes
from tickertape.llm.links import components
from tickertape.llm.shingle_join import similar_sets
from tickertape.llm.tables import packed, settled, stored, unpacked

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 12
KEPT = 3
NEXT = 4
# Bits of the table that keeps texts which no pair needs from being sent.
PLACES = 2**24


def shingled(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word shingles of every text, and each one's text; a shorter text is one shingle."""
    words, owner = word_hashes(texts)
    run, at = sequences(words, owner, SHINGLE)
    of = owner[at]
    counts = np.bincount(owner, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    if len(short):
        first = np.searchsorted(owner, short)
        whole = [np.bitwise_xor.reduce(mixed(words[f : f + counts[s]] + np.arange(1, counts[s] + 1).astype(np.uint64))) for f, s in zip(first, short, strict=True)]
        run, of = np.concatenate([run, np.array(whole, np.uint64)]), np.concatenate([of, short])
        order = np.argsort(of, kind="stable")
        run, of = run[order], of[order]
    return run, of


def occurrences(run: np.ndarray, of: np.ndarray) -> np.ndarray:
    """How often each shingle has occurred before in its text."""
    key = mixed(run + mixed(of.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    new = np.r_[True, np.diff(key[order]) != 0] if len(key) else np.zeros(0, bool)
    start = np.flatnonzero(new)
    out = np.empty(len(key), np.uint64)
    out[order] = np.arange(len(key)) - start[np.cumsum(new) - 1]
    return out


def sketches(run: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order MinHash sketches (one row per text with shingles) and the texts' indexes."""
    if not len(run):
        return np.zeros((0, SKETCHES), np.uint64), np.zeros(0, np.int64)
    labelled = mixed(run + mixed(occurrences(run, of)))
    first = np.flatnonzero(np.r_[True, np.diff(of) != 0])
    lengths = np.diff(np.r_[first, len(run)])
    out = np.empty((len(first), SKETCHES), np.uint64)
    top = np.uint64(2**64 - 1)
    for k in range(SKETCHES):
        ranks = mixed(labelled ^ mixed(np.uint64([k + 1])))
        places = np.empty((len(first), KEPT), np.int64)
        for j in range(KEPT):
            least = np.minimum.reduceat(ranks, first)
            at = np.flatnonzero(ranks == np.repeat(least, lengths))
            mine = np.searchsorted(at, first)
            places[:, j] = at[mine]
            ranks[places[:, j]] = top
        value = np.full(len(first), k, np.uint64)
        for at in np.sort(places, axis=1).T:  # text order
            value = mixed(value + labelled[at])
        out[:, k] = value
    return out, of[first]


def aligned(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """The most shingles that an alignment of two texts can match if no match shifts by more than `band`.

    Equal ends are matched first. The rest is a longest common subsequence,
    computed row by row on the bits of one number.
    """
    n = min(len(a), len(b))
    apart = np.flatnonzero(a[:n] != b[:n])
    head = int(apart[0]) if len(apart) else n
    apart = np.flatnonzero(a[len(a) - n + head :][::-1] != b[len(b) - n + head :][::-1]) if n > head else []
    tail = int(apart[0]) if len(apart) else n - head
    a, b = a[head : len(a) - tail], b[head : len(b) - tail]
    if not len(a) or not len(b):
        return head + tail
    at: dict[int, int] = {}
    for j, x in enumerate(b.tolist()):
        at[x] = at.get(x, 0) | 1 << j
    full, reach = (1 << len(b)) - 1, (1 << 2 * band + 1) - 1
    open_ = full
    for i, x in enumerate(a.tolist()):
        if x in at:
            match = at[x] & (reach << i - band if i >= band else reach >> band - i) & open_
            open_ = (open_ + match | open_ - match) & full
    return head + tail + len(b) - open_.bit_count()


def similar(a: np.ndarray, b: np.ndarray, threshold: float = SIMILARITY) -> bool:
    """Whether the aligned shingles make up `threshold` of all shingles of both texts."""
    total = len(a) + len(b)
    needed = threshold * total / (1 + threshold) - 1e-9
    if min(len(a), len(b)) < needed or np.count_nonzero(np.isin(a, b)) < needed:
        return False
    return aligned(a, b, int((total - 2 * needed) + 1)) >= needed


def labelled(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """For the shingle matrix: the shingles of every text with their occurrence numbers, and the texts' contents as keys."""
    run, of = shingled(texts)
    first = np.flatnonzero(np.r_[True, np.diff(of) != 0]) if len(of) else np.zeros(0, np.int64)
    keys, sizes = contents(run, of)[:, 0].view(np.int64), np.diff(np.r_[first, len(of)])
    which, run = of[first], mixed(run + mixed(occurrences(run, of)))
    order = np.lexsort((run, of))
    return run[order], of[order], keys, sizes, which


def contents(run: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Per text with shingles two hashes of them in their order."""
    first = np.flatnonzero(np.r_[True, np.diff(of) != 0]) if len(of) else np.zeros(0, np.int64)
    place = np.arange(len(of)) - np.repeat(first, np.diff(np.r_[first, len(of)]))
    sides = [np.add.reduceat(mixed(run ^ mixed((2 * place + side).astype(np.uint64))), first) if len(first) else np.zeros(0, np.uint64) for side in (0, 1)]
    return np.stack(sides, axis=1)


def _sketched(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """Per document its id, a hash of the raw text, its content (null without words), the first half of that as `key`, and its sketches."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole)):
            run, of = shingled(batch["text"])
            values, which = sketches(run, of)
            content, found = np.zeros((batch.num_rows, 2), np.uint64), np.full((batch.num_rows, SKETCHES), 0, np.uint64)
            content[which] = contents(run, of)
            found[which] = values
            has = np.isin(np.arange(batch.num_rows), which)
            key = pa.array([c.tobytes() if h else None for c, h in zip(content, has, strict=True)], pa.binary())
            lists = pa.array([v if h else None for v, h in zip(list(found.view(np.int64)), has, strict=True)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["raw"], key, pa.array(content[:, 0].view(np.int64)), lists], ["doc_id", "raw", "content", "key", "sketches"])

    t = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    df = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.xxhash64(t).alias("raw"), t.alias("text"))
    return df.mapInArrow(sketch, "doc_id long, raw long, content binary, key long, sketches array<long>")


def _candidates(waiting: DataFrame) -> DataFrame:
    """The pairs (leader, member) to compare, at most two per text and shared sketch.

    Each text is compared with the most central one that shares the sketch, the
    one whose sketches are the most common, and with its neighbour in the order of the
    sketches that follow: the texts that agree on most of them stand side by side.
    """
    central = waiting.groupBy("content").agg(F.sum("n").alias("weight"))
    leaders = waiting.join(central, "content").groupBy("bucket").agg(F.max(F.struct("weight", "content"))["content"].alias("other"))
    beside = F.lag("content").over(Window.partitionBy("bucket").orderBy("after", "content"))
    both = waiting.join(leaders, "bucket").select("content", "other").unionByName(waiting.select("content", beside.alias("other")))
    return both.where(F.col("content") != F.col("other")).select(F.least("content", "other").alias("leader"), F.greatest("content", "other").alias("member")).distinct()


def _left_over(docs: DataFrame, text: str, contents: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """All pairs (leader, member) of texts in different groups that share enough shingles to be similar."""
    grouped = contents.join(roots, F.col("content") == F.col("node"), "left").select("content", "key", F.xxhash64(F.coalesce("root", "content")).alias("group"))
    keyed = stored(grouped, "near-keys")
    pairs = similar_sets(docs, text, labelled, int(100 * threshold), keyed.select("key", "group"))
    for side, name in (("a", "leader"), ("b", "member")):
        pairs = pairs.join(keyed.select(F.col("key").alias(side), F.col("content").alias(name)), side)
    return pairs.select(F.least("leader", "member").alias("leader"), F.greatest("leader", "member").alias("member"))


def _compared(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """`pairs` (leader, member) with `same`, whether their texts are similar."""
    both = pairs.join(texts.select(F.col("content").alias("member"), F.col("text").alias("b")), "member")
    both = both.join(texts.select(F.col("content").alias("leader"), F.col("text").alias("a")), "leader")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (both for part in in_parts(whole, "a") for both in in_parts(part, "b")):
                n, sides = batch.num_rows, []
                for name in ("a", "b"):
                    run, of = shingled(batch[name])
                    sides.append(np.split(run, np.searchsorted(of, np.arange(1, n))))
                same = [similar(a, b, threshold) for a, b in zip(*sides, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["leader"], batch["member"], pa.array(same)], ["leader", "member", "same"])

    return both.select("leader", "member", "a", "b").mapInArrow(compare, "leader binary, member binary, same boolean")


def group(docs: DataFrame, threshold: float = SIMILARITY, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: `doc_id`, `raw` (hash of its text), `group_id` and `is_first`.

    Documents with the same words in the same order are one text. Two texts are
    linked if an alignment matches `threshold` of their five-word shingles; the
    groups are the connected texts. `group_id` is the least id of a group, null
    ids last; `is_first` holds for the row to keep, and for its exact repeats.
    Documents without words stand alone. Repeated rows keep a row each.

    Texts that share a sketch are not compared all with all (see `_candidates`);
    this forms most groups with work that grows with the number of documents.
    Texts of different groups are then compared wherever they can be similar
    (see `_left_over`), so no link between two groups is missed. That work grows
    with the number of such pairs.
    """
    return settled(lambda: _grouped(docs, threshold, text, doc_id), "near-duplicates")


def _may_be_in(hashes: DataFrame) -> Callable[[Column], Column]:
    """A test for 64-bit hashes that all of `hashes` (column `raw`) pass, and few others while there are under a million.

    It holds one bit per hash place, two megabytes in all, whatever the size of the data.
    """
    place = F.pmod("raw", F.lit(PLACES))
    words = hashes.select(F.floor(place / 64).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int")).alias("bit"))
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(PLACES // 64, np.uint64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    known = hashes.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def passes(raw):
        at = raw.to_numpy() % PLACES
        return type(raw)((known.value[at // 64] >> (at % 64).astype(np.uint64)) & np.uint64(1) == 1)

    return passes


def _grouped(docs: DataFrame, threshold: float, text: str, doc_id: str) -> DataFrame:
    marked = stored(_sketched(docs, text, doc_id), "near-sketches")
    contents = stored(marked.where(F.col("content").isNotNull()).groupBy("content").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "raw")).alias("first"), *[F.min(c).alias(c) for c in ("sketches", "key")]), "near-contents")
    after = F.slice(F.concat("sketches", "sketches"), F.col("sketch") + 2, NEXT)
    buckets = contents.select("content", "sketches", F.posexplode("sketches").alias("sketch", "value")).select(
        "content", F.xxhash64("sketch", "value").alias("bucket"), after.alias("after"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    waiting = stored(buckets.join(shared, "bucket"), "near-buckets")
    t = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    source = docs.select(F.col(f"`{doc_id}`").cast("long").alias("id"), F.xxhash64(t).alias("hash"), t.alias("text"))

    def links(pairs: DataFrame) -> DataFrame:
        used = pairs.select(F.explode(F.array("leader", "member")).alias("content")).distinct()
        needed = contents.join(used, "content", "left_semi").select("content", F.col("first.doc_id").alias("doc_id"), F.col("first.raw").alias("raw"))
        needed = stored(needed, "near-needed")  # its size is known then: a small one is sent to the texts
        texts = source.where(_may_be_in(needed)("hash")).join(needed, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("raw"))).select("content", "text").dropDuplicates(["content"])
        return _compared(pairs, stored(texts, "near-texts"), threshold).where("same").select(F.col("leader").alias("a"), F.col("member").alias("b"))

    roots = components(links(stored(_candidates(waiting), "near-pairs")))
    missing = links(stored(_left_over(docs, text, contents, roots, threshold), "near-pairs"))
    roots = components(missing.unionByName(roots.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b"))))
    firsts = contents.select("content", "first")
    joined = firsts.join(roots, F.col("content") == F.col("node"), "left").select("content", "first", F.coalesce("root", "content").alias("root"))
    firsts = joined.join(joined.groupBy("root").agg(F.min("first").alias("least")), "root").select("content", F.col("least").alias("first"))
    firsts = stored(firsts, "near-groups")
    rows = marked.select("doc_id", "raw", "content").join(firsts, "content", "left")
    alone = F.col("first").isNull()
    is_first = alone | (F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.raw") == F.col("raw")))
    return rows.select("doc_id", "raw", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("group_id"), is_first.alias("is_first"))


def keep_first(docs: DataFrame, threshold: float = SIMILARITY, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """`docs` with one document of each group of near duplicates.

    Documents without words stay; of rows with the same id and text one stays.
    """
    key = lambda name: F.coalesce(F.col(f"`{name}`").cast("long"), F.lit(-(2**63)))
    firsts = group(docs, threshold, text, doc_id).where("is_first").select(key("doc_id").alias("id"), F.col("raw").alias("hash")).distinct()
    keyed = docs.select(packed(docs).alias("row"), key(doc_id).alias("id"), F.xxhash64(F.coalesce(F.col(f"`{text}`"), F.lit(""))).alias("hash"))
    return keyed.join(firsts, ["id", "hash"]).dropDuplicates(["id", "hash"]).select(*unpacked(docs, ()))
