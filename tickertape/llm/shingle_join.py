"""Documents joined by the Jaccard similarity of their word shingles.

The documents form a sparse matrix: a row per distinct set of shingles, a column
per shingle. The overlaps of all sets are the product of that matrix and its
transpose. Most of it is never computed:

1. The matrix is dealt out in blocks of columns, which count how many sets have each
   shingle. A shingle of one set only counts for its size.
2. Each row is put together again with its shared shingles, rare ones first. Two sets
   that are similar enough share one of the first few of each (Chaudhuri et al., 2006).
   Rows without such a chance are done; the others fall into families.
3. Within a family the product is computed in blocks, overlap counts are
   added up column block by column block, and pairs whose sizes rule out a link are skipped.

Only links leave a block, and of those no more than connect its rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.llm.hashing import in_parts, mixed, sequences, word_hashes
from tickertape.llm.links import components
from tickertape.llm.tables import settled, stored

SHINGLE = 4
PERCENT = 85
# Entries of the matrix in a block of columns, and rows and entries in a block of a family.
COLUMN_BLOCK = 1_000_000
ROW_BLOCK = 1_000
ENTRY_BLOCK = 4_000_000
# Shingles that a larger share of the sets has are not dealt to column blocks, where each would be one hot key.
FREQUENT = 0.001
# Rows and columns of the dense pieces that the product is made of.
STRIP, COLUMNS = 256, 2048

SLICE_ROWS = 60_000  # so that two bytes name a row
# Of a column of texts: the distinct shingles of each, in order, and each one's text; and per text with
# shingles a key that equal sets share, the set's size and the text's index.
Matrix = Callable[[pa.Array], tuple[np.ndarray, ...]]

MESSAGE = ("block", "slice", "rows", "shingles", "levels", "keys", "sizes")
MESSAGE_SCHEMA = "block long, slice long, rows binary, shingles binary, levels binary, keys binary, sizes binary"


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, in order, and each one's text. Fewer words than `size` are one shingle."""
    words, owner = word_hashes(pc.ascii_lower(texts))
    run, at = sequences(words, owner, size)
    of = owner[at]
    counts = np.bincount(owner, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = np.searchsorted(owner, short)
        whole = [np.add.reduce(mixed(words[f : f + counts[s]] ^ mixed(np.arange(1, counts[s] + 1).astype(np.uint64)))) for f, s in zip(first, short, strict=True)]
        run, of = np.concatenate([run, np.array(whole, np.uint64)]), np.concatenate([of, short])
    order = np.lexsort((run, of))
    run, of = run[order], of[order]
    new = _changes(of, run)
    return run[new], of[new]


def _changes(*sorted_by: np.ndarray) -> np.ndarray:
    """Where a row of the given columns differs from the one before."""
    new = np.zeros(len(sorted_by[0]), bool)
    new[:1] = True
    for column in sorted_by:
        new[1:] |= column[1:] != column[:-1]
    return new


def matrix_of(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, ...]:
    """The matrix of `shingle_sets`, with a hash of each set as its key."""
    run, of = shingle_sets(texts, size)
    first = np.flatnonzero(_changes(of))
    keys = np.add.reduceat(mixed(run), first).view(np.int64) if len(first) else np.zeros(0, np.int64)
    return run, of, keys, np.diff(np.r_[first, len(of)]), of[first]


def _marked(docs: DataFrame, text: str, doc_id: Column, matrix: Matrix) -> DataFrame:
    """A row per document (doc_id, key of its set, size), and rows (shingle, seen) for shingles that occur often in a slice of the documents."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in in_parts(whole)):
            run, of, keys, sizes, which = matrix(batch["text"])
            key, n = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            key[which], n[which] = keys, sizes
            _, once = np.unique(keys, return_index=True)
            values, seen = np.unique(run[np.isin(of, which[once])], return_counts=True)
            often = seen >= max(3, 2 * FREQUENT * len(once))
            values, seen = values[often].view(np.int64), seen[often]
            none = pa.nulls(len(values), pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(key, mask=n == 0), pa.array(n), *[pa.nulls(batch.num_rows, pa.int64())] * 2], names)
            yield pa.RecordBatch.from_arrays([none, none, none, pa.array(values), pa.array(seen)], names)

    names = ["doc_id", "key", "size", "shingle", "seen"]
    df = docs.select(doc_id.cast("long").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    return df.mapInArrow(mark, ", ".join(f"{n} long" for n in names))


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers compressed by place value: of small or sorted ones, the high bytes hardly vary."""
    places = np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T)
    return len(numbers).to_bytes(8, "little") + (pa.compress(places.tobytes(), codec="zstd", asbytes=True) if len(numbers) else b"")


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    if not n:
        return np.zeros(0, kind)
    places = pa.decompress(data[8:], n * width, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(places, np.uint8).reshape(width, n).T).view(kind).ravel()


def _dealt(docs: DataFrame, text: str, matrix: Matrix, bits: int, frequent: np.ndarray, parts: int) -> DataFrame:
    """The matrix in 2^bits blocks of columns, a row per block and slice of documents.

    A block is named by the first bits of its shingles, of which the next 48 are kept; the rows of a slice are
    named by their places in it. What its places stand for, and its `frequent` shingles (given from rare to common, and sent as places in that list),
    go to a block below 0. Each task sends a set once. A slice is named by its content, so it keeps its name if its task runs again.
    """
    place = np.argsort(frequent)
    known = docs.sparkSession.sparkContext.broadcast((frequent[place], place.astype(np.uint64)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        slices = (part for whole in batches for start in range(0, whole.num_rows, SLICE_ROWS) for part in in_parts(whole.slice(start, SLICE_ROWS)))
        for batch in slices:
            run, of, keys, sizes, which = matrix(batch["text"])
            _, once = np.unique(keys, return_index=True)
            once = np.array([i for i in once if keys[i] not in sent], np.int64)
            sent.update(keys[once].tolist())
            row = np.full(batch.num_rows, -1)
            row[which[once]] = np.arange(len(once))
            run, row = run[row[of] >= 0], row[of][row[of] >= 0].astype(np.uint16)
            if not len(run):
                continue
            keys, sizes = keys[once], sizes[once].astype(np.int32)
            name = int(np.bitwise_xor.reduce(mixed(keys.view(np.uint64) + np.arange(len(keys), dtype=np.uint64))).view(np.int64))
            often, places = np.isin(run, known.value[0]), np.zeros(len(run), np.uint64)
            places[often] = known.value[1][np.searchsorted(known.value[0], run[often])]
            found = [(-1 - name % parts, name, _packed(row[often]), _packed(places[often]), None, keys.tobytes(), sizes.tobytes())]
            run, row = run[~often], row[~often]
            order = np.argsort(run, kind="stable")
            run, row = run[order], row[order]
            block = (run >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(run), np.int64)
            value, starts = run << np.uint64(bits) >> np.uint64(16), np.flatnonzero(_changes(block))
            for a, b in zip(starts, np.r_[starts[1:], len(run)], strict=True) if len(run) else ():
                found.append((int(block[a]), name, _packed(row[a:b]), _packed(value[a:b]), None, None, None))
            yield _batch(found)

    return docs.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(deal, MESSAGE_SCHEMA)


def _batch(messages: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*messages, strict=True)) or [()] * len(MESSAGE)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if k < 2 else pa.binary()) for k, c in enumerate(columns)], MESSAGE)


def _lists(table: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    """The unpacked numbers of every message."""
    return [_unpacked(x, kind) for x in table[name].to_pylist()]


def _rows(dealt: DataFrame, bits: int, parts: int, percent: int) -> DataFrame:
    """The rows that can have a partner: key, size, all shared shingles, and `head`, those of the first few that are shared.

    A set of n shingles shares at least `percent` of them with a partner, so one of the first n - needed + 1 in any
    order common to all sets. Here that is by number of sets, to a power of two.
    """

    def count(table: pa.Table) -> pa.Table:
        block = table["block"][0].as_py()
        if block < 0:
            return table
        rows, shingles = _lists(table, "rows", np.uint16), np.concatenate(_lists(table, "shingles", np.uint64))
        order = np.argsort(shingles, kind="stable")
        first = np.flatnonzero(_changes(shingles[order]))
        seen = np.diff(np.r_[first, len(order)])
        levels = np.zeros(len(order), np.uint8)
        levels[order] = np.repeat(np.where(seen > 1, np.log2(seen).astype(np.uint8), 0), seen)
        shingles = shingles << np.uint64(16) >> np.uint64(bits) | np.uint64(block << 64 - bits if bits else 0)
        found, start = [], 0
        for name, row in zip(table["slice"].to_pylist(), rows, strict=True):
            own = np.flatnonzero(levels[start : start + len(row)])
            found.append((-1 - name % parts, name, _packed(row[own]), _packed(shingles[start + own]), _packed(levels[start + own]), None, None))
            start += len(row)
        return pa.Table.from_batches([_batch(found)])

    def gather(table: pa.Table) -> pa.Table:
        names, places = np.unique(table["slice"].to_numpy(), return_inverse=True)
        tables = {k: (keys, sizes) for k, keys, sizes in zip(places.tolist(), table["keys"].to_pylist(), table["sizes"].to_pylist(), strict=True) if keys is not None}
        ends = np.cumsum([0, *[len(tables[k][0]) // 8 for k in range(len(names))]])
        keys = np.frombuffer(b"".join(tables[k][0] for k in range(len(names))), np.int64)
        sizes = np.frombuffer(b"".join(tables[k][1] for k in range(len(names))), np.int32).astype(np.int64)
        rows = _lists(table, "rows", np.uint16)
        row = np.concatenate(rows) + np.repeat(ends[places], [len(x) for x in rows])
        shingles = np.concatenate(_lists(table, "shingles", np.uint64))
        levels = np.concatenate([np.full(len(r), 255, np.uint8) if x is None else _unpacked(x, np.uint8) for x, r in zip(table["levels"].to_pylist(), rows, strict=True)])
        order = np.lexsort((shingles, levels, row))
        row, shingles = row[order], shingles[order]
        new = _changes(row, shingles)
        row, shingles = row[new], shingles[new]
        first = np.flatnonzero(_changes(row)) if len(row) else np.zeros(0, np.int64)
        n, shared = sizes[row[first]], np.diff(np.r_[first, len(row)])
        needed = -(-percent * n // 100)
        head = n - needed + 1 - (n - shared)
        keep = np.flatnonzero((head > 0) & (shared >= needed))
        own = [shingles[first[k] : first[k] + shared[k]] for k in keep]
        heads = pa.array([s[:h].view(np.int64) for s, h in zip(own, head[keep], strict=True)], pa.list_(pa.int64()))
        return pa.Table.from_arrays([pa.array(keys[row[first[keep]]]), pa.array(n[keep]), pa.array([_packed(s) for s in own], pa.binary()), heads], ["key", "size", "shingles", "head"])

    shared = dealt.groupBy("block").applyInArrow(count, MESSAGE_SCHEMA)
    found = shared.groupBy("block").applyInArrow(gather, "key long, size long, shingles binary, head array<long>")
    return found.dropDuplicates(["key"])  # a set that several tasks have sent


def linked(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (a, b) of sets that share `percent` of their union, a < b in order of size.

    The incidence matrix is multiplied in dense pieces of rows and columns. Sets
    are ordered by size, so a strip of rows meets only those that are not too large for it.
    """
    order = np.argsort(sizes, kind="stable")
    n = sizes[order]
    row = np.repeat(np.arange(len(order)), [len(sets[k]) for k in order])
    _, column, seen = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True, return_counts=True)
    place = np.cumsum(seen > 1) - 1
    row, column = row[seen[column] > 1], place[column[seen[column] > 1]]
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    width = int(column[-1]) + 1 if len(column) else 0
    edges = np.searchsorted(column, np.arange(0, width + COLUMNS, COLUMNS))
    strips = [(a, int(np.searchsorted(n, n[min(a + STRIP, len(n)) - 1] * 100 // percent, "right"))) for a in range(0, len(n), STRIP)]
    overlap = [np.zeros((min(STRIP, len(n) - a), b - a), np.float32) for a, b in strips]
    for start, end in zip(edges, edges[1:], strict=False):
        piece = np.zeros((len(n), COLUMNS), np.float32)
        piece[row[start:end], column[start:end] % COLUMNS] = 1
        for (a, b), total in zip(strips, overlap, strict=True):
            total += piece[a : a + STRIP] @ piece[a:b].T
    found = []
    for (a, b), total in zip(strips, overlap, strict=True):
        union = n[a : a + STRIP, None] + n[None, a:b] - total
        x, y = np.nonzero((100 * total >= percent * union) & (np.arange(len(total))[:, None] < np.arange(b - a)[None, :]))
        found.append((order[x + a], order[y + a]))
    return tuple(np.concatenate(side) if found else np.zeros(0, np.int64) for side in zip(*found, strict=True))


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Per item of n the least one that the pairs (a, b) connect it with."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, label[side], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def _links(rows: DataFrame, percent: int, every: bool) -> DataFrame:
    """Links (a, b) between similar sets of different `group`: every one, or enough to connect them all."""
    heads = rows.select("key", "group", F.explode("head").alias("shingle"))
    least = heads.groupBy("shingle").agg(F.min("key").alias("a"), F.min("group").alias("first"), F.max("group").alias("last")).where("first < last").select("shingle", "a")
    families = components(heads.join(least, "shingle").where("a != key").select("a", F.col("key").alias("b")))
    placed = rows.select("key", "group", "size", "shingles").join(families, F.col("key") == F.col("node"))
    sizes = rows.select("key", "size").join(families, F.col("key") == F.col("node")).groupBy("root").agg(
        F.greatest(F.ceil(F.count("*") / ROW_BLOCK), F.ceil(F.sum("size") / ENTRY_BLOCK)).alias("blocks"), F.count("*").alias("n"))
    sizes = stored(sizes, "join-sizes")
    works = max(1, math.ceil((sizes.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0) / ROW_BLOCK))
    side = F.pmod(F.xxhash64("key"), F.col("blocks"))
    placed = placed.join(sizes, "root").select("root", "key", "group", "size", "shingles", side.alias("side"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    piece = F.xxhash64("root", F.least("side", "other"), F.greatest("side", "other"))
    placed = placed.select(piece.alias("piece"), F.pmod(piece, F.lit(works)).alias("work"), "key", "group", "size", "shingles")

    def multiply(table: pa.Table) -> pa.Table:
        table = table.sort_by("piece")
        piece, key, group, size = (table[c].to_numpy() for c in ("piece", "key", "group", "size"))
        ends, sides = np.flatnonzero(_changes(piece)), []
        for start, end in zip(ends, np.r_[ends[1:], len(piece)], strict=True):
            sets = [_unpacked(x, np.uint64) for x in table["shingles"][start:end].to_pylist()]
            a, b = linked(sets, size[start:end], percent)
            if every:
                apart = group[start + a] != group[start + b]
                sides.append((key[start + a[apart]], key[start + b[apart]]))
                continue
            root = forest(a, b, end - start)
            other = np.flatnonzero(root != np.arange(end - start))
            sides.append((key[start + root[other]], key[start + other]))
        return pa.Table.from_arrays([pa.array(np.concatenate(x)) for x in zip(*sides, strict=True)], ["a", "b"])

    return placed.groupBy("work").applyInArrow(multiply, "a long, b long")


def _prepared(docs: DataFrame, text: str, doc_id: Column, matrix: Matrix, percent: int) -> tuple[DataFrame, DataFrame]:
    """The documents as marked (doc_id, key, size), and the rows of their matrix that can have a partner."""
    found = stored(_marked(docs, text, doc_id, matrix), "join-marks")
    marked = found.where("size is not null")
    total = marked.agg(F.sum("size").alias("entries"), F.count_if(F.col("size") > 0).alias("n")).first()
    bits = min(32, max(0, math.ceil(math.log2(max(1, total["entries"] or 0) / COLUMN_BLOCK))))
    parts = max(1, 2**bits // 4)
    frequent = found.where("size is null").groupBy("shingle").agg(F.sum("seen").alias("seen")).where(F.col("seen") > FREQUENT * total["n"])
    # Each is in a thousandth of the sets, so there are at most a thousand times as many as an average set has.
    frequent = frequent.orderBy("seen", "shingle").select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64)
    return marked, stored(_rows(_dealt(docs, text, matrix, bits, frequent, parts), bits, parts, percent), "join-rows")


def similar_sets(docs: DataFrame, text: str, matrix: Matrix, percent: int, groups: DataFrame) -> DataFrame:
    """All pairs (a, b) of keys that share `percent` of their union and lie in different groups.

    `groups` has the `group` (long) of each `key` of the matrix.
    """
    _, rows = _prepared(docs, text, F.lit(None), matrix, percent)
    return _links(rows.join(groups, "key"), percent, every=True).distinct()


def group(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: `doc_id`, `n_shingles` and `component_id`.

    A document's set holds its distinct runs of `size` words, with A-Z in lower case; fewer
    words are one shingle. Two documents are linked if the shingles that both have are at least `percent` of those that either has.
    `component_id` is the least id that links lead to, the document's own included; null ids count last.
    Null texts and texts without words have no shingles and no links. Repeated rows keep a row each.

    Every link counts. Equal sets are one row of the matrix, however many there are. Within a
    family of F sets that share almost all they have, the work grows with the square of F; of it, F * F / 1000 rows are sent.
    Sets and shingles are told apart by 64-bit hashes.
    """
    return settled(lambda: _grouped(docs, percent, partial(matrix_of, size=size), text, doc_id), "similar-documents")


def _grouped(docs: DataFrame, percent: int, matrix: Matrix, text: str, doc_id: str) -> DataFrame:
    marked, rows = _prepared(docs, text, F.col(f"`{doc_id}`"), matrix, percent)
    roots = components(_links(rows.withColumn("group", F.col("key")), percent, every=False))
    firsts = marked.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("least"))
    firsts = firsts.join(roots, F.col("key") == F.col("node"), "left").select("key", "least", F.coalesce("root", "key").alias("root"))
    firsts = firsts.join(firsts.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("key", "component_id")
    joined = marked.select("doc_id", "size", "key").join(firsts, "key", "left")
    return joined.select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
