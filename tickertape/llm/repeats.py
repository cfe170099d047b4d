"""Remove passages that an earlier document already has (exact substring deduplication).

Texts are cut into blocks of seven words that do not overlap. Any passage of
thirteen words that two documents share holds a whole block of either, so looking up every
rolling seven-word run among the blocks finds where to look closer. Around the
hits the passages of full length are compared, which extends each hit to the
whole repeat.

Documents are grouped into chunks of some megabytes. A chunk asks the owner of a
key range about its distinct keys and gets one bit per key back, so neither a
passage in a third of all documents nor a large group of copies meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickertape.llm.hashing import sequences, word_hashes

WINDOW = 13
BLOCK = (WINDOW + 1) // 2
CHUNK_BYTES = 4_000_000
KEYS_PER_BUCKET = 4_000_000
QUESTION = "chunk int, bucket int, keys binary, extra binary"
ANSWER = "chunk int, bucket int, step int, bits binary"
_KEY_BITS = 40


def _packed(keys: np.ndarray) -> bytes:
    """The low 40 bits of each key."""
    return np.ascontiguousarray(keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(_KEY_BITS)) % np.uint64(buckets)).astype(np.int64)


def _split(bucket: np.ndarray, buckets: int) -> Iterable[tuple[int, np.ndarray]]:
    """The places of each bucket's keys, in their order."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        yield int(b), order[cuts[b] : cuts[b + 1]]


class _Chunk:
    """The hashed words of a chunk's documents."""

    def __init__(self, table: pa.Table, buckets: int):
        self.text = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
        if isinstance(self.text, pa.ChunkedArray):
            self.text = pa.concat_arrays(self.text.chunks)
        ids = table["id"].to_numpy() if table.num_rows else np.zeros(0, np.int64)
        self.words, self.owner = word_hashes(self.text)
        self.buckets = buckets
        self.word_id = ids[self.owner]

    def blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct seven-word keys, whether each is a block here and occurs twice here; each run's key, and its place."""
        run, at = sequences(self.words, self.owner, BLOCK)
        keys, which, counts = np.unique(run, return_inverse=True, return_counts=True)
        first = np.searchsorted(self.owner, self.owner[at])
        aligned = np.zeros(len(keys), bool)
        aligned[which[(at - first) % BLOCK == 0]] = True
        return keys, np.stack([aligned, counts > 1]), which, at

    def passages(self, answers: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct full-length passages around shared blocks: two hashes and the least id here; each passage's index, and its place."""
        keys, _, which, at = self.blocks()
        shared = np.zeros(len(self.words) + 1, np.int64)
        shared[at[_bits(keys, answers, self.buckets)[which]]] = 1
        shared = np.r_[0, np.cumsum(shared)]
        run, place = sequences(self.words, self.owner, WINDOW)
        near = shared[place + WINDOW - BLOCK + 1] > shared[place]
        run, place = run[near], place[near]
        check = sequences(self.words, self.owner, WINDOW, salt=63)[0][near] >> np.uint64(32)
        order = np.lexsort((check, run))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(run[order]) != 0) | (np.diff(check[order]) != 0)
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(new) - 1
        least = np.full(int(new.sum()), np.iinfo(np.int64).max)
        np.minimum.at(least, which, self.word_id[place])
        return run[order][new], check[order][new], least, which, place


def _bits(keys: np.ndarray, answers: dict[int, bytes], buckets: int) -> np.ndarray:
    """One answer per key, put together from the buckets' answers."""
    out = np.zeros(len(keys), bool)
    for b, at in _split(_bucket(keys, buckets), buckets):
        out[at] = np.unpackbits(np.frombuffer(answers[b], np.uint8), count=len(at)).astype(bool)
    return out


def _answers(table: pa.Table, step: int) -> dict[int, bytes]:
    return {r["bucket"]: r["bits"] for r in table.to_pylist() if r["step"] == step}


def _question(chunk: int, rows: list[tuple[int, bytes, bytes]]) -> pa.Table:
    b, keys, extra = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.table({"chunk": pa.array([chunk] * len(b), pa.int32()), "bucket": pa.array(b, pa.int32()), "keys": pa.array(keys, pa.binary()), "extra": pa.array(extra, pa.binary())})


def _answered(step: int, judge: Callable[[np.ndarray, list[bytes]], np.ndarray]) -> Callable[[pa.Table], pa.Table]:
    """A function that answers all questions of one bucket with one bit per key."""

    def answer(table):
        asked = [_unpacked(k) for k in table["keys"].to_pylist()]
        cuts = np.cumsum([len(k) for k in asked])[:-1]
        yes = np.split(judge(np.concatenate(asked), table["extra"].to_pylist()), cuts)
        bits = pa.array([np.packbits(y).tobytes() for y in yes], pa.binary())
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "step": pa.array([step] * len(asked), pa.int32()), "bits": bits})

    return answer


def _is_shared(keys: np.ndarray, extra: list[bytes]) -> np.ndarray:
    """Keys that are a block somewhere and occur twice or more."""
    aligned, twice = (np.concatenate(x) for x in zip(*(np.frombuffer(e, np.uint8).reshape(2, -1) for e in extra), strict=True))
    found, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    block, many = np.zeros(len(found), bool), counts > 1
    block[which[aligned == 1]] = True
    many[which[twice == 1]] = True
    return (block & many)[which]


def _is_later(keys: np.ndarray, extra: list[bytes]) -> np.ndarray:
    """Passages that some other chunk has in a document with a smaller id."""
    check = np.concatenate([np.frombuffer(e[: len(e) // 3], np.uint32) for e in extra])
    least = np.concatenate([np.frombuffer(e[len(e) // 3 :], np.int64) for e in extra])
    order = np.lexsort((least, check, keys))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(keys[order]) != 0) | (np.diff(check[order].astype(np.int64)) != 0)
    first = least[order][new][np.cumsum(new) - 1]
    out = np.empty(len(order), bool)
    out[order] = least[order] > first
    return out


def remove(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """`docs` with `text` cut to the words that stay, joined by one space, and with `n_words` and `n_removed`.

    Words are the runs between ASCII white space. A word goes if it lies in
    thirteen consecutive words that also start in a document with a smaller id;
    this is judged on the input, so the first document keeps its copy. Rows with
    equal ids do not count as earlier than each other, so repeated rows keep
    theirs; a null id counts as the greatest. Passages are compared by
    hashes of at least 72 bits. Null and empty texts become empty. Rows stay one for one, in any order;
    input columns named like a result are replaced.
    """
    produced = ("n_words", "n_removed")
    kept = [c for c in docs.columns if c not in (text, *produced) and c.lower() not in produced]
    t, i = F.coalesce(F.col(f"`{text}`"), F.lit("")), F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(2**63 - 1))
    size = docs.agg(F.sum(F.octet_length(t))).first()[0] or 0
    chunks, buckets = max(1, -(-size // CHUNK_BYTES)), max(1, -(-size // (6 * KEYS_PER_BUCKET)))
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("row")
    chunked = docs.select(F.pmod(F.xxhash64(i, t), F.lit(chunks)).cast("int").alias("chunk"), i.alias("id"), t.alias("text"), others)

    def ask_blocks(key, table):
        keys, marks, _, _ = _Chunk(table, buckets).blocks()
        return _question(key[0].as_py(), [(b, _packed(keys[at]), marks[:, at].astype(np.uint8).tobytes()) for b, at in _split(_bucket(keys, buckets), buckets)])

    def ask_passages(key, table, answers):
        run, check, least, _, _ = _Chunk(table, buckets).passages(_answers(answers, 1))
        rows = [(b, _packed(run[at]), check[at].astype("<u4").tobytes() + least[at].tobytes()) for b, at in _split(_bucket(run, buckets), buckets)]
        return _question(key[0].as_py(), rows)

    def cut(key, table, answers):
        chunk = _Chunk(table, buckets)
        run, _, least, which, place = chunk.passages(_answers(answers, 1))
        gone = _bits(run, _answers(answers, 2), buckets)[which] | (chunk.word_id[place] > least[which])
        change = np.zeros(len(chunk.words) + WINDOW + 1, np.int64)
        np.add.at(change, place[gone], 1)
        np.add.at(change, place[gone] + WINDOW, -1)
        stays = np.cumsum(change)[: len(chunk.words)] == 0
        n = np.bincount(chunk.owner, minlength=table.num_rows)
        left = np.bincount(chunk.owner[stays], minlength=table.num_rows)
        upto, texts = np.r_[0, np.cumsum(n)], []
        for k, content in enumerate(chunk.text):
            words = content.as_py().encode().split()
            texts.append(b" ".join(words if left[k] == n[k] else [w for w, s in zip(words, stays[upto[k] : upto[k + 1]], strict=True) if s]))
        return pa.table({"row": table["row"], "text": pa.array(texts, pa.binary()).cast(pa.string()), "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(n - left, pa.int64())})

    by_chunk = chunked.groupBy("chunk")
    blocks = by_chunk.applyInArrow(ask_blocks, QUESTION).groupBy("bucket").applyInArrow(_answered(1, _is_shared), ANSWER)
    asked = by_chunk.cogroup(blocks.groupBy("chunk")).applyInArrow(ask_passages, QUESTION)
    passages = asked.groupBy("bucket").applyInArrow(_answered(2, _is_later), ANSWER)
    schema = T.StructType([chunked.schema["row"], T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    out = by_chunk.cogroup(blocks.unionByName(passages).groupBy("chunk")).applyInArrow(cut, schema)
    return out.select(*[F.col("text").alias(text) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns if c == text or c in kept], *produced)
