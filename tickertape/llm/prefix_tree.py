"""The tree of shared beginnings of conversations: what a cache of prefixes would save.

A node is a distinct sequence of first turns. Its key is a digest that grows turn by turn, so
no text is compared or sent twice. Of the conversations that pass a node, the smallest owns it. Owners are dealt out
to shards with their whole paths; a shard enumerates its distinct digests, gives each a slot by a
minimal perfect hash, scatters what the owners own into flat arrays, and adds it up
through the parents' slots, deepest first. The shards' sums per node are then added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertape.llm.hashing import mixed
from tickertape.llm.tables import stored

# Path entries in a shard.
SHARD = 500_000
# Hash places per key in a level of the slot table.
ROOM = 2


class Slots:
    """A minimal perfect hash of 128-bit digests (rows of two numbers): n keys have the slots 0 to n - 1.

    Keys that are alone in their hash place keep it, the others go on to the next
    level (Limasset et al., 2017). A slot holds its digest, so a key of another set is found out.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        self.digests = np.zeros_like(keys)
        left, used = keys, 0
        while len(left):
            room = np.full(max(2, ROOM * len(left)), -1, np.int64)
            at = self._places(left, len(self.levels), len(room))
            alone = np.bincount(at, minlength=len(room))[at] == 1
            room[np.sort(at[alone])] = np.arange(used, used + alone.sum())
            self.digests[room[at[alone]]] = left[alone]
            self.levels.append(room)
            left, used = left[~alone], used + int(alone.sum())

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys[:, 0] ^ mixed(keys[:, 1] + np.uint64(level + 1))) % np.uint64(size)).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """The slots of the given digests; -1 for one that the table lacks."""
        slots = np.full(len(keys), -1, np.int64)
        for level, room in enumerate(self.levels):
            left = np.flatnonzero(slots < 0)
            slots[left] = room[self._places(keys[left], level, len(room))]
        slots[(self.digests[slots] != keys).any(axis=1)] = -1
        return slots


def paths(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """A row per conversation and depth, from 0: the digest (a, b) of its first turns, the last one's bytes, and the turns that follow."""
    said = turns.where(F.col(f"`{conv_id}`").isNotNull()).select(
        F.col(f"`{conv_id}`").cast("long").alias("conv"), F.col(f"`{turn}`").alias("turn"),
        F.struct(F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")).alias("said"))
    one, two = F.xxhash64(F.lit(1), "said.role", F.lit(0), "said.text"), F.xxhash64(F.lit(2), "said.role", F.lit(0), "said.text")
    said = said.select("conv", "turn", one.alias("one"), two.alias("two"), F.octet_length("said.text").cast("long").alias("bytes"))
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "one", "two")
    placed = said.select("conv", "one", "two", "bytes", F.row_number().over(order).alias("depth"))
    so_far = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    digest = lambda half: F.bit_xor(F.xxhash64("depth", half)).over(so_far)
    nodes = placed.select("conv", "depth", digest("one").alias("a"), digest("two").alias("b"), "bytes")
    known = said.select("conv")
    if conversations is not None:
        known = known.unionByName(conversations.where(F.col(f"`{conv_id}`").isNotNull()).select(F.col(f"`{conv_id}`").cast("long").alias("conv")))
    none = F.lit(0).cast("long")
    return nodes.unionByName(known.distinct().select("conv", F.lit(0).alias("depth"), none.alias("a"), none.alias("b"), none.alias("bytes")))


def _parent(column: str):
    return F.lag(column, 1).over(Window.partitionBy("conv").orderBy("depth"))


def _added_up(owned: DataFrame, shards: int) -> DataFrame:
    """Per node (a, b) the children, childless nodes and saved bytes of its subtree, from paths (conv, depth, a, b, own, leaf, saved)."""

    def add_up(table: pa.Table) -> pa.Table:
        table = table.sort_by([("conv", "ascending"), ("depth", "ascending")])
        depth, own, leaf, saved = (table[c].to_numpy() for c in ("depth", "own", "leaf", "saved"))
        digests = np.stack([table[c].to_numpy() for c in "ab"], axis=1).view(np.uint64)
        order = np.lexsort((*digests.T, depth))
        new = np.r_[True, (np.diff(depth[order]) != 0) | (digests[order][1:] != digests[order][:-1]).any(axis=1)]
        distinct = order[new]
        slots = Slots(digests[distinct])
        slot = slots[digests]
        if (slot < 0).any():
            raise ValueError("a digest has no slot")
        parent, level = np.full(len(distinct), -1), np.zeros(len(distinct), np.int64)
        below = np.flatnonzero(depth > 0)
        parent[slot[below]], level[slot] = slot[below - 1], depth
        children, leaves, total = np.zeros((3, len(distinct)), np.int64)
        mine = np.flatnonzero(own)
        leaves[slot[mine]], total[slot[mine]] = leaf[mine], saved[mine]
        mine = mine[depth[mine] > 0]
        np.add.at(children, parent[slot[mine]], 1)
        by_level = np.argsort(-level, kind="stable")
        for same in np.split(by_level, np.flatnonzero(np.diff(level[by_level])) + 1):
            if level[same[0]]:
                np.add.at(leaves, parent[same], leaves[same])
                np.add.at(total, parent[same], total[same])
        a, b = slots.digests.view(np.int64).T
        return pa.Table.from_arrays([pa.array(np.ascontiguousarray(x)) for x in (a, b, children, leaves, total)], ["a", "b", "children", "leaves", "saved"])

    sums = owned.withColumn("shard", F.pmod(F.xxhash64("conv"), F.lit(shards))).groupBy("shard").applyInArrow(add_up, "a long, b long, children long, leaves long, saved long")
    return sums.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("children", "leaves", "saved")])


def _ends(lasts: DataFrame) -> DataFrame:
    """Per node (a, b) the SHA-256 of the ids that end there, ascending and comma-joined.

    Sorted rows are hashed one after the other, so a node with very many ids takes time but no memory.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([key[0]]), pa.array([key[1]]), pa.array([state.hexdigest()])], ["a", "b", "ends"])
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, conv = (batch[c].to_numpy() for c in ("a", "b", "conv"))
            starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
            for start, end in zip(starts, np.r_[starts[1:], len(a)], strict=True):
                ids = ",".join(map(str, conv[start:end].tolist())).encode()
                if key == (a[start], b[start]):
                    state.update(b"," + ids)
                    continue
                if key is not None:
                    yield row()
                key, state = (a[start], b[start]), hashlib.sha256(ids)
        if key is not None:
            yield row()

    return lasts.repartition("a", "b").sortWithinPartitions("a", "b", "conv").select("a", "b", "conv").mapInArrow(digest, "a long, b long, ends string")


def nodes(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns, the empty one (the root) included.

    `conv_id` is the smallest conversation that begins so, `depth` the number of turns, `parent_conv_id` the smallest
    conversation of the node one turn shorter (null for the root), `n_convs` the conversations that begin so. `n_children` and
    `n_leaves` count the nodes one turn longer and the childless nodes of the subtree, the node itself included.
    `saved_bytes` is what the subtree saves if each turn is kept once: per node, the bytes of its last text for all conversations but one.
    `ends_sha256` is a hash of the ids of the conversations that end here (see `_ends`).

    Turns are ordered by `turn`, null first, and equal ones by content. A null role or text is empty; turns without a conversation are
    left out. `conversations` names further ones, which may have no turns. Without any conversation there is no root.
    Turns are told apart by two 64-bit hashes.
    """
    steps = paths(turns, conversations, conv_id, turn, role, text)
    last = F.lead("depth", 1).over(Window.partitionBy("conv").orderBy("depth")).isNull()
    steps = stored(steps.select("*", last.alias("last"), _parent("a").alias("parent_a"), _parent("b").alias("parent_b")), "prefix-paths")
    found = steps.groupBy("a", "b", "depth").agg(
        F.min("conv").alias("conv"), F.count("*").alias("n"), F.count_if("last").alias("n_last"), F.first("bytes").alias("bytes"), F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b"))
    found = stored(found, "prefix-nodes")
    # An owner's nodes are the last ones of its path, from some depth on.
    owners = found.groupBy("conv").agg(F.min("depth").alias("from"))
    worth = found.select("conv", "depth", (F.col("n") == F.col("n_last")).cast("long").alias("leaf"), ((F.col("n") - 1) * F.col("bytes")).alias("saved"))
    owned = steps.select("conv", "depth", "a", "b").join(owners, "conv").join(worth, ["conv", "depth"], "left").select(
        "conv", "depth", "a", "b", (F.col("depth") >= F.col("from")).alias("own"), F.coalesce("leaf", F.lit(0)).alias("leaf"), F.coalesce("saved", F.lit(0)).alias("saved"))
    sums = _added_up(owned, max(1, -(-steps.count() // SHARD)))
    parents = found.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv").alias("parent"), (F.col("depth") + 1).alias("depth"))
    joined = found.join(sums, ["a", "b"]).join(_ends(steps.where("last")), ["a", "b"], "left").join(parents, ["parent_a", "parent_b", "depth"], "left")
    return joined.select(
        F.col("conv").alias("conv_id"), F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"), F.col("n").alias("n_convs"),
        F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_bytes"), F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
