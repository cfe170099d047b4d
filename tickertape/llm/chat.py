"""Conversations rendered with a chat template, assembled column by column.

A conversation becomes one string of turns:

    <|im_start|>role
    text<|im_end|>

Control strings inside roles and texts are escaped reversibly: a backslash goes
between `<` and `|`, and one more where there are some already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BREAK, END = "<|im_start|>", "\n", "<|im_end|>\n"
SCHEMA = "conv_id bigint, n_turns bigint, formatted string, loss array<struct<start:bigint,end:bigint>>"


def escaped(text: pa.Array) -> pa.Array:
    """Texts without control strings; see `unescaped`."""
    return pc.replace_substring_regex(text, r"<(\\*)\|", r"<\1\\|")


def unescaped(text: Column) -> Column:
    """What `escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its offsets."""
    text = text.cast(pa.large_string())
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def assemble(conv: np.ndarray, role: pa.Array, text: pa.Array) -> pa.RecordBatch:
    """One row per run of equal `conv`, from turns in order.

    Each turn has five segments: start mark, role, line break, text, end mark.
    Their lengths give every segment's offset in the output; all segments are then
    copied into one buffer, which backs the column of formatted conversations.
    """
    marks = np.frombuffer((START + BREAK + END).encode(), np.uint8)
    (roles, role_at), (texts, text_at) = _bytes(escaped(role)), _bytes(escaped(text))
    source = np.concatenate([marks, roles[role_at[0] : role_at[-1]], texts[text_at[0] : text_at[-1]]])
    n, mark = len(conv), np.cumsum([0, len(START), len(BREAK), len(END)])
    begin, length = np.empty((n, 5), np.int64), np.empty((n, 5), np.int64)
    for segment, k in ((0, 0), (2, 1), (4, 2)):
        begin[:, segment], length[:, segment] = mark[k], mark[k + 1] - mark[k]
    begin[:, 1], length[:, 1] = role_at[:-1] - role_at[0] + mark[3], np.diff(role_at)
    begin[:, 3], length[:, 3] = text_at[:-1] - text_at[0] + mark[3] + role_at[-1] - role_at[0], np.diff(text_at)
    size = length.ravel()
    to = np.concatenate([[0], np.cumsum(size)])
    # Where each output byte comes from: its segment's shift plus its own place.
    out = source[np.repeat(begin.ravel() - to[:-1], size) + np.arange(to[-1])]

    first = np.flatnonzero(np.r_[True, conv[1:] != conv[:-1]]) if n else np.zeros(0, np.int64)
    turns = np.diff(np.r_[first, n])
    turn_at = to[::5]
    edges = turn_at[np.r_[first, n]]
    formatted = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(edges), pa.py_buffer(out)])
    answers = np.asarray(pc.fill_null(pc.equal(role, "assistant"), False))
    base = np.repeat(edges[:-1], turns)
    spans = pa.StructArray.from_arrays([pa.array((to[3:-1:5] - base)[answers]), pa.array((to[4::5] - base)[answers])], ["start", "end"])
    per = np.r_[0, np.cumsum(answers)][np.r_[first, n]]
    loss = pa.ListArray.from_arrays(pa.array(per, pa.int32()), spans)
    columns = [pa.array(conv[first], pa.int64()), pa.array(turns, pa.int64()), formatted.cast(pa.string()), loss]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "n_turns", "formatted", "loss"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of `turns` (conv_id bigint, turn, role, text): `n_turns`, `formatted`, `loss`.

    `loss` holds the byte spans of the assistant's texts in `formatted`, in order;
    training takes its loss there only. Turns come in the order of `turn`, null
    first; equal ones by role and text. A repeated row is a turn of its own. Null
    roles and texts are empty; null ids form one conversation. Other columns are
    ignored. A conversation becomes one string, so it must fit in a task.
    """
    columns = [F.col("conv_id").cast("bigint"), F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")]
    ordered = turns.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # of the conversation that may go on in the next batch

        def done(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            ids = table["conv_id"]
            out = assemble(pc.rank(ids, null_placement="at_start", tiebreaker="dense").to_numpy().astype(np.int64), table["role"], table["text"])
            first = np.r_[0, np.cumsum(out["n_turns"].to_numpy())[:-1]]
            return out.set_column(0, "conv_id", ids.take(pa.array(first)))

        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch["conv_id"]
            last = ids[-1]
            same = pc.is_null(ids) if not last.is_valid else pc.fill_null(pc.equal(ids, last), False)
            cut = int(np.argmax(np.asarray(same)))
            if cut or (waiting and waiting[-1]["conv_id"][-1].as_py() != last.as_py()):
                yield done([*waiting, batch.slice(0, cut)])
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield done(waiting)

    return ordered.mapInArrow(formatted, SCHEMA)


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation, each as role, line break and text, with escapes undone."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: unescaped(F.substring(p, len(START) + 1, F.length(p))))


def loss_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, with escapes undone."""
    data = formatted.cast("binary")
    return F.transform(loss, lambda s: unescaped(F.substring(data, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")).cast("string")))


def digests(turns: DataFrame) -> DataFrame:
    """Per conversation, hashes and lengths of what its formatted string says when it is read back.

    `turns_sha256` covers role, line break, text and line break of every turn;
    `loss_chars` and `loss_sha256` cover the text under the loss mask.
    """
    df = format_conversations(turns)
    df = df.withColumn("turns", F.array_join(F.transform(read_back(F.col("formatted")), lambda t: F.concat(t, F.lit("\n"))), ""))
    df = df.withColumn("masked", F.array_join(loss_texts(F.col("formatted"), F.col("loss")), ""))
    return df.select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("masked").cast("bigint").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"), F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
