"""Mix sources to target weights with a cap on repetition (water-filling)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertape.llm.tables import packed, stored, unpacked, words

SLICES = 1024


def targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """`sources` (source, weight, source_size) with `target`, the words to take from each.

    `share` times all words are dealt out in proportion to the weights. A
    source stops at `max_epochs` times its size, and what it cannot take goes to
    the others by weight until none is above its cap. Sources fill up in the
    order of cap / weight, so running sums in that order give the final level
    directly. The table has one row per source. If even all caps fall short of
    the total, every source is at its cap. Empty sources get 0.
    """
    cap = F.lit(float(max_epochs)) * F.col("source_size")
    before = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (
        sources.withColumn("cap", cap)
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
        .withColumn("total", F.lit(float(share)) * F.sum("source_size").over(everything))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
    )
    target = F.when(F.col("level").isNull(), F.col("cap")).otherwise(F.least("cap", F.col("weight") * F.col("level")))
    return levels.withColumn("target", target).drop("cap", "fills_at", "total", "level")


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 17,
        text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """`docs` with `size`, `source_size`, `target` and `repetitions`, how often the mix takes the document.

    `weights` has one row (source, weight > 0) per source, a null source
    included; documents of a source without a weight are not taken (target 0).
    A document's size is its number of words. Each source is taken whole as
    often as its target allows; the fraction that is left comes from a seeded
    order of its documents, up to the one that brings the source nearest to its
    target. The order depends on id and text only, so reruns agree.

    The seeded order is cut into slices whose sizes are summed before anything
    is sorted; only the slice in which a source's fraction ends is sorted, so a
    source with a third of all rows is never held by one task. Texts are read
    twice and never shuffled apart from the joins with the per-source table.
    Null texts have size 0; repeated rows are taken alike. Input columns named
    like a result are replaced.
    """
    size = F.size(words(F.col(f"`{text}`"))).cast("long")
    rank = F.xxhash64(F.lit(seed), F.col(f"`{doc_id}`"), F.col(f"`{text}`"))
    sized = docs.select(packed(docs).alias("row"), F.col(f"`{source}`").alias("source"), size.alias("size"), rank.alias("rank"),
                        F.pmod(rank, F.lit(SLICES)).cast("int").alias("slice"))
    light = stored(sized.select("source", "size", "rank", "slice"), "mix-sizes")
    slices = light.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sizes = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    known = sizes.join(weights.select(F.col("source").alias("of"), F.col("weight").cast("double")), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    plan = targets(known, share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = plan.withColumn("whole", F.floor(epochs)).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    # The slice in which the running size passes what is left of the target, and the place inside it.
    so_far = Window.partitionBy("source").orderBy("slice")
    ends = (
        slices.withColumn("upto", F.sum("slice_size").over(so_far)).withColumnRenamed("source", "of")
        .join(plan.select("source", "rest"), F.col("of").eqNullSafe(F.col("source")))
        .where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("slice_size") <= F.col("rest")))
        .select("source", F.col("slice").alias("last_slice"), (F.col("rest") - F.col("upto") + F.col("slice_size")).alias("left"))
    )
    inside = light.join(
        ends.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("last_slice"))
    ).drop("of")
    upto = F.sum("size").over(Window.partitionBy("source", "slice").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0))
    last = (
        inside.withColumn("upto", upto).where(F.col("upto") - F.col("size") / 2 <= F.col("left"))
        .groupBy("source").agg(F.max("rank").alias("last_rank"))
    )
    plan = _same_source(_same_source(plan, ends.drop("left")), last)
    plan = stored(plan.select("source", "source_size", "target", "whole", "last_slice", "last_rank"), "mix-plan")

    once_more = (F.col("slice") < F.col("last_slice")) | ((F.col("slice") == F.col("last_slice")) & (F.col("rank") <= F.col("last_rank")))
    produced = ("size", "source_size", "target", "repetitions")
    return _same_source(sized, plan).select(
        *unpacked(docs, produced), "size", F.coalesce("source_size", F.lit(0)).cast("long").alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"),
        (F.coalesce("whole", F.lit(0)) + F.when(once_more, 1).otherwise(0)).cast("int").alias("repetitions"),
    )


def _same_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on `source`, with null as a source of its own."""
    return left.join(right.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...], source: str = "source") -> DataFrame:
    """One row (source, weight) per source: sources by code point, null last, get the weights of `cycle` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return docs.select(F.col(f"`{source}`").alias("source")).distinct().select("source", F.get(weights, place % len(cycle)).alias("weight"))
