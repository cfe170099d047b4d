"""Prepare a corpus for training: filter, deduplicate, decontaminate, redact, mix.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on;
`run` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.llm import decontaminate, mixing, near_duplicates, pii, quality
from tickertape.llm.jobs import WEIGHT_CYCLE
from tickertape.llm.tables import read, stored


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the web-text policy."""
    return quality.ledger(docs).where(quality.passes(quality.WEB_TEXT)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    found = decontaminate.overlaps(docs, read(spark, tables_dir, "benchmark"))
    return found.where(F.size("hits") == 0).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; `n_chars` follows the text."""
    text = pii.redacted(F.col("text"), F.col("pii"))
    found = pii.find(docs).withColumn("text", text)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix: each document as often as its source's target asks, numbered by `repetition` from 1."""
    mixed = mixing.mix(docs, mixing.cycled_weights(docs, WEIGHT_CYCLE)).where("repetitions > 0")
    return mixed.withColumn("repetition", F.explode(F.sequence(F.lit(1), F.col("repetitions")))).drop("repetitions")


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_text),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, applied to the `documents` table."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
