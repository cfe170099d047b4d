"""Jobs that apply the text operators to whole tables.

Each takes (spark, tables_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.llm import decontaminate, mixing, near_duplicates, pii, quality, repeats, secret_scan, shingle_join, tokens, urls, whitening
from tickertape.llm.spans import of_kind, written
from tickertape.llm.tables import read

# (host, path, verdict): which sections of which domains to take.
URL_RULES = (
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
)
WEIGHT_CYCLE = (3, 1, 2)


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measurements, failed rules, and the verdicts of the base and the web-text policy."""
    df = quality.ledger(read(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    return df.withColumns({"base_failed": ~quality.passes(quality.BASE), "kept": quality.passes(quality.WEB_TEXT)})


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and a hash of those items' ids."""
    df = decontaminate.overlaps(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), keep=["doc_id"])
    n_hit = decontaminate.n_hit(F.col("hits"))
    return df.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                     F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the spans of personal data: counts per kind, a hash of the sure ones, and all of them."""
    df = pii.find(read(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [F.size(of_kind(F.col("base"), k)).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    return df.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("pii")).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words go because an earlier document has the passage, and a hash of what stays."""
    df = repeats.remove(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return df.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the spans of secrets: counts per fixed pattern, a hash of those, and all of them."""
    df = secret_scan.find(read(spark, tables_dir, "documents").select("doc_id", "text"))
    counts = [F.size(of_kind(F.col("base"), k)).cast("long").alias(f"n_{k}") for k in secret_scan.KINDS[:3]]
    return df.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, the rule that decides on it and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge(read(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, in all and per line."""
    return tokens.attribute(read(spark, tables_dir, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's share in a mix of all sources that holds 1.5 times their words."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "source")
    df = mixing.mix(docs, mixing.cycled_weights(docs, WEIGHT_CYCLE), share=1.5, max_epochs=2.0)
    return df.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repetitions")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates, named by the group's least document id."""
    return near_duplicates.group(read(spark, tables_dir, "documents")).select("doc_id", "group_id", "is_first")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of distinct four-word shingles and the least document that links of 85% similarity lead to."""
    return shingle_join.group(read(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding's first four whitened coordinates, a row each, with what the fit says of the component."""
    df, model = whitening.whiten(read(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    df = df.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    n, explained, error = (model.n, model.explained.tolist(), model.identity_error) if model else (0, [], 0.0)
    shares = F.array(*[F.lit(x) for x in explained]).cast("array<double>")
    return df.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
