"""Reading the stored and landed tables, and storing derived datasets.

Tables are Parquet. Inputs are read with a declared schema, so a file whose
columns drift fails loudly instead of silently changing types.
"""

from __future__ import annotations

import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import schemas

log = logging.getLogger(__name__)

PRICE_INPUT_COLUMNS = ("open", "high", "low", "close", "volume")
ARTICLE_KEY_COLUMNS = ("article_id",)
# Landed tables whose every file must have certain columns.
REQUIRED_IN_FILES = {"price_bars": PRICE_INPUT_COLUMNS}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from `tables_dir` with its declared schema.

    Raises ValueError naming the declared columns that the stored files lack;
    read as they are, those would be NULL in every row.
    """
    path = table_path(tables_dir, name)
    table = spark.read.schema(schemas.TABLES[name]).parquet(path)
    stored = spark.read.parquet(path)
    require_columns(stored, table.columns, name)
    if name in REQUIRED_IN_FILES and len(stored.inputFiles()) > 1:
        require_in_files(table.withColumn("_file", F.col("_metadata.file_path")), REQUIRED_IN_FILES[name], name)
    return table


def require_in_files(rows: DataFrame, required, what: str) -> None:
    """ValueError if one of the files that `rows` come from lacks a required column. `_file` holds each row's file.

    The schema of a table of many files is that of one of them, and a column that another file lacks is
    read as NULL. So the files in which a column is NULL throughout are looked up, and only theirs are read.
    """
    counts = rows.groupBy("_file").agg(*[F.count(c).alias(c) for c in required])
    for row in counts.where(F.least(*[F.col(c) for c in required]) == 0).toLocalIterator():
        require_columns(rows.sparkSession.read.parquet(unquote(row["_file"])), required, f"{what} ({row['_file']})")


def landed_files(tables_dir: str, name: str) -> str:
    """A pattern for the files of one table, for streams: it fits a single file and a folder of part files."""
    return f"{table_path(tables_dir, name)}*"


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def write_counted(df: DataFrame, path: str, mode: str = "overwrite", **writer_options) -> int:
    """Write `df` to `path` and return the number of rows written, observed
    during the write itself (no second pass over the data)."""
    observation = Observation()
    writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    for key, value in writer_options.items():
        writer = writer.option(key, value)
    writer.parquet(path)
    rows = int(observation.get.get("rows", 0))
    log.info("wrote %d rows to %s", rows, path)
    return rows


def save_dataset(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to `path`, replacing any earlier copy (also when empty), and
    return the stored rows read back. The written row count is logged."""
    write_counted(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_dataset(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored dataset; raises FileNotFoundError naming it when absent."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"dataset not found: {path}")
    return read_parquet(spark, path, schema)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a stored table (created when absent)."""
    df.write.mode("append").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether something is stored at `path` (any Hadoop file system)."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(hadoop_path)


def stored_state(spark: SparkSession, path: str) -> str:
    """Bytes, number of files and time of the last change of what is stored at `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    summary = files.getContentSummary(hadoop_path)
    return f"{summary.getLength()} {summary.getFileCount()} {files.getFileStatus(hadoop_path).getModificationTime()}"


def require_columns(df: DataFrame, required, what: str) -> DataFrame:
    """Fail before any work when `df` lacks a required column (case-insensitive)."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in required if c.lower() not in present]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df
