"""Helpers shared by the text operators: pass-through columns, words, and tables written between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.session import new_run_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table stored as `<tables_dir>/<name>.parquet` (a file or a folder of part files)."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed(df: DataFrame) -> Column:
    """All columns as one struct, so that working columns cannot clash with the input's names."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def unpacked(df: DataFrame, produced: Iterable[str], row: str = "row") -> list[Column]:
    """The input's columns out of `row`, less those whose names the operator itself produces."""
    own = {c.lower() for c in produced}
    return [F.col(f"{row}.`{c}`").alias(c) for c in df.columns if c.lower() not in own]


def computed(*columns: str | Column) -> Column:
    """The given columns, each worked out once per row.

    To be selected beside others. A filter on a plain column is moved below the steps that compute
    it, which repeats them within one expression and can make it grow without end;
    it cannot move below a generator.
    """
    return F.inline(F.array(F.struct(*columns)))


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


# The working tables written so far, for each `settled` call under way.
_written: ContextVar[tuple[list[str], ...]] = ContextVar("written", default=())


def settled(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """What `build` returns, written by `stored`; the working tables that were written on the way are then removed."""
    spark, made = SparkSession.active(), []
    token = _written.set((*_written.get(), made))
    try:
        df = build()
    finally:
        _written.reset(token)
    result = stored(df, name)
    for path in made:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
    return result


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the shared working folder and read back.

    This cuts the lineage: steps that follow read the files, which survive
    the loss of any executor.
    """
    path = new_run_dir(df.sparkSession, name)
    for made in _written.get()[-1:]:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
