"""Helpers shared by the text operators: stored intermediate tables and names for working columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import configure, new_run_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``."""
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the session's shared folder and read it back.

    This cuts the lineage, survives lost executors, and later readers load
    only the columns they use.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` already has such a column (names are compared without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
