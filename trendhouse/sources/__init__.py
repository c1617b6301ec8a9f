"""Readers of landed inputs: record tables, category documents, landing listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed input table ``<folder>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
