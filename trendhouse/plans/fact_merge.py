"""Merges a batch into a stored fact that is split into publish months, writing only months that it touches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.merge import upsert
from ..schemas import FACT_COLUMNS, FACT_MERGE_KEY, TABLE_SCHEMAS
from ..session import cut_lineage
from .refresh import FACT_UPDATES
from .warehouse import Warehouse

MONTH = "month"


def publish_month() -> Column:
    """The ``yyyyMM`` of a fact's date key; dates are never missing."""
    return F.expr("int(date_key div 100)")


def store_fact(wh: Warehouse, fact: DataFrame) -> int:
    return wh.write("fact_video_stats", fact.withColumn(MONTH, publish_month()), step="CREATE_FACT_VIDEO_STATS", partition_by=MONTH)


def stored_fact(wh: Warehouse) -> DataFrame:
    schema = T.StructType([*TABLE_SCHEMAS["fact_video_stats"].fields, T.StructField(MONTH, T.IntegerType())])
    return wh.spark.read.schema(schema).parquet(wh.path("fact_video_stats"))


def merge_fact(wh: Warehouse, batch: DataFrame) -> list[tuple[int, int, int, int, int]]:
    """Merge ``batch`` (stored; one row per non-NULL key) into the stored fact.

    Matched rows take new counters and lineage and keep their category and date
    keys. Returns (month, rows before, updated, inserted, rows after) for all
    months. The merged rows are stored before any month is written over.
    """
    stored, none = stored_fact(wh), F.lit(0)
    updated = stored.join(batch.select(*FACT_MERGE_KEY), FACT_MERGE_KEY, "left_semi")
    inserted = batch.join(stored.select(*FACT_MERGE_KEY), FACT_MERGE_KEY, "left_anti")
    kinds = [stored.select(MONTH, F.lit(1).alias("before"), none.alias("updated"), none.alias("inserted")),
             updated.select(MONTH, none, F.lit(1), none), inserted.select(publish_month(), none, none, F.lit(1))]
    counts = kinds[0].union(kinds[1]).union(kinds[2]).groupBy(MONTH).agg(
        F.sum("before"), F.sum("updated"), F.sum("inserted")).collect()  # a row for each month
    touched = [month for month, _, changed, new in counts if changed + new]
    if touched:
        target = stored.where(F.col(MONTH).isin(touched)).select(*FACT_COLUMNS)
        merged = cut_lineage(upsert(target, batch, FACT_MERGE_KEY, FACT_UPDATES))
        wh.write("fact_video_stats", merged.withColumn(MONTH, publish_month()), step="UPDATE_FACT_TABLE", partition_by=MONTH, dynamic=True)
    return sorted((month, before, changed, new, before + new) for month, before, changed, new in counts)
