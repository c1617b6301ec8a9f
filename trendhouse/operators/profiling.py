"""Profiles that explain what the build does to the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_merge_keys(staging_videos: DataFrame, keys: tuple[str, str] = ("video_id", "trending_date")) -> DataFrame:
    """Merge keys carried by more than one staging row, with how many loads and files carry them."""
    return (staging_videos.where(F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull())
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("load_timestamp").alias("load_count"),
                 F.count_distinct("source_file").alias("file_count"),
                 F.count_distinct("views").alias("distinct_views"))
            .where(F.col("row_count") > 1))


def star_join_fanout(fact: DataFrame, dim_video: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Per video in the fact: its facts, its dimension rows, and how many
    (fact, video row, category row) triples a natural-key join produces.

    Computed from counts, never from the triples themselves.
    """
    per_cat = (fact.where(F.col("video_key").isNotNull())
               .groupBy("video_key", "category_key").agg(F.count(F.lit(1)).alias("cf")))
    cat_rows = dim_category.groupBy(F.col("category_id").alias("category_key")).agg(F.count(F.lit(1)).alias("cc"))
    per_video = (per_cat.join(cat_rows, "category_key", "left")
                 .groupBy("video_key")
                 .agg(F.sum("cf").alias("fact_rows"),
                      F.sum(F.col("cf").cast("decimal(38,0)") * F.coalesce(F.col("cc"), F.lit(0))).alias("pairs")))
    dim_rows = dim_video.groupBy(F.col("video_id").alias("video_key")).agg(F.count(F.lit(1)).alias("dim_rows"))
    return (per_video.join(dim_rows, "video_key", "left")
            .select("video_key", F.col("fact_rows").cast("bigint"),
                    F.coalesce(F.col("dim_rows"), F.lit(0)).cast("bigint").alias("dim_rows"),
                    (F.col("pairs") * F.coalesce(F.col("dim_rows"), F.lit(0))).cast("decimal(38,0)").alias("joined_rows")))


def calendar_coverage(staging_videos: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per publish year: staging rows, rows kept by the calendar, rows and videos dropped."""
    days = F.broadcast(dim_date.select(F.col("full_date").alias("publish_date"), F.lit(True).alias("_in")))
    flagged = staging_videos.join(days, "publish_date", "left")
    inside = F.coalesce(F.col("_in"), F.lit(False))
    return flagged.groupBy("publish_year").agg(
        F.count(F.lit(1)).alias("staging_rows"),
        F.count_if(inside).alias("fact_rows"),
        F.count_if(~inside).alias("dropped_rows"),
        F.count_distinct(F.when(~inside, F.col("video_id"))).alias("dropped_videos"))


def table_row_totals(counts: DataFrame) -> DataFrame:
    """``(table_name, row_count)`` rows plus a ``TOTAL`` row of their sum."""
    total = counts.agg(F.sum("row_count").cast("bigint").alias("row_count")).select(
        F.lit("TOTAL").alias("table_name"), "row_count")
    return counts.select("table_name", F.col("row_count").cast("bigint")).unionByName(total)

