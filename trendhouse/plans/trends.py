"""Reports that follow videos, categories and tags over time, straight from staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import trending_day

EXACT = "decimal(38,0)"


def video_view_growth(snapshots: DataFrame) -> DataFrame:
    """Views and likes that each video gained since the previous day it trended.

    ``snapshots`` holds one row per video and trending day; rows without a
    video id or a readable day are left out. A window group has at most one
    row per calendar day, however often a video trends.
    """
    days = snapshots.select("video_id", trending_day(F.col("trending_date")).alias("trending_day"), "views", "likes").where(
        F.col("video_id").isNotNull() & F.col("trending_day").isNotNull())
    order = Window.partitionBy("video_id").orderBy("trending_day")

    def gained(counter: str):
        return (F.col(counter).cast(EXACT) - F.lag(counter).over(order).cast(EXACT)).cast(EXACT)

    previous = F.lag("trending_day").over(order)
    return days.select("video_id", "trending_day", previous.alias("previous_day"),
                       F.date_diff("trending_day", previous).alias("days_between"), "views",
                       gained("views").alias("views_gained"), gained("likes").alias("likes_gained"))


def name_spans(staging_categories: DataFrame) -> DataFrame:
    """Rows (category_id, category_name, since, until): the name each category carried from one load to the next change.

    Of several names in one load the least counts, NULL last. ``until`` is NULL for the newest name.
    """
    order = Window.partitionBy("category_id").orderBy("load_timestamp")
    loads = (staging_categories.where(F.col("category_id").isNotNull())
             .groupBy("category_id", "load_timestamp").agg(F.min("category_name").alias("category_name")))
    changes = (loads.withColumn("_first", F.row_number().over(order) == 1)
               .withColumn("_same", F.col("category_name").eqNullSafe(F.lag("category_name").over(order)))
               .where(F.col("_first") | ~F.col("_same")))
    return changes.select("category_id", "category_name", F.col("load_timestamp").alias("since"),
                          F.lead("load_timestamp").over(order).alias("until"))


def category_totals_as_of(snapshots: DataFrame, staging_categories: DataFrame) -> DataFrame:
    """Views and likes per category, under the name it carried when each snapshot was loaded.

    A snapshot matches at most one span of its category's names, so none is
    counted twice; those without a match count under a NULL name.
    """
    spans = name_spans(staging_categories).withColumnRenamed("category_id", "_id")
    loaded = F.col("load_timestamp")
    match = ((F.col("category_id") == F.col("_id")) & (loaded >= F.col("since"))
             & (F.col("until").isNull() | (loaded < F.col("until"))))
    return (snapshots.select("video_id", "category_id", "views", "likes", "load_timestamp").join(spans, match, "left")
            .groupBy("category_id", "category_name").agg(
                F.count(F.lit(1)).alias("snapshot_count"), F.count_distinct("video_id").alias("video_count"),
                F.sum(F.col("views").cast(EXACT)).cast(EXACT).alias("total_views"),
                F.sum(F.col("likes").cast(EXACT)).cast(EXACT).alias("total_likes"),
                F.min("load_timestamp").alias("first_loaded"), F.max("load_timestamp").alias("last_loaded")))


def tag_reach(staging_videos: DataFrame) -> DataFrame:
    """Videos and channels that use each tag, when, and the most views a video with it reached.

    Tags stand between pipes, most of them in double quotes. Snapshots that
    repeat a video's tags are reduced to one row before the tags are split.
    """
    ranges = [F.min("first_published").alias("first_published"), F.max("last_published").alias("last_published"),
              F.max("peak_views").alias("peak_views")]
    tagged = (staging_videos.where(F.col("tags") != "[none]")
              .groupBy("tags", "video_id", "channel_title").agg(
                  F.min("publish_date").alias("first_published"), F.max("publish_date").alias("last_published"),
                  F.max("views").alias("peak_views")))

    def bare(part):
        quoted = (F.char_length(part) >= 2) & part.startswith('"') & part.endswith('"')
        return F.when(quoted, F.substring(part, F.lit(2), F.char_length(part) - 2)).otherwise(part)

    tags = F.array_distinct(F.transform(F.split("tags", r"\|"), bare))
    return (tagged.withColumn("tag", F.explode(tags)).where(F.col("tag") != "")
            .groupBy("tag", "video_id", "channel_title").agg(*ranges)
            .groupBy("tag").agg(F.count_distinct("video_id").alias("video_count"),
                                F.count_distinct("channel_title").alias("channel_count"), *ranges))


def time_to_trend(snapshots: DataFrame, staging_categories: DataFrame) -> DataFrame:
    """Per category, how many days after publication videos first trend: median, 90th percentile and longest.

    ``snapshots`` holds one row per video and trending day. Each video counts
    once, by its first readable day, if it has a publish date. Categories carry
    their newest name. Ranks are read off the number of videos per day count, so
    no category is sorted in one task.
    """
    day = trending_day(F.col("trending_date"))
    first = (snapshots.where(F.col("video_id").isNotNull() & day.isNotNull()).groupBy("video_id")
             .agg(F.min(F.struct(day.alias("day"), "category_id", "publish_date")).alias("first")).select("first.*")
             .where("publish_date IS NOT NULL"))
    per_days = first.groupBy("category_id", F.date_diff("day", "publish_date").alias("days")).agg(F.count(F.lit(1)).alias("n"))
    category = Window.partitionBy("category_id")
    ranked = per_days.withColumns({"upto": F.sum("n").over(category.orderBy("days")), "total": F.sum("n").over(category)})
    # With an even number of videos the two middle ones are those at total / 2 and right after it.
    low = F.min(F.when(F.col("upto") * 2 >= F.col("total"), F.col("days")))
    high = F.min(F.when(F.col("upto") * 2 > F.col("total"), F.col("days")))
    found = ranked.groupBy("category_id").agg(
        F.sum("n").alias("video_count"), ((low + high) / 2).alias("median_days"),
        F.min(F.when(F.col("upto") * 10 >= F.col("total") * 9, F.col("days"))).alias("p90_days"), F.max("days").alias("longest_days"))
    names = name_spans(staging_categories).where("until IS NULL").select("category_id", "category_name")
    return found.join(names, "category_id", "left").select(
        "category_id", "category_name", "video_count", "median_days", "p90_days", "longest_days")
