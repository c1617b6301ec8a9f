"""The warehouse's reports over a star.

Two families:

* As historically defined: facts join *every* dimension row of their natural
  ids, with no current-row filter, so a fact repeats once per version of its
  video times once per row of its category. These reports never build that
  product. Each side is reduced to distinct rows with a multiplicity, top-n
  inputs are pruned per key first (a fact that ten others of its own video
  beat can never make a top ten), and sums multiply by multiplicities.
* ``*_latest``: each fact joins only the current row of each dimension (use a
  star built with ``current="latest"``), so every fact counts once.

Small, bounded inputs (the calendar, the handful of winning categories) are
broadcast; every other join is left to adaptive execution, which broadcasts
a side only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import percentage, trending_day
from ..operators.weighted import capped_weight, top_n_per_key, top_n_weighted
from .star import Star

TOP_VIDEOS_PER_CATEGORY = 10
MOST_DISLIKED = 5
AUTOS_CATEGORY = "Autos & Vehicles"
TOP_CATEGORIES = 3
YEARS = (2014, 2018)
EXACT = "decimal(38,0)"
# Relative standard deviation of the distinct-count sketches: 1%, so a 5%
# error is five standard deviations away.
SKETCH_RSD = 0.01


def _video_rows(star: Star, cols: list[str], current_only: bool = False) -> DataFrame:
    return star.video_rows(current_only).select("video_id", *cols)


def _category_rows(star: Star, current_only: bool = False) -> DataFrame:
    dim = star.dim_category.where(F.col("is_current")) if current_only else star.dim_category
    return dim.select("category_id", "category_name")


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


# --------------------------------------------------------------------------
# Top videos by category
# --------------------------------------------------------------------------

def top_videos_by_category(star: Star, n: int = TOP_VIDEOS_PER_CATEGORY) -> DataFrame:
    """Top ``n`` joined rows by views within each category name.

    Views sort descending with NULLs (zero views) first, then title and
    channel ascending with NULLs last. A fact appears once per video version
    times once per category row, as the historical view computes it.
    """
    facts = (star.fact_video_stats.groupBy("video_key", "category_key", "views")
             .agg(F.count(F.lit(1)).alias("cf")))
    facts = top_n_per_key(facts, ["video_key", "category_key"], [F.col("views").desc_nulls_first()], n)
    videos = (_video_rows(star, ["title", "channel_title"])
              .groupBy("video_id", "title", "channel_title").agg(F.count(F.lit(1)).alias("cv")))
    videos = top_n_per_key(videos, ["video_id"], _asc("title", "channel_title"), n)
    cats = _category_rows(star).groupBy("category_id", "category_name").agg(F.count(F.lit(1)).alias("cc"))
    joined = (facts.join(videos, facts.video_key == videos.video_id)
              .join(cats, F.col("category_key") == F.col("category_id"))
              .select("category_name", "title", "channel_title", "views",
                      capped_weight(F.col("cf"), F.col("cv"), F.col("cc"), cap=n).alias("weight")))
    order = [F.col("views").desc_nulls_first()] + _asc("title", "channel_title")
    return top_n_weighted(joined, ["category_name"], order, n).select(
        "category_name", "title", "channel_title", "views")


def top_videos_by_category_latest(star: Star, n: int = TOP_VIDEOS_PER_CATEGORY) -> DataFrame:
    """Top ``n`` facts by views per category name through current rows only."""
    joined = (star.fact_video_stats
              .join(_video_rows(star, ["title", "channel_title"], True), F.col("video_key") == F.col("video_id"))
              .join(_category_rows(star, True), F.col("category_key") == F.col("category_id"))
              .select("category_name", "title", "channel_title", "views"))
    order = [F.col("views").desc_nulls_first()] + _asc("title", "channel_title")
    return top_n_per_key(joined, ["category_name"], order, n)


# --------------------------------------------------------------------------
# Most disliked
# --------------------------------------------------------------------------

def _disliked_columns() -> list[Column]:
    return [F.col("title"), F.col("channel_title"), F.col("category_name"), F.col("dislikes"),
            F.col("views"), percentage(F.col("dislikes"), F.col("views")).alias("dislike_percentage")]


def _disliked_order() -> list[Column]:
    return [F.col("dislikes").desc_nulls_last()] + _asc("title", "channel_title", "category_name", "views")


def most_disliked_videos(star: Star, k: int = MOST_DISLIKED) -> DataFrame:
    """The ``k`` joined rows with most dislikes, with their dislike percentage."""
    facts = (star.fact_video_stats.where(F.col("dislikes").isNotNull())
             .groupBy("video_key", "category_key", "dislikes", "views").agg(F.count(F.lit(1)).alias("cf")))
    facts = top_n_per_key(facts, ["video_key", "category_key"],
                          [F.col("dislikes").desc_nulls_last(), F.col("views").asc_nulls_last()], k)
    videos = (_video_rows(star, ["title", "channel_title"])
              .groupBy("video_id", "title", "channel_title").agg(F.count(F.lit(1)).alias("cv")))
    videos = top_n_per_key(videos, ["video_id"], _asc("title", "channel_title"), k)
    cats = _category_rows(star).groupBy("category_id", "category_name").agg(F.count(F.lit(1)).alias("cc"))
    cats = top_n_per_key(cats, ["category_id"], _asc("category_name"), k)
    joined = (facts.join(videos, F.col("video_key") == F.col("video_id"))
              .join(cats, F.col("category_key") == F.col("category_id"))
              .select("title", "channel_title", "category_name", "dislikes", "views",
                      capped_weight(F.col("cf"), F.col("cv"), F.col("cc"), cap=k).alias("weight")))
    return top_n_weighted(joined, [], _disliked_order(), k).select(*_disliked_columns())


def most_disliked_videos_latest(star: Star, k: int = MOST_DISLIKED) -> DataFrame:
    """The ``k`` facts with most dislikes, each once through current rows."""
    joined = (star.fact_video_stats.where(F.col("dislikes").isNotNull())
              .join(_video_rows(star, ["title", "channel_title"], True), F.col("video_key") == F.col("video_id"))
              .join(_category_rows(star, True), F.col("category_key") == F.col("category_id")))
    return joined.orderBy(*_disliked_order()).limit(k).select(*_disliked_columns())


# --------------------------------------------------------------------------
# Category likes
# --------------------------------------------------------------------------

def category_likes(star: Star, category: str = AUTOS_CATEGORY) -> DataFrame:
    """Like statistics over (fact, category row) pairs of one category name.

    No row when the category has no facts. The name matches exactly.
    """
    rows = (star.dim_category.where(F.col("category_name") == F.lit(category))
            .groupBy("category_id").agg(F.count(F.lit(1)).alias("cc")))
    pairs = star.fact_video_stats.join(rows, F.col("category_key") == F.col("category_id"))
    likes = F.col("likes").cast(EXACT)
    return pairs.groupBy(F.lit(category).alias("category_name")).agg(
        (F.sum(likes * F.col("cc")).cast("double")
         / F.sum(F.when(F.col("likes").isNotNull(), F.col("cc"))).cast("double")).alias("avg_likes"),
        F.min("likes").alias("min_likes"),
        F.max("likes").alias("max_likes"),
        F.count_distinct("video_key").alias("video_count"),
    )


# --------------------------------------------------------------------------
# Top categories by likes in a publish-year range
# --------------------------------------------------------------------------

def _facts_in_years(star: Star, years: tuple[int, int]) -> DataFrame:
    cal = F.broadcast(star.dim_date.where(F.col("year").between(*years)).select("date_key", "year"))
    return star.fact_video_stats.join(cal, "date_key")


def top_categories(star: Star, years: tuple[int, int] = YEARS, n: int = TOP_CATEGORIES) -> DataFrame:
    """The ``n`` categories with most likes on videos published in ``years``.

    Likes are summed over joined (fact, category row, video row, calendar
    row) rows grouped by (id, name); the winners are joined back to the facts
    of their id for distinct videos and the year range.
    """
    facts = _facts_in_years(star, years)
    per_video = facts.groupBy("video_key", "category_key").agg(F.sum(F.col("likes").cast(EXACT)).alias("likes"))
    videos = _video_rows(star, []).groupBy("video_id").agg(F.count(F.lit(1)).alias("cv"))
    cats = _category_rows(star).groupBy("category_id", "category_name").agg(F.count(F.lit(1)).alias("cc"))
    totals = (per_video.join(videos, F.col("video_key") == F.col("video_id"))
              .join(cats, F.col("category_key") == F.col("category_id"))
              .groupBy("category_id", "category_name")
              .agg(F.sum(F.col("likes") * F.col("cv") * F.col("cc")).cast(EXACT).alias("total_likes")))
    winners = totals.orderBy(F.col("total_likes").desc_nulls_first(), *_asc("category_id", "category_name")).limit(n)
    with_video = facts.join(videos.select(F.col("video_id").alias("video_key")), "video_key", "left_semi")
    back = with_video.join(F.broadcast(winners), F.col("category_key") == F.col("category_id"))
    return (back.groupBy("category_name", "total_likes")
            .agg(F.count_distinct("video_key").alias("unique_video_count"),
                 F.min("year").alias("min_year"), F.max("year").alias("max_year"))
            .orderBy(F.col("total_likes").desc_nulls_first(), *_asc("category_name")))


def top_categories_latest(star: Star, years: tuple[int, int] = YEARS, n: int = TOP_CATEGORIES) -> DataFrame:
    """The ``n`` categories with most likes in ``years``, each fact counted once."""
    facts = (_facts_in_years(star, years)
             .join(_video_rows(star, [], True), F.col("video_key") == F.col("video_id"), "left_semi")
             .join(_category_rows(star, True), F.col("category_key") == F.col("category_id")))
    per_cat = facts.groupBy("category_id", "category_name").agg(
        F.sum(F.col("likes").cast(EXACT)).cast(EXACT).alias("total_likes"),
        F.count_distinct("video_key").alias("unique_video_count"),
        F.min("year").alias("min_year"), F.max("year").alias("max_year"))
    return (per_cat.orderBy(F.col("total_likes").desc_nulls_first(), F.col("category_id").asc_nulls_last())
            .limit(n)
            .select("category_name", "total_likes", "unique_video_count", "min_year", "max_year"))


# --------------------------------------------------------------------------
# Counts by source, daily metrics, category metrics
# --------------------------------------------------------------------------

def video_counts_by_source(star: Star) -> DataFrame:
    """Distinct videos in the fact per source file and UTC load date."""
    return (star.fact_video_stats
            .groupBy("source_file", F.to_date("load_timestamp").alias("load_date"))
            .agg(F.count_distinct("video_key").alias("video_count"))
            .orderBy(F.col("load_date").asc_nulls_last(), F.col("source_file").asc_nulls_last()))


def approx_video_counts_by_source(star: Star, rsd: float = SKETCH_RSD) -> DataFrame:
    """As :func:`video_counts_by_source` with a HyperLogLog++ estimate.

    The sketch merges map-side, so a group of any size costs a few kilobytes
    of shuffle instead of one row per distinct video.
    """
    return (star.fact_video_stats
            .groupBy("source_file", F.to_date("load_timestamp").alias("load_date"))
            .agg(F.approx_count_distinct("video_key", rsd).cast("double").alias("video_count_estimate")))


_METRICS = [("views", "total_views"), ("likes", "total_likes"), ("dislikes", "total_dislikes"),
            ("comment_count", "total_comments")]
_AVERAGES = [("views", "avg_views"), ("likes", "avg_likes"), ("dislikes", "avg_dislikes")]


#: Sums per publish day and category name that can be added up and taken apart again.
DAILY_TOTALS = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("category_name", T.StringType()),
     T.StructField("joined_rows", T.DecimalType(38, 0)), T.StructField("video_count", T.LongType())]
    + [T.StructField(f"{kind}_{c}", T.DecimalType(38, 0)) for c, _ in _METRICS for kind in ("sum", "filled")])
_DAILY_SUMS = DAILY_TOTALS.fieldNames()[2:]


def daily_totals(facts: DataFrame, dim_video: DataFrame, dim_category: DataFrame) -> DataFrame:
    """``DAILY_TOTALS`` over current video rows and every category row.

    Each fact weighs in once per matching video row times once per matching
    category row. All figures are sums over videos, so those of some videos can
    be taken away and added anew.
    """
    per_video = facts.groupBy("video_key", "category_key").agg(
        F.count(F.lit(1)).alias("facts"), *[F.sum(F.col(c).cast(EXACT)).alias(f"s_{c}") for c, _ in _METRICS],
        *[F.count(c).alias(f"n_{c}") for c, _ in _METRICS])
    videos = (dim_video.where("is_current").groupBy("video_id", "publish_date").agg(F.count(F.lit(1)).alias("cv")))
    cats = dim_category.groupBy("category_id", "category_name").agg(F.count(F.lit(1)).alias("cc"))
    joined = (per_video.join(videos, F.col("video_key") == F.col("video_id"))
              .join(cats, F.col("category_key") == F.col("category_id"))
              .withColumn("w", (F.col("cv") * F.col("cc")).cast(EXACT)))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(F.col(column) * F.col("w")), F.lit(0)).cast(EXACT)

    return joined.groupBy(F.col("publish_date").alias("day"), "category_name").agg(
        total("facts").alias("joined_rows"), F.count_distinct("video_id").alias("video_count"),
        *[total(f"{short}_{c}").alias(f"{kind}_{c}") for c, _ in _METRICS for kind, short in (("sum", "s"), ("filled", "n"))])


def negated(totals: DataFrame) -> DataFrame:
    """Totals that take ``totals`` away when they are added."""
    return totals.select("day", "category_name", *[(-F.col(c)).cast(DAILY_TOTALS[c].dataType).alias(c) for c in _DAILY_SUMS])


def added(totals: DataFrame) -> DataFrame:
    """One row per day and category name, also if nothing is left of it."""
    return totals.groupBy("day", "category_name").agg(
        *[F.sum(c).cast(DAILY_TOTALS[c].dataType).alias(c) for c in _DAILY_SUMS])


def daily_metrics_of(totals: DataFrame) -> DataFrame:
    """The daily report from its totals; a metric without any value is NULL."""
    return totals.where("joined_rows > 0").select(
        "day", "category_name", "video_count",
        *[F.when(F.col(f"filled_{c}") > 0, F.col(f"sum_{c}")).alias(out) for c, out in _METRICS],
        *[(F.col(f"sum_{c}").cast("double") / F.nullif(F.col(f"filled_{c}"), F.lit(0)).cast("double")).alias(out) for c, out in _AVERAGES])


def daily_video_metrics(star: Star) -> DataFrame:
    """Per publish day and category name over current video rows (every row
    is current in the historical build) and every category row.

    Sums and means are over joined rows, see :func:`daily_totals`.
    """
    videos = _video_rows(star, ["publish_date"], True).withColumn("is_current", F.lit(True))
    return daily_metrics_of(daily_totals(star.fact_video_stats, videos, star.dim_category))


def _latest_joined(star: Star, video_cols: list[str]) -> DataFrame:
    return (star.fact_video_stats
            .join(_video_rows(star, video_cols, True), F.col("video_key") == F.col("video_id"))
            .join(_category_rows(star, True), F.col("category_key") == F.col("category_id")))


def daily_video_metrics_latest(star: Star) -> DataFrame:
    """Per publish day and category name, each fact once through current rows."""
    joined = _latest_joined(star, ["publish_date"])
    return joined.groupBy(F.col("publish_date").alias("day"), "category_name").agg(
        F.count_distinct("video_id").alias("video_count"),
        *[F.sum(F.col(c).cast(EXACT)).cast(EXACT).alias(out) for c, out in _METRICS],
        *[F.avg(F.col(c).cast("double")).alias(out) for c, out in _AVERAGES])


def approx_daily_video_counts(star: Star, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per publish day and category name: estimated distinct videos, exact views."""
    joined = _latest_joined(star, ["publish_date"])
    return joined.groupBy(F.col("publish_date").alias("day"), "category_name").agg(
        F.approx_count_distinct("video_id", rsd).cast("double").alias("video_count_estimate"),
        F.sum(F.col("views").cast(EXACT)).cast(EXACT).alias("total_views"))


def category_metrics(star: Star) -> DataFrame:
    """Per (category id, name): dimension rows and first and last load times.

    ``video_count`` counts category dimension rows, not videos; the name is
    kept because stored reports and dashboards use it.
    """
    return category_metrics_of(star.dim_category)


def category_metrics_of(dim_category: DataFrame) -> DataFrame:
    """:func:`category_metrics` over a category dimension."""
    return dim_category.groupBy("category_id", "category_name").agg(
        F.count(F.lit(1)).alias("video_count"),
        F.min("load_timestamp").alias("first_loaded"),
        F.max("load_timestamp").alias("last_loaded"))


# --------------------------------------------------------------------------
# Channel and category performance
# --------------------------------------------------------------------------

def _performance(joined: DataFrame, by: str) -> DataFrame:
    likes, dislikes = F.sum(F.col("likes").cast(EXACT)), F.sum(F.col("dislikes").cast(EXACT))
    some_likes, some_dislikes = F.coalesce(likes, F.lit(0)), F.coalesce(dislikes, F.lit(0))
    return joined.groupBy(by).agg(
        F.count_distinct("video_key").alias("video_count"),
        F.count(F.lit(1)).alias("snapshot_count"),
        F.sum(F.col("views").cast(EXACT)).cast(EXACT).alias("total_views"),
        likes.cast(EXACT).alias("total_likes"),
        dislikes.cast(EXACT).alias("total_dislikes"),
        F.sum(F.col("comment_count").cast(EXACT)).cast(EXACT).alias("total_comments"),
        F.avg(F.col("views").cast("double")).alias("avg_views"),
        (some_likes.cast("double") / F.nullif(some_likes + some_dislikes, F.lit(0)).cast("double")).alias("like_ratio"),
        F.max("views").alias("peak_views"),
    )


def channel_performance(star: Star) -> DataFrame:
    """Per channel of the current video rows: reach and engagement of its snapshots.

    Each fact counts once (current rows only). ``like_ratio`` is likes over
    likes plus dislikes.
    """
    return _performance(
        star.fact_video_stats.join(_video_rows(star, ["channel_title"], True),
                                   F.col("video_key") == F.col("video_id")), "channel_title")


def category_performance(star: Star) -> DataFrame:
    """Per current category name: reach and engagement of its snapshots, each fact once."""
    return _performance(
        star.fact_video_stats.join(_category_rows(star, True), F.col("category_key") == F.col("category_id")),
        "category_name")


REPORT_VIEWS = {
    "TOP_VIDEOS_BY_CATEGORY": top_videos_by_category,
    "MOST_DISLIKED_VIDEOS": most_disliked_videos,
    "AUTO_CATEGORY_LIKES": category_likes,
    "TOP_CATEGORIES_VIDEOS_2014_2018": top_categories,
    "VIDEO_COUNTS_BY_SOURCE": video_counts_by_source,
    "DAILY_VIDEO_METRICS": daily_video_metrics,
    "CATEGORY_METRICS": category_metrics,
}


# --------------------------------------------------------------------------
# Trending streaks
# --------------------------------------------------------------------------

def trending_streaks(staging_videos: DataFrame) -> DataFrame:
    """Runs of consecutive trending days per video and region, with peak views.

    The region is the first folder of the landed file's path. Snapshots are
    reduced to one row per (video, region, trending day) first, so a window
    group holds at most one row per calendar day however many files repeat
    a snapshot; days that are not ``yy.dd.MM`` text are left out.
    """
    days = (staging_videos
            .select("video_id", F.substring_index("source_file", "/", 1).alias("region"),
                    trending_day(F.col("trending_date")).alias("day"), "views")
            .where(F.col("video_id").isNotNull() & F.col("day").isNotNull())
            .groupBy("video_id", "region", "day").agg(F.max("views").alias("views")))
    ordered = Window.partitionBy("video_id", "region").orderBy("day")
    islands = days.withColumn("_island", F.date_sub(F.col("day"), F.row_number().over(ordered)))
    return (islands.groupBy("video_id", "region", "_island")
            .agg(F.min("day").alias("streak_start"), F.max("day").alias("streak_end"),
                 F.count(F.lit(1)).alias("days"), F.max("views").alias("peak_views"))
            .drop("_island"))
