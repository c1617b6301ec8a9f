"""Report and check jobs: each reads a folder of landed inputs and returns its result.

Reports named without a suffix reproduce the historical build, where every
dimension row is current; ``*_latest`` reports read a star whose dimensions
mark only each id's highest version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import quality
from ..operators.dimensions import build_dim_category
from ..plans import reports, trends
from . import common
from .merging import latest_video_snapshots


def _as_stored(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    """Store a report as a table and return it as read back."""
    wh = common.fresh_warehouse(spark, name)
    wh.write(name, report, step=f"REFRESH_{name.upper()}")
    return wh.read(name)


def top_videos_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 joined fact rows by views within each category name."""
    return reports.top_videos_by_category(common.star(spark, folder, columns=common.REPORT_SOURCES))


def top_videos_by_category_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 facts by views per category name, each fact once."""
    return reports.top_videos_by_category_latest(common.star(spark, folder, "latest", common.REPORT_SOURCES))


def most_disliked_videos(spark: SparkSession, folder: str) -> DataFrame:
    """The five joined fact rows with most dislikes and their dislike percentage."""
    return reports.most_disliked_videos(common.star(spark, folder, columns=common.REPORT_SOURCES))


def most_disliked_videos_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The five facts with most dislikes, each once through current rows."""
    return reports.most_disliked_videos_latest(common.star(spark, folder, "latest", common.REPORT_SOURCES))


def category_likes(spark: SparkSession, folder: str) -> DataFrame:
    """Like statistics of the 'Autos & Vehicles' category."""
    return reports.category_likes(common.star(spark, folder, columns=common.REPORT_SOURCES))


def top_categories_2014_2018(spark: SparkSession, folder: str) -> DataFrame:
    """Three categories with most likes on videos published 2014 to 2018."""
    return reports.top_categories(common.star(spark, folder, columns=common.REPORT_SOURCES))


def top_categories_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Three categories with most likes 2014 to 2018, each fact once."""
    return reports.top_categories_latest(common.star(spark, folder, "latest", common.REPORT_SOURCES))


def video_counts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct videos per source file and load date."""
    return reports.video_counts_by_source(common.star(spark, folder, columns=common.REPORT_SOURCES))


def approx_video_counts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct videos per source file and load date."""
    return reports.approx_video_counts_by_source(common.star(spark, folder, columns=common.REPORT_SOURCES))


def daily_video_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per publish day and category name: videos, counter totals and means."""
    return _as_stored(spark, "daily_video_metrics", reports.daily_video_metrics(common.star(spark, folder, columns=common.REPORT_SOURCES)))


def daily_video_metrics_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Daily metrics with each fact counted once."""
    return reports.daily_video_metrics_latest(common.star(spark, folder, "latest", common.REPORT_SOURCES))


def approx_daily_video_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct videos and exact views per publish day and category."""
    return reports.approx_daily_video_counts(common.star(spark, folder, "latest", common.REPORT_SOURCES))


def category_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per category id and name: dimension rows, first and last load."""
    _, staging = common.categories(spark, folder)
    return _as_stored(spark, "category_metrics", reports.category_metrics_of(build_dim_category(staging)))


def channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: videos, snapshots, counter totals and like ratio."""
    return reports.channel_performance(common.star(spark, folder, "latest", common.REPORT_SOURCES))


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per category name: videos, snapshots, counter totals and like ratio."""
    return reports.category_performance(common.star(spark, folder, "latest", common.REPORT_SOURCES))


def null_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with a NULL video or category key."""
    return quality.check_null_keys(common.star(spark, folder, columns=common.REPORT_SOURCES).fact_video_stats)


def missing_category_check(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose category matches no category dimension row."""
    s = common.star(spark, folder, columns=common.REPORT_SOURCES)
    return quality.check_references(s.fact_video_stats, s.dim_category)


def orphan_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan fact rows per category key."""
    s = common.star(spark, folder, columns=common.REPORT_SOURCES)
    return quality.orphan_facts(s.fact_video_stats, s.dim_category)


def check_report_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the report invariants, one row per rule."""
    s = common.star(spark, folder, columns=common.REPORT_SOURCES)
    return quality.check_report_invariants(
        reports.top_videos_by_category(s), reports.most_disliked_videos(s), reports.category_likes(s),
        reports.top_categories(s), reports.video_counts_by_source(s))


def trending_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive trending days per video and region, with peak views."""
    return reports.trending_streaks(common.star(spark, folder, columns=common.REPORT_SOURCES).staging_videos)


def video_view_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Views and likes each video gained since the previous day it trended."""
    return trends.video_view_growth(latest_video_snapshots(spark, folder))


def category_totals_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Views and likes per category under the name it carried when each snapshot was loaded."""
    return trends.category_totals_as_of(latest_video_snapshots(spark, folder), common.categories(spark, folder)[1])


def tag_reach(spark: SparkSession, folder: str) -> DataFrame:
    """How many videos and channels use each tag, when, and the most views a video with it reached."""
    return trends.tag_reach(common.star(spark, folder).staging_videos)


def time_to_trend(spark: SparkSession, folder: str) -> DataFrame:
    """How many days after publication videos first trend, per category."""
    return trends.time_to_trend(latest_video_snapshots(spark, folder), common.categories(spark, folder)[1])
