"""Load and model jobs: raw loads, staging, dimensions, fact and full build.

Jobs whose result is a stored table write it into a fresh warehouse folder
under the session's shared folder, log the step, and return the table as
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profiling
from ..operators.cleanse import clean_videos
from ..operators.dimensions import build_dim_category, build_dim_date, build_dim_video, build_fact, extend_dim_date
from ..plans.build import BUILD_TABLES, build_into, load_raw_categories, load_raw_videos
from ..sources import records as record_loader
from ..sources.records import rejected_record_summary as summarise_rejects
from . import common


def load_video_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed raw video rows of accepted records; rejected ones are quarantined."""
    wh = common.fresh_warehouse(spark, "load-videos")
    load_raw_videos(wh, common.records(spark, folder))
    return wh.read("raw_videos")


def load_category_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One raw row per JSON document of the category files; unparseable files quarantined."""
    wh = common.fresh_warehouse(spark, "load-categories")
    load_raw_categories(wh, common.category_files(spark, folder))
    return wh.read("raw_categories")


def rejected_category_files(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantined category files: each landing that is not JSON, with its reason and text."""
    wh = common.fresh_warehouse(spark, "load-categories")
    load_raw_categories(wh, common.category_files(spark, folder))
    return wh.read("raw_rejected_categories")


def rejected_record_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected video records per file landing and first failing rule."""
    return summarise_rejects(common.records(spark, folder))


def clean_staging_videos(spark: SparkSession, folder: str) -> DataFrame:
    """The staging videos table: trimmed text, zero counters NULL, publish date parts."""
    wh = common.fresh_warehouse(spark, "staging-videos")
    wh.write("staging_videos", clean_videos(record_loader.load_video_records(common.records(spark, folder))),
             step="CREATE_STAGING_VIDEOS")
    return wh.read("staging_videos")


def flatten_staging_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The staging categories table: one row per category item."""
    wh = common.fresh_warehouse(spark, "staging-categories")
    wh.write("staging_categories", common.categories(spark, folder)[1], step="CREATE_STAGING_CATEGORIES")
    return wh.read("staging_categories")


def build_dim_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """The fixed 1000-day calendar from the earliest publish date."""
    wh = common.fresh_warehouse(spark, "dim-date")
    wh.write("dim_date", build_dim_date(common.star(spark, folder, columns=common.FACT_SOURCES).staging_videos), step="CREATE_DIM_DATE")
    return wh.read("dim_date")


def extend_dim_date_job(spark: SparkSession, folder: str) -> DataFrame:
    """A calendar spanning every publish date; later loads append only missing days."""
    wh = common.fresh_warehouse(spark, "dim-date-extended")
    wh.write("dim_date", extend_dim_date(common.star(spark, folder, columns=common.FACT_SOURCES).staging_videos), step="EXTEND_DIM_DATE",
             mode="append")
    return wh.read("dim_date")


def build_dim_category_job(spark: SparkSession, folder: str) -> DataFrame:
    """The category dimension, every row current."""
    wh = common.fresh_warehouse(spark, "dim-category")
    wh.write("dim_category", build_dim_category(common.categories(spark, folder)[1]), step="CREATE_DIM_CATEGORY")
    return wh.read("dim_category")


def build_dim_video_job(spark: SparkSession, folder: str) -> DataFrame:
    """The video dimension, every row current."""
    wh = common.fresh_warehouse(spark, "dim-video")
    wh.write("dim_video", build_dim_video(common.star(spark, folder).staging_videos), step="CREATE_DIM_VIDEO")
    return wh.read("dim_video")


def build_dim_video_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The video dimension with only each id's highest version current.

    Writes both dimensions built that way.
    """
    s = common.star(spark, folder, "latest")
    wh = common.fresh_warehouse(spark, "dims-latest")
    wh.write("dim_category", s.dim_category, step="CREATE_DIM_CATEGORY")
    wh.write("dim_video", s.dim_video, step="CREATE_DIM_VIDEO")
    return wh.read("dim_video")


def build_fact_video_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot fact, stored clustered by date and category key."""
    s = common.star(spark, folder, columns=common.FACT_SOURCES)
    wh = common.fresh_warehouse(spark, "fact")
    wh.write("fact_video_stats", build_fact(s.staging_videos, s.dim_date), step="CREATE_FACT_VIDEO_STATS")
    return wh.read("fact_video_stats")


def write_fact_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """The fact written laid out by (date_key, category_key), read back."""
    s = common.star(spark, folder, columns=common.FACT_SOURCES)
    wh = common.fresh_warehouse(spark, "fact-clustered")
    wh.write("fact_video_stats", s.fact_video_stats, step="CREATE_FACT_VIDEO_STATS")
    return wh.read("fact_video_stats")


def build_star(spark: SparkSession, folder: str) -> DataFrame:
    """Full rebuild of all eight tables; one row per table with its row count."""
    wh = common.fresh_warehouse(spark, "star")
    counts = build_into(wh, common.records(spark, folder), common.category_files(spark, folder))
    return spark.createDataFrame([(name, counts[name]) for name in BUILD_TABLES],
                                 "table_name string, row_count bigint")


def table_row_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the staging and warehouse tables after a build, and their total."""
    wh = common.fresh_warehouse(spark, "star-totals")
    counts = build_into(wh, common.records(spark, folder), common.category_files(spark, folder))
    names = ["staging_videos", "staging_categories", "dim_date", "dim_category", "dim_video", "fact_video_stats"]
    rows = spark.createDataFrame([(n, counts[n]) for n in names], "table_name string, row_count bigint")
    return profiling.table_row_totals(rows)


def validate_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Each staging video row paired with its matching staging categories, or marked INVALID."""
    s = common.star(spark, folder, columns=common.FACT_SOURCES)
    cats = s.staging_categories.select(F.col("category_id").alias("valid_category_id"), "category_name")
    # A row has a match in each category file: the few bytes read are dealt to all tasks before they multiply.
    videos = s.staging_videos.select("video_id", F.col("category_id").alias("video_category_id"))
    return (videos.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
            .join(cats, F.col("video_category_id") == F.col("valid_category_id"), "left")
            .select("video_id", "video_category_id", "valid_category_id", "category_name",
                    F.when(F.col("valid_category_id").isNull(), F.lit("INVALID")).otherwise(F.lit("VALID"))
                    .alias("validation_status")))


def duplicate_merge_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Merge keys carried by several staging rows."""
    return profiling.duplicate_merge_keys(common.star(spark, folder, columns=common.FACT_SOURCES).staging_videos)


def star_join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """How far natural-key joins multiply each video's fact rows."""
    s = common.star(spark, folder, columns=common.FACT_SOURCES)
    return profiling.star_join_fanout(s.fact_video_stats, s.dim_video, s.dim_category)


def calendar_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows the fixed calendar drops from the fact, per publish year."""
    s = common.star(spark, folder, columns=common.FACT_SOURCES)
    return profiling.calendar_coverage(s.staging_videos, s.dim_date)

