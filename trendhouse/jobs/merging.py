"""Merge jobs: one incremental batch applied to a star built from earlier loads.

The inputs are split at a load time ``t0``: rows loaded at or before it build
the starting tables, rows loaded after it form the batch. Merged tables are
written as a new version beside the one they were computed from, never over
the files being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality
from ..operators.dimensions import build_dim_category, build_dim_date, build_dim_video, build_fact
from ..operators.merge import latest_per_key, scd2, table_changes, upsert, upsert_changes, upsert_marked
from ..plans import fact_merge
from ..plans.warehouse import Warehouse
from ..schemas import (CATEGORY_TRACKED, FACT_COLUMNS, STAGING_CATEGORY_COLUMNS, STAGING_VIDEO_COLUMNS, VIDEO_MERGE_KEY,
                       VIDEO_TRACKED)
from ..session import cut_lineage
from . import common

DEFAULT_T0 = "2019-07-01 00:00:00"
VIDEO_UPDATES = [c for c in STAGING_VIDEO_COLUMNS if c not in VIDEO_MERGE_KEY]
CATEGORY_UPDATES = [c for c in STAGING_CATEGORY_COLUMNS if c != "category_id"]


def split_at(df: DataFrame, t0: str = DEFAULT_T0) -> tuple[DataFrame, DataFrame]:
    """Rows loaded at or before ``t0`` (UTC), and rows loaded after it."""
    cut = F.lit(t0).cast("timestamp")
    return df.where(F.col("load_timestamp") <= cut), df.where(F.col("load_timestamp") > cut)


def staged_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Staging videos, stored once for all later merge steps."""
    return common.star(spark, folder).staging_videos


def staged_categories(spark: SparkSession, folder: str) -> DataFrame:
    return cut_lineage(common.categories(spark, folder)[1])


def _video_merge(spark: SparkSession, folder: str, t0: str):
    staging = staged_videos(spark, folder)
    before, later = split_at(staging, t0)
    return before, cut_lineage(latest_per_key(later, VIDEO_MERGE_KEY, STAGING_VIDEO_COLUMNS), near="video_id")


def _category_merge(spark: SparkSession, folder: str, t0: str):
    staging = staged_categories(spark, folder)
    before, later = split_at(staging, t0)
    batch = latest_per_key(later, ["category_id"], STAGING_CATEGORY_COLUMNS)
    return before, batch


def latest_video_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Staging videos reduced to the latest loaded row per (video_id, trending_date)."""
    return latest_per_key(staged_videos(spark, folder), VIDEO_MERGE_KEY, STAGING_VIDEO_COLUMNS)


def upsert_staging_videos(spark: SparkSession, folder: str, t0: str = DEFAULT_T0) -> DataFrame:
    """Staging videos after merging the rows loaded after ``t0``; writes the merged
    table and its change feed as new versions and logs the merged row count."""
    before, batch = _video_merge(spark, folder, t0)
    wh = common.fresh_warehouse(spark, "upsert-staging-videos")
    wh.write("staging_videos", before, version="0", step="CREATE_STAGING_VIDEOS")
    target = wh.read("staging_videos", "0")
    merged = cut_lineage(upsert_marked(target, batch, VIDEO_MERGE_KEY, VIDEO_UPDATES), near="video_id")
    wh.write("staging_videos", merged.drop("change_type"), version="1", step="PROCESS_NEW_VIDEOS")
    wh.write("staging_video_changes", merged.where("change_type IS NOT NULL"), version="1", step="STAGING_VIDEO_CHANGES")
    return wh.read("staging_videos", "1")


def staging_video_changes(spark: SparkSession, folder: str, t0: str = DEFAULT_T0) -> DataFrame:
    """Rows inserted or updated in staging videos by the merge at ``t0``, as new images."""
    before, batch = _video_merge(spark, folder, t0)
    changes = upsert_marked(before, batch, VIDEO_MERGE_KEY, VIDEO_UPDATES).where("change_type IS NOT NULL")
    return changes.select("video_id", "trending_date", "title", "category_id", "publish_date", "views", "likes",
                          "dislikes", "comment_count", "description", "source_file", "load_timestamp",
                          "change_type")


def upsert_staging_categories(spark: SparkSession, folder: str, t0: str = DEFAULT_T0) -> DataFrame:
    """Staging categories after merging the documents loaded after ``t0``."""
    before, batch = _category_merge(spark, folder, t0)
    wh = common.fresh_warehouse(spark, "upsert-staging-categories")
    wh.write("staging_categories", before, version="0", step="CREATE_STAGING_CATEGORIES")
    target = wh.read("staging_categories", "0")
    wh.write("staging_categories", upsert(target, batch, ["category_id"], CATEGORY_UPDATES), version="1",
             step="PROCESS_NEW_CATEGORIES")
    after = wh.read("staging_categories", "1")
    wh.write("staging_category_changes", table_changes(target, after, ["category_id"], batch), version="1",
             step="STAGING_CATEGORY_CHANGES")
    return after


def staging_category_changes(spark: SparkSession, folder: str, t0: str = DEFAULT_T0) -> DataFrame:
    """Rows inserted or updated in staging categories by the merge at ``t0``."""
    before, batch = _category_merge(spark, folder, t0)
    after = upsert(before, batch, ["category_id"], CATEGORY_UPDATES)
    return table_changes(before, after, ["category_id"], batch)


def _scd2_video(spark: SparkSession, folder: str, t0: str, null_safe: bool) -> DataFrame:
    staging = staged_videos(spark, folder)
    before, later = split_at(staging, t0)
    start = build_dim_video(before, current="latest")
    batch = latest_per_key(later, ["video_id"], STAGING_VIDEO_COLUMNS, latest_trending_day=True)
    return scd2(start, batch, "video_id", "video_key", VIDEO_TRACKED, null_safe)


def _scd2_category(spark: SparkSession, folder: str, t0: str) -> DataFrame:
    staging = staged_categories(spark, folder)
    before, later = split_at(staging, t0)
    start = build_dim_category(before, current="latest")
    batch = latest_per_key(later, ["category_id"], STAGING_CATEGORY_COLUMNS)
    return scd2(start, batch, "category_id", "category_key", CATEGORY_TRACKED)


_SCD2_VIDEO_COLUMNS = ["video_key", "video_id", "title", "channel_title", "category_id", "publish_date", "tags",
                       "description", "source_file", "load_timestamp", "version", "is_current"]


def _write_dim(spark: SparkSession, name: str, df: DataFrame, label: str) -> DataFrame:
    wh = common.fresh_warehouse(spark, label)
    wh.write(name, df, version="1", step=f"UPDATE_{name.upper()}")
    return wh.read(name, "1")


def scd2_dim_video(spark: SparkSession, folder: str, t0: str = DEFAULT_T0) -> DataFrame:
    """The video dimension after one batch of type-2 changes (NULL-tolerant comparison)."""
    out = _write_dim(spark, "dim_video", _scd2_video(spark, folder, t0, False), "scd2-video")
    return out.select(*_SCD2_VIDEO_COLUMNS)


def scd2_dim_video_null_safe(spark: SparkSession, folder: str, t0: str = DEFAULT_T0) -> DataFrame:
    """As :func:`scd2_dim_video`, where a change to or from NULL opens a version."""
    out = _write_dim(spark, "dim_video", _scd2_video(spark, folder, t0, True), "scd2-video-null-safe")
    return out.select(*_SCD2_VIDEO_COLUMNS)


def scd2_dim_category(spark: SparkSession, folder: str, t0: str = DEFAULT_T0) -> DataFrame:
    """The category dimension after one batch of type-2 changes."""
    return _write_dim(spark, "dim_category", _scd2_category(spark, folder, t0), "scd2-category")


def scd2_integrity_check(spark: SparkSession, folder: str, t0: str = DEFAULT_T0) -> DataFrame:
    """Type-2 invariants of both dimensions after the batch: eight rows."""
    return (quality.scd2_integrity(_scd2_video(spark, folder, t0, False), "video_id", "dim_video")
            .unionByName(quality.scd2_integrity(_scd2_category(spark, folder, t0), "category_id", "dim_category")))


def _merge_into_fact(spark: SparkSession, folder: str, t0: str) -> tuple[Warehouse, list[tuple[int, int, int, int, int]]]:
    """A warehouse whose stored fact has taken in the batch at ``t0``, and what the merge did to each publish month."""
    before, batch = _video_merge(spark, folder, t0)
    calendar = cut_lineage(build_dim_date(before))
    wh = common.fresh_warehouse(spark, "fact-merge")
    fact_merge.store_fact(wh, build_fact(before, calendar))
    changes = cut_lineage(upsert_changes(before, batch, VIDEO_MERGE_KEY), near="video_id")
    latest = latest_per_key(changes.select(*STAGING_VIDEO_COLUMNS), VIDEO_MERGE_KEY, STAGING_VIDEO_COLUMNS)
    months = fact_merge.merge_fact(wh, cut_lineage(build_fact(latest, calendar)))
    wh.log.flush()
    return wh, months


def upsert_fact_video_stats(spark: SparkSession, folder: str, t0: str = DEFAULT_T0) -> DataFrame:
    """The fact after merging the staging changes of the batch at ``t0``.

    Matched facts take new counters and lineage but keep their category and
    date keys. The stored fact is split into publish months, and the merge
    writes only those it touches.
    """
    return fact_merge.stored_fact(_merge_into_fact(spark, folder, t0)[0]).select(*FACT_COLUMNS)


def merge_fact_partitions(spark: SparkSession, folder: str, t0: str = DEFAULT_T0) -> DataFrame:
    """What merging the batch at ``t0`` did to each publish month of the stored fact."""
    return spark.createDataFrame(_merge_into_fact(spark, folder, t0)[1],
                                 "month int, rows_before bigint, updated bigint, inserted bigint, rows_after bigint")
