"""Incremental refresh jobs: the star after all load windows, its history, and what each window did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans import retention
from ..plans.backfill import backfill, batch_audit
from ..plans.undo import faulty_landings, withdraw_loads
from ..plans.warehouse import Warehouse
from ..sources.landing import LANDING
from ..sources.documents import load_category_documents
from ..sources.records import load_video_records
from . import common


def _refreshed(spark: SparkSession, folder: str) -> Warehouse:
    """A warehouse refreshed with every 6-hour load window of ``folder``, in one pass."""
    wh = common.fresh_warehouse(spark, "refresh")
    videos = load_video_records(common.records(spark, folder))
    backfill(wh, videos, load_category_documents(common.category_files(spark, folder)))
    return wh


def refresh_star_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact after refreshing an empty star with every load window."""
    return _refreshed(spark, folder).read("fact_video_stats")


def refresh_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of both dimensions after refreshing an empty star with every load window."""
    wh = _refreshed(spark, folder)
    videos, categories = (wh.read(name).selectExpr(
        f"'{name}' AS dimension", f"CAST({key} AS STRING) AS id", f"{title} AS name", "category_id", "version", "is_current",
        "source_file", "load_timestamp") for name, key, title in (("dim_video", "video_id", "title"),
                                                                  ("dim_category", "category_id", "category_name")))
    return videos.unionByName(categories)


def refresh_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What every load window merged, and how the quality checks stood after it."""
    return batch_audit(_refreshed(spark, folder).log.read())


def undo_loads(spark: SparkSession, folder: str) -> DataFrame:
    """What changes in the refreshed fact when faulty files, and all but the first landing of a path, are taken back out."""
    wh = common.fresh_warehouse(spark, "undo")
    records, files = common.records(spark, folder), common.category_files(spark, folder)
    wh.write("raw_videos", load_video_records(records).sortWithinPartitions("video_id"), "DATA_INGESTION", "LOAD_VIDEO_RECORDS")
    wh.write("raw_categories", load_category_documents(files), "DATA_INGESTION", "LOAD_CATEGORY_DOCUMENTS")
    backfill(wh, wh.read("raw_videos"), wh.read("raw_categories"))
    return withdraw_loads(wh, faulty_landings(records.select(*LANDING).unionByName(files.select(*LANDING))))


def apply_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per video, what moves to the archive when snapshots from before July 2019 are no longer kept."""
    return retention.apply_retention(_refreshed(spark, folder))
