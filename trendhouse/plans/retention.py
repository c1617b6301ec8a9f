"""Move old snapshots, and videos left without any, from a refreshed star to an archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import trending_day
from ..session import cut_lineage
from .replace import finish_replacements, read_added, replace_tables
from .warehouse import Warehouse

KEEP_FROM = dt.date(2019, 7, 1)
ARCHIVED = {"fact_video_stats": "fact_video_stats_archive", "dim_video": "dim_video_archive"}


def apply_retention(wh: Warehouse, keep_from: dt.date = KEEP_FROM) -> DataFrame:
    """Archive facts that trended before ``keep_from`` and all versions of videos that keep none.

    Facts without a readable trending date stay. Returns one row per video that
    had facts: how many were archived and kept, whether the video is retired, and
    its archived versions. Applied again, the same date moves nothing.
    """
    finish_replacements(wh)
    fact, videos = wh.read("fact_video_stats"), wh.read("dim_video")
    old = F.coalesce(trending_day(F.col("trending_date")) < F.lit(keep_from), F.lit(False))
    counts = fact.where("video_key IS NOT NULL").groupBy("video_key").agg(
        F.count_if(old).alias("archived_rows"), F.count_if(~old).alias("kept_rows"))
    versions = videos.groupBy("video_key").agg(F.count(F.lit(1)).alias("versions"))
    retired = F.col("kept_rows") == 0
    moved = cut_lineage(counts.join(versions, "video_key", "left").select(
        "video_key", "archived_rows", "kept_rows", retired.alias("retired"),
        F.when(retired, F.coalesce("versions", F.lit(0))).otherwise(0).cast("bigint").alias("archived_versions")))
    gone = moved.where("retired").select("video_key")
    replace_tables(wh, "ARCHIVE", {
        "fact_video_stats": fact.where(~old), "dim_video": videos.join(gone, "video_key", "left_anti").select(*videos.columns),
    }, {ARCHIVED["fact_video_stats"]: fact.where(old),
        ARCHIVED["dim_video"]: videos.join(gone, "video_key", "left_semi").select(*videos.columns)})
    return moved


def archived(wh: Warehouse, name: str) -> DataFrame:
    """The archived rows of the fact or the video dimension."""
    return read_added(wh, ARCHIVED[name], wh.read(name))
