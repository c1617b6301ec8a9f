"""The full star build as one lazy plan: raw loads, staging, dimensions, fact."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.cleanse import clean_videos, flatten_categories
from ..operators.dimensions import (DEFAULT_CALENDAR_DAYS, build_dim_category, build_dim_date, build_dim_video,
                                   build_fact, current_video_rows, video_rows)
from ..sources.documents import load_category_documents
from ..sources.records import load_video_records


@dataclass
class Star:
    """Every table of one build, in build order."""

    raw_videos: DataFrame
    raw_categories: DataFrame
    staging_videos: DataFrame
    staging_categories: DataFrame
    dim_date: DataFrame
    dim_category: DataFrame
    dim_video: DataFrame
    fact_video_stats: DataFrame
    all_videos: DataFrame | None = None
    current_videos: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}

    def video_rows(self, current_only: bool) -> DataFrame:
        """Video dimension rows without version numbers: every row, or the current ones.

        Reports need no version numbers, so a star built from staging hands
        them rows that skip the numbering job.
        """
        if current_only:
            found = self.current_videos
            return found if found is not None else self.dim_video.where(F.col("is_current"))
        return self.all_videos if self.all_videos is not None else self.dim_video


TABLES = ["raw_videos", "raw_categories", "staging_videos", "staging_categories", "dim_date", "dim_category",
          "dim_video", "fact_video_stats"]


def build_star(records: DataFrame, category_files: DataFrame, days: int = DEFAULT_CALENDAR_DAYS,
               as_of: dt.date | str | None = None, current: str = "all",
               stage: Callable[[DataFrame], DataFrame] | None = None) -> Star:
    """Full rebuild from landed records and category files.

    ``current="all"`` reproduces the historical build in which every
    dimension row is current; ``"latest"`` keeps one current row per id.
    ``stage`` (for example a checkpoint) is applied to staging videos, which
    the calendar, the video dimension and the fact all read.
    """
    raw_videos = load_video_records(records)
    raw_categories = load_category_documents(category_files)
    staging_videos = clean_videos(raw_videos)
    if stage is not None:
        staging_videos = stage(staging_videos)
    staging_categories = flatten_categories(raw_categories)
    dim_date = build_dim_date(staging_videos, days=days, as_of=as_of)
    return Star(
        raw_videos=raw_videos,
        raw_categories=raw_categories,
        staging_videos=staging_videos,
        staging_categories=staging_categories,
        dim_date=dim_date,
        dim_category=build_dim_category(staging_categories, current=current),
        dim_video=build_dim_video(staging_videos, current=current),
        fact_video_stats=build_fact(staging_videos, dim_date),
        all_videos=video_rows(staging_videos),
        current_videos=current_video_rows(staging_videos, current),
    )


def star_from_tables(tables: dict[str, DataFrame]) -> Star:
    """A star over stored tables, keyed by the table names of :class:`Star`."""
    return Star(**{name: tables[name] for name in TABLES})
