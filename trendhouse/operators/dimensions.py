"""Star schema builders: calendar, category and video dimensions, snapshot fact.

Dimensions keep every staging row as a version of its natural id. By default
every version is marked current, which is how the warehouse has always been
built; reports joining on natural ids then multiply rows (see the reports
module). ``current="latest"`` marks only each id's highest version current.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import calendar_columns
from ..functions.ordering import asc_key, pick_last
from ..functions.parsing import trending_day
from ..schemas import (DIM_CATEGORY_COLUMNS, DIM_DATE_COLUMNS, DIM_VIDEO_COLUMNS, FACT_COLUMNS,
                       STAGING_CATEGORY_COLUMNS, STAGING_VIDEO_COLUMNS)
from .sequence import number_within, number_within_small

DEFAULT_CALENDAR_DAYS = 1000


def _as_of_date(as_of: dt.date | str | None) -> Column:
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


def build_dim_date(staging_videos: DataFrame, days: int = DEFAULT_CALENDAR_DAYS,
                   as_of: dt.date | str | None = None) -> DataFrame:
    """A fixed run of ``days`` days from the earliest publish date, none after ``as_of``.

    The calendar is never extended by later data: facts published after its
    last day are left out of the fact table (see ``extend_dim_date``).
    At most ``days`` rows, so it is safe to broadcast.
    """
    start = staging_videos.agg(F.min("publish_date").alias("d0"))
    days_col = start.select(F.explode(F.sequence(F.col("d0"), F.date_add(F.col("d0"), days - 1))).alias("d"))
    return (days_col.where(F.col("d") <= _as_of_date(as_of))
            .select(*calendar_columns(F.col("d"))))


def extend_dim_date(staging_videos: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Calendar days spanning every publish date; with ``existing``, only the missing days.

    Returns the rows to append, so stored days never change or vanish.
    """
    span = staging_videos.agg(F.min("publish_date").alias("lo"), F.max("publish_date").alias("hi"))
    days = span.select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("d"))
    rows = days.select(*calendar_columns(F.col("d")))
    if existing is not None:
        rows = rows.join(existing.select("date_key"), "date_key", "left_anti")
    return rows.select(*DIM_DATE_COLUMNS)


def build_dim_category(staging_categories: DataFrame, current: str = "all") -> DataFrame:
    """One category row per staging row, numbered per id by load time.

    Category documents do not grow with video volume (a few dozen ids per
    file), so the version window runs on a bounded input.
    """
    rest = [c for c in STAGING_CATEGORY_COLUMNS if c not in ("category_id", "load_timestamp")]
    order = [F.col("load_timestamp").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]
    numbered = number_within_small(staging_categories, ["category_id"], order, "version", "_versions")
    return numbered.select(
        F.col("category_id").alias("category_key"),
        *STAGING_CATEGORY_COLUMNS,
        "version",
        _current_flag(current, "_versions").alias("is_current"),
    ).select(*DIM_CATEGORY_COLUMNS)


def video_version_order() -> list[Column]:
    """Load time, then trending day (unreadable last), then every other staging column."""
    rest = [c for c in STAGING_VIDEO_COLUMNS if c not in ("video_id", "load_timestamp")]
    return ([F.col("load_timestamp").asc_nulls_last(), trending_day(F.col("trending_date")).asc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in rest])


def version_slice() -> Column:
    """What :func:`video_version_order` sorts by first, as one value that never falls along it."""
    last = F.lit("9999-12-31")
    return F.struct(F.coalesce("load_timestamp", last.cast("timestamp")), F.coalesce(trending_day(F.col("trending_date")), last.cast("date")))


def build_dim_video(staging_videos: DataFrame, current: str = "all") -> DataFrame:
    """One video row per staging row, numbered per id by load time and trending day.

    Numbering is split by load time and trending day, so a video trending
    everywhere every day (a large share of all rows) is not numbered by a
    single task, also when all of its rows were loaded at once.
    """
    numbered = number_within(staging_videos, ["video_id"], video_version_order(), version_slice(), "version", "_versions")
    return numbered.select(
        F.col("video_id").alias("video_key"),
        *[c for c in DIM_VIDEO_COLUMNS if c not in ("video_key", "version", "is_current")],
        "version",
        _current_flag(current, "_versions").alias("is_current"),
    )


def video_rows(staging_videos: DataFrame) -> DataFrame:
    """The video dimension's attribute rows, all current, without version numbers."""
    return staging_videos.select(
        F.col("video_id").alias("video_key"),
        *[c for c in DIM_VIDEO_COLUMNS if c not in ("video_key", "version", "is_current")],
        F.lit(True).alias("is_current"))


def current_video_rows(staging_videos: DataFrame, current: str = "all") -> DataFrame:
    """The rows :func:`build_dim_video` marks current, without numbering them.

    With ``current="latest"`` that is each id's last row in version order,
    picked by a partial ``max`` aggregate (NULL ids form one group).
    """
    rows = video_rows(staging_videos)
    if current == "all":
        return rows
    order = ([asc_key("load_timestamp"), asc_key(trending_day(F.col("trending_date")))]
             + [asc_key(c) for c in STAGING_VIDEO_COLUMNS if c not in ("video_id", "load_timestamp")])
    cols = [c for c in DIM_VIDEO_COLUMNS if c not in ("video_key", "version", "is_current")]
    last = pick_last(staging_videos, ["video_id"], order, cols)
    return last.select(F.col("video_id").alias("video_key"), *cols, F.lit(True).alias("is_current"))


def _current_flag(current: str, size_col: str) -> Column:
    if current == "all":
        return F.lit(True)
    if current == "latest":
        return F.col("version") == F.col(size_col)
    raise ValueError(f"current must be 'all' or 'latest', not {current!r}")


def build_fact(staging_videos: DataFrame, dim_date: DataFrame, broadcast_calendar: bool = True) -> DataFrame:
    """Snapshot fact: counters per staging row whose publish date is a calendar day.

    Rows with a NULL or out-of-calendar publish date are left out. Keys are
    copies of the natural ids; ``date_key`` is the publish date's key. The
    calendar built by :func:`build_dim_date` has at most ``days`` rows, so it
    is broadcast; pass ``broadcast_calendar=False`` for an unbounded one.
    """
    cal = dim_date.select(F.col("full_date").alias("publish_date"), "date_key")
    if broadcast_calendar:
        cal = F.broadcast(cal)
    return (staging_videos.join(cal, "publish_date", "inner")
            .select(F.col("video_id").alias("video_key"), F.col("category_id").alias("category_key"),
                    "date_key", "views", "likes", "dislikes", "comment_count", "trending_date",
                    "source_file", "load_timestamp")
            .select(*FACT_COLUMNS))
