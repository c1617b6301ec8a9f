"""Derived demo feed: a dated batch of video rows made from original raw rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import COUNTERS, RAW_VIDEO_COLUMNS

FEED_PREFIX = "SIMULATED"
ORDER = ["video_id", "trending_date", "source_file", "load_timestamp"]


def jitter(c: Column, salt: str, seed: int, spread: float = 0.1) -> Column:
    """``c`` times a factor in [1 - spread, 1 + spread], rounded to an integer.

    The factor is a hash of the row's key, the counter and ``seed``, so the
    same input always gives the same feed.
    """
    h = F.xxhash64(F.col("video_id"), F.col("trending_date"), F.col("source_file"), F.lit(salt), F.lit(seed))
    unit = F.pmod(h, F.lit(1_000_001)).cast("double") / F.lit(1_000_000.0)
    factor = F.lit(1.0 - spread) + unit * F.lit(2 * spread)
    return F.round(c.cast("double") * factor).cast("bigint")


def derive_feed(raw_videos: DataFrame, as_of: dt.date = dt.date(2021, 1, 1), n: int | None = 50,
                load_ts: dt.datetime | None = None, seed: int = 0) -> DataFrame:
    """A dated batch from the first ``n`` original rows (``None`` takes all).

    Ids get ``_yyyyMMdd``, titles `` [Updated]``; trending and publish times
    become ``as_of``; counters are jittered by up to 10%; the file becomes
    ``SIMULATED_yyyyMMdd`` and the load time ``load_ts`` (default ``as_of``
    midnight UTC). Rows of earlier derived batches are never used.
    """
    stamp = as_of.strftime("%Y%m%d")
    load_ts = load_ts or dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)
    originals = raw_videos.where(~F.coalesce(F.col("source_file").startswith(FEED_PREFIX), F.lit(False)))
    rest = [c for c in RAW_VIDEO_COLUMNS if c not in ORDER]
    ordered = originals.orderBy(*[F.col(c).asc_nulls_last() for c in ORDER + rest])
    chosen = ordered.limit(n) if n is not None else ordered
    day = F.lit(as_of.isoformat()).cast("date")
    return chosen.select(
        F.concat(F.col("video_id"), F.lit(f"_{stamp}")).alias("video_id"),
        F.date_format(day, "yy.dd.MM").alias("trending_date"),
        F.concat(F.col("title"), F.lit(" [Updated]")).alias("title"),
        "channel_title", "category_id",
        day.cast("timestamp_ntz").alias("publish_time"),
        "tags",
        *[jitter(F.col(c), c, seed).alias(c) for c in COUNTERS],
        "thumbnail_link", "comments_disabled", "ratings_disabled", "video_error_or_removed", "description",
        F.lit(f"{FEED_PREFIX}_{stamp}").alias("source_file"),
        F.lit(load_ts).cast("timestamp").alias("load_timestamp"),
    )
