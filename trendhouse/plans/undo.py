"""Take faulty loads back out of a refreshed star.

Only videos that the withdrawn files touch are worked out anew, from the raw
rows that remain; so values that a faulty file had overwritten come back. Raw
tables stay as they are: withdrawn landings are remembered in a table of their
own, and later withdrawals leave them out too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.cleanse import clean_videos, flatten_categories
from ..operators.dimensions import extend_dim_date
from ..operators.merge import latest_per_key
from ..schemas import (CATEGORY_TRACKED, FACT_COLUMNS, STAGING_CATEGORY_COLUMNS, STAGING_VIDEO_COLUMNS, TABLE_SCHEMAS, VIDEO_MERGE_KEY,
                       VIDEO_TRACKED)
from ..session import cut_lineage
from ..sources.landing import LANDING
from .refresh import fold_windows, load_window, replay_fact
from .replace import finish_replacements, read_added, replace_tables
from .warehouse import Warehouse

WITHDRAWN = "withdrawn_landings"
#: Files loaded from the first to before the second of these times are taken as faulty.
FAULTY = tuple(dt.datetime(2019, month, 1, tzinfo=dt.timezone.utc) for month in (7, 10))


def faulty_landings(rows: DataFrame, since: dt.datetime = FAULTY[0], until: dt.datetime = FAULTY[1]) -> DataFrame:
    """Landings among ``rows`` loaded from ``since`` to before ``until``, and each path's landings but its first."""
    landings = rows.select(*LANDING).distinct()
    first = landings.groupBy("source_file").agg(F.min("load_timestamp").alias("first"))
    loaded = F.col("load_timestamp")
    return landings.join(first, "source_file").where(
        (loaded > F.col("first")) | ((loaded >= F.lit(since)) & (loaded < F.lit(until)))).select(*LANDING)


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Whole rows that ``before`` has more often (change 'removed') or ``after`` does ('added'), as many times as that."""
    counted = (before.withColumn("n", F.lit(-1)).unionByName(after.withColumn("n", F.lit(1)))
               .groupBy(*before.columns).agg(F.sum("n").alias("n")).where("n <> 0"))
    return (counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("n"))))
            .select(F.when(F.col("n") < 0, "removed").otherwise("added").alias("change"), *before.columns))


def withdraw_loads(wh: Warehouse, landings: DataFrame) -> DataFrame:
    """Withdraw ``landings`` (source_file, load_timestamp) from the star in ``wh``, which has its raw tables beside it.

    Staging, dimensions, fact and stored reports end as if these files had never
    been loaded. Returns what changed in the fact; landings that were withdrawn
    before change nothing.
    """
    finish_replacements(wh)
    landings = landings.select(*LANDING).distinct()
    earlier = read_added(wh, WITHDRAWN, landings)
    new = cut_lineage(landings.join(earlier, LANDING, "left_anti"))
    gone = earlier.unionByName(new)
    window = load_window(F.col("load_timestamp"))

    videos = clean_videos(wh.read("raw_videos")).withColumn("_window", window)
    ids = cut_lineage(videos.join(new, LANDING, "left_semi").select("video_id").dropna().distinct())
    rest = videos.join(gone, LANDING, "left_anti")
    history = cut_lineage(rest.join(ids, "video_id", "left_semi"), near="video_id")

    def updated(name: str, id_column: str, rows: DataFrame) -> DataFrame:
        """A table with the touched videos' ``rows`` in place of their old ones; rows without id go with their file."""
        table = wh.read(name)
        kept = table.join(ids.select(F.col("video_id").alias(id_column)), id_column, "left_anti").join(new, LANDING, "left_anti")
        return kept.select(*table.columns).unionByName(rows.select(*table.columns))

    def versions(name: str, kind: str, rows: DataFrame, tracked: list[str], columns: list[str]) -> DataFrame:
        empty = wh.spark.createDataFrame([], TABLE_SCHEMAS[name])
        return fold_windows(empty, rows, f"{kind}_id", f"{kind}_key", tracked, columns, kind == "video")

    documents = wh.read("raw_categories").join(gone, LANDING, "left_anti")
    categories = cut_lineage(flatten_categories(documents).withColumn("_window", window))  # few, and not more with more videos
    facts = cut_lineage(replay_fact(history, F.col("_window")))
    fact = wh.read("fact_video_stats").select(*FACT_COLUMNS)
    touched = fact.join(ids, F.col("video_key") == F.col("video_id"), "left_semi").unionByName(
        fact.where("video_key IS NULL").join(new, LANDING, "left_semi").select(*FACT_COLUMNS))
    changes = cut_lineage(row_changes(touched, facts))
    replace_tables(wh, "WITHDRAW", {
        "staging_videos": updated("staging_videos", "video_id", latest_per_key(history, VIDEO_MERGE_KEY, STAGING_VIDEO_COLUMNS)),
        "staging_categories": latest_per_key(categories, ["category_id"], STAGING_CATEGORY_COLUMNS),
        "dim_date": extend_dim_date(rest),
        "dim_category": versions("dim_category", "category", categories, CATEGORY_TRACKED, STAGING_CATEGORY_COLUMNS),
        "dim_video": updated("dim_video", "video_id", versions("dim_video", "video", history, VIDEO_TRACKED, STAGING_VIDEO_COLUMNS)),
        "fact_video_stats": updated("fact_video_stats", "video_key", facts),
    }, {WITHDRAWN: new})
    return changes
