"""The incremental refresh of an empty star over all its load windows, computed in one pass.

Staging, type-2 dimensions, calendar and fact end as one merge per window
would leave them, and each is written once. What every window merged, and how
the quality checks stood after it, follows from when each key first appeared,
so the step log gets the same figures as from a run per window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import asc_last
from ..functions.parsing import trending_day
from ..operators.cleanse import clean_videos, flatten_categories
from ..operators.dimensions import extend_dim_date
from ..operators.merge import by_first_key, latest_per_key
from ..schemas import (CATEGORY_TRACKED, STAGING_CATEGORY_COLUMNS, STAGING_VIDEO_COLUMNS, TABLE_SCHEMAS, VIDEO_MERGE_KEY,
                       VIDEO_TRACKED)
from ..session import cut_lineage
from . import reports
from .quality_run import run_checks
from .refresh import fold_latest, fold_windows, load_window, merged_facts
from .star import Star
from .warehouse import Warehouse, utc_now

#: Figures logged for each window, and the columns that report them.
FIGURES = ["videos_inserted", "videos_updated", "categories_inserted", "categories_updated", "video_versions",
           "category_versions", "null_key_failures", "missing_category_failures"]
BATCH = "REFRESH_"


def _by_window(rows: DataFrame, figure: str, n: str = "count(*)", window: str = "_window") -> DataFrame:
    return rows.groupBy(F.col(window).alias("_window")).agg(F.expr(n).cast("long").alias("n")).withColumn("figure", F.lit(figure))


def _merged(rows: DataFrame, keys: list[str], kind: str) -> list[DataFrame]:
    """Rows of ``kind`` that each window inserts and updates in staging; those with a NULL key part are all inserted."""
    pairs = rows.dropna(subset=keys).select(*keys, "_window").distinct()
    first = pairs.groupBy(*keys).agg(F.min("_window").alias("_window"))
    unkeyed = rows.where(" OR ".join(f"{key} IS NULL" for key in keys))
    return [_by_window(first, f"{kind}_inserted"), _by_window(unkeyed, f"{kind}_inserted"), _by_window(pairs, f"{kind}_updated"),
            _by_window(first, f"{kind}_updated", "-count(*)")]


def window_figures(videos: DataFrame, categories: DataFrame, documents: DataFrame, facts: DataFrame, dim_video: DataFrame,
                   dim_category: DataFrame) -> DataFrame:
    """One row per load window with the ``FIGURES``; all inputs carry the window they came in as ``_window``.

    A fact without a category stays a failure from its window on; one whose
    category is loaded later is a failure until then.
    """
    known = categories.groupBy(F.col("category_id").alias("category_key")).agg(F.min("_window").alias("_known"))
    grouped = (facts.groupBy("_window", "category_key", F.col("video_key").isNull().alias("_no_video")).agg(F.count(F.lit(1)).alias("facts"))
               .join(known, "category_key", "left"))
    missing = grouped.where(F.col("_known").isNull() | (F.col("_known") > F.col("_window")))
    events = [
        *(_by_window(rows, "videos_inserted", "sum(0)") for rows in (videos, documents)),
        *_merged(videos, VIDEO_MERGE_KEY, "videos"), *_merged(categories, ["category_id"], "categories"),
        _by_window(dim_video, "video_versions"), _by_window(dim_category, "category_versions"),
        _by_window(grouped.where(F.col("_no_video") | F.col("category_key").isNull()), "null_key_failures", "sum(facts)"),
        _by_window(missing, "missing_category_failures", "sum(facts)"),
        _by_window(missing.where(F.col("_known").isNotNull()), "missing_category_failures", "-sum(facts)", "_known")]
    rows = events[0]
    for more in events[1:]:
        rows = rows.unionByName(more)
    so_far = Window.orderBy("_window").rowsBetween(Window.unboundedPreceding, 0)  # a row for each window
    return (rows.groupBy("_window").pivot("figure", FIGURES).agg(F.sum("n")).fillna(0)
            .withColumns({name: F.sum(name).over(so_far) for name in FIGURES[-2:]}))


def mark_latest(videos: DataFrame) -> DataFrame:
    """Mark the rows that are the latest of their kind, as :func:`latest_per_key` picks them.

    ``_in_staging`` is the latest row of a merge key, ``_in_batch`` that of a merge key in its window, and ``_in_history``
    that of a video in its window. Rows with a NULL key part are all marked. The texts of a video are shuffled once for
    the three, and later steps only filter.
    """
    ties = asc_last([c for c in STAGING_VIDEO_COLUMNS if c not in ("video_id", "load_timestamp")])
    newest = F.col("load_timestamp").desc_nulls_last()
    last_day = trending_day(F.col("trending_date")).desc_nulls_last()
    kinds = {"_in_staging": (VIDEO_MERGE_KEY, [newest, *ties]), "_in_batch": ([*VIDEO_MERGE_KEY, "_window"], [newest, *ties]),
             "_in_history": (["video_id", "_window"], [newest, last_day, *ties])}

    def marked(rows: DataFrame) -> DataFrame:
        for name, (keys, order) in kinds.items():
            first = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1
            rows = rows.withColumn(name, first | F.expr(" OR ".join(f"{key} IS NULL" for key in keys)))
        return rows

    without_id = videos.where("video_id IS NULL").withColumns({name: F.lit(True) for name in kinds})
    return by_first_key(videos.where("video_id IS NOT NULL"), VIDEO_MERGE_KEY, marked).unionByName(without_id)


def backfill(wh: Warehouse, raw_videos: DataFrame, raw_categories: DataFrame) -> None:
    """Write all tables of ``wh`` as refreshing it window by window from nothing would leave them."""
    window = load_window(F.col("load_timestamp"))
    videos = cut_lineage(mark_latest(cut_lineage(clean_videos(raw_videos).withColumn("_window", window), near="video_id")), near="video_id")
    categories = cut_lineage(flatten_categories(raw_categories).withColumn("_window", window))

    def write(name: str, df: DataFrame) -> DataFrame:
        wh.write(name, df, step=f"REFRESH_{name.upper()}")
        return wh.spark.read.schema(df.schema).parquet(wh.path(name))

    def empty(name: str) -> DataFrame:
        return wh.spark.createDataFrame([], TABLE_SCHEMAS[name])

    facts = cut_lineage(merged_facts(videos.where("_in_batch").withColumnRenamed("_window", "_batch")))
    star = Star(
        raw_videos=raw_videos, raw_categories=raw_categories,
        staging_videos=write("staging_videos", videos.where("_in_staging").select(*STAGING_VIDEO_COLUMNS)),
        staging_categories=write("staging_categories", latest_per_key(categories, ["category_id"], STAGING_CATEGORY_COLUMNS)),
        dim_date=write("dim_date", extend_dim_date(videos)),
        dim_category=write("dim_category", fold_windows(empty("dim_category"), categories, "category_id", "category_key",
                                                        CATEGORY_TRACKED, STAGING_CATEGORY_COLUMNS)),
        dim_video=write("dim_video", fold_latest(empty("dim_video"), videos.where("_in_history"), "video_id", "video_key", VIDEO_TRACKED)),
        fact_video_stats=write("fact_video_stats", facts.drop("_since")))
    figures = window_figures(videos, categories, raw_categories.select(window.alias("_window")),
                             facts.withColumnRenamed("_since", "_window"), star.dim_video.withColumn("_window", window),
                             star.dim_category.withColumn("_window", window))
    now = utc_now()
    wh.log.add([{"pipeline_name": BATCH + row["_window"], "step_name": name.upper(), "start_time": now, "records_processed": row[name],
                 "status": "FAILED" if name.endswith("failures") and row[name] else "SUCCESS"}
                for row in figures.orderBy("_window").collect() for name in FIGURES])
    run_checks(wh.log, star.fact_video_stats, star.dim_category)
    write("category_metrics", reports.category_metrics(star))
    write("daily_video_metrics", reports.daily_video_metrics(star))
    wh.log.flush()


def batch_audit(log: DataFrame) -> DataFrame:
    """What each refresh batch merged and how the checks stood after it, from the step log; a replayed batch counts once."""
    batch = F.to_timestamp(F.substring("pipeline_name", len(BATCH) + 1, 10), "yyyyMMddHH")
    return (log.where(F.col("pipeline_name").startswith(BATCH)).groupBy(batch.alias("batch_start"))
            .pivot("step_name", [name.upper() for name in FIGURES]).agg(F.max_by("records_processed", "pipeline_run_id"))
            .select("batch_start", *(F.col(name.upper()).alias(name) for name in FIGURES)))
