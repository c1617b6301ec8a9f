"""Inputs shared by the jobs: landed tables in a folder, and the star built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleanse import flatten_categories
from ..plans.star import Star, build_star
from ..plans.warehouse import Warehouse
from ..schemas import COUNTERS
from ..session import configure, cut_lineage, new_run_dir
from ..sources import read_input
from ..sources.documents import load_category_documents


def records(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV video records."""
    configure(spark)
    return read_input(spark, folder, "trending_rows")


def category_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed category JSON files."""
    configure(spark)
    return read_input(spark, folder, "category_docs")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_input(spark, folder, "landed_files")


def step_log(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return read_input(spark, folder, "step_log")


#: What the calendar and the fact are made of.
FACT_SOURCES = ["video_id", "trending_date", "category_id", "publish_date", "publish_year", *COUNTERS, "source_file", "load_timestamp"]
#: What the reports read besides; tags, links and descriptions are most of a video's bytes.
REPORT_SOURCES = [*FACT_SOURCES, "title", "channel_title", "publish_time"]


def star(spark: SparkSession, folder: str, current: str = "all", columns: list[str] | None = None) -> Star:
    """The star built from the landed inputs of ``folder``.

    Staging videos are stored in the shared folder first: the calendar,
    the video dimension and the fact all read them, and parsing landed text
    is the costliest step, so it runs once per job. With ``columns``, only these
    are stored, and all others read as NULL.
    """
    def stage(staging: DataFrame) -> DataFrame:
        kept = cut_lineage(staging.select(*(columns or staging.columns)), near="video_id")
        return kept.select(*(F.col(f.name) if f.name in kept.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in staging.schema))

    return build_star(records(spark, folder), category_files(spark, folder), current=current, stage=stage)


def categories(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Raw category documents and staging categories, without touching video records."""
    raw = load_category_documents(category_files(spark, folder))
    return raw, flatten_categories(raw)


def fresh_warehouse(spark: SparkSession, label: str, env: str = "DEV") -> Warehouse:
    """An empty warehouse in a new folder under the session's shared folder."""
    configure(spark)
    return Warehouse(spark, new_run_dir(spark, label), env)
