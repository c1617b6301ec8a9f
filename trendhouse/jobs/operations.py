"""Operations jobs: step-log summaries, quality runs, stored reports, feed, environments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit
from ..plans import reports
from ..plans.build import build_into, stored_star
from ..plans.environments import check_env, deploy, publish_views
from ..plans.feed import derive_feed
from ..plans.quality_run import outcome_frame, run_checks
from ..plans.warehouse import Warehouse
from ..session import new_run_dir
from ..sources import read_input
from ..sources.records import load_video_records
from . import common
from .merging import DEFAULT_T0, split_at


def step_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The step log summarised by pipeline, step and status."""
    return audit.step_outcome_summary(common.step_log(spark, folder))


def daily_check_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and quality check: runs, failures and bad records reported."""
    return audit.daily_check_outcomes(common.step_log(spark, folder))


def refresh_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """How far each logged refresh run came, what it merged and which checks failed."""
    return audit.run_history(common.step_log(spark, folder))


def upsert_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Rows merged per second by each merging step of the timed refresh runs."""
    common.configure(spark)
    return audit.merge_rates(read_input(spark, folder, "timed_steps"))


def recent_run_steps(spark: SparkSession, folder: str) -> DataFrame:
    """The latest 100 rows of the step log."""
    return audit.recent_steps(common.step_log(spark, folder))


def _built(spark: SparkSession, folder: str, label: str) -> Warehouse:
    wh = common.fresh_warehouse(spark, label)
    build_into(wh, common.records(spark, folder), common.category_files(spark, folder))
    return wh


def log_run_steps(spark: SparkSession, folder: str) -> DataFrame:
    """The audit rows a full build appends: one per step, with row count and timing."""
    return _built(spark, folder, "logged-build").log.read()


def run_quality_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Both checks after a full build, appended to the step log; returns the appended rows."""
    wh = _built(spark, folder, "quality-run")
    star = stored_star(wh)
    rows = run_checks(wh.log, star.fact_video_stats, star.dim_category)
    wh.log.flush()
    return outcome_frame(spark, rows)


def _with_reports(spark: SparkSession, folder: str) -> Warehouse:
    """A full build with its stored reports."""
    wh = _built(spark, folder, "stored-reports")
    star = stored_star(wh)
    wh.write("daily_video_metrics", reports.daily_video_metrics(star), step="REFRESH_DAILY_VIDEO_METRICS")
    wh.write("category_metrics", reports.category_metrics(star), step="REFRESH_CATEGORY_METRICS")
    return wh


def refresh_stored_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The stored category metrics, recomputed with the daily metrics after a full build."""
    return _with_reports(spark, folder).read("category_metrics")


def stored_daily_video_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The stored daily metrics, recomputed with the category metrics after a full build."""
    return _with_reports(spark, folder).read("daily_video_metrics")


def derive_simulated_feed(spark: SparkSession, folder: str) -> DataFrame:
    """A demo batch dated 2021-01-01 from the first 50 original rows, appended to raw videos."""
    wh = common.fresh_warehouse(spark, "feed")
    wh.write("raw_videos", load_video_records(common.records(spark, folder)), "DATA_INGESTION",
             "LOAD_VIDEO_RECORDS")
    feed = derive_feed(wh.read("raw_videos"), dt.date(2021, 1, 1))
    wh.write("raw_videos", feed, "DATA_INGESTION", "SIMULATE_DAILY_FEED", mode="append")
    return (wh.read("raw_videos").where("source_file = 'SIMULATED_20210101'")
            .select("video_id", "trending_date", "title", "channel_title", "category_id", "publish_time", "views",
                    "likes", "dislikes", "comment_count", "source_file", "load_timestamp"))


def _env_warehouse(spark: SparkSession, env: str, root: str | None = None) -> Warehouse:
    """One environment of the warehouse under ``root``, or of a new one in the shared folder."""
    common.configure(spark)
    return Warehouse(spark, root or new_run_dir(spark, "environments"), check_env(env))


def publish_environment_views(spark: SparkSession, folder: str, env: str = "DEV") -> DataFrame:
    """The seven report views over one environment's freshly built tables, with row counts."""
    wh = _env_warehouse(spark, env)
    build_into(wh, common.records(spark, folder), common.category_files(spark, folder))
    rows = [(env, name, view.count()) for name, view in publish_views(wh).items()]
    return spark.createDataFrame(rows, "env string, view_name string, row_count bigint")


def redeploy_environment(spark: SparkSession, folder: str, env: str = "DEV", t0: str = DEFAULT_T0,
                         root: str | None = None) -> DataFrame:
    """Deploy what was loaded up to ``t0``, then everything, into one warehouse; rows of each table and view both times."""
    wh = _env_warehouse(spark, env, root)
    records, files = common.records(spark, folder), common.category_files(spark, folder)
    first = deploy(wh, split_at(records, t0)[0], split_at(files, t0)[0])
    rows = [(*old, new[-1]) for old, new in zip(first, deploy(wh, records, files))]
    return spark.createDataFrame(rows, "env string, object_name string, object_type string, first_row_count bigint, row_count bigint")


def deploy_environment(spark: SparkSession, folder: str, env: str = "DEV", root: str | None = None) -> DataFrame:
    """Full build of one environment and its views; one row per table and view.

    ``root`` is the folder of a lasting warehouse, whose tables are replaced.
    """
    wh = _env_warehouse(spark, env, root)
    rows = deploy(wh, common.records(spark, folder), common.category_files(spark, folder))
    return spark.createDataFrame(rows, "env string, object_name string, object_type string, row_count bigint")
