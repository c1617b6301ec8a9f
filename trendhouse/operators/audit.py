"""Summaries of the pipeline's step log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHECK_STEPS = ("NULL_KEY_CHECK", "MISSING_CATEGORY_CHECK")
#: Steps of a refresh that merge rows into stored tables.
MERGE_STEPS = ("PROCESS_NEW_VIDEOS", "PROCESS_NEW_CATEGORIES", "UPDATE_DIMENSIONS", "UPDATE_FACT_TABLE")
#: Log ids that are put in order in one task.
SLICE_IDS = 1_000_000


def step_outcome_summary(log: DataFrame) -> DataFrame:
    """Per (pipeline, step, status): rows, records processed, first and last start, errors."""
    return log.groupBy("pipeline_name", "step_name", "status").agg(
        F.count(F.lit(1)).alias("step_count"),
        F.sum("records_processed").cast("bigint").alias("records_total"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
        F.count("error_message").alias("error_count"))


def daily_check_outcomes(log: DataFrame, checks: tuple[str, ...] = CHECK_STEPS) -> DataFrame:
    """Per UTC day and quality check: runs, failed runs, bad records reported by failed runs."""
    failed = F.col("status") == "FAILED"
    return (log.where(F.col("step_name").isin(*checks))
            .groupBy(F.to_date("start_time").alias("day"), "step_name")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(failed).alias("failed_runs"),
                 F.coalesce(F.sum(F.when(failed, F.col("records_processed"))), F.lit(0)).cast("bigint")
                 .alias("failed_records")))


def merge_rates(log: DataFrame, steps: tuple[str, ...] = MERGE_STEPS) -> DataFrame:
    """Rows merged per second by each execution of a merging step; NULL if it has no end, or one that isn't after its start."""
    seconds = (F.unix_micros("end_time") - F.unix_micros("start_time")) / 1e6
    return (log.where(F.col("step_name").isin(*steps))
            .select("pipeline_run_id", "step_name", "status", "start_time", F.col("records_processed").alias("rows_merged"),
                    F.when(seconds >= 0, seconds).alias("seconds"))
            .withColumn("rows_per_second", F.try_divide(F.col("rows_merged").cast("double"), F.col("seconds"))))


def recent_steps(log: DataFrame, k: int = 100) -> DataFrame:
    """The latest ``k`` audit rows by start time, then run id, newest first."""
    return log.orderBy(F.col("start_time").desc_nulls_last(), F.col("pipeline_run_id").desc_nulls_last()).limit(k)


def run_history(log: DataFrame, slice_ids: int = SLICE_IDS) -> DataFrame:
    """One row per refresh run: how far it came, what it merged and which checks failed.

    A run starts where new files are looked for and lasts until the next start.
    The log is put in order in slices of ids; a slice is told which run the
    slices before it left open, so no task orders the whole log.
    """
    step, status, place = F.col("step_name"), F.col("status"), F.col("pipeline_run_id")
    sliced = (log.withColumn("_slice", F.floor(place / slice_ids))
              .withColumn("_start", F.when((step == "MONITOR_NEW_FILES") & (status == "RUNNING"), place)))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)  # a row for each slice
    left_open = sliced.groupBy("_slice").agg(F.max("_start").alias("_last")).select(
        "_slice", F.max("_last").over(earlier).alias("_open"))
    own = Window.partitionBy("_slice").orderBy("pipeline_run_id")
    rows = (sliced.join(left_open, "_slice").withColumn("run_id", F.coalesce(F.max("_start").over(own), F.col("_open")))
            .where(F.col("run_id").isNotNull()))
    complete = (F.col("pipeline_name") == "DATA_QUALITY") & (step == "COMPLETE") & (status == "SUCCESS")
    return rows.groupBy("run_id").agg(
        F.min_by("start_time", "pipeline_run_id").alias("started"), F.count(F.lit(1)).alias("step_count"),
        F.sum(F.when(step == "PROCESS_NEW_VIDEOS", F.col("records_processed"))).alias("videos_merged"),
        F.count_if(step.isin(*CHECK_STEPS) & (status == "FAILED")).alias("failed_checks"),
        F.max_by(F.struct("step_name", "status", "error_message"), "pipeline_run_id").alias("_last_row"),
        F.coalesce(F.bool_or(complete), F.lit(False)).alias("completed")).select(
        "run_id", "started", "step_count", "videos_merged", "failed_checks", F.col("_last_row.step_name").alias("last_step"),
        F.col("_last_row.status").alias("last_status"), F.col("_last_row.error_message").alias("last_message"), "completed")
