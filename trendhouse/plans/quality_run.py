"""Run the data-quality checks and record their outcome in the step log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators.quality import check_null_keys, check_references
from .warehouse import StepLog

PIPELINE = "DATA_QUALITY"
RUN_COLUMNS = "seq int, pipeline_name string, step_name string, status string, records_processed bigint, " \
              "error_message string"


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def run_checks(log: StepLog, fact: DataFrame, dim_category: DataFrame) -> list[dict]:
    """Evaluate both checks and append START, one row per check, COMPLETE.

    A failed check is recorded and nothing stops: the run still completes
    with SUCCESS. If evaluation itself raises, the rows after the failure are
    replaced by one ERROR row carrying the error text.
    """
    rows = [{"step_name": "START_CHECKS", "status": "RUNNING", "records_processed": 0, "start_time": now()}]
    try:
        for check in (check_null_keys(fact), check_references(fact, dim_category)):
            started = now()
            o = check.first()
            rows.append({"step_name": o["check_name"], "status": o["status"], "records_processed": o["failed_count"],
                         "error_message": o["message"], "start_time": started})
        rows.append({"step_name": "COMPLETE", "status": "SUCCESS", "records_processed": 0, "start_time": now()})
    except Exception as err:
        rows.append({"step_name": "ERROR", "status": "FAILED", "records_processed": 0,
                     "error_message": f"SQL Error: {err}", "start_time": now()})
    for r in rows:
        r["pipeline_name"] = PIPELINE
    log.add(rows)
    return rows


def outcome_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """The appended audit rows in order, numbered from 1."""
    return spark.createDataFrame(
        [(i + 1, r["pipeline_name"], r["step_name"], r["status"], r["records_processed"], r.get("error_message"))
         for i, r in enumerate(rows)], RUN_COLUMNS)
