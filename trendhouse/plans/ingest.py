"""Scheduled loading of landed files, each path exactly once.

The registry table remembers every loaded path with the landing it was
loaded from and the run that loaded it. A run at time T takes the earliest
landing of every loadable path that landed at or before T and is not in the
registry from an earlier run, appends its accepted rows to the raw tables,
quarantines the rest, and records the paths. Outputs are written into the
run's own partition (dynamic partition overwrite), so re-running a run after
a crash rewrites the same rows and never loads a file twice.

:func:`load_schedule` does many runs in one pass: each path's loading run is
the first schedule point at or after its earliest landing, so every run's
output is written by one job partitioned by run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import RAW_VIDEO_COLUMNS, STEP_LOG
from ..sources.documents import parse_documents, split_documents
from ..sources.landing import LANDING, list_landed_files, schedule_point, scheduled_loads
from ..sources.records import type_records
from .warehouse import Warehouse

REGISTRY = "loaded_paths"
REGISTRY_SCHEMA = "path string, kind string, landed_at timestamp, run_time timestamp, run_id string"
#: Logged when a scheduled run starts and when it has completed.
RUN_STEPS = ("MONITOR_NEW_FILES", "MONITOR_NEW_FILES_COMPLETE")
RUN_ID_FORMAT = "yyyyMMddHHmm"


def _with_run_id(df: DataFrame) -> DataFrame:
    return df.withColumn("run_id", F.date_format("run_time", RUN_ID_FORMAT))


def _write_runs(wh: Warehouse, chosen: DataFrame, records: DataFrame, files: DataFrame) -> dict[str, int]:
    """Load the chosen landings (``path``, ``kind``, ``landed_at``, ``run_time``) into
    ``wh``'s raw tables, each run into its own partition."""
    pick = chosen.select(F.col("path").alias("source_file"), F.col("landed_at").alias("load_timestamp"),
                         "run_time")
    typed = _with_run_id(type_records(records.join(pick, LANDING, "left_semi")).join(pick, LANDING))
    parsed = parse_documents(files.join(pick, LANDING, "left_semi"))
    docs = _with_run_id(split_documents(parsed).join(pick, LANDING))
    bad_docs = _with_run_id(parsed.where(F.col("doc_root").isNull()).join(pick, LANDING)
                            .select(*LANDING, "run_time", F.lit("unparseable").alias("reject_reason")))
    ok = F.col("reject_reason").isNull()
    outputs = {
        "raw_videos": (typed.where(ok).select(*RAW_VIDEO_COLUMNS, "run_id"), "LOAD_VIDEO_RECORDS"),
        "raw_rejected_videos": (typed.where(~ok), "QUARANTINE_VIDEO_RECORDS"),
        "raw_categories": (docs.drop("run_time"), "LOAD_CATEGORY_DOCUMENTS"),
        "raw_rejected_categories": (bad_docs, "QUARANTINE_CATEGORY_FILES"),
        REGISTRY: (_with_run_id(chosen).select("path", "kind", "landed_at", "run_time", "run_id"),
                   "RECORD_LOADED_FILES"),
    }
    return {name: wh.write(name, df, "DATA_INGESTION", step, partition_by="run_id", dynamic=True)
            for name, (df, step) in outputs.items()}


def registry(wh: Warehouse) -> DataFrame:
    """Loaded paths so far (empty before the first run)."""
    if not wh.exists(REGISTRY):
        return wh.spark.createDataFrame([], REGISTRY_SCHEMA)
    return wh.spark.read.schema(REGISTRY_SCHEMA).parquet(wh.path(REGISTRY))


def _log_runs(wh: Warehouse, sizes: list[tuple[dt.datetime, int]]) -> None:
    """Log for each run (its time, rows in the raw videos table after it) that it started and completed; a run is logged once."""
    known = {r[0] for r in run_log(wh).where(F.col("step_name") == RUN_STEPS[1]).select(F.unix_micros("run_time")).collect()}  # a row for each run
    wh.log.add([{"pipeline_name": "DATA_INGESTION", "step_name": step, "status": status, "records_processed": n, "start_time": run_time}
                for run_time, size in sizes if round(run_time.timestamp() * 1e6) not in known
                for step, status, n in zip(RUN_STEPS, ("RUNNING", "SUCCESS"), (0, size))])
    wh.log.flush()


def run_log(wh: Warehouse) -> DataFrame:
    """The step log's rows on scheduled runs: when each was due, and how many raw videos there were after it."""
    log = wh.log.read() if wh.exists("pipeline_log") else wh.spark.createDataFrame([], STEP_LOG)
    return log.where(F.col("step_name").isin(*RUN_STEPS)).select(
        F.col("start_time").alias("run_time"), "step_name", "pipeline_name", "status", "records_processed", "error_message")


def load_run(wh: Warehouse, run_time: dt.datetime, landed: DataFrame, records: DataFrame,
             files: DataFrame) -> dict[str, int]:
    """One scheduled run at ``run_time``: load every path seen for the first time."""
    t = F.lit(run_time).cast("timestamp")
    seen = registry(wh).where(F.col("run_time") < t).select("path")
    visible = list_landed_files(landed).where(F.col("landed_at") <= t)
    first = (visible.groupBy("path", "kind").agg(F.min("landed_at").alias("landed_at"))
             .join(seen, "path", "left_anti")
             .withColumn("run_time", t))
    counts = _write_runs(wh, first, records, files)
    wh.log.flush()
    _log_runs(wh, [(run_time, wh.read("raw_videos").count() if wh.exists("raw_videos") and registry(wh).count() else 0)])
    return counts


def load_schedule(wh: Warehouse, landed: DataFrame, records: DataFrame, files: DataFrame,
                  start: str = "2018-01-01 00:00:00", every_hours: int = 6) -> DataFrame:
    """Every run of the schedule from ``start`` until all landings are seen, in one pass.

    Runs are logged one by one, also those that found no new file. Returns one row per loaded path: its landing, loading run and record count.
    """
    loads = scheduled_loads(landed, records, files, start, every_hours)
    kinds = list_landed_files(landed).select("path", "kind").distinct()
    _write_runs(wh, loads.join(kinds, "path").select("path", "kind", "landed_at", "run_time"), records, files)
    wh.log.flush()
    added = wh.spark.read.schema("run_id string").parquet(wh.path("raw_videos")).groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    last = landed.agg(F.max(schedule_point(F.col("landed_at"), start, every_hours)).alias("last"))
    first = F.lit(start).cast("timestamp")
    runs = _with_run_id(last.select(F.explode(F.sequence(first, F.coalesce("last", first), F.expr(f"INTERVAL {every_hours} HOURS"))).alias("run_time")))
    so_far = Window.orderBy("run_time")  # a row for each run
    sizes = runs.join(added, "run_id", "left").select(F.unix_micros("run_time").alias("at"), F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("size"))
    _log_runs(wh, [(dt.datetime.fromtimestamp(r["at"] / 1e6, dt.timezone.utc), r["size"]) for r in sizes.orderBy("at").collect()])
    return loads
