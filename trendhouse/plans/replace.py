"""Replace several tables of a refreshed star together.

New contents are stored beside the tables first and then written over them. A
run that is stopped while it writes is finished by :func:`finish_replacements`
from what it stored, so no table is lost half-written. One writer per warehouse
is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import TABLE_SCHEMAS
from ..session import CODEC
from . import reports
from .quality_run import run_checks
from .star import Star
from .warehouse import Warehouse, path_exists, stored_parts, touch

RUNS = "replacements"


def refreshed_star(wh: Warehouse) -> Star:
    """The star that a refresh has stored in ``wh``; it has no raw tables of its own."""
    tables = {name: wh.read(name) for name in TABLE_SCHEMAS}
    return Star(raw_videos=tables["staging_videos"], raw_categories=tables["staging_categories"], **tables)


def read_added(wh: Warehouse, name: str, like: DataFrame) -> DataFrame:
    """All rows that :func:`replace_tables` has added to ``name``, with the columns of ``like``; none if there is no such table."""
    if not wh.exists(name):
        return like.limit(0)
    return wh.spark.read.schema(like.schema).parquet(wh.path(name)).select(*like.columns)  # without the run that added them


def replace_tables(wh: Warehouse, label: str, tables: dict[str, DataFrame], added: dict[str, DataFrame]) -> None:
    """Write ``tables`` over those of the same names and add the rows of ``added`` to theirs.

    Then the stored reports are refreshed and the quality checks run. Each write
    is a step ``<label>_<table>`` of the step log, with its row count.
    """
    run = uuid.uuid4().hex
    base = wh.path(RUNS, run)
    for kind, frames in (("table", tables), ("added", added)):
        for name, rows in frames.items():
            rows.write.option("compression", CODEC).parquet(f"{base}/{kind}={name}")
    touch(wh.spark, f"{base}/_{label}")
    touch(wh.spark, f"{base}/_prepared")
    _publish(wh, run, label)


def finish_replacements(wh: Warehouse) -> None:
    """Finish runs that were stopped after they had stored all new contents."""
    if not path_exists(wh.spark, wh.path(RUNS)):
        return
    for run in stored_parts(wh.spark, wh.path(RUNS), "v"):
        base = wh.path(RUNS, run)
        if path_exists(wh.spark, f"{base}/_prepared") and not path_exists(wh.spark, f"{base}/_done"):
            _publish(wh, run, "FINISH")


def _publish(wh: Warehouse, run: str, label: str) -> None:
    base = wh.path(RUNS, run)
    for name in stored_parts(wh.spark, base, "added"):  # a part for each run: written again, it holds the same rows
        rows = wh.spark.read.parquet(f"{base}/added={name}").withColumn("run", F.lit(run))
        wh.write(name, rows, step=f"{label}_{name.upper()}", partition_by="run", dynamic=True)
    for name in stored_parts(wh.spark, base, "table"):
        wh.write(name, wh.spark.read.parquet(f"{base}/table={name}"), step=f"{label}_{name.upper()}")
    star = refreshed_star(wh)
    wh.write("category_metrics", reports.category_metrics(star), step="REFRESH_CATEGORY_METRICS")
    wh.write("daily_video_metrics", reports.daily_video_metrics(star), step="REFRESH_DAILY_VIDEO_METRICS")
    run_checks(wh.log, star.fact_video_stats, star.dim_category)
    wh.log.flush()
    touch(wh.spark, f"{base}/_done")
