"""Where tables live, how they are written, and the audit step log.

A warehouse is a folder ``<root>/<env>/<layer>/<table>`` of Parquet tables.
Writes replace a table whole; row counts are observed during the write
(``DataFrame.observe``), so logging a step costs no second pass. The step
log is an append-only Parquet table of audit rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..schemas import STEP_LOG
from ..session import CODEC

LAYERS = {
    "raw_videos": "raw", "raw_categories": "raw", "raw_rejected_videos": "raw", "raw_rejected_categories": "raw",
    "loaded_files": "raw", "pipeline_log": "raw",
    "staging_videos": "staging", "staging_categories": "staging",
    "dim_date": "dwh", "dim_category": "dwh", "dim_video": "dwh", "fact_video_stats": "dwh",
    "category_metrics": "analytics", "daily_video_metrics": "analytics",
    "fact_video_stats_archive": "archive", "dim_video_archive": "archive", "withdrawn_landings": "raw",
}
FACT_LAYOUT = ("date_key", "category_key")


#: Columns that part the rows of one date and category: a video can hold most of them.
FACT_SPREAD = ("trending_date", "source_file", "video_key")

class StepLog:
    """Append-only audit rows: one per executed step, with its row count and timing.

    Rows are buffered and appended in one write per :meth:`flush`, so a run of
    many small steps costs one write to the log.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._next_id: int | None = None
        self._pending: list[dict] = []

    def _new_id(self) -> int:
        if self._next_id is None:
            top = None
            if path_exists(self.spark, self.path):
                top = self.spark.read.schema(STEP_LOG).parquet(self.path).agg(F.max("pipeline_run_id")).head()[0]
            self._next_id = (top or 0) + 1
        value = self._next_id
        self._next_id += 1
        return value

    def add(self, rows: list[dict]) -> list[dict]:
        """Buffer audit rows (dicts with ``STEP_LOG`` fields); returns them with ids."""
        full = []
        for r in rows:
            row = {f.name: r.get(f.name) for f in STEP_LOG.fields}
            row["pipeline_run_id"] = self._new_id()
            full.append(row)
        self._pending.extend(full)
        return full

    def step(self, pipeline: str, step: str, status: str, records: int | None,
             started: dt.datetime, error: str | None = None) -> dict:
        ended = dt.datetime.now(dt.timezone.utc)
        return self.add([{
            "pipeline_name": pipeline, "step_name": step, "status": status, "records_processed": records,
            "error_message": error, "start_time": started, "end_time": ended,
            "duration_seconds": int((ended - started).total_seconds()),
        }])[0]

    def flush(self) -> None:
        if self._pending:
            self.spark.createDataFrame(self._pending, STEP_LOG).write.mode("append").parquet(self.path)
            self._pending = []

    def read(self) -> DataFrame:
        self.flush()
        return self.spark.read.schema(STEP_LOG).parquet(self.path)


class Warehouse:
    """Parquet tables of one environment under ``root``."""

    def __init__(self, spark: SparkSession, root: str, env: str = "DEV"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.env = env
        self.log = StepLog(spark, self.path("pipeline_log"))

    def path(self, name: str, version: str | None = None) -> str:
        base = f"{self.root}/{self.env}/{LAYERS.get(name, 'misc')}/{name}"
        return f"{base}/v={version}" if version is not None else base

    def write(self, name: str, df: DataFrame, pipeline: str = "DATA_TRANSFORMATION", step: str | None = None,
              version: str | None = None, mode: str = "overwrite", partition_by: str | None = None,
              dynamic: bool = False) -> int:
        """Write a table whole (or append) and log the step with its observed row count.

        The fact is laid out by (date_key, category_key); ``partition_by``
        splits the files into one folder per value, and ``dynamic`` replaces
        only the partitions present in ``df``.
        """
        started = dt.datetime.now(dt.timezone.utc)
        if name == "fact_video_stats":
            df = clustered(df, [*([partition_by] if partition_by else []), *FACT_LAYOUT], FACT_SPREAD)
        # Observed above any range-partitioning exchange, whose sampling pass
        # would otherwise count rows twice.
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).option("compression", CODEC)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(name, version))
        rows = int(obs.get.get("rows", 0))
        self.log.step(pipeline, step or f"WRITE_{name.upper()}", "SUCCESS", rows, started)
        return rows

    def read(self, name: str, version: str | None = None) -> DataFrame:
        self.log.flush()
        return self.spark.read.parquet(self.path(name, version))

    def exists(self, name: str, version: str | None = None) -> bool:
        return path_exists(self.spark, self.path(name, version))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def stored_parts(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values of ``column`` that the table at ``path`` is split by; no file is read."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    names = [status.getPath().getName() for status in found]
    return [name[len(column) + 1:] for name in names if name.startswith(f"{column}=")]


def touch(spark: SparkSession, path: str) -> None:
    """Make ``path`` an empty file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True).close()


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing directory."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def clustered(df: DataFrame, by: list[str], spread: tuple[str, ...] = (), partitions: int | None = None) -> DataFrame:
    """Lay rows out by ``by`` (NULLs last): each output file covers a narrow,
    mostly disjoint key range, so Parquet min/max statistics let filters on
    those keys skip files. ``spread`` names further columns that part rows with
    equal keys, so one frequent key is written by several tasks."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_last() for c in (*by, *spread)]
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)
