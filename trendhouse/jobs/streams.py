"""Streaming jobs: landed tables read as file streams into the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.refresh import StarRefresh
from ..plans.warehouse import is_directory
from ..schemas import CATEGORY_DOCS, TRENDING_ROWS
from ..session import configure
from ..sources.documents import load_category_documents
from ..sources.records import load_video_records
from ..streaming.landing import LandedFileLoader
from ..streaming.refresh import StreamingStarRefresh
from . import common


def landed_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The landed table ``<folder>/<name>.parquet`` as a file stream (new files are picked up as they land).

    The table may be a directory of files or a single file.
    """
    configure(spark)
    schema = {"trending_rows": TRENDING_ROWS, "category_docs": CATEGORY_DOCS}[name]
    table = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if is_directory(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _drain(spark: SparkSession, folder: str, name: str, kind: str, label: str) -> DataFrame:
    wh = common.fresh_warehouse(spark, label)
    loader = LandedFileLoader(wh, kind, lambda: common.landed_files(spark, folder))
    query = loader.start(landed_stream(spark, folder, name), f"{wh.root}/checkpoints/{kind}")
    query.awaitTermination()
    return loader.table()


def stream_video_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw video rows after the landing stream has drained: each path from its first landing only."""
    return _drain(spark, folder, "trending_rows", "videos", "stream-videos")


def stream_category_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw category documents after the landing stream has drained."""
    return _drain(spark, folder, "category_docs", "categories", "stream-categories")


def stream_refresh_star(spark: SparkSession, folder: str) -> DataFrame:
    """Final fact of the streaming refresh: raw tables read as streams, categories
    drained before videos, each micro-batch merged in one pass."""
    wh = common.fresh_warehouse(spark, "stream-refresh")
    wh.write("raw_categories", load_category_documents(common.category_files(spark, folder)), "DATA_INGESTION",
             "LOAD_CATEGORY_DOCUMENTS")
    videos = load_video_records(common.records(spark, folder)).sortWithinPartitions("video_id")  # alike rows compress well together
    wh.write("raw_videos", videos, "DATA_INGESTION", "LOAD_VIDEO_RECORDS")
    streams = {name: spark.readStream.schema(wh.read(name).schema).parquet(wh.path(name))
               for name in ("raw_categories", "raw_videos")}
    refresh = StarRefresh(wh)
    StreamingStarRefresh(refresh).run(streams["raw_categories"], streams["raw_videos"], f"{wh.root}/checkpoints")
    return refresh.current("fact_video_stats")
