"""Room that stored tables take when snapshots repeat their video's texts."""

from pathlib import Path

from pyspark.sql import functions as F

from builders import category_doc, docs_frame, record, records_frame
from trendhouse.operators.cleanse import clean_videos
from trendhouse.operators.merge import latest_per_key
from trendhouse.plans.backfill import mark_latest
from trendhouse.plans.build import build_into
from trendhouse.plans.refresh import load_window
from trendhouse.plans.warehouse import Warehouse
from trendhouse.schemas import STAGING_VIDEO_COLUMNS, VIDEO_MERGE_KEY
from trendhouse.session import TASK_BYTES, TASK_SIZES, configure
from trendhouse.sources.records import load_video_records

VIDEOS, DAYS = 3000, 6


def snapshots(spark):
    """Made-up records of videos that trend on several days, each day's next to each other, with a text of 1280 characters."""
    text = F.concat(*[F.sha2(F.concat_ws("-", "video", F.lit(i)), 256) for i in range(20)])
    return (records_frame(spark, [record()]).drop("video_id", "trending_date", "description")
            .crossJoin(spark.range(DAYS * VIDEOS, numPartitions=2)).withColumn("video", F.col("id") % VIDEOS)
            .withColumns({"video_id": F.concat(F.lit("v"), "video"), "description": text,
                          "trending_date": F.format_string("17.%02d.11", (F.col("id") / VIDEOS).cast("int") + 1)}))


def size(path: str) -> int:
    return sum(f.stat().st_size for f in Path(path).rglob("*.parquet"))


def test_repeated_texts_are_stored_in_little_room(spark, scratch):
    wh = Warehouse(spark, scratch)
    build_into(wh, snapshots(spark), docs_frame(spark, [category_doc({2: ("Autos", True, "e")})]))
    texts = VIDEOS * DAYS * 1280
    for name in ("raw_videos", "staging_videos", "dim_video"):
        assert wh.read(name).count() == VIDEOS * DAYS
        assert size(wh.path(name)) < texts / 3, name


def test_tasks_are_kept_small_enough_to_sort_texts(spark):
    before = {key: spark.conf.get(key) for key in TASK_SIZES}
    try:
        for given, kept in (("128MB", str(TASK_BYTES)), ("1m", "1m")):
            for key in TASK_SIZES:
                spark.conf.set(key, given)
            configure(spark)
            assert {spark.conf.get(key) for key in TASK_SIZES} == {kept}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_one_shuffle_marks_the_latest_rows_of_every_kind(spark):
    """Made-up rows: tied load times, a repeated row, and NULLs in parts of the keys."""
    days = ["17.01.11", "17.02.11", None]
    rows = [record(video_id=video, trending_date=day, title=title, load_timestamp=f"2017-11-0{load}T0{load}:00:00")
            for video in ("a", "b", None) for day in days for load in (1, 1, 2) for title in ("x", "y")]
    videos = clean_videos(load_video_records(records_frame(spark, rows))).withColumn("_window", load_window(F.col("load_timestamp")))
    marked = mark_latest(videos)
    for mark, keys, by_day in (("_in_staging", VIDEO_MERGE_KEY, False), ("_in_batch", [*VIDEO_MERGE_KEY, "_window"], False),
                               ("_in_history", ["video_id", "_window"], True)):
        expected = latest_per_key(videos, keys, [*STAGING_VIDEO_COLUMNS, "_window"], by_day)
        assert 0 < expected.count() < len(rows), mark
        found = marked.where(mark).select(*expected.columns)
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty(), mark
