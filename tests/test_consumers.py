"""Reading appended rows exactly once, and numbering a video that was loaded at once."""

from builders import record, records_frame
from pyspark.sql import Window
from pyspark.sql import functions as F

from trendhouse.operators.cleanse import clean_videos
from trendhouse.operators.dimensions import build_dim_video, version_slice, video_version_order
from trendhouse.plans.consumers import TableConsumer
from trendhouse.plans.warehouse import Warehouse
from trendhouse.sources.records import load_video_records


def test_appended_rows_come_back_once_whatever_their_load_time(spark, scratch):
    wh = Warehouse(spark, scratch)

    def append(video_id, loaded):
        rows = load_video_records(records_frame(spark, [record(video_id, load_timestamp=loaded)]))
        wh.write("raw_videos", rows, mode="append")
        return rows.schema

    def consumer():  # as after a restart
        return TableConsumer(wh, "reports", "raw_videos", schema)

    schema = append("a", "2020-01-02T00:00:00")
    assert [r["video_id"] for r in consumer().read().collect()] == ["a"]
    assert [r["video_id"] for r in consumer().read().collect()] == ["a"]  # not committed yet
    consumer().commit()
    assert consumer().read().count() == 0
    append("late", "2019-01-01T00:00:00")
    append("same time", "2020-01-02T00:00:00")
    found = consumer()
    assert sorted(r["video_id"] for r in found.read().collect()) == ["late", "same time"]
    found.commit()
    assert consumer().read().count() == 0
    assert TableConsumer(wh, "other", "raw_videos", schema).read().count() == 3


def test_a_video_loaded_at_once_is_numbered_in_slices(spark):
    # Made-up records: one video on many days, in one load; some days can't be read.
    rows = [record("hot", f"20.{k % 28 + 1:02}.0{k % 9 + 1}" if k % 11 else "soon", title=f"T{k % 5}", views=str(k)) for k in range(400)]
    staged = clean_videos(load_video_records(records_frame(spark, rows)))
    plain = staged.withColumn("version", F.row_number().over(Window.partitionBy("video_id").orderBy(*video_version_order())))
    columns = ["title", "load_timestamp", "version"]
    assert sorted(map(tuple, build_dim_video(staged).select(*columns).collect())) == sorted(map(tuple, plain.select(*columns).collect()))
    slices = staged.groupBy(version_slice().alias("slice")).count()
    assert slices.count() > 100 and slices.agg(F.max("count")).first()[0] < 50
