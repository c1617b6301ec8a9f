"""Batch-after-batch refresh, scheduled loads and streams: equal to one-pass forms, safe to replay."""

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from builders import category_doc, docs_frame, record, records_frame, ts
from trendhouse.operators.cleanse import clean_videos
from trendhouse.operators.quality import scd2_integrity
from trendhouse.plans.backfill import backfill
from trendhouse.plans.ingest import load_run, load_schedule, registry, run_log
from trendhouse.plans.refresh import StarRefresh, apply_windows, load_window, replay_fact
from trendhouse.plans.warehouse import Warehouse
from trendhouse.schemas import LANDED_FILES, TRENDING_ROWS
from trendhouse.sources.documents import load_category_documents
from trendhouse.sources.files import read_delimited, read_json_files
from trendhouse.sources.records import load_video_records, type_records
from trendhouse.streaming.landing import LandedFileLoader
from trendhouse.streaming.refresh import StreamingStarRefresh


def _bag(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((x is None, x) for x in t))


def _history(spark):
    # Made-up loads over four 6-hour windows: repeats within a window, a changed
    # title, a snapshot whose publish time is unknown, NULL keys, a late row.
    v = "US/a_videos.csv.gz"
    rows = [
        record("a", "20.01.01", "A1", views="10", load_timestamp="2020-01-01T01:00:00", source_file=v),
        record("a", "20.01.01", "A1", views="11", load_timestamp="2020-01-01T02:00:00", source_file=v),
        record("b", "20.01.01", "B1", category_id="10", views="5", publish_time="NULL",
               load_timestamp="2020-01-01T03:00:00", source_file=v),
        record(None, "20.01.01", "N", views="1", load_timestamp="2020-01-01T03:00:00", source_file=v),
        record("a", "20.01.01", "A2", views="20", category_id="10", load_timestamp="2020-01-01T07:00:00",
               source_file=v),
        record("b", "20.01.01", "B1", category_id="10", views="6", load_timestamp="2020-01-01T08:00:00",
               source_file=v),
        record("a", "20.02.01", "A2", views="30", load_timestamp="2020-01-01T13:00:00", source_file=v),
        record("b", "20.01.01", "B2", category_id="10", views="7", publish_time="NULL",
               load_timestamp="2020-01-01T19:00:00", source_file=v),
        record("c", "19.31.12", "C1", views="9", publish_time="2019-12-31T00:00:00Z",
               load_timestamp="2020-01-01T19:30:00", source_file=v),
    ]
    docs = [category_doc({2: ("Autos", True, "e1"), 10: ("Music", True, "e1")}, load_timestamp="2020-01-01T01:00:00"),
            category_doc({2: ("Autos", False, "e2")}, load_timestamp="2020-01-01T14:00:00")]
    return records_frame(spark, rows), docs_frame(spark, docs)


TABLES = ("staging_videos", "staging_categories", "dim_date", "dim_category", "dim_video", "fact_video_stats")


def test_a_batch_leaves_files_of_other_parts(spark, scratch):
    def files_of(name):
        return {os.path.join(folder, f) for folder, _, names in os.walk(refresh.wh.path(name)) for f in names if f.endswith(".parquet")}

    rows = [record(f"v{k}", f"20.01.{k % 3 + 1:02}", publish_time=f"2020-0{k % 3 + 1}-01T00:00:00Z", load_timestamp="2020-01-01T01:00:00")
            for k in range(60)]
    refresh = StarRefresh(Warehouse(spark, scratch))
    refresh.apply("1", load_video_records(records_frame(spark, rows)), load_category_documents(docs_frame(spark, [
        category_doc({2: ("Autos", True, "e1")})])))
    before = {name: files_of(name) for name in ("dim_video", "fact_video_stats", "daily_totals")}
    refresh.apply("2", load_video_records(records_frame(spark, [
        record("v1", "20.01.02", title="New", publish_time="2020-02-01T00:00:00Z", load_timestamp="2020-01-02T01:00:00")])), None)
    for name, parts in (("dim_video", 16), ("fact_video_stats", 3), ("daily_totals", 3)):
        touched = {os.path.dirname(f) for f in before[name] - files_of(name)}
        assert len({os.path.dirname(f) for f in before[name]}) > parts // 2 and len(touched) == 1, name


def _landings(spark):
    # Made-up landing area: a path that lands twice with different content, a
    # header-only file, and a file no loader takes.
    listing = spark.createDataFrame([
        ("US/x_videos.csv.gz", 10, ts("2020-01-01T01:00:00")),
        ("US/x_videos.csv.gz", 11, ts("2020-01-01T09:00:00")),
        ("US/y_videos.csv.gz", 5, ts("2020-01-01T07:00:00")),
        ("US/z_videos.csv.gz", 1, ts("2020-01-01T02:00:00")),
        ("US/_SUCCESS", 0, ts("2020-01-01T02:00:00")),
        ("US/c_category_id.json.gz", 3, ts("2020-01-01T13:00:00")),
    ], LANDED_FILES)
    records = records_frame(spark, [
        record("x1", source_file="US/x_videos.csv.gz", load_timestamp="2020-01-01T01:00:00"),
        record("x2", source_file="US/x_videos.csv.gz", load_timestamp="2020-01-01T09:00:00"),
        record("y1", source_file="US/y_videos.csv.gz", load_timestamp="2020-01-01T07:00:00", views="n/a"),
        record("y2", source_file="US/y_videos.csv.gz", load_timestamp="2020-01-01T07:00:00"),
    ])
    files = docs_frame(spark, [category_doc({2: ("Autos", True, "e")}, "US/c_category_id.json.gz",
                                            "2020-01-01T13:00:00")])
    return listing, records, files


def test_scheduled_runs_equal_one_pass_and_survive_reruns(spark, scratch):
    listing, records, files = _landings(spark)
    stepwise = Warehouse(spark, os.path.join(scratch, "stepwise"))
    for hour in (0, 6, 12, 12, 18):
        load_run(stepwise, dt.datetime(2020, 1, 1, hour, tzinfo=dt.timezone.utc), listing, records, files)
    backfill = Warehouse(spark, os.path.join(scratch, "backfill"))
    loads = load_schedule(backfill, listing, records, files, start="2020-01-01 00:00:00")
    cols = ["path", "landed_at", "run_time"]
    assert _bag(registry(stepwise), cols) == _bag(loads, cols) == _bag(registry(backfill), cols)
    raw = stepwise.read("raw_videos")
    assert sorted(r["video_id"] for r in raw.collect()) == ["x1", "y2"]
    assert stepwise.read("raw_rejected_videos").count() == 1
    assert {r["path"]: r["record_count"] for r in loads.collect()}["US/z_videos.csv.gz"] == 0
    logged = {wh: [(r["run_time"], r["status"], r["records_processed"]) for r in run_log(wh).orderBy("run_time", "status").collect()]
              for wh in (stepwise, backfill)}
    runs = len(logged[backfill]) // 2
    assert logged[stepwise][:2 * runs] == logged[backfill] and len(logged[stepwise]) == 8 and logged[backfill][-1][2] == 2


def test_stream_loads_each_path_once_across_restarts(spark, scratch):
    listing, records, files = _landings(spark)
    landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "checkpoint")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    loader = LandedFileLoader(wh, "videos", listing)
    early = records.where(F.col("load_timestamp") < F.lit(ts("2020-01-01T08:00:00")))
    early.write.parquet(os.path.join(landing, "part1"))
    stream = spark.readStream.schema(TRENDING_ROWS).option("recursiveFileLookup", True).parquet(landing)
    loader.start(stream, checkpoint).awaitTermination()
    first = sorted(r["video_id"] for r in loader.table().collect())
    records.where(F.col("load_timestamp") >= F.lit(ts("2020-01-01T08:00:00"))).write.parquet(
        os.path.join(landing, "part2"))
    LandedFileLoader(wh, "videos", listing).start(stream, checkpoint).awaitTermination()
    LandedFileLoader(wh, "videos", listing).start(stream, checkpoint).awaitTermination()
    assert first == ["x1", "y2"]
    assert sorted(r["video_id"] for r in loader.table().collect()) == ["x1", "y2"]


def test_file_readers_round_trip(spark, scratch):
    # A made-up landed CSV file: quoted delimiter, doubled quote, quoted newline,
    # a record with too few fields and one with too many.
    header = ",".join(["video_id", "trending_date", "title", "channel_title", "category_id", "publish_time", "tags",
                       "views", "likes", "dislikes", "comment_count", "thumbnail_link", "comments_disabled",
                       "ratings_disabled", "video_error_or_removed", "description"])
    good = 'v1,17.14.11,"Hello, ""World""",Ch,2,2017-11-12T10:00:00.000Z,a|b,10,1,1,1,t.jpg,False,False,False,"line1\nline2"'
    short = "v2,17.14.11,T,Ch,2"
    long = good.replace("v1", "v3") + ",extra"
    os.makedirs(os.path.join(scratch, "US"))
    with gzip.open(os.path.join(scratch, "US", "US_videos.csv.gz"), "wt", encoding="utf-8") as fh:
        fh.write("\n".join([header, good, short, long]) + "\n")
    with open(os.path.join(scratch, "US", "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("not a landing\n")
    landed = read_delimited(spark, scratch, load_ts=dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc))
    typed = {r["video_id"]: r for r in type_records(landed).collect()}
    assert typed["v1"]["reject_reason"] is None
    assert typed["v1"]["title"] == 'Hello, "World"' and typed["v1"]["description"] == "line1\nline2"
    assert typed["v2"]["reject_reason"] == "field_count" and typed["v3"]["reject_reason"] == "field_count"

    with gzip.open(os.path.join(scratch, "US", "US_category_id.json.gz"), "wt", encoding="utf-8") as fh:
        fh.write(category_doc({2: ("Autos", True, "e")})[0])
    docs = load_category_documents(read_json_files(spark, scratch))
    assert [r["item_count"] for r in docs.collect()] == [1]


def test_category_fold_equals_one_merge_per_window(spark, scratch):
    # Made-up category files over five windows: a rename, a flag flip, a NULL
    # etag (not a change), a new id, a file repeating the current values.
    docs = docs_frame(spark, [
        category_doc({2: ("Autos", True, "e1"), 10: ("Music", True, "e1")}, load_timestamp="2020-01-01T01:00:00"),
        category_doc({2: ("Autos ", True, "e1")}, load_timestamp="2020-01-01T07:00:00"),
        category_doc({2: ("Autos ", False, None), 15: ("Pets", True, "e1")}, load_timestamp="2020-01-01T13:00:00"),
        category_doc({2: ("Autos ", False, "e1")}, "GB/GB_category_id.json.gz", "2020-01-01T13:30:00"),
        category_doc({10: ("music", True, "e2")}, load_timestamp="2020-01-02T01:00:00"),
        category_doc({10: ("music", True, "e2")}, load_timestamp="2020-01-02T07:00:00"),
    ])
    raw = load_category_documents(docs)
    stepwise = StarRefresh(Warehouse(spark, os.path.join(scratch, "stepwise")))
    apply_windows(stepwise, load_video_records(records_frame(spark, [])), raw)
    folded = StarRefresh(Warehouse(spark, os.path.join(scratch, "folded")))
    folded.apply("1", None, raw)
    for name in ("dim_category", "staging_categories"):
        a, b = stepwise.current(name), folded.current(name)
        assert _bag(a, a.columns) == _bag(b, a.columns), name
    versions = {(r["category_id"], r["version"]) for r in folded.current("dim_category").collect()}
    assert versions == {(2, 1), (2, 2), (2, 3), (10, 1), (10, 2), (15, 1)}


def test_streaming_refresh_equals_one_pass(spark, scratch):
    records, files = _history(spark)
    wh = Warehouse(spark, scratch)
    wh.write("raw_categories", load_category_documents(files))
    wh.write("raw_videos", load_video_records(records))
    streams = {n: spark.readStream.schema(wh.read(n).schema).parquet(wh.path(n)) for n in ("raw_categories", "raw_videos")}
    refresh = StarRefresh(wh)
    driver = StreamingStarRefresh(refresh)
    driver.run(streams["raw_categories"], streams["raw_videos"], os.path.join(scratch, "checkpoints"))
    # A restart with the same checkpoints finds nothing new and changes nothing.
    StreamingStarRefresh(StarRefresh(wh)).run(streams["raw_categories"], streams["raw_videos"],
                                              os.path.join(scratch, "checkpoints"))
    expected = replay_fact(clean_videos(load_video_records(records)), load_window(F.col("load_timestamp")))
    fact = StarRefresh(wh).current("fact_video_stats")
    assert _bag(fact, expected.columns) == _bag(expected, expected.columns)


def test_csv_files_stream_into_the_raw_table(spark, scratch):
    # Made-up landed CSV files: two files, one re-landed later under the same path.
    landing = os.path.join(scratch, "landing")
    header = ",".join(["video_id", "trending_date", "title", "channel_title", "category_id", "publish_time", "tags",
                       "views", "likes", "dislikes", "comment_count", "thumbnail_link", "comments_disabled",
                       "ratings_disabled", "video_error_or_removed", "description"])

    def land(folder, name, ids):
        os.makedirs(os.path.join(landing, folder), exist_ok=True)
        lines = [header] + [f"{i},17.14.11,T,C,2,2017-11-12T10:00:00.000Z,x,10,1,1,1,t.jpg,False,False,False,d"
                            for i in ids]
        with gzip.open(os.path.join(landing, folder, name), "wt", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")

    land("US", "US_1_videos.csv.gz", ["a", "b"])
    land("GB", "GB_1_videos.csv.gz", ["c"])
    from trendhouse.sources.files import as_records, csv_reader, list_files
    listed = sorted(r["path"].rsplit("/", 1)[-1] for r in list_files(spark, landing, "*videos.csv.gz").collect())
    assert listed == ["GB_1_videos.csv.gz", "US_1_videos.csv.gz"]
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    loader = LandedFileLoader(wh, "videos")
    stream = as_records(csv_reader(spark, streaming=True).load(landing))
    checkpoint = os.path.join(scratch, "checkpoint")
    loader.start(stream, checkpoint).awaitTermination()
    land("FR", "FR_1_videos.csv.gz", ["d"])
    LandedFileLoader(wh, "videos").start(stream, checkpoint).awaitTermination()
    assert sorted(r["video_id"] for r in loader.table().collect()) == ["a", "b", "c", "d"]


def test_second_drain_applies_late_rows_and_category_changes(spark, scratch):
    records, files = _history(spark)
    late_categories = docs_frame(spark, [category_doc({2: ("Renamed", True, "e9"), 77: ("New", True, "e1")},  # made up
                                                      "US/late_category_id.json.gz", "2030-01-01T01:00:00")])
    wh = Warehouse(spark, scratch)
    window = load_window(F.col("load_timestamp"))
    videos = load_video_records(records).withColumn("load_window", window)
    late = sorted(r[0] for r in videos.select("load_window").distinct().collect())[1]
    first, second = videos.where(F.col("load_window") != late), videos.where(F.col("load_window") == late)

    def drain():
        streams = {n: spark.readStream.schema(wh.read(n).schema).parquet(wh.path(n)) for n in ("raw_categories", "raw_videos")}
        StreamingStarRefresh(StarRefresh(wh)).run(streams["raw_categories"], streams["raw_videos"], os.path.join(scratch, "checkpoints"))

    wh.write("raw_categories", load_category_documents(files).withColumn("load_window", window))
    wh.write("raw_videos", first)
    drain()
    wh.write("raw_categories", load_category_documents(late_categories).withColumn("load_window", window), mode="append")
    wh.write("raw_videos", second, mode="append")
    drain()
    expected = replay_fact(clean_videos(load_video_records(records)), load_window(F.col("load_timestamp")))
    star = StarRefresh(wh)
    assert _bag(star.current("fact_video_stats"), expected.columns) == _bag(expected, expected.columns)
    current = {r["category_id"]: r["category_name"] for r in star.current("dim_category").where("is_current").collect()}
    assert current[2] == "Renamed" and current[77] == "New"


def test_loader_takes_files_that_land_after_it_started(spark, scratch):
    _, records, _ = _landings(spark)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    empty_listing = spark.createDataFrame([], "path string, landed_at timestamp")
    loader = LandedFileLoader(wh, "videos", empty_listing)
    loader.load_batch(records, 0)
    assert sorted(r["video_id"] for r in loader.table().collect()) == ["x1", "y2"]
