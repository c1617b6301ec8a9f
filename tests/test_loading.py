"""Typing and rejection of landed records, and shredding of category documents."""

import datetime as dt

from builders import category_doc, docs_frame, record, records_frame
from pyspark.sql import functions as F

from trendhouse.functions.parsing import iso_timestamp_ntz, strict_bigint
from trendhouse.operators.cleanse import clean_videos, flatten_categories
from trendhouse.sources.documents import load_category_documents, rejected_category_files
from trendhouse.sources.records import load_video_records, rejected_record_summary, type_records


def _reasons(spark, rows):
    typed = type_records(records_frame(spark, rows))
    return [r["reject_reason"] for r in typed.orderBy("video_id").collect()]


def test_null_tokens_and_strict_types(spark):
    # Made-up records with dirty fields, one rule broken per record.
    rows = [
        record(video_id="a1", views="NULL", likes="null", dislikes="", comment_count="7"),
        record(video_id="a2", views="1,234"),
        record(video_id="a3", views="12.5"),
        record(video_id="a4", category_id="Music"),
        record(video_id="a5", views="99999999999999999999"),
        record(video_id="a6", publish_time="13/11/2018 17:00"),
        record(video_id="a7", comments_disabled="n/a"),
        record(video_id="a8", comments_disabled="TRUE", ratings_disabled="false"),
        record(video_id="a9", field_count=15),
        record(video_id="b1", title="é" * 1000, description="🎬" * 5000),
        record(video_id="b2", title="é" * 1001),
        record(video_id="b3", channel_title="x" * 256),
        record(video_id="b4", publish_time="2018-03-01T17:00:03+02:00"),
        record(video_id="b5", views=" 12"),
    ]
    assert _reasons(spark, rows) == [
        None, "cast:views", "cast:views", "cast:category_id", "cast:views", "cast:publish_time",
        "cast:comments_disabled", None, "field_count", None, "length:title", "length:channel_title", None,
        "cast:views"]
    typed = {r["video_id"]: r for r in type_records(records_frame(spark, rows)).collect()}
    assert typed["a1"]["views"] is None and typed["a1"]["likes"] is None and typed["a1"]["comment_count"] == 7
    assert typed["a8"]["comments_disabled"] is True and typed["a8"]["ratings_disabled"] is False
    assert typed["b4"]["publish_time"] == dt.datetime(2018, 3, 1, 15, 0, 3)


def test_accepted_plus_rejected_equals_taken(spark):
    rows = [record(video_id=f"v{i}", views=str(i) if i % 3 else "n/a") for i in range(30)]
    rows.append(record(video_id="skip", source_file="US/US_videos.csv"))
    df = records_frame(spark, rows)
    accepted = load_video_records(df).count()
    summary = rejected_record_summary(df).collect()
    assert accepted + sum(r["record_count"] for r in summary) == 30
    assert {r["reason"] for r in summary} == {"cast:views"}


def test_cleansing_trims_spaces_only_and_nulls_zero_counters(spark):
    rows = [record(title="  Alpha \t", views="0", likes="5", publish_time="2017-11-12T23:59:59.000Z")]
    staged = clean_videos(load_video_records(records_frame(spark, rows))).head()
    assert staged["title"] == "Alpha \t"
    assert staged["views"] is None and staged["likes"] == 5
    assert (staged["publish_date"], staged["publish_year"], staged["publish_month"], staged["publish_day"]) == \
        (dt.date(2017, 11, 12), 2017, 11, 12)


def test_documents_split_arrays_and_reject_unparseable(spark):
    doc = category_doc({2: ("Autos & Vehicles", True, "e2")})
    # Made-up category files: a top-level array, a truncated file, an empty file,
    # and items with a string flag, a numeric id and no snippet.
    rows = [
        doc,
        ("[" + doc[0] + "," + doc[0] + "]", "GB/GB_category_id.json.gz", doc[2]),
        ('{"items": [', "CA/CA_category_id.json.gz", doc[2]),
        ("", "DE/DE_category_id.json.gz", doc[2]),
        ('{"items": [{"id": 10, "etag": "e", "snippet": {"title": "music ", "assignable": "TRUE"}},'
         ' {"id": "x1", "etag": "f"}]}', "FR/FR_category_id.json.gz", doc[2]),
        ('{"items": []}', "MX/MX_category_id.json.gz", doc[2]),
    ]
    files = docs_frame(spark, rows)
    docs = load_category_documents(files)
    assert sorted((r["source_file"][:2], r["doc_index"], r["item_count"]) for r in docs.collect()) == [
        ("FR", 0, 2), ("GB", 0, 1), ("GB", 1, 1), ("MX", 0, 0), ("US", 0, 1)]
    assert sorted(r["source_file"][:2] for r in rejected_category_files(files).collect()) == ["CA", "DE"]
    items = sorted(flatten_categories(docs).collect(), key=lambda r: (r["source_file"], r["etag"]))
    assert [(r["category_id"], r["category_name"], r["assignable"]) for r in items] == [
        (10, "music ", True), (None, None, None), (2, "Autos & Vehicles", True), (2, "Autos & Vehicles", True),
        (2, "Autos & Vehicles", True)]


def test_numbers_and_zones_are_read_strictly(spark):
    texts = spark.createDataFrame([("12\n", "2018-01-01T00:00:00+99:99"), ("12", "2018-01-01T00:00:00+02:00")], "n string, t string")
    got = texts.select(strict_bigint(F.col("n")).alias("n"), iso_timestamp_ntz(F.col("t")).cast("string").alias("t")).collect()
    assert [tuple(r) for r in got] == [(None, None), (12, "2017-12-31 22:00:00")]
