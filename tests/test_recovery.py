"""Withdrawn loads and archived snapshots: what is left equals a star that never had them, also after a stop. All rows are made up."""

import datetime as dt
from collections import Counter

import pytest

from builders import category_doc, docs_frame, record, records_frame
from trendhouse.plans import replace, retention
from trendhouse.plans.backfill import backfill
from trendhouse.plans.warehouse import Warehouse
from trendhouse.sources.documents import load_category_documents
from trendhouse.sources.records import load_video_records

GOOD, BAD = "US/a_videos.csv.gz", "US/b_videos.csv.gz"
RECORDS = [
    record("a", "20.01.01", "A1", views="10", load_timestamp="2020-01-01T01:00:00", source_file=GOOD),
    record("b", "19.01.01", "B1", views="5", load_timestamp="2020-01-01T01:00:00", source_file=GOOD),
    record("b", "20.31.12", "B1", views="6", load_timestamp="2020-01-01T01:00:00", source_file=GOOD),
    record("d", "19.05.03", "D1", load_timestamp="2020-01-01T01:00:00", source_file=GOOD),
    record("d", "19.06.03", "D2", load_timestamp="2020-01-01T07:00:00", source_file="US/c_videos.csv.gz"),
    record(None, "20.01.01", "N", load_timestamp="2020-01-01T01:00:00", source_file=GOOD),
    record("e", "soon", "E", load_timestamp="2020-01-01T01:00:00", source_file=GOOD),
    record("a", "20.01.01", "A-wrong", views="999", category_id="10", load_timestamp="2020-01-01T13:00:00", source_file=BAD),
    record("c", "20.01.01", "C-wrong", load_timestamp="2020-01-01T13:00:00", source_file=BAD),
    record(None, "20.01.01", "N-wrong", load_timestamp="2020-01-01T13:00:00", source_file=BAD),
    record("a", "20.02.01", "A2", views="30", load_timestamp="2020-01-01T19:00:00", source_file="US/d_videos.csv.gz"),
]
DOCS = [category_doc({2: ("Autos", True, "e1"), 10: ("Music", True, "e1")}, load_timestamp="2020-01-01T01:00:00"),
        category_doc({2: ("Wrong", True, "e2")}, "US/z_category_id.json.gz", "2020-01-01T13:00:00")]


def _star(spark, root, records, docs):
    wh = Warehouse(spark, root)
    wh.write("raw_videos", load_video_records(records_frame(spark, records)))
    wh.write("raw_categories", load_category_documents(docs_frame(spark, docs)))
    backfill(wh, wh.read("raw_videos"), wh.read("raw_categories"))
    return wh


def _rows(df):
    return Counter(tuple(str(row[c]) for c in sorted(df.columns)) for row in df.collect())


def test_star_and_archive_hold_all_rows(spark, scratch):
    wh = _star(spark, scratch, RECORDS, DOCS)
    before = {name: _rows(wh.read(name)) for name in retention.ARCHIVED}
    moved = {r.video_key: tuple(r)[1:] for r in retention.apply_retention(wh, dt.date(2019, 7, 1)).collect()}
    assert moved == {"a": (0, 2, False, 0), "b": (1, 1, False, 0), "c": (0, 1, False, 0), "d": (2, 0, True, 2), "e": (0, 1, False, 0)}
    for _ in range(2):
        for name, rows in before.items():
            assert _rows(wh.read(name)) + _rows(retention.archived(wh, name)) == rows
        assert retention.archived(wh, "fact_video_stats").count() == 3 and retention.archived(wh, "dim_video").count() == 2
        again = retention.apply_retention(wh, dt.date(2019, 7, 1)).collect()
        assert sum(r.archived_rows + r.archived_versions for r in again) == 0 and len(again) == 4
