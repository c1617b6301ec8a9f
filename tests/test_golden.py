"""A seven-row star worked by hand: every report under the historical defaults."""

import datetime as dt

import pytest

from builders import category_doc, docs_frame, record, records_frame
from trendhouse.operators import quality
from trendhouse.plans import reports
from trendhouse.plans.star import build_star

US, GB = "US/US_videos.csv.gz", "GB/GB_videos.csv.gz"


@pytest.fixture(scope="module")
def star(spark):
    # Made-up snapshots: one video trending twice, an unviewed video, an orphan
    # category, a NULL category and one video published after the calendar ends.
    rows = [
        record("a", "17.14.11", " Alpha ", category_id="2", publish_time="2017-11-12T10:00:00.000Z",
               views="100", likes="10", dislikes="1", comment_count="5", source_file=US),
        record("a", "17.15.11", "Alpha", category_id="2", publish_time="2017-11-12T10:00:00.000Z",
               views="200", likes="30", dislikes="4", comment_count="0", source_file=US),
        record("b", "17.14.11", "Beta", category_id="2", publish_time="2017-11-13T10:00:00.000Z",
               views="0", likes="0", dislikes="3", comment_count="0", source_file=GB),
        record("c", "17.14.11", "Gamma", category_id="10", publish_time="2017-11-13T10:00:00.000Z",
               views="1000", likes="50", dislikes="0", comment_count="7", source_file=GB),
        record("d", "17.14.11", "Orphan", category_id="99", publish_time="2017-11-13T10:00:00.000Z",
               views="50", likes="5", dislikes="2", comment_count="1", source_file=US),
        record("e", "17.14.11", "Blank", category_id="NULL", publish_time="2017-11-13T10:00:00.000Z",
               views="60", likes="6", dislikes="2", comment_count="1", source_file=US),
        record("f", "20.09.08", "Late", category_id="10", publish_time="2020-08-08T10:00:00.000Z",
               views="70", likes="7", dislikes="9", comment_count="1", source_file=US),
    ]
    docs = [category_doc({2: ("Autos & Vehicles", True, "e2"), 10: ("Music", True, "e10")})]
    return build_star(records_frame(spark, rows), docs_frame(spark, docs), as_of=dt.date(2021, 1, 1))


def test_calendar_dimensions_and_fact(star):
    cal = star.dim_date.orderBy("date_key").collect()
    assert len(cal) == 1000 and cal[-1]["full_date"] == dt.date(2020, 8, 7)
    assert tuple(cal[0]) == (20171112, dt.date(2017, 11, 12), 2017, 11, "Nov", 12, 0, "Sun", 4, 45, True)
    assert star.dim_video.count() == 7
    assert star.fact_video_stats.count() == 6


def test_checks(star):
    assert tuple(quality.check_null_keys(star.fact_video_stats).head()) == (
        "NULL_KEY_CHECK", "FAILED", 1, "Found records with null keys")
    assert tuple(quality.check_references(star.fact_video_stats, star.dim_category).head()) == (
        "MISSING_CATEGORY_CHECK", "FAILED", 2, "Found videos without valid categories")


def test_top_videos_and_most_disliked(star):
    top = [tuple(r) for r in reports.top_videos_by_category(star).collect()]
    assert sorted((r[0], r[1], r[3] if r[3] is not None else -1) for r in top) == sorted([
        ("Autos & Vehicles", "Beta", -1), ("Autos & Vehicles", "Alpha", 200), ("Autos & Vehicles", "Alpha", 200),
        ("Autos & Vehicles", "Alpha", 100), ("Autos & Vehicles", "Alpha", 100), ("Music", "Gamma", 1000)])
    disliked = [(r["title"], r["dislikes"], r["dislike_percentage"]) for r in reports.most_disliked_videos(star).collect()]
    assert sorted(disliked, key=lambda t: (-t[1], t[2] or 0)) == [
        ("Alpha", 4, 2.0), ("Alpha", 4, 2.0), ("Beta", 3, None), ("Alpha", 1, 1.0), ("Alpha", 1, 1.0)]


def test_likes_categories_sources(star):
    assert tuple(reports.category_likes(star).head()) == ("Autos & Vehicles", 20.0, 10, 30, 2)
    assert [tuple(r) for r in reports.top_categories(star).collect()] == [
        ("Autos & Vehicles", 80, 2, 2017, 2017), ("Music", 50, 1, 2017, 2017)]
    assert [tuple(r) for r in reports.video_counts_by_source(star).collect()] == [
        (GB, dt.date(2021, 1, 1), 2), (US, dt.date(2021, 1, 1), 3)]
    assert [r["video_count"] for r in reports.category_metrics(star).collect()] == [1, 1]


def test_daily_metrics(star):
    rows = sorted(tuple(r) for r in reports.daily_video_metrics(star).collect())
    assert rows == [
        (dt.date(2017, 11, 12), "Autos & Vehicles", 1, 600, 80, 10, 10, 150.0, 20.0, 2.5),
        (dt.date(2017, 11, 13), "Autos & Vehicles", 1, None, None, 3, None, None, None, 3.0),
        (dt.date(2017, 11, 13), "Music", 1, 1000, 50, None, 7, 1000.0, 50.0, None),
    ]


def test_latest_star_counts_each_fact_once(spark):
    rows = [record("a", "17.14.11", "Alpha", views="100", likes="10"),
            record("a", "17.15.11", "Alpha", views="200", likes="30")]
    docs = [category_doc({2: ("Autos & Vehicles", True, "e2")})]
    latest = build_star(records_frame(spark, rows), docs_frame(spark, docs), as_of=dt.date(2021, 1, 1),
                        current="latest")
    assert [r["views"] for r in reports.top_videos_by_category_latest(latest).collect()] == [200, 100]
    assert reports.top_categories_latest(latest).head()["total_likes"] == 40
