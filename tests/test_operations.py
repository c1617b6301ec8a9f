"""Queries without an exact statement: sketches within bounds, the derived feed, the step log."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from trendhouse.jobs import modeling, operations, reporting
from trendhouse.sources.records import load_video_records
from trendhouse.jobs import common


@pytest.fixture(scope="module")
def folder(data_root):
    return data_dir("sf0.01")


def _within(approx, exact, keys, est, value):
    joined = approx.join(exact, keys, "full_outer")
    rows = joined.collect()
    assert rows and all(r[est] is not None and r[value] is not None for r in rows)
    assert all(abs(r[est] - r[value]) <= 0.05 * r[value] for r in rows)


def test_sketch_counts_by_source(spark, folder):
    _within(reporting.approx_video_counts_by_source(spark, folder),
            reporting.video_counts_by_source(spark, folder), ["source_file", "load_date"],
            "video_count_estimate", "video_count")


def test_sketch_daily_counts(spark, folder):
    exact = reporting.daily_video_metrics_latest(spark, folder).select(
        "day", "category_name", "video_count", F.col("total_views").alias("exact_views"))
    approx = reporting.approx_daily_video_counts(spark, folder)
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("<null>")).alias(c) for c in ("day", "category_name")]
    _within(approx.select(*keys, "video_count_estimate", "total_views"),
            exact.select(*keys, "video_count", "exact_views"), ["day", "category_name"],
            "video_count_estimate", "video_count")
    assert all(r["total_views"] == r["exact_views"] for r in
               approx.select(*keys, "total_views").join(exact.select(*keys, "exact_views"), ["day", "category_name"])
               .collect())


def test_derived_feed(spark, folder):
    feed = operations.derive_simulated_feed(spark, folder).collect()
    assert len(feed) == 50
    originals = load_video_records(common.records(spark, folder)).collect()
    by_id = {}
    for o in originals:
        by_id.setdefault(None if o["video_id"] is None else f"{o['video_id']}_20210101", []).append(o)
    for row in feed:
        assert row["trending_date"] == "21.01.01" and row["source_file"] == "SIMULATED_20210101"
        assert row["video_id"] in by_id
        if row["title"] is not None:
            assert row["title"].endswith(" [Updated]")
        for c in ("views", "likes", "dislikes", "comment_count"):
            candidates = [o[c] for o in by_id[row["video_id"]]]
            if row[c] is None:
                assert None in candidates
            else:
                assert any(o is not None and round(0.9 * o) - 1 <= row[c] <= round(1.1 * o) + 1 for o in candidates)
    assert sorted(map(tuple, feed)) == sorted(map(tuple, operations.derive_simulated_feed(spark, folder).collect()))


def test_build_logs_every_step(spark, data_root):
    folder = data_dir("sf0.001")
    log = operations.log_run_steps(spark, folder)
    counts = {r["table_name"]: r["row_count"] for r in modeling.build_star(spark, folder).collect()}
    steps = {r["step_name"]: r["records_processed"] for r in log.collect()}
    assert steps["LOAD_VIDEO_RECORDS"] == counts["raw_videos"]
    assert steps["CREATE_FACT_VIDEO_STATS"] == counts["fact_video_stats"]
    assert all(r["status"] == "SUCCESS" and r["start_time"] is not None for r in log.collect())
