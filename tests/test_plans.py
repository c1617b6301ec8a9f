"""Physical plans: pushdown, partial top-n before the shuffle, no Python in the hot path."""

import pytest

from compare import data_dir
from trendhouse.jobs import common, reporting
from trendhouse.plans import reports
from trendhouse.sources.records import load_video_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return data_dir("sf0.001")


def test_loader_pushes_the_file_filter_to_the_scan(spark, folder):
    plan = _plan(load_video_records(common.records(spark, folder)))
    assert "StringEndsWith(source_file,videos.csv.gz)" in plan


def test_top_n_is_limited_before_the_shuffle(spark, folder):
    for df in (reporting.top_videos_by_category(spark, folder), reporting.top_videos_by_category_latest(spark, folder)):
        df.collect()
        assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or \
            "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_global_top_k_is_take_ordered(spark, folder):
    assert "TakeOrderedAndProject" in _plan(reporting.most_disliked_videos_latest(spark, folder))


def test_reports_run_without_python_evaluation(spark, folder):
    star = common.star(spark, folder)
    for name, report in reports.REPORT_VIEWS.items():
        plan = _plan(report(star))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_calendar_join_is_broadcast(spark, folder):
    assert "BroadcastHashJoin" in _plan(common.star(spark, folder).fact_video_stats) or \
        "BroadcastExchange" in _plan(common.star(spark, folder).fact_video_stats)
