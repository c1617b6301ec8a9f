"""Fan-out-aware reports and split numbering against brute force on random inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from trendhouse.operators.sequence import number_within
from trendhouse.plans import reports
from trendhouse.plans.star import Star

FACT = ("video_key string, category_key bigint, date_key bigint, views bigint, likes bigint, dislikes bigint, "
        "comment_count bigint, trending_date string, source_file string, load_timestamp timestamp")
VIDEO = "video_id string, title string, channel_title string, publish_date date, is_current boolean"
CATEGORY = "category_id bigint, category_name string, load_timestamp timestamp"



def maybe(strategy):
    return st.one_of(st.none(), strategy)


facts_st = st.lists(st.tuples(st.sampled_from(["v1", "v2", "v3"]), maybe(st.integers(1, 3)),
                              maybe(st.integers(0, 5)), maybe(st.integers(0, 4))), min_size=1, max_size=14)
videos_st = st.lists(st.tuples(st.sampled_from(["v1", "v2", "v3"]), maybe(st.sampled_from(["A", "B"])),
                               st.sampled_from(["c", "d"])), min_size=1, max_size=8)
cats_st = st.lists(st.tuples(st.integers(1, 3), maybe(st.sampled_from(["X", "Y"]))), min_size=1, max_size=6)


def _star(spark, facts, videos, cats):
    f = spark.createDataFrame([(v, c, 20180101, views, None, dis, None, "t", "s", None)
                               for v, c, views, dis in facts], FACT)
    v = spark.createDataFrame([(i, t, ch, None, True) for i, t, ch in videos], VIDEO) \
        .withColumn("video_key", F.col("video_id"))
    c = spark.createDataFrame([(i, n, None) for i, n in cats], CATEGORY)
    return Star(raw_videos=v, raw_categories=c, staging_videos=v, staging_categories=c, dim_date=f,
                dim_category=c, dim_video=v, fact_video_stats=f)


def _brute(star):
    return (star.fact_video_stats.join(star.dim_video.drop("video_key"), F.col("video_key") == F.col("video_id"))
            .join(star.dim_category, F.col("category_key") == F.col("category_id")))


def _bag(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple((x is None, x) for x in t))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(facts=facts_st, videos=videos_st, cats=cats_st)
def test_top_videos_equals_materialised_join(spark, facts, videos, cats):
    star = _star(spark, facts, videos, cats)
    w = Window.partitionBy("category_name").orderBy(F.col("views").desc_nulls_first(),
                                                    F.col("title").asc_nulls_last(),
                                                    F.col("channel_title").asc_nulls_last())
    brute = _brute(star).withColumn("rn", F.row_number().over(w)).where("rn <= 3")
    cols = ["category_name", "title", "channel_title", "views"]
    assert _bag(reports.top_videos_by_category(star, n=3), cols) == _bag(brute, cols)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(facts=facts_st, videos=videos_st, cats=cats_st)
def test_most_disliked_equals_materialised_join(spark, facts, videos, cats):
    star = _star(spark, facts, videos, cats)
    order = [F.col("dislikes").desc()] + [F.col(c).asc_nulls_last() for c in
                                          ["title", "channel_title", "category_name", "views"]]
    brute = _brute(star).where("dislikes IS NOT NULL").orderBy(*order).limit(4)
    cols = ["title", "channel_title", "category_name", "dislikes", "views"]
    assert _bag(reports.most_disliked_videos(star, k=4), cols) == _bag(brute, cols)


def test_split_numbering_matches_window_on_a_hot_key(spark):
    # One made-up key holds most rows, spread over many partitions.
    rows = [("hot" if i % 5 else f"k{i % 7}", i % 11, i) for i in range(400)] + [(None, 1, 1), (None, 1, 1)]
    df = spark.createDataFrame(rows, "g string, a int, b int")
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]
    ours = number_within(df, ["g"], order, F.col("a"), "n", "size")
    sliced = number_within(df, ["g"], order, F.col("a"), "n", "size", limit=60)
    w = Window.partitionBy("g").orderBy(*order)
    ref = df.withColumn("n", F.row_number().over(w)).withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("g")))
    cols = ["g", "a", "b", "n", "size"]
    assert _bag(ours, cols) == _bag(ref, cols)
    assert _bag(sliced, cols) == _bag(ref, cols)
