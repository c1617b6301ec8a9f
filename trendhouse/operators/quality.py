"""Data-quality checks over the star and its reports.

Each check is one aggregate row: a name, a status, the number of offending
rows and a message. A failed check is reported, never raised: the refresh
goes on and the outcome lands in the step log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_KEY_CHECK = "NULL_KEY_CHECK"
MISSING_CATEGORY_CHECK = "MISSING_CATEGORY_CHECK"
NULL_KEY_MESSAGE = "Found records with null keys"
MISSING_CATEGORY_MESSAGE = "Found videos without valid categories"


def _outcome(name: str, failed_count: Column, message: str) -> list[Column]:
    return [
        F.lit(name).alias("check_name"),
        F.when(failed_count > 0, F.lit("FAILED")).otherwise(F.lit("PASSED")).alias("status"),
        failed_count.alias("failed_count"),
        F.when(failed_count > 0, F.lit(message)).alias("message"),
    ]


def check_null_keys(fact: DataFrame, keys: tuple[str, ...] = ("video_key", "category_key")) -> DataFrame:
    """Fact rows with any NULL key."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = fact.agg(F.count_if(any_null).alias("n"))
    return counted.select(*_outcome(NULL_KEY_CHECK, F.col("n"), NULL_KEY_MESSAGE))


def orphan_rows(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Fact rows whose category key is NULL or matches no category row of any version.

    The anti-join keeps NULL keys (they match nothing), which is what an
    orphan check wants.
    """
    ids = dim_category.select(F.col("category_id").alias("category_key")).distinct()
    return fact.join(ids, "category_key", "left_anti")


def check_references(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Fact rows whose category is unknown to the category dimension."""
    counted = orphan_rows(fact, dim_category).agg(F.count(F.lit(1)).alias("n"))
    return counted.select(*_outcome(MISSING_CATEGORY_CHECK, F.col("n"), MISSING_CATEGORY_MESSAGE))


def orphan_facts(fact: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Orphan fact rows summarised per category key (NULL is one row)."""
    return (orphan_rows(fact, dim_category).groupBy("category_key")
            .agg(F.count(F.lit(1)).alias("fact_count"), F.count_distinct("video_key").alias("video_count")))


def check_report_invariants(top_videos: DataFrame, disliked: DataFrame, auto_likes: DataFrame,
                            top_cats: DataFrame, source_counts: DataFrame,
                            auto_name: str = "Autos & Vehicles", years: tuple[int, int] = (2014, 2018),
                            top_n: int = 10, disliked_k: int = 5, top_k: int = 3) -> DataFrame:
    """One row per report invariant with its number of violations."""
    def rule(name: str, df: DataFrame, violations: Column) -> DataFrame:
        return df.agg(violations.cast("bigint").alias("violations")).select(F.lit(name).alias("rule"), "violations")

    per_name = top_videos.groupBy("category_name").count()
    recomputed = F.col("dislikes").cast("double") / F.col("views").cast("double") * 100.0
    pct_bad = F.when(F.col("dislike_percentage").isNull() & recomputed.isNull(), F.lit(False)).otherwise(
        F.coalesce(F.abs(F.col("dislike_percentage") - recomputed) > 0.001, F.lit(True)))
    order_bad = ~F.coalesce((F.col("min_likes") <= F.col("avg_likes")) & (F.col("avg_likes") <= F.col("max_likes")),
                            F.lit(False))
    rules = [
        rule("top_videos_not_empty", top_videos, F.when(F.count(F.lit(1)) == 0, 1).otherwise(0)),
        rule("top_videos_max_10", per_name, F.count_if(F.col("count") > top_n)),
        rule("disliked_exactly_5", disliked, F.when(F.count(F.lit(1)) != disliked_k, 1).otherwise(0)),
        rule("disliked_percentage", disliked, F.count_if(pct_bad)),
        rule("auto_likes_name", auto_likes, F.count_if(~F.coalesce(F.col("category_name") == auto_name, F.lit(False)))),
        rule("auto_likes_order", auto_likes, F.count_if(order_bad)),
        rule("top_categories_max_3", top_cats, F.when(F.count(F.lit(1)) > top_k, 1).otherwise(0)),
        rule("top_categories_years", top_cats,
             F.count_if(F.coalesce((F.col("min_year") < years[0]) | (F.col("max_year") > years[1]), F.lit(False)))),
        rule("source_counts_not_empty", source_counts, F.when(F.count(F.lit(1)) == 0, 1).otherwise(0)),
        rule("source_counts_positive", source_counts, F.count_if(F.col("video_count") <= 0)),
    ]
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return out


def scd2_integrity(dim: DataFrame, id_col: str, dimension: str) -> DataFrame:
    """Type-2 invariants per non-NULL id: one current row, versions exactly 1..n."""
    per_id = (dim.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.count_if(F.col("is_current")).alias("current_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("version").alias("versions"),
        F.min("version").alias("lo"), F.max("version").alias("hi")))
    rules = [
        ("no_current", F.col("current_rows") == 0),
        ("many_current", F.col("current_rows") > 1),
        ("duplicate_version", F.col("versions") < F.col("rows")),
        ("version_gap", ~((F.col("lo") == 1) & (F.col("hi") == F.col("rows")) & (F.col("versions") == F.col("rows")))),
    ]
    counted = per_id.agg(*[F.count_if(cond).alias(name) for name, cond in rules])
    return counted.select(F.explode(F.array(*[
        F.struct(F.lit(dimension).alias("dimension"), F.lit(name).alias("rule"),
                 F.col(name).cast("bigint").alias("violations")) for name, _ in rules])).alias("r")).select("r.*")
