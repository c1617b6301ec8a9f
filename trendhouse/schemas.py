"""Column layouts of the landed inputs and of every warehouse table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 CSV fields of a trending-video record, in file order, with the type
# each is loaded as and, for text, the longest allowed value in code points.
CSV_FIELDS = [
    ("video_id", "string", 255),
    ("trending_date", "string", 255),
    ("title", "string", 1000),
    ("channel_title", "string", 255),
    ("category_id", "bigint", None),
    ("publish_time", "timestamp_ntz", None),
    ("tags", "string", 5000),
    ("views", "bigint", None),
    ("likes", "bigint", None),
    ("dislikes", "bigint", None),
    ("comment_count", "bigint", None),
    ("thumbnail_link", "string", 255),
    ("comments_disabled", "boolean", None),
    ("ratings_disabled", "boolean", None),
    ("video_error_or_removed", "boolean", None),
    ("description", "string", 5000),
]
CSV_COLUMNS = [name for name, _, _ in CSV_FIELDS]
COUNTERS = ["views", "likes", "dislikes", "comment_count"]
TRIMMED_TEXT = ["title", "channel_title", "tags", "thumbnail_link", "description"]

# Records as they land: every field as text, plus loader lineage.
TRENDING_ROWS = T.StructType(
    [T.StructField(name, T.StringType()) for name in CSV_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("load_timestamp", T.TimestampType()),
        T.StructField("field_count", T.IntegerType()),
    ]
)

CATEGORY_DOCS = T.StructType([
    T.StructField("raw_json", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("load_timestamp", T.TimestampType()),
])

LANDED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])

STEP_LOG = T.StructType([
    T.StructField("pipeline_run_id", T.LongType()),
    T.StructField("pipeline_name", T.StringType()),
    T.StructField("step_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("records_processed", T.LongType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("duration_seconds", T.LongType()),
])

INPUT_SCHEMAS = {
    "trending_rows": TRENDING_ROWS,
    "category_docs": CATEGORY_DOCS,
    "landed_files": LANDED_FILES,
    "step_log": STEP_LOG,
    "timed_steps": STEP_LOG,
}

RAW_VIDEO_COLUMNS = CSV_COLUMNS + ["source_file", "load_timestamp"]
STAGING_VIDEO_COLUMNS = RAW_VIDEO_COLUMNS + ["publish_date", "publish_year", "publish_month", "publish_day"]
RAW_CATEGORY_COLUMNS = ["doc", "source_file", "load_timestamp", "doc_index", "item_count"]
STAGING_CATEGORY_COLUMNS = ["category_id", "category_name", "assignable", "etag", "source_file", "load_timestamp"]

DIM_DATE_COLUMNS = ["date_key", "full_date", "year", "month", "month_name", "day", "day_of_week",
                    "day_name", "quarter", "week_of_year", "is_weekend"]
DIM_CATEGORY_COLUMNS = ["category_key", "category_id", "category_name", "assignable", "etag",
                        "source_file", "load_timestamp", "version", "is_current"]
DIM_VIDEO_COLUMNS = ["video_key", "video_id", "title", "channel_title", "category_id", "publish_date",
                     "publish_year", "publish_month", "publish_day", "tags", "thumbnail_link",
                     "comments_disabled", "ratings_disabled", "video_error_or_removed", "description",
                     "source_file", "load_timestamp", "version", "is_current"]
FACT_COLUMNS = ["video_key", "category_key", "date_key", "views", "likes", "dislikes", "comment_count",
                "trending_date", "source_file", "load_timestamp"]

# Columns a video dimension row tracks for type-2 history, and a category row.
VIDEO_TRACKED = ["title", "channel_title", "category_id", "description"]
CATEGORY_TRACKED = ["category_name", "assignable", "etag"]

VIDEO_MERGE_KEY = ["video_id", "trending_date"]
FACT_MERGE_KEY = ["video_key", "trending_date"]

_SPARK_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "int": T.IntegerType(),
                "timestamp_ntz": T.TimestampNTZType(), "timestamp": T.TimestampType(),
                "boolean": T.BooleanType(), "date": T.DateType()}


def struct(fields: list[tuple[str, str]]) -> T.StructType:
    """A nullable struct type from ``(name, type name)`` pairs."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[t]) for n, t in fields])


RAW_VIDEO_TYPES = [(n, t) for n, t, _ in CSV_FIELDS] + [("source_file", "string"), ("load_timestamp", "timestamp")]
STAGING_VIDEO_TYPES = RAW_VIDEO_TYPES + [("publish_date", "date"), ("publish_year", "int"),
                                         ("publish_month", "int"), ("publish_day", "int")]
STAGING_CATEGORY_TYPES = [("category_id", "bigint"), ("category_name", "string"), ("assignable", "boolean"),
                          ("etag", "string"), ("source_file", "string"), ("load_timestamp", "timestamp")]
DIM_DATE_TYPES = [("date_key", "bigint"), ("full_date", "date"), ("year", "int"), ("month", "int"),
                  ("month_name", "string"), ("day", "int"), ("day_of_week", "int"), ("day_name", "string"),
                  ("quarter", "int"), ("week_of_year", "int"), ("is_weekend", "boolean")]
_STAGING = dict(STAGING_VIDEO_TYPES)
DIM_VIDEO_TYPES = ([("video_key", "string")]
                   + [(c, _STAGING[c]) for c in DIM_VIDEO_COLUMNS if c not in ("video_key", "version", "is_current")]
                   + [("version", "int"), ("is_current", "boolean")])
DIM_CATEGORY_TYPES = ([("category_key", "bigint")] + STAGING_CATEGORY_TYPES
                      + [("version", "int"), ("is_current", "boolean")])
FACT_TYPES = [("video_key", "string"), ("category_key", "bigint"), ("date_key", "bigint"), ("views", "bigint"),
              ("likes", "bigint"), ("dislikes", "bigint"), ("comment_count", "bigint"),
              ("trending_date", "string"), ("source_file", "string"), ("load_timestamp", "timestamp")]

TABLE_SCHEMAS = {
    "staging_videos": struct(STAGING_VIDEO_TYPES),
    "staging_categories": struct(STAGING_CATEGORY_TYPES),
    "dim_date": struct(DIM_DATE_TYPES),
    "dim_video": struct(DIM_VIDEO_TYPES),
    "dim_category": struct(DIM_CATEGORY_TYPES),
    "fact_video_stats": struct(FACT_TYPES),
}
