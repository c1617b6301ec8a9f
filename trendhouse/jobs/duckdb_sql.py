"""DuckDB statements stating what each job returns, for cross-checking.

Every statement reads the landed inputs as views named ``trending_rows``,
``category_docs``, ``landed_files`` and ``step_log`` and computes the job's
result the plain way: the natural-key joins of the historical reports are
built in full, with ``row_number`` windows and ordinary aggregates. They
are a second, independent statement of the same rules as the Spark jobs,
used by the tests on small data.
"""

from __future__ import annotations

from ..schemas import CSV_FIELDS, STAGING_VIDEO_COLUMNS

_ZONE = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"


def _typed(name: str, type_name: str) -> str:
    if type_name == "bigint":
        return f"CASE WHEN regexp_full_match({name}, '[+-]?[0-9]+') THEN TRY_CAST({name} AS BIGINT) END"
    if type_name == "boolean":
        return f"CASE lower({name}) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END"
    if type_name == "timestamp_ntz":
        zone = f"regexp_extract({name}, '{_ZONE}', 1)"
        digits = f"regexp_replace({zone}, '[^0-9]', '', 'g')"
        minutes = (f"(TRY_CAST(substr({digits}, 1, 2) AS INTEGER) * 60"
                   f" + coalesce(TRY_CAST(nullif(substr({digits}, 3, 2), '') AS INTEGER), 0))")
        offset = (f"CASE WHEN {zone} IN ('', 'Z') THEN 0 WHEN substr({zone}, 1, 1) = '-' THEN -{minutes}"
                  f" ELSE {minutes} END")
        local = f"TRY_CAST(regexp_replace({name}, '{_ZONE}', '') AS TIMESTAMP)"
        return (f"CASE WHEN regexp_full_match({name}, '{_ISO}') THEN {local} - to_minutes(CAST({offset} AS BIGINT)) END")
    return name


def _reason() -> str:
    whens = ["WHEN field_count IS DISTINCT FROM 16 THEN 'field_count'"]
    for name, type_name, limit in CSV_FIELDS:
        if type_name == "string":
            whens.append(f"WHEN coalesce(length({name}) > {limit}, FALSE) THEN 'length:{name}'")
        else:
            whens.append(f"WHEN {name} IS NOT NULL AND ({_typed(name, type_name)}) IS NULL THEN 'cast:{name}'")
    return "CASE " + " ".join(whens) + " END"


_TOKENS = ",\n    ".join(
    f"CASE WHEN {n} IN ('NULL', 'null', '') THEN NULL ELSE {n} END AS {n}" for n, _, _ in CSV_FIELDS)
_TYPED = ",\n    ".join(f"{_typed(n, t)} AS {n}" for n, t, _ in CSV_FIELDS)
_RAW_COLS = ", ".join(n for n, _, _ in CSV_FIELDS)

TYPED_RECORDS = f"""
taken AS (
  SELECT * FROM trending_rows WHERE ends_with(source_file, 'videos.csv.gz')
),
tokens AS (
  SELECT {_TOKENS},
    source_file, timezone('UTC', load_timestamp) AS load_timestamp, field_count
  FROM taken
),
typed_records AS (
  SELECT {_TYPED},
    source_file, load_timestamp, {_reason()} AS reject_reason
  FROM tokens
)"""

RAW_VIDEOS = TYPED_RECORDS + f""",
raw_videos AS (
  SELECT {_RAW_COLS}, source_file, load_timestamp FROM typed_records WHERE reject_reason IS NULL
)"""

STAGING_VIDEOS = RAW_VIDEOS + """,
staging_videos AS (
  SELECT video_id, trending_date, trim(title, ' ') AS title, trim(channel_title, ' ') AS channel_title,
    category_id, publish_time, trim(tags, ' ') AS tags,
    nullif(views, 0) AS views, nullif(likes, 0) AS likes, nullif(dislikes, 0) AS dislikes,
    nullif(comment_count, 0) AS comment_count, trim(thumbnail_link, ' ') AS thumbnail_link,
    comments_disabled, ratings_disabled, video_error_or_removed, trim(description, ' ') AS description,
    source_file, load_timestamp,
    CAST(publish_time AS DATE) AS publish_date,
    CAST(year(publish_time) AS INTEGER) AS publish_year,
    CAST(month(publish_time) AS INTEGER) AS publish_month,
    CAST(day(publish_time) AS INTEGER) AS publish_day
  FROM raw_videos
)"""

RAW_CATEGORIES = """
cat_files AS (
  SELECT raw_json, source_file, timezone('UTC', load_timestamp) AS load_timestamp
  FROM category_docs WHERE ends_with(source_file, '_category_id.json.gz')
),
parsed AS (
  SELECT json(raw_json) AS j, source_file, load_timestamp FROM cat_files WHERE json_valid(raw_json)
),
split AS (
  SELECT unnest(json_extract(j, '$[*]')) AS doc, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS doc_index,
    source_file, load_timestamp
  FROM parsed WHERE json_type(j) = 'ARRAY'
  UNION ALL
  SELECT j AS doc, 0 AS doc_index, source_file, load_timestamp FROM parsed WHERE json_type(j) <> 'ARRAY'
),
raw_categories AS (
  SELECT doc, source_file, load_timestamp, CAST(doc_index AS INTEGER) AS doc_index,
    CASE WHEN json_type(doc, '$.items') = 'ARRAY' THEN CAST(json_array_length(doc, '$.items') AS INTEGER) END
      AS item_count
  FROM split
)"""

STAGING_CATEGORIES = RAW_CATEGORIES + """,
cat_items AS (
  SELECT unnest(json_extract(doc, '$.items[*]')) AS item, source_file, load_timestamp
  FROM raw_categories WHERE json_type(doc, '$.items') = 'ARRAY'
),
staging_categories AS (
  SELECT
    CASE WHEN regexp_full_match(json_extract_string(item, '$.id'), '[+-]?[0-9]+')
      THEN TRY_CAST(json_extract_string(item, '$.id') AS BIGINT) END AS category_id,
    json_extract_string(item, '$.snippet.title') AS category_name,
    CASE lower(json_extract_string(item, '$.snippet.assignable')) WHEN 'true' THEN TRUE
      WHEN 'false' THEN FALSE END AS assignable,
    json_extract_string(item, '$.etag') AS etag,
    source_file, load_timestamp
  FROM cat_items
)"""


def _rest(exclude: tuple[str, ...]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in STAGING_VIDEO_COLUMNS if c not in exclude)


_TRENDING_DAY = ("CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{2}') "
                 "THEN try_strptime(trending_date, '%y.%d.%m') END")

DIM_DATE = """,
cal_start AS (SELECT min(publish_date) AS d0 FROM staging_videos),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key, d AS full_date,
    CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, strftime(d, '%b') AS month_name,
    CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) AS INTEGER) AS day_of_week, strftime(d, '%a') AS day_name,
    CAST(quarter(d) AS INTEGER) AS quarter, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
    dayofweek(d) IN (0, 6) AS is_weekend
  FROM (SELECT CAST(unnest(generate_series(d0, d0 + INTERVAL 999 DAY, INTERVAL 1 DAY)) AS DATE) AS d FROM cal_start)
  WHERE d <= current_date
)"""

DIMS = f""",
dim_category_all AS (
  SELECT category_id AS category_key, category_id, category_name, assignable, etag, source_file, load_timestamp,
    CAST(row_number() OVER (PARTITION BY category_id ORDER BY load_timestamp ASC NULLS LAST,
      category_name ASC NULLS LAST, assignable ASC NULLS LAST, etag ASC NULLS LAST,
      source_file ASC NULLS LAST) AS INTEGER) AS version,
    count(*) OVER (PARTITION BY category_id) AS versions
  FROM staging_categories
),
dim_category AS (SELECT * EXCLUDE (versions), TRUE AS is_current FROM dim_category_all),
dim_category_latest AS (SELECT * EXCLUDE (versions), version = versions AS is_current FROM dim_category_all),
dim_video_all AS (
  SELECT video_id AS video_key, video_id, title, channel_title, category_id, publish_date, publish_year,
    publish_month, publish_day, tags, thumbnail_link, comments_disabled, ratings_disabled,
    video_error_or_removed, description, source_file, load_timestamp,
    CAST(row_number() OVER (PARTITION BY video_id ORDER BY load_timestamp ASC NULLS LAST,
      {_TRENDING_DAY} ASC NULLS LAST, {_rest(("video_id", "load_timestamp"))}) AS INTEGER) AS version,
    count(*) OVER (PARTITION BY video_id) AS versions
  FROM staging_videos
),
dim_video AS (SELECT * EXCLUDE (versions), TRUE AS is_current FROM dim_video_all),
dim_video_latest AS (SELECT * EXCLUDE (versions), version = versions AS is_current FROM dim_video_all),
fact_video_stats AS (
  SELECT s.video_id AS video_key, s.category_id AS category_key, d.date_key, s.views, s.likes, s.dislikes,
    s.comment_count, s.trending_date, s.source_file, s.load_timestamp
  FROM staging_videos s JOIN dim_date d ON s.publish_date = d.full_date
)"""

STAR = "WITH " + STAGING_VIDEOS + "," + STAGING_CATEGORIES + DIM_DATE + DIMS

# --------------------------------------------------------------------------
# Loads, staging and dimensions
# --------------------------------------------------------------------------

LOAD_VIDEO_RECORDS = "WITH " + RAW_VIDEOS + "\nSELECT * FROM raw_videos"

LOAD_CATEGORY_DOCUMENTS = ("WITH " + RAW_CATEGORIES +
                           "\nSELECT CAST(doc AS VARCHAR) AS doc, source_file, load_timestamp, doc_index, item_count"
                           " FROM raw_categories")

REJECTED_RECORD_SUMMARY = ("WITH " + TYPED_RECORDS + """
SELECT source_file, load_timestamp, reject_reason AS reason, count(*) AS record_count
FROM typed_records WHERE reject_reason IS NOT NULL GROUP BY ALL""")

CLEAN_STAGING_VIDEOS = "WITH " + STAGING_VIDEOS + "\nSELECT * FROM staging_videos"
FLATTEN_STAGING_CATEGORIES = "WITH " + STAGING_CATEGORIES + "\nSELECT * FROM staging_categories"
BUILD_DIM_DATE = STAR + "\nSELECT * FROM dim_date"
BUILD_DIM_CATEGORY = STAR + "\nSELECT * FROM dim_category"
BUILD_DIM_VIDEO = STAR + "\nSELECT * FROM dim_video"
BUILD_DIM_VIDEO_LATEST = STAR + "\nSELECT * FROM dim_video_latest"
BUILD_FACT_VIDEO_STATS = STAR + "\nSELECT * FROM fact_video_stats"

EXTEND_DIM_DATE = "WITH " + STAGING_VIDEOS + """,
span AS (SELECT min(publish_date) AS lo, max(publish_date) AS hi FROM staging_videos)
SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key, d AS full_date,
  CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, strftime(d, '%b') AS month_name,
  CAST(day(d) AS INTEGER) AS day, CAST(dayofweek(d) AS INTEGER) AS day_of_week, strftime(d, '%a') AS day_name,
  CAST(quarter(d) AS INTEGER) AS quarter, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
  dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span)"""

BUILD_STAR = STAR + """
SELECT 'raw_videos' AS table_name, count(*) AS row_count FROM raw_videos
UNION ALL SELECT 'raw_categories', count(*) FROM raw_categories
UNION ALL SELECT 'staging_videos', count(*) FROM staging_videos
UNION ALL SELECT 'staging_categories', count(*) FROM staging_categories
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_category', count(*) FROM dim_category
UNION ALL SELECT 'dim_video', count(*) FROM dim_video
UNION ALL SELECT 'fact_video_stats', count(*) FROM fact_video_stats"""

TABLE_ROW_TOTALS = STAR + """,
counts AS (
  SELECT 'staging_videos' AS table_name, count(*) AS row_count FROM staging_videos
  UNION ALL SELECT 'staging_categories', count(*) FROM staging_categories
  UNION ALL SELECT 'dim_date', count(*) FROM dim_date
  UNION ALL SELECT 'dim_category', count(*) FROM dim_category
  UNION ALL SELECT 'dim_video', count(*) FROM dim_video
  UNION ALL SELECT 'fact_video_stats', count(*) FROM fact_video_stats
)
SELECT table_name, row_count FROM counts
UNION ALL SELECT 'TOTAL', CAST(sum(row_count) AS BIGINT) FROM counts"""

VALIDATE_CATEGORIES = "WITH " + STAGING_VIDEOS + "," + STAGING_CATEGORIES + """
SELECT v.video_id, v.category_id AS video_category_id, c.category_id AS valid_category_id, c.category_name,
  CASE WHEN c.category_id IS NULL THEN 'INVALID' ELSE 'VALID' END AS validation_status
FROM staging_videos v LEFT JOIN staging_categories c ON v.category_id = c.category_id"""

DUPLICATE_MERGE_KEYS = "WITH " + STAGING_VIDEOS + """
SELECT video_id, trending_date, count(*) AS row_count, count(DISTINCT load_timestamp) AS load_count,
  count(DISTINCT source_file) AS file_count, count(DISTINCT views) AS distinct_views
FROM staging_videos WHERE video_id IS NOT NULL AND trending_date IS NOT NULL
GROUP BY video_id, trending_date HAVING count(*) > 1"""

STAR_JOIN_FANOUT = STAR + """,
f AS (SELECT video_key, count(*) AS fact_rows FROM fact_video_stats WHERE video_key IS NOT NULL GROUP BY 1),
d AS (SELECT video_id AS video_key, count(*) AS dim_rows FROM dim_video GROUP BY 1),
j AS (
  SELECT f.video_key, count(*) AS joined_rows
  FROM fact_video_stats f JOIN dim_video v ON v.video_id = f.video_key
  JOIN dim_category c ON c.category_id = f.category_key GROUP BY 1
)
SELECT f.video_key, f.fact_rows, coalesce(d.dim_rows, 0) AS dim_rows,
  CAST(coalesce(j.joined_rows, 0) AS DECIMAL(38,0)) AS joined_rows
FROM f LEFT JOIN d USING (video_key) LEFT JOIN j USING (video_key)"""

CALENDAR_COVERAGE_CHECK = STAR + """
SELECT s.publish_year, count(*) AS staging_rows, count(d.full_date) AS fact_rows,
  count(*) - count(d.full_date) AS dropped_rows,
  count(DISTINCT CASE WHEN d.full_date IS NULL THEN s.video_id END) AS dropped_videos
FROM staging_videos s LEFT JOIN dim_date d ON s.publish_date = d.full_date
GROUP BY s.publish_year"""

# --------------------------------------------------------------------------
# Reports over the fully joined star
# --------------------------------------------------------------------------

_JOINED = """,
joined AS (
  SELECT f.*, v.title, v.channel_title, v.publish_date, v.video_id, c.category_id, c.category_name
  FROM fact_video_stats f JOIN dim_video v ON v.video_id = f.video_key
  JOIN dim_category c ON c.category_id = f.category_key
)"""

_JOINED_LATEST = """,
joined AS (
  SELECT f.*, v.title, v.channel_title, v.publish_date, v.video_id, c.category_id, c.category_name
  FROM fact_video_stats f JOIN dim_video_latest v ON v.video_id = f.video_key AND v.is_current
  JOIN dim_category_latest c ON c.category_id = f.category_key AND c.is_current
)"""

_TOP_VIDEOS = """
SELECT category_name, title, channel_title, views FROM (
  SELECT *, row_number() OVER (PARTITION BY category_name ORDER BY views DESC NULLS FIRST,
    title ASC NULLS LAST, channel_title ASC NULLS LAST) AS rn FROM joined)
WHERE rn <= 10"""
TOP_VIDEOS_BY_CATEGORY = STAR + _JOINED + _TOP_VIDEOS
TOP_VIDEOS_BY_CATEGORY_LATEST = STAR + _JOINED_LATEST + _TOP_VIDEOS

_DISLIKED = """
SELECT title, channel_title, category_name, dislikes, views,
  CAST(dislikes AS DOUBLE) / CAST(views AS DOUBLE) * 100.0 AS dislike_percentage
FROM joined WHERE dislikes IS NOT NULL
ORDER BY dislikes DESC, title ASC NULLS LAST, channel_title ASC NULLS LAST, category_name ASC NULLS LAST,
  views ASC NULLS LAST
LIMIT 5"""
MOST_DISLIKED_VIDEOS = STAR + _JOINED + _DISLIKED
MOST_DISLIKED_VIDEOS_LATEST = STAR + _JOINED_LATEST + _DISLIKED

CATEGORY_LIKES = STAR + """
SELECT c.category_name, avg(CAST(f.likes AS DOUBLE)) AS avg_likes, min(f.likes) AS min_likes,
  max(f.likes) AS max_likes, count(DISTINCT f.video_key) AS video_count
FROM fact_video_stats f JOIN dim_category c ON c.category_id = f.category_key
WHERE c.category_name = 'Autos & Vehicles'
GROUP BY c.category_name"""

TOP_CATEGORIES_2014_2018 = STAR + """,
in_range AS (
  SELECT f.*, d.year FROM fact_video_stats f JOIN dim_date d ON d.date_key = f.date_key
  WHERE d.year BETWEEN 2014 AND 2018
),
totals AS (
  SELECT c.category_id, c.category_name, CAST(sum(r.likes) AS DECIMAL(38,0)) AS total_likes
  FROM in_range r JOIN dim_category c ON c.category_id = r.category_key
  JOIN dim_video v ON v.video_id = r.video_key
  GROUP BY c.category_id, c.category_name
),
winners AS (
  SELECT * FROM totals
  ORDER BY total_likes DESC NULLS FIRST, category_id ASC NULLS LAST, category_name ASC NULLS LAST LIMIT 3
)
SELECT w.category_name, w.total_likes, count(DISTINCT v.video_id) AS unique_video_count,
  min(r.year) AS min_year, max(r.year) AS max_year
FROM winners w JOIN in_range r ON r.category_key = w.category_id
JOIN dim_video v ON v.video_id = r.video_key
GROUP BY w.category_name, w.total_likes
ORDER BY w.total_likes DESC NULLS FIRST"""

TOP_CATEGORIES_LATEST = STAR + """,
in_range AS (
  SELECT f.*, d.year, c.category_id, c.category_name FROM fact_video_stats f
  JOIN dim_date d ON d.date_key = f.date_key
  JOIN dim_video_latest v ON v.video_id = f.video_key AND v.is_current
  JOIN dim_category_latest c ON c.category_id = f.category_key AND c.is_current
  WHERE d.year BETWEEN 2014 AND 2018
)
SELECT category_name, CAST(sum(likes) AS DECIMAL(38,0)) AS total_likes,
  count(DISTINCT video_key) AS unique_video_count, min(year) AS min_year, max(year) AS max_year
FROM in_range GROUP BY category_id, category_name
ORDER BY total_likes DESC NULLS FIRST, category_id ASC NULLS LAST LIMIT 3"""

VIDEO_COUNTS_BY_SOURCE = STAR + """
SELECT source_file, CAST(load_timestamp AS DATE) AS load_date, count(DISTINCT video_key) AS video_count
FROM fact_video_stats GROUP BY 1, 2 ORDER BY load_date, source_file"""

_DAILY = """
SELECT publish_date AS day, category_name, count(DISTINCT video_id) AS video_count,
  CAST(sum(views) AS DECIMAL(38,0)) AS total_views, CAST(sum(likes) AS DECIMAL(38,0)) AS total_likes,
  CAST(sum(dislikes) AS DECIMAL(38,0)) AS total_dislikes,
  CAST(sum(comment_count) AS DECIMAL(38,0)) AS total_comments,
  avg(CAST(views AS DOUBLE)) AS avg_views, avg(CAST(likes AS DOUBLE)) AS avg_likes,
  avg(CAST(dislikes AS DOUBLE)) AS avg_dislikes
FROM joined GROUP BY publish_date, category_name"""
DAILY_VIDEO_METRICS = STAR + _JOINED + _DAILY
DAILY_VIDEO_METRICS_LATEST = STAR + _JOINED_LATEST + _DAILY

CATEGORY_METRICS = STAR + """
SELECT category_id, category_name, count(*) AS video_count, min(load_timestamp) AS first_loaded,
  max(load_timestamp) AS last_loaded
FROM dim_category GROUP BY category_id, category_name"""

# --------------------------------------------------------------------------
# Checks
# --------------------------------------------------------------------------

NULL_KEY_CHECK = STAR + """
SELECT 'NULL_KEY_CHECK' AS check_name, CASE WHEN n > 0 THEN 'FAILED' ELSE 'PASSED' END AS status,
  n AS failed_count, CASE WHEN n > 0 THEN 'Found records with null keys' END AS message
FROM (SELECT count(*) AS n FROM fact_video_stats WHERE video_key IS NULL OR category_key IS NULL)"""

_ORPHANS = """,
orphans AS (
  SELECT f.* FROM fact_video_stats f
  WHERE f.category_key IS NULL
     OR NOT EXISTS (SELECT 1 FROM dim_category c WHERE c.category_id = f.category_key)
)"""

MISSING_CATEGORY_CHECK = STAR + _ORPHANS + """
SELECT 'MISSING_CATEGORY_CHECK' AS check_name, CASE WHEN n > 0 THEN 'FAILED' ELSE 'PASSED' END AS status,
  n AS failed_count, CASE WHEN n > 0 THEN 'Found videos without valid categories' END AS message
FROM (SELECT count(*) AS n FROM orphans)"""

ORPHAN_FACTS = STAR + _ORPHANS + """
SELECT category_key, count(*) AS fact_count, count(DISTINCT video_key) AS video_count
FROM orphans GROUP BY category_key"""

# --------------------------------------------------------------------------
# Step log
# --------------------------------------------------------------------------

STEP_OUTCOME_SUMMARY = """
SELECT pipeline_name, step_name, status, count(*) AS step_count,
  CAST(sum(records_processed) AS BIGINT) AS records_total,
  timezone('UTC', min(start_time)) AS first_start, timezone('UTC', max(start_time)) AS last_start,
  count(error_message) AS error_count
FROM step_log GROUP BY pipeline_name, step_name, status"""

DAILY_CHECK_OUTCOMES = """
SELECT CAST(timezone('UTC', start_time) AS DATE) AS day, step_name, count(*) AS runs,
  count(*) FILTER (WHERE status = 'FAILED') AS failed_runs,
  CAST(coalesce(sum(records_processed) FILTER (WHERE status = 'FAILED'), 0) AS BIGINT) AS failed_records
FROM step_log WHERE step_name IN ('NULL_KEY_CHECK', 'MISSING_CATEGORY_CHECK')
GROUP BY 1, 2"""

RECENT_RUN_STEPS = """
SELECT pipeline_run_id, pipeline_name, step_name, status, records_processed, error_message,
  timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time, duration_seconds
FROM step_log ORDER BY start_time DESC, pipeline_run_id DESC LIMIT 100"""

LIST_LANDED_FILES = """
SELECT path, max(size_bytes) AS size_bytes, timezone('UTC', landed_at) AS landed_at,
  CASE WHEN ends_with(path, 'videos.csv.gz') THEN 'videos' ELSE 'categories' END AS kind
FROM landed_files
WHERE ends_with(path, 'videos.csv.gz') OR ends_with(path, '_category_id.json.gz')
GROUP BY path, landed_at"""

# --------------------------------------------------------------------------
# One merge batch at t0 = 2019-07-01 00:00 UTC
# --------------------------------------------------------------------------

_T0 = "TIMESTAMP '2019-07-01 00:00:00'"
_VIDEO_COLS = ", ".join(STAGING_VIDEO_COLUMNS)
_CAT_COLS = "category_id, category_name, assignable, etag, source_file, load_timestamp"


def _cols(prefix: str, cols: str) -> str:
    return ", ".join(f"{prefix}.{c.strip()}" for c in cols.split(","))


_VIDEO_SPLIT = f""",
before AS (SELECT * FROM staging_videos WHERE load_timestamp <= {_T0}),
later AS (SELECT * FROM staging_videos WHERE load_timestamp > {_T0}),
batch AS (
  SELECT {_VIDEO_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, trending_date ORDER BY load_timestamp DESC,
      {_rest(("video_id", "trending_date", "load_timestamp"))}) AS rn
    FROM later WHERE video_id IS NOT NULL AND trending_date IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT {_VIDEO_COLS} FROM later WHERE video_id IS NULL OR trending_date IS NULL
),
merged AS (
  SELECT {_cols('b', _VIDEO_COLS)} FROM before t JOIN batch b
    ON t.video_id = b.video_id AND t.trending_date = b.trending_date
  UNION ALL SELECT {_cols('t', _VIDEO_COLS)} FROM before t ANTI JOIN batch b
    ON t.video_id = b.video_id AND t.trending_date = b.trending_date
  UNION ALL SELECT {_cols('b', _VIDEO_COLS)} FROM batch b ANTI JOIN before t
    ON t.video_id = b.video_id AND t.trending_date = b.trending_date
),
changes AS (
  SELECT n.*, CASE WHEN n.video_id IS NOT NULL AND n.trending_date IS NOT NULL AND EXISTS (
      SELECT 1 FROM before t WHERE t.video_id = n.video_id AND t.trending_date = n.trending_date)
    THEN 'UPDATE' ELSE 'INSERT' END AS change_type
  FROM (SELECT * FROM merged EXCEPT ALL SELECT * FROM before) n
)"""

LATEST_VIDEO_SNAPSHOTS = "WITH " + STAGING_VIDEOS + f"""
SELECT {_VIDEO_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id, trending_date ORDER BY load_timestamp DESC,
    {_rest(("video_id", "trending_date", "load_timestamp"))}) AS rn
  FROM staging_videos WHERE video_id IS NOT NULL AND trending_date IS NOT NULL) WHERE rn = 1
UNION ALL SELECT {_VIDEO_COLS} FROM staging_videos WHERE video_id IS NULL OR trending_date IS NULL"""

UPSERT_STAGING_VIDEOS = "WITH " + STAGING_VIDEOS + _VIDEO_SPLIT + "\nSELECT * FROM merged"

STAGING_VIDEO_CHANGES = "WITH " + STAGING_VIDEOS + _VIDEO_SPLIT + """
SELECT video_id, trending_date, title, category_id, publish_date, views, likes, dislikes, comment_count,
  description, source_file, load_timestamp, change_type FROM changes"""

_CATEGORY_SPLIT = f""",
before AS (SELECT * FROM staging_categories WHERE load_timestamp <= {_T0}),
later AS (SELECT * FROM staging_categories WHERE load_timestamp > {_T0}),
batch AS (
  SELECT {_CAT_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY load_timestamp DESC,
      category_name ASC NULLS LAST, assignable ASC NULLS LAST, etag ASC NULLS LAST,
      source_file ASC NULLS LAST) AS rn
    FROM later WHERE category_id IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT {_CAT_COLS} FROM later WHERE category_id IS NULL
),
merged AS (
  SELECT {_cols('b', _CAT_COLS)} FROM before t JOIN batch b ON t.category_id = b.category_id
  UNION ALL SELECT {_cols('t', _CAT_COLS)} FROM before t ANTI JOIN batch b ON t.category_id = b.category_id
  UNION ALL SELECT {_cols('b', _CAT_COLS)} FROM batch b ANTI JOIN before t ON t.category_id = b.category_id
)"""

UPSERT_STAGING_CATEGORIES = "WITH " + STAGING_CATEGORIES + _CATEGORY_SPLIT + "\nSELECT * FROM merged"

STAGING_CATEGORY_CHANGES = "WITH " + STAGING_CATEGORIES + _CATEGORY_SPLIT + """
SELECT n.*, CASE WHEN n.category_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM before t WHERE t.category_id = n.category_id) THEN 'UPDATE' ELSE 'INSERT' END AS change_type
FROM (SELECT * FROM merged EXCEPT ALL SELECT * FROM before) n"""

_DIM_VIDEO_ATTRS = ("video_id, title, channel_title, category_id, publish_date, publish_year, publish_month, "
                    "publish_day, tags, thumbnail_link, comments_disabled, ratings_disabled, "
                    "video_error_or_removed, description, source_file, load_timestamp")


def _scd2_video(null_safe: bool) -> str:
    tracked = ["title", "channel_title", "category_id", "description"]
    if null_safe:
        diff = " OR ".join(f"b.{c} IS DISTINCT FROM c.{c}" for c in tracked)
    else:
        diff = " OR ".join(f"coalesce(b.{c} <> c.{c}, FALSE)" for c in tracked)
    return "WITH " + STAGING_VIDEOS + f""",
start AS (
  SELECT video_id AS video_key, {_DIM_VIDEO_ATTRS},
    CAST(row_number() OVER (PARTITION BY video_id ORDER BY load_timestamp ASC NULLS LAST,
      {_TRENDING_DAY} ASC NULLS LAST, {_rest(("video_id", "load_timestamp"))}) AS INTEGER) AS version,
    count(*) OVER (PARTITION BY video_id) AS n
  FROM staging_videos WHERE load_timestamp <= {_T0}
),
start_dim AS (SELECT * EXCLUDE (n), version = n AS is_current FROM start),
later AS (SELECT * FROM staging_videos WHERE load_timestamp > {_T0}),
batch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY load_timestamp DESC,
      {_TRENDING_DAY} DESC NULLS LAST, {_rest(("video_id", "load_timestamp"))}) AS rn
    FROM later WHERE video_id IS NOT NULL) WHERE rn = 1
),
cur AS (SELECT * FROM start_dim WHERE is_current),
top AS (SELECT video_id, max(version) AS top FROM start_dim GROUP BY video_id),
changed AS (SELECT b.* FROM batch b JOIN cur c ON b.video_id = c.video_id WHERE {diff}),
new_ids AS (SELECT b.* FROM batch b ANTI JOIN cur c ON b.video_id = c.video_id),
out AS (
  SELECT video_key, {_DIM_VIDEO_ATTRS}, version,
    CASE WHEN is_current AND video_id IN (SELECT video_id FROM changed) THEN FALSE ELSE is_current END AS is_current
  FROM start_dim
  UNION ALL SELECT c.video_id, {_cols('c', _DIM_VIDEO_ATTRS)}, CAST(t.top + 1 AS INTEGER), TRUE
  FROM changed c JOIN top t ON t.video_id = c.video_id
  UNION ALL SELECT video_id, {_DIM_VIDEO_ATTRS}, 1, TRUE FROM new_ids
  UNION ALL SELECT video_id, {_DIM_VIDEO_ATTRS}, 1, TRUE FROM later WHERE video_id IS NULL
)
SELECT video_key, video_id, title, channel_title, category_id, publish_date, tags, description, source_file,
  load_timestamp, version, is_current FROM out"""


SCD2_DIM_VIDEO = _scd2_video(False)
SCD2_DIM_VIDEO_NULL_SAFE = _scd2_video(True)

SCD2_DIM_CATEGORY = "WITH " + STAGING_CATEGORIES + f""",
start AS (
  SELECT category_id AS category_key, {_CAT_COLS},
    CAST(row_number() OVER (PARTITION BY category_id ORDER BY load_timestamp ASC NULLS LAST,
      category_name ASC NULLS LAST, assignable ASC NULLS LAST, etag ASC NULLS LAST,
      source_file ASC NULLS LAST) AS INTEGER) AS version,
    count(*) OVER (PARTITION BY category_id) AS n
  FROM staging_categories WHERE load_timestamp <= {_T0}
),
start_dim AS (SELECT * EXCLUDE (n), version = n AS is_current FROM start),
later AS (SELECT * FROM staging_categories WHERE load_timestamp > {_T0}),
batch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY load_timestamp DESC,
      category_name ASC NULLS LAST, assignable ASC NULLS LAST, etag ASC NULLS LAST,
      source_file ASC NULLS LAST) AS rn
    FROM later WHERE category_id IS NOT NULL) WHERE rn = 1
),
cur AS (SELECT * FROM start_dim WHERE is_current),
top AS (SELECT category_id, max(version) AS top FROM start_dim GROUP BY category_id),
changed AS (
  SELECT b.* FROM batch b JOIN cur c ON b.category_id = c.category_id
  WHERE coalesce(b.category_name <> c.category_name, FALSE) OR coalesce(b.assignable <> c.assignable, FALSE)
     OR coalesce(b.etag <> c.etag, FALSE)
),
new_ids AS (SELECT b.* FROM batch b ANTI JOIN cur c ON b.category_id = c.category_id)
SELECT category_key, {_CAT_COLS}, version,
  CASE WHEN is_current AND category_id IN (SELECT category_id FROM changed) THEN FALSE ELSE is_current END
    AS is_current
FROM start_dim
UNION ALL SELECT c.category_id, {_cols('c', _CAT_COLS)}, CAST(t.top + 1 AS INTEGER), TRUE
FROM changed c JOIN top t ON t.category_id = c.category_id
UNION ALL SELECT category_id, {_CAT_COLS}, 1, TRUE FROM new_ids
UNION ALL SELECT category_id, {_CAT_COLS}, 1, TRUE FROM later WHERE category_id IS NULL"""

_FACT_MERGE = "WITH " + STAGING_VIDEOS + _VIDEO_SPLIT + f""",
cal_start AS (SELECT min(publish_date) AS d0 FROM before),
cal AS (
  SELECT d AS full_date, CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key
  FROM (SELECT CAST(unnest(generate_series(d0, d0 + INTERVAL 999 DAY, INTERVAL 1 DAY)) AS DATE) AS d FROM cal_start)
  WHERE d <= current_date
),
target AS (
  SELECT s.video_id AS video_key, s.category_id AS category_key, c.date_key, s.views, s.likes, s.dislikes,
    s.comment_count, s.trending_date, s.source_file, s.load_timestamp
  FROM before s JOIN cal c ON c.full_date = s.publish_date
),
latest_changes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, trending_date ORDER BY load_timestamp DESC,
      {_rest(("video_id", "trending_date", "load_timestamp"))}) AS rn
    FROM changes WHERE video_id IS NOT NULL AND trending_date IS NOT NULL) WHERE rn = 1
  UNION ALL SELECT * EXCLUDE (change_type), NULL FROM changes WHERE video_id IS NULL OR trending_date IS NULL
),
fb AS (
  SELECT s.video_id AS video_key, s.category_id AS category_key, c.date_key, s.views, s.likes, s.dislikes,
    s.comment_count, s.trending_date, s.source_file, s.load_timestamp
  FROM latest_changes s JOIN cal c ON c.full_date = s.publish_date
)"""

UPSERT_FACT_VIDEO_STATS = _FACT_MERGE + """
SELECT t.video_key, t.category_key, t.date_key, b.views, b.likes, b.dislikes, b.comment_count, t.trending_date,
  b.source_file, b.load_timestamp
FROM target t JOIN fb b ON t.video_key = b.video_key AND t.trending_date = b.trending_date
UNION ALL SELECT t.* FROM target t ANTI JOIN fb b ON t.video_key = b.video_key AND t.trending_date = b.trending_date
UNION ALL SELECT b.* FROM fb b ANTI JOIN target t ON t.video_key = b.video_key AND t.trending_date = b.trending_date"""

# --------------------------------------------------------------------------
# Landing area, scheduled loads, change reading, refresh
# --------------------------------------------------------------------------

_LANDINGS = """
landings AS (
  SELECT path, timezone('UTC', landed_at) AS landed_at, max(size_bytes) AS size_bytes,
    CASE WHEN ends_with(path, 'videos.csv.gz') THEN 'videos' ELSE 'categories' END AS kind
  FROM landed_files
  WHERE ends_with(path, 'videos.csv.gz') OR ends_with(path, '_category_id.json.gz')
  GROUP BY path, landed_at
)"""

_OUTCOMES = """,
video_outcomes AS (
  SELECT source_file, load_timestamp, count(*) AS landed_records,
    count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
    count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
    count(DISTINCT CASE WHEN reject_reason IS NULL THEN video_id END) AS distinct_videos
  FROM typed_records GROUP BY source_file, load_timestamp
),
doc_outcomes AS (
  SELECT source_file, load_timestamp, sum(accepted) AS accepted, sum(rejected) AS rejected FROM (
    SELECT source_file, load_timestamp, count(*) AS accepted, 0 AS rejected FROM raw_categories GROUP BY 1, 2
    UNION ALL
    SELECT source_file, load_timestamp, 0, count(*) FROM cat_files WHERE NOT json_valid(raw_json) GROUP BY 1, 2
  ) GROUP BY 1, 2
)"""

FILE_MANIFEST = "WITH " + TYPED_RECORDS + "," + RAW_CATEGORIES + "," + _LANDINGS + _OUTCOMES + """,
outcomes AS (
  SELECT source_file, load_timestamp, accepted, rejected FROM video_outcomes
  UNION ALL SELECT source_file, load_timestamp, accepted, rejected FROM doc_outcomes
)
SELECT l.path AS file_name, l.size_bytes AS file_size, CAST(coalesce(o.accepted, 0) AS BIGINT) AS row_count,
  CAST(coalesce(o.rejected, 0) AS BIGINT) AS rejected_count, l.landed_at AS load_timestamp,
  CASE WHEN coalesce(o.rejected, 0) = 0 THEN 'LOADED' WHEN coalesce(o.accepted, 0) = 0 THEN 'LOAD_FAILED'
    ELSE 'PARTIALLY_LOADED' END AS status
FROM landings l LEFT JOIN outcomes o ON o.source_file = l.path AND o.load_timestamp = l.landed_at"""

SOURCE_RECONCILIATION = STAR + _OUTCOMES.replace("doc_outcomes AS", "unused_doc_outcomes AS") + """
SELECT v.source_file, v.load_timestamp, v.landed_records, v.accepted, v.rejected,
  (SELECT count(*) FROM staging_videos s WHERE s.source_file = v.source_file
     AND s.load_timestamp = v.load_timestamp) AS staging_rows,
  (SELECT count(*) FROM fact_video_stats f WHERE f.source_file = v.source_file
     AND f.load_timestamp = v.load_timestamp) AS fact_rows,
  v.distinct_videos
FROM video_outcomes v"""

LOAD_DIRECTORY = ("WITH " + TYPED_RECORDS.replace("ends_with(source_file, 'videos.csv.gz')",
                                                  "ends_with(source_file, '.csv')")
                  + "," + RAW_CATEGORIES.replace("ends_with(source_file, '_category_id.json.gz')",
                                                 "ends_with(source_file, '.json')") + """
SELECT video_id, trending_date, title, category_id, views, regexp_extract(source_file, '[^/]+$', 0) AS file_base,
  'csv' AS kind, load_timestamp
FROM typed_records WHERE reject_reason IS NULL
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, regexp_extract(source_file, '[^/]+$', 0), 'json', load_timestamp
FROM raw_categories""")

LOAD_NEW_FILES_ONCE = "WITH " + _LANDINGS + """,
first_landing AS (SELECT path, min(landed_at) AS landed_at FROM landings GROUP BY path),
counts AS (
  SELECT source_file, timezone('UTC', load_timestamp) AS load_timestamp, count(*) AS n FROM trending_rows GROUP BY 1, 2
  UNION ALL
  SELECT source_file, timezone('UTC', load_timestamp), count(*) FROM category_docs GROUP BY 1, 2
)
SELECT f.path, f.landed_at,
  TIMESTAMP '2018-01-01 00:00:00' + to_seconds(CAST(greatest(ceil(epoch(f.landed_at - TIMESTAMP '2018-01-01 00:00:00')
    / 21600.0), 0) * 21600 AS BIGINT)) AS run_time,
  CAST(coalesce(sum(c.n), 0) AS BIGINT) AS record_count
FROM first_landing f LEFT JOIN counts c ON c.source_file = f.path AND c.load_timestamp = f.landed_at
GROUP BY f.path, f.landed_at"""

APPENDED_RAW_ROWS = "WITH " + RAW_VIDEOS + """
SELECT * FROM raw_videos
WHERE load_timestamp > TIMESTAMP '2019-07-01 00:00:00'
  AND load_timestamp <= (SELECT max(load_timestamp) FROM raw_videos)"""

REFRESH_STAR_BATCHES = "WITH " + STAGING_VIDEOS + f""",
batched AS (SELECT *, time_bucket(INTERVAL 6 HOUR, load_timestamp) AS b FROM staging_videos),
per_batch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, trending_date, b ORDER BY load_timestamp DESC,
      {_rest(("video_id", "trending_date", "load_timestamp"))}) AS rn
    FROM batched WHERE video_id IS NOT NULL AND trending_date IS NOT NULL) WHERE rn = 1
),
used AS (SELECT * FROM per_batch WHERE publish_date IS NOT NULL),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, trending_date ORDER BY b) AS k FROM used)
  WHERE k = 1
),
lasts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, trending_date ORDER BY b DESC) AS k FROM used)
  WHERE k = 1
)
SELECT f.video_id AS video_key, f.category_id AS category_key,
  CAST(strftime(f.publish_date, '%Y%m%d') AS BIGINT) AS date_key,
  l.views, l.likes, l.dislikes, l.comment_count, f.trending_date, l.source_file, l.load_timestamp
FROM firsts f JOIN lasts l ON l.video_id = f.video_id AND l.trending_date = f.trending_date
UNION ALL
SELECT video_id, category_id, CAST(strftime(publish_date, '%Y%m%d') AS BIGINT), views, likes, dislikes,
  comment_count, trending_date, source_file, load_timestamp
FROM staging_videos WHERE (video_id IS NULL OR trending_date IS NULL) AND publish_date IS NOT NULL"""

RUN_QUALITY_CHECKS = STAR + _ORPHANS + """,
n1 AS (SELECT count(*) AS n FROM fact_video_stats WHERE video_key IS NULL OR category_key IS NULL),
n2 AS (SELECT count(*) AS n FROM orphans)
SELECT 1 AS seq, 'DATA_QUALITY' AS pipeline_name, 'START_CHECKS' AS step_name, 'RUNNING' AS status,
  0 AS records_processed, NULL AS error_message
UNION ALL SELECT 2, 'DATA_QUALITY', 'NULL_KEY_CHECK', CASE WHEN n > 0 THEN 'FAILED' ELSE 'PASSED' END, n,
  CASE WHEN n > 0 THEN 'Found records with null keys' END FROM n1
UNION ALL SELECT 3, 'DATA_QUALITY', 'MISSING_CATEGORY_CHECK', CASE WHEN n > 0 THEN 'FAILED' ELSE 'PASSED' END, n,
  CASE WHEN n > 0 THEN 'Found videos without valid categories' END FROM n2
UNION ALL SELECT 4, 'DATA_QUALITY', 'COMPLETE', 'SUCCESS', 0, NULL"""

REFRESH_STORED_REPORTS = CATEGORY_METRICS

_FIRST_LANDINGS = """
first_landing AS (
  SELECT path, min(timezone('UTC', landed_at)) AS landed_at FROM landed_files WHERE ends_with(path, '{suffix}')
  GROUP BY path
)"""

STREAM_VIDEO_FILES = "WITH " + RAW_VIDEOS + "," + _FIRST_LANDINGS.format(suffix="videos.csv.gz") + """
SELECT r.* FROM raw_videos r JOIN first_landing f ON f.path = r.source_file AND f.landed_at = r.load_timestamp"""

STREAM_CATEGORY_FILES = "WITH " + RAW_CATEGORIES + "," + _FIRST_LANDINGS.format(suffix="_category_id.json.gz") + """
SELECT CAST(r.doc AS VARCHAR) AS doc, r.source_file, r.load_timestamp, r.doc_index, r.item_count
FROM raw_categories r JOIN first_landing f ON f.path = r.source_file AND f.landed_at = r.load_timestamp"""

STREAM_REFRESH_STAR = REFRESH_STAR_BATCHES

# --------------------------------------------------------------------------
# Statements composed from the ones above
# --------------------------------------------------------------------------

WRITE_FACT_CLUSTERED = BUILD_FACT_VIDEO_STATS


def _integrity(dimension: str, statement: str, id_col: str) -> str:
    return f"""
SELECT '{dimension}' AS dimension, rule, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS violations FROM (
  SELECT unnest(['no_current', 'many_current', 'duplicate_version', 'version_gap']) AS rule,
    unnest([cur = 0, cur > 1, dv < n, NOT (lo = 1 AND hi = n AND dv = n)]) AS bad
  FROM (SELECT {id_col}, count(*) FILTER (WHERE is_current) AS cur, count(*) AS n,
          count(DISTINCT version) AS dv, min(version) AS lo, max(version) AS hi
        FROM ({statement}) WHERE {id_col} IS NOT NULL GROUP BY {id_col})
) GROUP BY rule"""


SCD2_INTEGRITY_CHECK = (_integrity("dim_video", SCD2_DIM_VIDEO, "video_id") + "\nUNION ALL"
                        + _integrity("dim_category", SCD2_DIM_CATEGORY, "category_id"))

CHECK_REPORT_INVARIANTS = f"""
WITH top AS ({TOP_VIDEOS_BY_CATEGORY}), dis AS ({MOST_DISLIKED_VIDEOS}), likes AS ({CATEGORY_LIKES}),
cats AS ({TOP_CATEGORIES_2014_2018}), src AS ({VIDEO_COUNTS_BY_SOURCE})
SELECT 'top_videos_not_empty' AS rule, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM top
UNION ALL SELECT 'top_videos_max_10', CAST(count(*) AS BIGINT) FROM (
  SELECT category_name FROM top GROUP BY category_name HAVING count(*) > 10)
UNION ALL SELECT 'disliked_exactly_5', CAST(CASE WHEN count(*) <> 5 THEN 1 ELSE 0 END AS BIGINT) FROM dis
UNION ALL SELECT 'disliked_percentage', CAST(count(*) FILTER (WHERE NOT (
  (dislike_percentage IS NULL AND CAST(dislikes AS DOUBLE) / CAST(views AS DOUBLE) * 100 IS NULL)
  OR coalesce(abs(dislike_percentage - CAST(dislikes AS DOUBLE) / CAST(views AS DOUBLE) * 100) <= 0.001, FALSE)))
  AS BIGINT) FROM dis
UNION ALL SELECT 'auto_likes_name', CAST(count(*) FILTER (WHERE category_name IS DISTINCT FROM 'Autos & Vehicles')
  AS BIGINT) FROM likes
UNION ALL SELECT 'auto_likes_order', CAST(count(*) FILTER (WHERE NOT coalesce(min_likes <= avg_likes
  AND avg_likes <= max_likes, FALSE)) AS BIGINT) FROM likes
UNION ALL SELECT 'top_categories_max_3', CAST(CASE WHEN count(*) > 3 THEN 1 ELSE 0 END AS BIGINT) FROM cats
UNION ALL SELECT 'top_categories_years', CAST(count(*) FILTER (WHERE coalesce(min_year < 2014 OR max_year > 2018,
  FALSE)) AS BIGINT) FROM cats
UNION ALL SELECT 'source_counts_not_empty', CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) FROM src
UNION ALL SELECT 'source_counts_positive', CAST(count(*) FILTER (WHERE video_count <= 0) AS BIGINT) FROM src"""


def _performance(by: str, joins: str) -> str:
    return STAR + f"""
SELECT {by}, count(DISTINCT f.video_key) AS video_count, count(*) AS snapshot_count,
  CAST(sum(f.views) AS DECIMAL(38,0)) AS total_views, CAST(sum(f.likes) AS DECIMAL(38,0)) AS total_likes,
  CAST(sum(f.dislikes) AS DECIMAL(38,0)) AS total_dislikes,
  CAST(sum(f.comment_count) AS DECIMAL(38,0)) AS total_comments, avg(CAST(f.views AS DOUBLE)) AS avg_views,
  CAST(sum(f.likes) AS DOUBLE) / CAST(nullif(sum(f.likes) + sum(f.dislikes), 0) AS DOUBLE) AS like_ratio,
  max(f.views) AS peak_views
FROM fact_video_stats f {joins} GROUP BY {by}"""


CHANNEL_PERFORMANCE = _performance(
    "v.channel_title", "JOIN dim_video_latest v ON v.video_id = f.video_key AND v.is_current")
CATEGORY_PERFORMANCE = _performance(
    "c.category_name", "JOIN dim_category_latest c ON c.category_id = f.category_key AND c.is_current")

_VIEWS = [("TOP_VIDEOS_BY_CATEGORY", TOP_VIDEOS_BY_CATEGORY), ("MOST_DISLIKED_VIDEOS", MOST_DISLIKED_VIDEOS),
          ("AUTO_CATEGORY_LIKES", CATEGORY_LIKES), ("TOP_CATEGORIES_VIDEOS_2014_2018", TOP_CATEGORIES_2014_2018),
          ("VIDEO_COUNTS_BY_SOURCE", VIDEO_COUNTS_BY_SOURCE), ("DAILY_VIDEO_METRICS", DAILY_VIDEO_METRICS),
          ("CATEGORY_METRICS", CATEGORY_METRICS)]

PUBLISH_ENVIRONMENT_VIEWS = "\nUNION ALL\n".join(
    f"SELECT 'DEV' AS env, '{name}' AS view_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in _VIEWS)

DEPLOY_ENVIRONMENT = (f"SELECT 'DEV' AS env, table_name AS object_name, 'TABLE' AS object_type, "
                      f"CAST(row_count AS BIGINT) AS row_count FROM ({BUILD_STAR})\nUNION ALL\n"
                      + "\nUNION ALL\n".join(
                          f"SELECT 'DEV', '{name}', 'VIEW', CAST(count(*) AS BIGINT) FROM ({sql})" for name, sql in _VIEWS))

TRENDING_STREAKS = "WITH " + STAGING_VIDEOS + f""",
days AS (
  SELECT video_id, split_part(source_file, '/', 1) AS region, CAST({_TRENDING_DAY} AS DATE) AS day,
    max(views) AS views
  FROM staging_videos WHERE video_id IS NOT NULL AND ({_TRENDING_DAY}) IS NOT NULL
  GROUP BY 1, 2, 3
),
islands AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY video_id, region ORDER BY day) AS INTEGER) AS island
  FROM days
)
SELECT video_id, region, min(day) AS streak_start, max(day) AS streak_end, count(*) AS days,
  max(views) AS peak_views
FROM islands GROUP BY video_id, region, island"""


REJECTED_CATEGORY_FILES = """
SELECT source_file, timezone('UTC', load_timestamp) AS load_timestamp,
  CASE WHEN trim(raw_json, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty' ELSE 'malformed' END AS reason, raw_json
FROM category_docs WHERE ends_with(source_file, '_category_id.json.gz') AND NOT json_valid(raw_json)"""

STORED_DAILY_VIDEO_METRICS = DAILY_VIDEO_METRICS

MERGE_FACT_PARTITIONS = _FACT_MERGE + """,
parts AS (
  SELECT date_key // 100 AS month, 1 AS was, CASE WHEN EXISTS (SELECT 1 FROM fb b WHERE b.video_key = t.video_key
    AND b.trending_date = t.trending_date) THEN 1 ELSE 0 END AS updated, 0 AS inserted FROM target t
  UNION ALL SELECT b.date_key // 100, 0, 0, 1 FROM fb b ANTI JOIN target t
    ON t.video_key = b.video_key AND t.trending_date = b.trending_date
)
SELECT CAST(month AS INTEGER) AS month, CAST(sum(was) AS BIGINT) AS rows_before, CAST(sum(updated) AS BIGINT) AS updated,
  CAST(sum(inserted) AS BIGINT) AS inserted, CAST(sum(was + inserted) AS BIGINT) AS rows_after
FROM parts GROUP BY month"""

REFRESH_RUN_HISTORY = """
WITH placed AS (
  SELECT *, max(CASE WHEN step_name = 'MONITOR_NEW_FILES' AND status = 'RUNNING' THEN pipeline_run_id END)
    OVER (ORDER BY pipeline_run_id) AS run_id
  FROM step_log
)
SELECT run_id, timezone('UTC', arg_min(start_time, pipeline_run_id)) AS started, count(*) AS step_count,
  CAST(sum(records_processed) FILTER (WHERE step_name = 'PROCESS_NEW_VIDEOS') AS BIGINT) AS videos_merged,
  count(*) FILTER (WHERE step_name IN ('NULL_KEY_CHECK', 'MISSING_CATEGORY_CHECK') AND status = 'FAILED') AS failed_checks,
  last(step_name ORDER BY pipeline_run_id) AS last_step, last(status ORDER BY pipeline_run_id) AS last_status,
  last(error_message ORDER BY pipeline_run_id) AS last_message,
  coalesce(bool_or(pipeline_name = 'DATA_QUALITY' AND step_name = 'COMPLETE' AND status = 'SUCCESS'), FALSE) AS completed
FROM placed WHERE run_id IS NOT NULL GROUP BY run_id"""

VIDEO_VIEW_GROWTH = f"""WITH snapshots AS ({LATEST_VIDEO_SNAPSHOTS}),
days AS (
  SELECT video_id, CAST({_TRENDING_DAY} AS DATE) AS trending_day, views, likes FROM snapshots
  WHERE video_id IS NOT NULL AND ({_TRENDING_DAY}) IS NOT NULL
)
SELECT video_id, trending_day, lag(trending_day) OVER w AS previous_day,
  CAST(trending_day - lag(trending_day) OVER w AS INTEGER) AS days_between, views,
  CAST(views - lag(views) OVER w AS DECIMAL(38,0)) AS views_gained, CAST(likes - lag(likes) OVER w AS DECIMAL(38,0)) AS likes_gained
FROM days WINDOW w AS (PARTITION BY video_id ORDER BY trending_day)"""

CATEGORY_TOTALS_AS_OF = f"""WITH snapshots AS ({LATEST_VIDEO_SNAPSHOTS}),
categories AS ({FLATTEN_STAGING_CATEGORIES}),
names AS (SELECT category_id, load_timestamp, min(category_name) AS category_name FROM categories GROUP BY ALL)
SELECT s.category_id, n.category_name, count(*) AS snapshot_count, count(DISTINCT s.video_id) AS video_count,
  CAST(sum(s.views) AS DECIMAL(38,0)) AS total_views, CAST(sum(s.likes) AS DECIMAL(38,0)) AS total_likes,
  min(s.load_timestamp) AS first_loaded, max(s.load_timestamp) AS last_loaded
FROM snapshots s ASOF LEFT JOIN names n ON s.category_id = n.category_id AND s.load_timestamp >= n.load_timestamp
GROUP BY s.category_id, n.category_name"""

TAG_REACH = "WITH " + STAGING_VIDEOS + """,
parts AS (
  SELECT *, unnest(string_split(tags, '|')) AS part FROM staging_videos WHERE tags <> '[none]'
),
tagged AS (
  SELECT *, CASE WHEN length(part) > 1 AND part[1] = '"' AND part[-1] = '"' THEN part[2:-2] ELSE part END AS tag FROM parts
)
SELECT tag, count(DISTINCT video_id) AS video_count, count(DISTINCT channel_title) AS channel_count,
  min(publish_date) AS first_published, max(publish_date) AS last_published, max(views) AS peak_views
FROM tagged WHERE tag <> '' GROUP BY tag"""

UPSERT_THROUGHPUT = """SELECT *, rows_merged / nullif(seconds, 0) AS rows_per_second FROM (
  SELECT pipeline_run_id, step_name, status, start_time, records_processed AS rows_merged,
    CASE WHEN end_time >= start_time THEN (epoch_us(end_time) - epoch_us(start_time)) / 1e6 END AS seconds
  FROM timed_steps
  WHERE step_name IN ('PROCESS_NEW_VIDEOS', 'PROCESS_NEW_CATEGORIES', 'UPDATE_DIMENSIONS', 'UPDATE_FACT_TABLE'))"""

TIME_TO_TREND = f"""WITH snapshots AS ({LATEST_VIDEO_SNAPSHOTS}),
categories AS ({FLATTEN_STAGING_CATEGORIES}),
firsts AS (
  SELECT category_id, publish_date, CAST({_TRENDING_DAY} AS DATE) AS trending_day FROM snapshots
  WHERE video_id IS NOT NULL AND ({_TRENDING_DAY}) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY ({_TRENDING_DAY})) = 1
),
days AS (SELECT category_id, CAST(trending_day - publish_date AS INTEGER) AS days FROM firsts WHERE publish_date IS NOT NULL),
names AS (
  SELECT category_id, category_name FROM categories
  QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY load_timestamp DESC, category_name ASC NULLS LAST) = 1
)
SELECT d.category_id, n.category_name, count(*) AS video_count, median(days) AS median_days,
  list_sort(list(days))[CAST((9 * count(*) + 9) // 10 AS BIGINT)] AS p90_days, max(days) AS longest_days
FROM days d LEFT JOIN names n ON n.category_id = d.category_id GROUP BY d.category_id, n.category_name"""

LOAD_RUN_LOG = f"""WITH loads AS ({LOAD_NEW_FILES_ONCE}),
raw AS ({LOAD_VIDEO_RECORDS}),
added AS (
  SELECT l.run_time, count(*) AS n FROM loads l JOIN raw r ON r.source_file = l.path AND r.load_timestamp = l.landed_at GROUP BY 1
),
runs AS (
  SELECT unnest(generate_series(TIMESTAMP '2018-01-01', greatest(TIMESTAMP '2018-01-01', (
    SELECT time_bucket(INTERVAL 6 HOUR, max(timezone('UTC', landed_at)) + INTERVAL 6 HOUR - INTERVAL 1 MICROSECOND) FROM landed_files)),
    INTERVAL 6 HOUR)) AS run_time
),
sizes AS (SELECT run_time, CAST(coalesce(sum(n) OVER (ORDER BY run_time), 0) AS BIGINT) AS size FROM runs LEFT JOIN added USING (run_time))
SELECT run_time, 'MONITOR_NEW_FILES' AS step_name, 'DATA_INGESTION' AS pipeline_name, 'RUNNING' AS status,
  CAST(0 AS BIGINT) AS records_processed, CAST(NULL AS VARCHAR) AS error_message FROM sizes
UNION ALL SELECT run_time, 'MONITOR_NEW_FILES_COMPLETE', 'DATA_INGESTION', 'SUCCESS', size, NULL FROM sizes"""

_WITHOUT_FAULTY = """(
  SELECT * FROM trending_rows t WHERE NOT (timezone('UTC', load_timestamp) >= TIMESTAMP '2019-07-01' AND timezone('UTC', load_timestamp) < TIMESTAMP '2019-10-01')
    AND load_timestamp = (SELECT min(load_timestamp) FROM trending_rows o WHERE o.source_file = t.source_file))"""

UNDO_LOADS = f"""WITH sound_rows AS {_WITHOUT_FAULTY},
before AS ({REFRESH_STAR_BATCHES}),
after AS ({REFRESH_STAR_BATCHES.replace("trending_rows", "sound_rows")})
SELECT 'removed' AS change, * FROM (SELECT * FROM before EXCEPT ALL SELECT * FROM after)
UNION ALL SELECT 'added', * FROM (SELECT * FROM after EXCEPT ALL SELECT * FROM before)"""
