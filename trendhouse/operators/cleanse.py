"""Staging transforms: cleanse video rows and shred category documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import COUNTERS, RAW_VIDEO_COLUMNS, STAGING_CATEGORY_COLUMNS, TRIMMED_TEXT


def clean_videos(raw: DataFrame) -> DataFrame:
    """Staging video rows: one per raw row, none dropped or merged.

    Text columns lose outer space characters (U+0020 only), zero counters
    become NULL (a zero means "not recorded" to the reports), and the publish
    date and its parts are added.
    """
    cols = []
    for name in RAW_VIDEO_COLUMNS:
        c = F.col(name)
        if name in TRIMMED_TEXT:
            c = F.trim(c)
        elif name in COUNTERS:
            c = F.nullif(c, F.lit(0))
        cols.append(c.alias(name))
    publish_date = F.to_date(F.col("publish_time"))
    return raw.select(
        *cols,
        publish_date.alias("publish_date"),
        F.year(publish_date).alias("publish_year"),
        F.month(publish_date).alias("publish_month"),
        F.dayofmonth(publish_date).alias("publish_day"),
    )


def flatten_categories(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One staging row per element of each document's ``items`` array.

    The id is read as an integer from a JSON number or a numeric string; the
    assignable flag from a JSON boolean or ``true``/``false`` text in any case.
    Names keep their case and spaces. The file's load time is kept, and so
    are the document columns named in ``keep``.
    """
    items = F.try_variant_get(F.col("doc"), "$.items", "array<variant>")
    exploded = documents.select("source_file", "load_timestamp", *keep, F.explode(items).alias("item"))
    id_text = F.try_variant_get(F.col("item"), "$.id", "string")
    flag_text = F.lower(F.try_variant_get(F.col("item"), "$.snippet.assignable", "string"))
    return exploded.select(
        F.when(id_text.rlike(r"^[+-]?[0-9]+\z"), id_text.try_cast("bigint")).alias("category_id"),
        F.try_variant_get(F.col("item"), "$.snippet.title", "string").alias("category_name"),
        F.when(flag_text == "true", F.lit(True)).when(flag_text == "false", F.lit(False)).alias("assignable"),
        F.try_variant_get(F.col("item"), "$.etag", "string").alias("etag"),
        F.col("source_file"),
        F.col("load_timestamp"),
        *keep,
    ).select(*STAGING_CATEGORY_COLUMNS, *keep)
