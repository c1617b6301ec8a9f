"""Typed load of landed CSV video records, with rejection.

A record is taken when its source file matches the loader's pattern. Its
fields go through the null tokens, then are typed strictly; a record is
rejected, with the first failing rule as its reason, when it has the wrong
number of fields, when a non-NULL field does not parse as its type, or when
text is longer than its column allows. Accepted plus rejected records always
equal taken records: nothing is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import failed, null_tokens, parse_as, too_long
from ..schemas import CSV_FIELDS, RAW_VIDEO_COLUMNS

VIDEO_FILE_SUFFIX = "videos.csv.gz"
EXPECTED_FIELDS = 16


def taken(records: DataFrame, suffix: str = VIDEO_FILE_SUFFIX) -> DataFrame:
    """Records whose source file ends with ``suffix`` (case-sensitive)."""
    return records.where(F.col("source_file").endswith(suffix))


def reject_reason(text: dict[str, Column], typed: dict[str, Column], field_count: Column) -> Column:
    """First failing rule: field count, then per field in file order a failed
    cast or an over-long text. NULL when the record is good."""
    checks = [F.when(F.coalesce(field_count != EXPECTED_FIELDS, F.lit(True)), F.lit("field_count"))]
    for name, type_name, limit in CSV_FIELDS:
        if type_name == "string":
            checks.append(F.when(too_long(text[name], limit), F.lit(f"length:{name}")))
        else:
            checks.append(F.when(failed(text[name], typed[name]), F.lit(f"cast:{name}")))
    return F.coalesce(*checks)


def type_records(records: DataFrame) -> DataFrame:
    """All 16 fields typed, plus lineage and ``reject_reason``.

    Works on any frame with the 16 text fields, ``source_file``,
    ``load_timestamp`` and ``field_count``. Each field is parsed once; the
    rejection rules compare the typed value with its text. If the records have
    ``record_fields`` (all fields as read), rejected ones keep them.
    """
    kept = [c for c in ("record_fields",) if c in records.columns]
    tokens = records.select(*[null_tokens(F.col(n)).alias(n) for n, _, _ in CSV_FIELDS],
                            "source_file", "load_timestamp", "field_count", *kept)
    typed_names = [n for n, t, _ in CSV_FIELDS if t != "string"]
    parsed = tokens.select("*", *[parse_as(F.col(n), t).cast(t).alias(f"_t_{n}")
                                  for n, t, _ in CSV_FIELDS if t != "string"])
    text = {n: F.col(n) for n, _, _ in CSV_FIELDS}
    typed = {n: F.col(f"_t_{n}") for n in typed_names}
    reason = reject_reason(text, typed, F.col("field_count"))
    return parsed.select(
        *[typed[n].alias(n) if n in typed else text[n] for n, _, _ in CSV_FIELDS],
        F.col("source_file"),
        F.col("load_timestamp"),
        reason.alias("reject_reason"),
        *[F.when(reason.isNotNull(), F.col(c)).alias(c) for c in kept],
    )


def load_video_records(records: DataFrame, suffix: str = VIDEO_FILE_SUFFIX) -> DataFrame:
    """Accepted records of matching files as typed raw video rows.

    Repeated records and re-landed files are kept: the raw table is a log of
    what landed.
    """
    return (type_records(taken(records, suffix))
            .where(F.col("reject_reason").isNull())
            .select(*RAW_VIDEO_COLUMNS))


def rejected_video_records(records: DataFrame, suffix: str = VIDEO_FILE_SUFFIX) -> DataFrame:
    """Rejected records of matching files, with file, load time and reason."""
    return (type_records(taken(records, suffix))
            .where(F.col("reject_reason").isNotNull()))


def rejected_record_summary(records: DataFrame, suffix: str = VIDEO_FILE_SUFFIX) -> DataFrame:
    """Rejected records counted per file landing and reason."""
    return (rejected_video_records(records, suffix)
            .groupBy("source_file", "load_timestamp", F.col("reject_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("record_count")))
