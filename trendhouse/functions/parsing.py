"""Strict typing of landed text fields.

Each parser returns NULL for NULL input and NULL for text that does not have
the expected form; :func:`failed` tells the two apart so that the loader can
reject a record whose non-NULL field does not parse. All of them are built-in
Column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values the CSV loader reads as NULL.
NULL_TOKENS = ("NULL", "null", "")

_INTEGER = r"^[+-]?[0-9]+\z"
# Offsets run from -18:00 to +18:00.
_OFFSET = r"(Z|[+-](?:(?:0[0-9]|1[0-7])(?::?[0-5][0-9])?|18(?::?00)?))"
_ZONE = _OFFSET + r"\z"
_ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?" + _OFFSET + r"?\z"


def null_tokens(c: Column) -> Column:
    """NULL for the loader's null tokens, else the text unchanged."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def strict_bigint(c: Column) -> Column:
    """Plain base-10 integer text that fits 64 bits; no separators or points."""
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def iso_timestamp_ntz(c: Column) -> Column:
    """ISO-8601 date-time text as UTC wall time without a zone.

    A trailing ``Z`` or no designator is read as UTC; an explicit offset is
    applied so the result is still UTC.
    """
    local = F.regexp_replace(c, _ZONE, "").try_cast("timestamp_ntz")
    zone = F.regexp_extract(c, _ZONE, 1)
    digits = F.regexp_replace(zone, "[^0-9]", "")
    minutes = (
        F.substring(digits, 1, 2).try_cast("int") * 60
        + F.coalesce(F.nullif(F.substring(digits, 3, 2), F.lit("")).try_cast("int"), F.lit(0))
    )
    signed = F.when(F.substring(zone, 1, 1) == "-", -minutes).otherwise(minutes)
    offset = F.when(zone.isin("", "Z"), F.lit(0)).otherwise(signed)
    shifted = local - F.make_dt_interval(F.lit(0), F.lit(0), offset)
    return F.when(c.rlike(_ISO_DATE_TIME), shifted)


def strict_boolean(c: Column) -> Column:
    """``true`` or ``false`` in any letter case."""
    low = F.lower(c)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def failed(text: Column, typed: Column) -> Column:
    """True when non-NULL text did not parse."""
    return text.isNotNull() & typed.isNull()


def too_long(c: Column, limit: int) -> Column:
    """True when text has more than ``limit`` Unicode code points."""
    return F.coalesce(F.char_length(c) > F.lit(limit), F.lit(False))


def parse_as(c: Column, type_name: str) -> Column:
    """Typed value of a landed text field by its declared load type."""
    if type_name == "bigint":
        return strict_bigint(c)
    if type_name == "timestamp_ntz":
        return iso_timestamp_ntz(c)
    if type_name == "boolean":
        return strict_boolean(c)
    return c


def trending_day(c: Column) -> Column:
    """The ``yy.dd.MM`` trending-date text as a date; NULL when unreadable."""
    return F.when(c.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}\z"), F.try_to_date(c, "yy.dd.MM"))


def percentage(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` as a double; NULL when either is NULL or whole is 0."""
    return F.try_divide(part.cast("double"), F.nullif(whole, F.lit(0)).cast("double")) * F.lit(100.0)
