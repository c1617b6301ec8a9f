"""Calendar attributes of a date column, as the date dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """The date as the integer yyyyMMdd."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def day_of_week(d: Column) -> Column:
    """Sunday 0 to Saturday 6."""
    return F.dayofweek(d) - 1


def calendar_columns(d: Column) -> list[Column]:
    """All date-dimension columns of date ``d``, in table order."""
    dow = day_of_week(d)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        F.quarter(d).alias("quarter"),
        F.weekofyear(d).alias("week_of_year"),
        dow.isin(0, 6).alias("is_weekend"),
    ]
