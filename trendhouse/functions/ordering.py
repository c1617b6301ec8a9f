"""Total orders used to make ties deterministic.

The warehouse breaks every tie (version numbers, latest-row picks, top-n)
by the remaining columns ascending with NULLs last, so results do not depend
on partitioning. Two spellings are provided: sort expressions for windows and
``orderBy``, and struct keys for ``min`` aggregates, which pick a row per key
with partial (map-side) aggregation instead of a window over the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc_last(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def asc_key(c: str | Column) -> Column:
    """Struct component ordering ascending, NULLs last."""
    col = F.col(c) if isinstance(c, str) else c
    return F.struct(col.isNull(), col)


def desc_key(c: str | Column, kind: str) -> Column:
    """Struct component ordering descending, NULLs last.

    ``kind`` is ``timestamp``, ``date`` or ``number``; text cannot be negated.
    """
    col = F.col(c) if isinstance(c, str) else c
    if kind == "timestamp":
        neg = -F.unix_micros(col.cast("timestamp"))
    elif kind == "date":
        neg = -F.unix_date(col)
    else:
        neg = -col
    return F.struct(col.isNull(), neg)


def pick_first(df, keys: list[str], order: list[Column], columns: list[str], ties: list[str] | None = None):
    """One row per ``keys`` value: the first by ``order``, then by the columns ``ties`` ascending, NULLs last.

    Computed as ``min`` of a struct of the order keys and the row, so each
    map task keeps one candidate per key before the shuffle; a key holding a
    third of all rows costs no more than any other key. Values of keys and
    ties are carried once.
    """
    ties = ties or []
    rest = [c for c in columns if c not in keys and c not in ties]
    packed = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)],
                      *[F.struct(F.col(c).isNull().alias("none"), F.col(c).alias("value")).alias(f"t_{c}") for c in ties],
                      *[F.col(c).alias(f"r_{c}") for c in rest])

    def picked(c: str) -> Column:
        return F.col(c) if c in keys else F.col(f"_best.t_{c}.value" if c in ties else f"_best.r_{c}").alias(c)

    return df.groupBy(*keys).agg(F.min(packed).alias("_best")).select(*map(picked, columns))


def pick_last(df, keys: list[str], order: list[Column], columns: list[str]):
    """One row per ``keys`` value: the last by ``order`` (struct keys from
    :func:`asc_key`), computed as a partial ``max`` aggregate."""
    packed = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)],
                      F.struct(*columns).alias("row"))
    return (df.groupBy(*keys).agg(F.max(packed).alias("_best"))
              .select(*[F.col(f"_best.row.{c}").alias(c) for c in columns]))
