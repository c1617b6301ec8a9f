"""Numbering rows within groups without sending a large group to one task.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sorts every row of a group
in a single task, so a group that holds a third of the table becomes the
whole job's critical path. :func:`number_within` does so only for groups of
bounded size, whose rows are shuffled once. It cuts each larger group into slices
that follow each other in the order, numbers each slice on its own, and adds
the row count of the group's earlier slices. Slices are told apart by their
values, so it does not matter where or how often Spark computes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A group with more rows is spread over tasks.
LARGE_GROUP = 10_000


def split_large_groups(df: DataFrame, group: list[str], limit: int = LARGE_GROUP) -> tuple[DataFrame, DataFrame]:
    """The rows of groups of at most ``limit`` rows, and those of larger groups; NULL group values form one group.

    Large groups are at most one for every ``limit`` rows, so their keys are broadcast.
    """
    large = F.broadcast(df.groupBy(*[F.col(g).alias(f"_large_{g}") for g in group]).agg(F.count(F.lit(1)).alias("_rows"))
                        .where(F.col("_rows") > limit))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_large_{g}")) for g in group])
    return df.join(large, same, "left_anti"), df.join(large, same, "left_semi")


def number_within(df: DataFrame, group: list[str], order: list[Column], slice_by: Column, out: str = "version",
                  size_col: str | None = None, limit: int = LARGE_GROUP) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group by ``order``.

    ``slice_by`` must never fall along ``order`` (NULLs last), such as the day
    of its leading timestamp. NULL group values form one group. Rows tied on
    the whole order get distinct consecutive numbers. When ``size_col`` is
    given, the group's row count is added too (the highest number in the group).
    Groups of more than ``limit`` rows are numbered slice by slice.
    """
    small, large = split_large_groups(df, group, limit)
    return number_within_small(small, group, order, out, size_col).unionByName(_number_slices(large, group, order, slice_by, out, size_col))


def _number_slices(df: DataFrame, group: list[str], order: list[Column], slice_by: Column, out: str, size_col: str | None) -> DataFrame:
    sliced = df.withColumn("_slice", slice_by)
    before = Window.partitionBy(*group).orderBy(F.col("_slice").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    slices = (sliced.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_rows"))
              .select(F.col("_slice").alias("_s_slice"), *[F.col(g).alias(f"_s_{g}") for g in group],
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
                      F.sum("_rows").over(Window.partitionBy(*group)).alias("_size")))
    own = Window.partitionBy(*group, "_slice").orderBy(*order)
    placed = sliced.withColumn("_place", F.row_number().over(own))
    cond = [F.col("_slice").eqNullSafe(F.col("_s_slice"))] + [F.col(g).eqNullSafe(F.col(f"_s_{g}")) for g in group]
    numbered = placed.join(slices, cond).withColumn(out, (F.col("_offset") + F.col("_place")).cast("int"))
    if size_col:
        numbered = numbered.withColumn(size_col, F.col("_size").cast("int"))
    return numbered.drop("_slice", "_place", "_s_slice", "_offset", "_size", *[f"_s_{g}" for g in group])


def number_within_small(df: DataFrame, group: list[str], order: list[Column], out: str = "version",
                        size_col: str | None = None) -> DataFrame:
    """The same numbering with a plain window, for inputs of bounded size."""
    w = Window.partitionBy(*group).orderBy(*order)
    numbered = df.withColumn(out, F.row_number().over(w).cast("int"))
    if size_col:
        numbered = numbered.withColumn(size_col, F.count(F.lit(1)).over(Window.partitionBy(*group)).cast("int"))
    return numbered
