"""Keyed merges: latest row per key, upsert, change feed and type-2 history.

Every merge is a plain DataFrame expression over the target and a batch,
so it runs the same way in a batch job and inside a streaming
``foreachBatch``. Picking one row per key uses a ``min`` over a struct key
(partial aggregation) instead of a window, so a hot key never lands whole
in one task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordering import desc_key, pick_first
from ..functions.parsing import trending_day
from .sequence import split_large_groups


def _all_present(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def latest_per_key(df: DataFrame, keys: list[str], columns: list[str] | None = None,
                   latest_trending_day: bool = False) -> DataFrame:
    """One row per key: latest ``load_timestamp``, then (optionally) latest
    trending day, then the remaining columns ascending, NULLs last.

    Exact repeats collapse to one row. Rows with a NULL key part are kept
    as they are: they cannot be matched, so each is its own row.
    """
    columns = columns or df.columns
    order = [desc_key("load_timestamp", "timestamp")]
    if latest_trending_day:
        order.append(desc_key(trending_day(F.col("trending_date")), "date"))
    ties = [c for c in columns if c not in keys and c != "load_timestamp"]
    present = _all_present(keys)
    picked = by_first_key(df.where(present), keys, lambda rows: pick_first(rows, keys, order, columns, ties))
    return picked.unionByName(df.where(~present).select(*columns))


def by_first_key(rows: DataFrame, keys: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work``, which handles the rows of each ``keys`` value on their own, done on all ``rows``.

    Rows are shuffled by the first key alone, so that a video's snapshots, which
    repeat its texts, stay next to each other and compress well on the way. Rows
    of a first key with very many are spread by all keys.
    """
    if len(keys) == 1:
        return work(rows)
    small, large = split_large_groups(rows, keys[:1])
    return work(small.repartition(keys[0])).unionByName(work(large))


def upsert(target: DataFrame, batch: DataFrame, keys: list[str], update: list[str]) -> DataFrame:
    """Merge ``batch`` (at most one row per non-NULL key) into ``target``.

    Target rows whose key matches take the ``update`` columns from the batch
    row, NULLs included, and keep the rest; every target row with a matching
    key is updated, repeats too. Unmatched target rows stay; batch rows that
    match nothing, and all batch rows with a NULL key part, are inserted.
    Presence is decided by a flag, never by ``coalesce``, so a NULL in the
    batch overwrites a value.
    """
    return upsert_marked(target, batch, keys, update).drop("change_type")


def upsert_marked(target: DataFrame, batch: DataFrame, keys: list[str], update: list[str]) -> DataFrame:
    """:func:`upsert` with a ``change_type``: INSERT or UPDATE, or NULL for rows that are as they were.

    Both tables are shuffled once, together: the batch row of a key comes before
    the target rows that it updates.
    """
    present = _all_present(keys)
    columns = target.columns
    both = target.select(*columns, F.lit(1).alias("_old")).unionByName(batch.select(*columns, F.lit(0).alias("_old")))
    inserted = F.when(F.col("_old") == 0, F.lit("INSERT"))

    def merged(rows: DataFrame) -> DataFrame:
        key = Window.partitionBy(*keys).orderBy("_old")
        incoming = F.when(F.col("_old") == 0, F.struct(*update))
        seen = (rows.withColumns({"_new": F.first(incoming).over(key.rowsBetween(Window.unboundedPreceding, 0)),
                                  "_next": F.lead("_old").over(key)})
                .where((F.col("_old") == 1) | F.col("_next").isNull()))
        hit = F.col("_new").isNotNull()
        differ = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"_new.{c}")) for c in update])
        return seen.select(*[F.when(hit, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in update else F.col(c) for c in columns],
                           F.coalesce(inserted, F.when(hit & differ, F.lit("UPDATE"))).alias("change_type"))

    unkeyed = both.where(~present).select(*columns, inserted.alias("change_type"))
    return by_first_key(both.where(present), keys, merged).unionByName(unkeyed)


def table_changes(before: DataFrame, after: DataFrame, keys: list[str],
                  touched_keys: DataFrame | None = None) -> DataFrame:
    """Rows of ``after`` not matched by an equal row of ``before`` (as bags,
    NULLs equal), each with ``change_type`` INSERT or UPDATE.

    With ``touched_keys`` (the batch's keys), only rows with those keys are
    compared, plus rows with a NULL key part; a merge leaves every other
    row as it was, so the feed is computed from the batch's footprint rather
    than from the whole table.
    """
    present = _all_present(keys)
    if touched_keys is not None:
        tk = touched_keys.where(present).select(*keys).distinct()
        before_cmp = before.join(tk, keys, "left_semi").unionByName(before.where(~present))
        after_cmp = after.join(tk, keys, "left_semi").unionByName(after.where(~present))
    else:
        before_cmp, after_cmp = before, after
    new_images = after_cmp.exceptAll(before_cmp.select(*after.columns))
    known = before.where(present).select(*keys).distinct().withColumn("_known", F.lit(True))
    return (new_images.join(known, keys, "left")
            .withColumn("change_type",
                        F.when(present & F.coalesce(F.col("_known"), F.lit(False)), F.lit("UPDATE"))
                        .otherwise(F.lit("INSERT")))
            .select(*after.columns, "change_type"))


def differs(tracked: list[str], null_safe: bool) -> Column:
    """Whether any tracked column of the batch (``c``) differs from the current row (``_cur_c``).

    By default a change to or from NULL is not a change (the comparison is
    unknown, hence false); ``null_safe`` counts it, with two NULLs equal.
    """
    if null_safe:
        tests = [~F.col(c).eqNullSafe(F.col(f"_cur_{c}")) for c in tracked]
    else:
        tests = [F.coalesce(F.col(c) != F.col(f"_cur_{c}"), F.lit(False)) for c in tracked]
    return reduce(lambda a, b: a | b, tests)


def scd2(dim: DataFrame, batch: DataFrame, id_col: str, key_col: str, tracked: list[str],
         null_safe: bool = False) -> DataFrame:
    """Apply one batch (at most one row per non-NULL id) as type-2 history.

    * An id with no current row enters as version 1, current (so does every
      batch row with a NULL id).
    * An id whose current row differs in a ``tracked`` column gets that row
      expired and one new current row with the batch values and the id's
      highest version plus one.
    * Anything else changes nothing; replaying a batch is a no-op.

    ``dim`` keeps every column it has; the batch supplies the attribute
    columns, and ``key_col`` is a copy of ``id_col``.
    """
    attrs = [c for c in dim.columns if c not in (key_col, "version", "is_current")]
    keyed = batch.where(F.col(id_col).isNotNull())
    # Only the batch's ids need their current row and highest version.
    scoped = dim.join(keyed.select(id_col).distinct(), id_col, "left_semi")
    current = scoped.where(F.col("is_current")).select(
        id_col, *[F.col(c).alias(f"_cur_{c}") for c in tracked], F.lit(True).alias("_has_current"))
    top = scoped.groupBy(id_col).agg(F.max("version").alias("_top"))
    classified = (keyed.join(current, id_col, "left").join(top, id_col, "left")
                  .withColumn("_has_current", F.coalesce(F.col("_has_current"), F.lit(False))))
    changed = classified.where(F.col("_has_current") & differs(tracked, null_safe))
    new_ids = classified.where(~F.col("_has_current"))

    def as_dim(df: DataFrame, version: Column) -> DataFrame:
        return df.select(F.col(id_col).alias(key_col), *attrs, version.cast("int").alias("version"),
                         F.lit(True).alias("is_current"))

    expire = changed.select(id_col, F.lit(True).alias("_expire"))
    kept = (dim.join(expire, id_col, "left")
            .withColumn("is_current", F.when(F.coalesce(F.col("_expire"), F.lit(False)) & F.col("is_current"),
                                             F.lit(False)).otherwise(F.col("is_current")))
            .select(*dim.columns))
    added = (as_dim(changed, F.col("_top") + 1)
             .unionByName(as_dim(new_ids, F.lit(1)))
             .unionByName(as_dim(batch.where(F.col(id_col).isNull()), F.lit(1))))
    return kept.unionByName(added.select(*dim.columns))


def upsert_changes(before: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The change feed of ``upsert(before, batch, keys, <all other columns>)``, without the merged table.

    After such an upsert every target row with a batch key equals the batch
    row, so the new images are, per key, one copy of the batch row for each
    target row that differs from it (UPDATE), the batch rows whose key is
    new (INSERT), and the batch rows with a NULL key part (INSERT). This is
    the bag difference that :func:`table_changes` computes, found with one
    keyed join instead of a comparison of whole rows.
    """
    present = _all_present(keys)
    keyed = batch.where(present)
    columns = [c for c in batch.columns if c not in keys]
    incoming = keyed.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in columns], F.lit(True))
    differing = (before.join(incoming, keys).groupBy(*keys).agg(F.count_if(~same).alias("_differ"))
                 .where(F.col("_differ") > 0))
    updates = (keyed.join(differing, keys)
               .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_differ"))))
               .select(*batch.columns, F.lit("UPDATE").alias("change_type")))
    inserts = (keyed.join(before.where(present).select(*keys).distinct(), keys, "left_anti")
               .select(*batch.columns, F.lit("INSERT").alias("change_type")))
    unkeyed = batch.where(~present).select(*batch.columns, F.lit("INSERT").alias("change_type"))
    return updates.unionByName(inserts).unionByName(unkeyed)
