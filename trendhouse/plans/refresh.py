"""Incremental refresh of a stored star.

A batch holds newly loaded rows of any number of load windows. All of them are
folded onto the stored tables in one pass, which leaves what one merge per
window would. Rows may come late, for a window that later batches have passed:
then what they touch is worked out anew from all rows received so far.

Tables are plain Parquet folders, split into parts. A batch writes only parts
that it touches, with Spark's dynamic partition overwrite:

* staging videos and the fact by month of the trending day, which is part of
  their merge key, so only the months at hand are read and written;
* the video dimension by a hash of the video id;
* stored daily metrics by publish month; the batch's change is added to them.

New contents of all parts are stored beside the tables first and then written
over them. So a batch that is stopped at any point and applied again ends the
same, and one that was completed changes nothing. What was stored for completed
batches is no longer needed. One writer per warehouse is assumed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import calendar_columns
from ..functions.ordering import asc_key, desc_key, pick_first
from ..operators.cleanse import clean_videos, flatten_categories
from ..operators.merge import latest_per_key, upsert
from ..schemas import (CATEGORY_TRACKED, DIM_DATE_COLUMNS, FACT_COLUMNS, FACT_MERGE_KEY, STAGING_CATEGORY_COLUMNS,
                       STAGING_VIDEO_COLUMNS, TABLE_SCHEMAS, VIDEO_MERGE_KEY, VIDEO_TRACKED)
from ..session import CODEC, cut_lineage
from . import reports
from .quality_run import run_checks
from .star import Star
from .warehouse import Warehouse, path_exists, stored_parts, touch

FACT_UPDATES = ["views", "likes", "dislikes", "comment_count", "source_file", "load_timestamp"]
VIDEO_UPDATES = [c for c in STAGING_VIDEO_COLUMNS if c not in VIDEO_MERGE_KEY]
WINDOW_HOURS = 6
#: Parts of the video dimension.
ID_PARTS = 16
PART = "_part"


def load_window(ts: Column, hours: int = WINDOW_HOURS) -> Column:
    """Start of the ``hours``-long UTC load window holding ``ts``, as ``yyyyMMddHH`` text."""
    start = F.window(ts, f"{hours} hours").start
    return F.date_format(start, "yyyyMMddHH")


def trending_month(video_id: str, batch_id: str) -> Column:
    """Part of a row with a merge key: the month of its trending date, or ``other`` if that is no ``yy.dd.MM`` text.

    Rows with a NULL key part are never updated, so each batch has a part for its own.
    """
    td = F.col("trending_date")
    return (F.when(F.col(video_id).isNull() | td.isNull(), F.lit(f"unkeyed-{batch_id}"))
            .when(td.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{2}$"), F.concat(F.lit("20"), F.substring(td, 1, 2), F.substring(td, 7, 2)))
            .otherwise(F.lit("other")))


def id_part(batch_id: str, parts: int = ID_PARTS) -> Column:
    """Part of a video dimension row: a hash of its id; rows without id are in their batch's own."""
    return F.when(F.col("video_id").isNull(), F.lit(f"unkeyed-{batch_id}")).otherwise(
        F.pmod(F.xxhash64("video_id"), F.lit(parts)).cast("string"))


class StarRefresh:
    """Applies batches to the star stored in a warehouse."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.spark = wh.spark
        self.schemas = TABLE_SCHEMAS | {
            "category_metrics": T._parse_datatype_string("category_id bigint, category_name string, video_count bigint, "
                                                         "first_loaded timestamp, last_loaded timestamp"),
            "daily_totals": reports.DAILY_TOTALS}

    # -- tables --------------------------------------------------------------
    def _read(self, name: str, path: str, parts: list[str] | None = None) -> DataFrame:
        schema = self.schemas[name]
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField(PART, T.StringType())])).parquet(path)
        return (rows if parts is None else rows.where(F.col(PART).isin(parts))).drop(PART)

    def current(self, name: str, parts: list[str] | None = None) -> DataFrame:
        """A table, or some parts of it, as the last batch left it."""
        return self._read(name, self.wh.path(name), parts)

    def star(self) -> Star:
        tables = {name: self.current(name) for name in TABLE_SCHEMAS}
        return Star(raw_videos=tables["staging_videos"], raw_categories=tables["staging_categories"], **tables)

    def daily_video_metrics(self) -> DataFrame:
        """The stored daily metrics."""
        return reports.daily_metrics_of(self.current("daily_totals"))

    def _kept(self, name: str, rows: DataFrame, batch_id: str) -> tuple[DataFrame, DataFrame]:
        """Keep a batch's rows; returns them and those of all other batches, as stored."""
        self.wh.write(name, rows.withColumn("batch", F.lit(batch_id)), step=f"KEEP_{name.upper()}", partition_by="batch", dynamic=True)
        fields = [f for f in rows.schema.fields if f.name != "batch"]
        kept = self.spark.read.schema(T.StructType([*fields, T.StructField("batch", T.StringType())])).parquet(self.wh.path(name))
        return tuple(kept.where(test).drop("batch") for test in (F.col("batch") == batch_id, F.col("batch") != batch_id))

    # -- one batch -----------------------------------------------------------
    def apply(self, batch_id: str, raw_videos: DataFrame | None, raw_categories: DataFrame | None) -> dict[str, int]:
        """Apply a batch of raw rows (either may be ``None``); returns the rows written by table.

        Nothing is done for a batch that was completed before.
        """
        stored = self.wh.path("refresh_batches", batch_id)
        if path_exists(self.spark, f"{stored}/_done"):
            return {}
        names = f"{stored}/_tables="
        prepared = [name for name in self.schemas if path_exists(self.spark, f"{names}{name}")]
        if not path_exists(self.spark, f"{stored}/_prepared"):
            prepared = self._prepare(stored, batch_id, raw_videos, raw_categories)
            for name in prepared:
                touch(self.spark, f"{names}{name}")
            touch(self.spark, f"{stored}/_prepared")
        counts = {name: self.wh.write(name, self.spark.read.schema(T.StructType(
            [*self.schemas[name].fields, T.StructField(PART, T.StringType())])).parquet(f"{stored}/{name}").hint("rebalance", PART),
            step=f"REFRESH_{name.upper()}", partition_by=PART, dynamic=True) for name in prepared}
        run_checks(self.wh.log, self.current("fact_video_stats"), self.current("dim_category"))
        self.wh.log.flush()
        touch(self.spark, f"{stored}/_done")
        return counts

    def _prepare(self, stored: str, batch_id: str, raw_videos: DataFrame | None, raw_categories: DataFrame | None) -> list[str]:
        """Store the new contents of all parts that the batch touches; returns the tables that have any."""
        prepared: dict[str, list[str]] = {}

        def store(name: str, rows: DataFrame, part: Column) -> None:
            path = f"{stored}/{name}"
            (rows.select(*self.schemas[name].fieldNames(), part.alias(PART)).hint("rebalance", PART)
             .write.mode("overwrite").option("compression", CODEC).partitionBy(PART).parquet(path))
            if parts := stored_parts(self.spark, path, PART):
                prepared[name] = parts

        def after(name: str) -> DataFrame:
            """A table as it will be once the batch is written over it."""
            if name not in prepared:
                return self.current(name)
            table = self.wh.path(name)
            rest = self.current(name)
            if path_exists(self.spark, table):
                fields = [*self.schemas[name].fields, T.StructField(PART, T.StringType())]
                rest = self.spark.read.schema(T.StructType(fields)).parquet(table).where(~F.col(PART).isin(prepared[name])).drop(PART)
            return rest.unionByName(self._read(name, f"{stored}/{name}"))

        window = load_window(F.col("load_timestamp"))
        whole = F.lit("all")
        if raw_categories is not None:
            staged = flatten_categories(raw_categories).withColumn("_window", window)
            own, others = self._kept("refreshed_categories", staged, batch_id)
            staged = own.unionByName(others)  # category files are few: all of them are folded again
            store("staging_categories", latest_category_rows(staged), whole)
            store("dim_category", fold_windows(self.spark.createDataFrame([], self.schemas["dim_category"]), staged, "category_id",
                                               "category_key", CATEGORY_TRACKED, STAGING_CATEGORY_COLUMNS), whole)
            store("category_metrics", reports.category_metrics_of(after("dim_category")), whole)
        ids = None
        if raw_videos is not None:
            rows, others = self._kept("refreshed_videos", clean_videos(raw_videos).withColumn("_window", window), batch_id)
            ids = cut_lineage(rows.select("video_id").dropna().distinct())
            self._merge_videos(store, batch_id, rows, others, ids)
        self._daily_totals(store, after, None if "dim_category" in prepared else ids)
        return list(prepared)

    def _merge_videos(self, store, batch_id: str, rows: DataFrame, others: DataFrame, ids: DataFrame) -> None:
        """Staging, calendar, dimension and fact after the batch's ``rows``; ``others`` are those of all other batches."""
        first = rows.agg(F.min("_window")).first()[0]
        if first is None:
            return
        late = not others.where(F.col("_window") >= first).isEmpty()
        present = " AND ".join(f"{key} IS NOT NULL" for key in VIDEO_MERGE_KEY)
        keyed, unkeyed = rows.where(present), rows.where(f"NOT ({present})")
        history = rows
        if late:
            earlier = cut_lineage(others.join(ids, "video_id", "left_semi"))
            history = rows.unionByName(earlier)
            keyed = keyed.unionByName(earlier.join(keyed.select(*VIDEO_MERGE_KEY).distinct(), VIDEO_MERGE_KEY, "left_semi"))

        def parts(part: Column) -> list[str]:
            return [r[0] for r in rows.select(part).distinct().collect()]  # months and hash parts: few

        month = parts(trending_month("video_id", batch_id))
        newest = cut_lineage(latest_per_key(keyed, VIDEO_MERGE_KEY, STAGING_VIDEO_COLUMNS).unionByName(
            unkeyed.select(*STAGING_VIDEO_COLUMNS)), near="video_id")  # a merge reads its batch more than once
        store("staging_videos", upsert(self.current("staging_videos", month), newest, VIDEO_MERGE_KEY, VIDEO_UPDATES),
              trending_month("video_id", batch_id))
        calendar = self.current("dim_date")
        store("dim_date", calendar.unionByName(extend_calendar(calendar, rows)), F.lit("all"))

        dim = self.current("dim_video", parts(id_part(batch_id)))
        if late:
            dim = dim.join(ids, "video_id", "left_anti").select(*dim.columns)
        store("dim_video", fold_windows(dim, history, "video_id", "video_key", VIDEO_TRACKED, STAGING_VIDEO_COLUMNS, True), id_part(batch_id))

        # A stored fact keeps the category and date of its first row, unless an earlier one has come late.
        updates = FACT_UPDATES + ["category_key", "date_key"] * late
        facts = cut_lineage(replay_fact(keyed.unionByName(unkeyed), F.col("_window")))
        store("fact_video_stats", upsert(self.current("fact_video_stats", month), facts, FACT_MERGE_KEY, updates),
              trending_month("video_key", batch_id))

    def _daily_totals(self, store, after, ids: DataFrame | None) -> None:
        """Daily totals after the batch: changed by what its videos count for now and counted for before.

        Without ``ids``, as when categories have changed, they are worked out anew.
        """
        month = F.coalesce(F.date_format("day", "yyyyMM"), F.lit("none"))
        tables = ("fact_video_stats", "dim_video", "dim_category")
        if ids is None:
            before = self.current("daily_totals")
            store("daily_totals", reports.added(before.unionByName(reports.negated(before)).unionByName(
                reports.daily_totals(*map(after, tables)))), month)
            return

        def of_ids(facts: DataFrame, videos: DataFrame, categories: DataFrame) -> DataFrame:
            return reports.daily_totals(facts.join(ids, F.col("video_key") == ids["video_id"], "left_semi"),
                                        videos.join(ids, "video_id", "left_semi"), categories)

        change = cut_lineage(reports.negated(of_ids(*map(self.current, tables))).unionByName(of_ids(*map(after, tables))))
        months = [r[0] for r in change.select(month).distinct().collect()]
        store("daily_totals", reports.added(self.current("daily_totals", months).unionByName(change)), month)


def extend_calendar(calendar: DataFrame, rows: DataFrame) -> DataFrame:
    """Calendar days missing from ``calendar`` for it to span every publish date
    of ``calendar`` and ``rows``; existing days never change."""
    span = (calendar.select(F.col("full_date").alias("d"))
            .unionByName(rows.select(F.col("publish_date").alias("d")))
            .agg(F.min("d").alias("lo"), F.max("d").alias("hi")))
    days = span.select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("d"))
    return (days.select(*calendar_columns(F.col("d")))
            .join(calendar.select("date_key"), "date_key", "left_anti")
            .select(*DIM_DATE_COLUMNS))


def replay_fact(staging: DataFrame, window: Column) -> DataFrame:
    """The fact a batch-after-batch refresh ends with, computed in one pass.

    Per batch (``window``) each merge key keeps its latest-loaded row; a row
    is used when its publish date is known. Per key, category and date keys
    come from the first used row and counters and lineage from the last;
    rows with a NULL key part are each their own fact row. Suited to
    backfills: one aggregation instead of one merge per batch.
    """
    return replay(staging, window).select(*FACT_COLUMNS)


def replay(staging: DataFrame, window: Column) -> DataFrame:
    """:func:`replay_fact` with the batch that brought each fact in, as ``_since``."""
    staged = staging.withColumn("_batch", window)
    return merged_facts(latest_per_key(staged, [*VIDEO_MERGE_KEY, "_batch"], [*STAGING_VIDEO_COLUMNS, "_batch"]))


def merged_facts(latest: DataFrame) -> DataFrame:
    """:func:`replay` of the row that each batch (``_batch``) leaves of a merge key, and all rows with a NULL key part."""
    present = F.col("video_id").isNotNull() & F.col("trending_date").isNotNull()
    used = latest.where(F.col("publish_date").isNotNull())
    first = F.min(F.struct("_batch", "category_id", "publish_date"))
    last = F.max(F.struct("_batch", *FACT_UPDATES))
    per_key = used.where(present).groupBy(*VIDEO_MERGE_KEY).agg(first.alias("f"), last.alias("l"))
    keyed_facts = per_key.select(
        F.col("video_id").alias("video_key"), F.col("f.category_id").alias("category_key"),
        *calendar_columns(F.col("f.publish_date"))[:1],
        *[F.col(f"l.{c}").alias(c) for c in ["views", "likes", "dislikes", "comment_count"]],
        "trending_date", F.col("l.source_file").alias("source_file"),
        F.col("l.load_timestamp").alias("load_timestamp"), F.col("f._batch").alias("_since"))
    unkeyed = (used.where(~present)
               .select(F.col("video_id").alias("video_key"), F.col("category_id").alias("category_key"),
                       *calendar_columns(F.col("publish_date"))[:1], "views", "likes", "dislikes",
                       "comment_count", "trending_date", "source_file", "load_timestamp", F.col("_batch").alias("_since")))
    return keyed_facts.unionByName(unkeyed)


def fold_windows(dim: DataFrame, staged: DataFrame, id_column: str, key_column: str, tracked: list[str], columns: list[str],
                 latest_trending_day: bool = False) -> DataFrame:
    """Type-2 history after applying many windows in order, in one pass.

    ``staged`` holds staging rows (``columns``) with a ``_window`` column. Each
    window keeps its latest row per id. An id's windows are then gone through in
    order, starting from its stored current row if it has one: a window opens a
    version when a tracked value differs from the current version's, a change to
    or from NULL not counting. Only hashes of tracked values are gathered, at most
    one row per id and window. The result equals one type-2 merge per window.
    """
    latest = latest_per_key(staged, [id_column, "_window"], [*columns, "_window"], latest_trending_day)
    return fold_latest(dim, latest, id_column, key_column, tracked)


def fold_latest(dim: DataFrame, latest: DataFrame, id_column: str, key_column: str, tracked: list[str]) -> DataFrame:
    """:func:`fold_windows` of the row that each window leaves of an id."""
    attributes = [c for c in dim.columns if c not in (key_column, "version", "is_current")]
    live = F.col("is_current") & F.col(id_column).isNotNull()
    rows = cut_lineage(dim.where(live).select(*attributes, "version", F.lit("").alias("_window")).unionByName(
        latest.select(*attributes, F.lit(None).cast("int").alias("version"), "_window")), near=id_column)
    keyed, key = rows.where(F.col(id_column).isNotNull()), F.col(id_column).alias(key_column)

    def follow(opened: Column, row: Column) -> Column:
        current = F.get(opened, F.size(opened) - 1)
        changed = reduce(lambda a, b: a | b, [F.coalesce(row[c] != current[c], F.lit(False)) for c in tracked])
        return F.when((F.size(opened) == 0) | changed, F.concat(opened, F.array(row))).otherwise(opened)

    hashes = [F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) for c in tracked]
    seen = F.sort_array(F.collect_list(F.struct("_window", *hashes)))
    versions = (keyed.groupBy(id_column).agg(seen.alias("_seen"), F.coalesce(F.max("version"), F.lit(1)).alias("_first"))
                .withColumn("_opened", F.aggregate("_seen", F.slice("_seen", 1, 0), follow))
                .select(id_column, "_first", F.transform("_opened", lambda r: r["_window"]).alias("_opened")))
    place = F.array_position("_opened", F.col("_window"))  # from 1; 0 for windows that opened none
    history = keyed.drop("version").join(versions, id_column).where(place > 0).select(
        key, *attributes, (F.col("_first") + place - 1).cast("int").alias("version"),
        (place == F.size("_opened")).alias("is_current"))
    unkeyed = rows.where(F.col(id_column).isNull()).select(
        key, *attributes, F.lit(1).alias("version"), F.lit(True).alias("is_current"))
    return history.unionByName(unkeyed).unionByName(dim.where(~live)).select(*dim.columns)


def latest_category_rows(staged: DataFrame) -> DataFrame:
    """Per category id, the row the last window leaves in staging (NULL ids: every row)."""
    cols = STAGING_CATEGORY_COLUMNS
    rest = [c for c in cols if c not in ("category_id", "load_timestamp")]
    order = ([desc_key(F.col("_window").cast("long"), "number"), desc_key("load_timestamp", "timestamp")]
             + [asc_key(c) for c in rest])
    keyed = pick_first(staged.where(F.col("category_id").isNotNull()), ["category_id"], order, cols)
    return keyed.unionByName(staged.where(F.col("category_id").isNull()).select(*cols))


def apply_windows(refresh: StarRefresh, raw_videos: DataFrame, raw_categories: DataFrame) -> list[str]:
    """Apply the load windows of both tables one after another; returns their names, which are the batch ids."""
    window = load_window(F.col("load_timestamp"))
    names = sorted({r[0] for df in (raw_videos, raw_categories) for r in df.select(window).distinct().collect()})
    for name in names:
        refresh.apply(name, *(df.where(window == name) for df in (raw_videos, raw_categories)))
    return names
