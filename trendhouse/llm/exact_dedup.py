"""Exact deduplication that keeps frequent texts out of the shuffle.

A few texts, such as an empty page or a notice, can make up a third of a
corpus. Grouping by digest alone would send all their rows to one task. So:

1. A Misra-Gries style sketch (``approx_top_k``) finds the digests that may be
   frequent, with bounded memory and one partial result a task.
2. Their winners and group sizes are counted exactly, with partial
   aggregation. There are at most ``frequent`` of them, so they are broadcast
   and their rows are settled where they lie.
3. All other digests are rare and are grouped by an ordinary shuffle.

Texts are equal when their UTF-8 bytes are; a missing text counts as an empty
one. The row with the largest id stays; a row without id loses to any row with
one. If equal texts share the largest id too, exactly one of those rows stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import documents, free_name, stored

#: Digests settled by broadcast at most: 4096 rows of about 100 bytes.
FREQUENT = 4096
#: Counters of the sketch. Digests with over 1/2000 of the rows are sure to be found.
COUNTERS = 16384


def text_digest(text: Column | str) -> Column:
    """SHA-256 of the text's UTF-8 bytes, in lower-case hex."""
    return F.sha2(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")), 256)


def frequent_digests(digests: DataFrame, frequent: int = FREQUENT, counters: int = COUNTERS) -> DataFrame:
    """At most ``frequent`` rows (digest): those that may repeat often. ``digests`` has a column digest."""
    top = digests.agg(F.expr(f"approx_top_k(digest, {frequent}, {max(frequent, counters)})").alias("top"))
    return top.select(F.explode("top").alias("top")).where("top.count > 1").select(F.col("top.item").alias("digest"))


def mark_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    frequent: int = FREQUENT) -> DataFrame:
    """One row for each row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256."""
    rows = stored(docs.select(F.col(id_column).alias("doc_id"), text_digest(text_column).alias("digest"),
                              F.monotonically_increasing_id().alias("row")), "digests")
    order = F.struct("doc_id", "row")
    hot = stored(frequent_digests(rows, frequent), "frequent-digests")
    winners = (rows.join(F.broadcast(hot), "digest").groupBy("digest")
               .agg(F.max(order).alias("winner"), F.count("*").alias("group_size")))
    settled = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rest = (rows.join(F.broadcast(hot), "digest", "left_anti")
            .select("digest", "doc_id", "row", F.max(order).over(group).alias("winner"),
                    F.count("*").over(group).alias("group_size")))
    return settled.unionByName(rest).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col("winner.row") == F.col("row")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    frequent: int = FREQUENT) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged.

    Losing rows of frequent texts are dropped before the shuffle, by the
    broadcast winners. A window then keeps one row of each group; Spark also
    applies its limit before the shuffle.
    """
    digest, place = free_name(docs, "digest"), free_name(docs, "place")
    hot = stored(frequent_digests(docs.select(text_digest(text_column).alias("digest")), frequent), "frequent-digests")
    winners = (docs.select(text_digest(text_column).alias("digest"), F.col(id_column).alias("doc_id"))
               .join(F.broadcast(hot), "digest").groupBy("digest").agg(F.max("doc_id").alias("winner")))
    best = winners.select(F.col("digest").alias(digest), F.col("winner").alias(place))
    marked = docs.withColumn(digest, text_digest(text_column))
    left = marked.join(F.broadcast(best), digest, "left").where(
        F.col(place).isNull() | (F.col(id_column) == F.col(place))).drop(place)
    order = Window.partitionBy(digest).orderBy(F.col(id_column).desc_nulls_last())
    return left.withColumn(place, F.row_number().over(order)).where(F.col(place) == 1).select(*docs.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return mark_duplicates(documents(spark, folder))
