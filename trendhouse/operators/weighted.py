"""Top-n over weighted rows.

Reports that join a fact to dimensions on natural ids multiply each fact by
the number of matching dimension rows. Rather than materialising that
product (quadratic in a video's snapshot count), the joined relation is kept
as distinct rows with a multiplicity ``weight``, and top-n expands only the
rows that make the cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def capped_weight(*counts: Column, cap: int) -> Column:
    """Product of multiplicities, each capped at ``cap`` so it cannot overflow.

    Exact for a top-``cap`` selection: a row that alone fills the cut is
    equivalent to any larger multiplicity.
    """
    w = F.lit(1).cast("bigint")
    for c in counts:
        w = F.least(w * F.least(c.cast("bigint"), F.lit(cap).cast("bigint")), F.lit(cap).cast("bigint"))
    return w


def top_n_weighted(rows: DataFrame, partition: list[str], order: list[Column], n: int,
                   weight: str = "weight") -> DataFrame:
    """The first ``n`` rows per partition, each row repeated ``weight`` times.

    ``order`` must decide every output column so that tied rows are equal.
    The pre-cut ``row_number() <= n`` lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle (or ``TakeOrderedAndProject``
    without a partition), so a partition holding a third of all rows still
    ships at most ``n`` rows per map task.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        head = rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
    else:
        w = Window.orderBy(*order)
        head = rows.orderBy(*order).limit(n)
    before = F.coalesce(F.sum(weight).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    kept = head.withColumn("_before", before).where(F.col("_before") < n)
    copies = F.least(F.col(weight), F.lit(n) - F.col("_before"))
    return (kept.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), copies.cast("bigint"))))
                .drop("_before", "_copy", weight))


def top_n_per_key(rows: DataFrame, partition: list[str], order: list[Column], n: int) -> DataFrame:
    """Rows ranked at most ``n`` by ``row_number`` within each partition."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
