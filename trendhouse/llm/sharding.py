"""Shards of nearly equal size from a k-d tree over the documents' metadata.

The table is split again and again at a weighted median: each node takes the
dimension along which its documents spread the most (size, source or language)
and is cut where the bytes are in proportion to the shards on either side. So
documents in a shard are alike, and shards differ by little more than a
document.

The medians are found over all rows, without sorting them: bytes are summed in
equal intervals, and the one with the median is divided further. Only these sums,
at most 1024 a node, reach the driver.

A document's size is its text's UTF-8 bytes plus 16; a missing text has none.
Equal texts share a shard, unless together they weigh more than one; only then are
they dealt to several points of the tree. Groups of copies that weigh over a
hundredth of a shard, of which there are at most a hundred times as many as
shards, are given to the emptiest shards first; the tree fills what room is left.
Other equal texts lie at one point. Missing sources and languages count as empty,
and rows without id are dealt out like all others.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heapify, heapreplace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import documents, stored

#: Bytes that each row takes besides its text.
ROW_BYTES = 16
#: Intervals in which bytes are summed at once.
INTERVALS = 1024
#: Bits of a place that tell points with equal metadata apart, and all bits.
TIE_BITS, BITS = 38, 62
DIMENSIONS = ("by_size", "by_source", "by_lang")
#: Rows that are numbered in one task.
NUMBERED = 100_000


@dataclass
class Node:
    """Shards ``first`` to ``first + count - 1``; once split, documents before ``cut`` are in ``below``."""

    first: int
    count: int
    dimension: str = ""
    cut: int = 0
    below: Node | None = None
    above: Node | None = None

    def shard(self) -> Column:
        """The first shard of the undivided node that a document is in."""
        if self.below is None:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < F.lit(self.cut).cast("long"), self.below.shard()).otherwise(self.above.shard())


def _place(value: Column, tie: Column) -> Column:
    """A point's place along a dimension; ``value`` is from 0 to 1."""
    return F.shiftleft(F.floor(value * ((1 << BITS - TIE_BITS) - 1)).cast("long"), TIE_BITS).bitwiseOR(
        tie.bitwiseAND(F.lit((1 << TIE_BITS) - 1)))


def _spread(text: str) -> Column:
    """A number from 0 to 1 that is the same for equal strings."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(1 << 20)) / (1 << 20)


def _share(room: list[int], node: Node) -> float:
    """How much of a node's room is in the first half of its shards."""
    own = room[node.first:node.first + node.count]
    return sum(own[:node.count // 2]) / sum(own) if sum(own) else node.count // 2 / node.count


def place_groups(groups: list[tuple[int, int]], shards: int, size: float) -> tuple[dict[int, int], list[int]]:
    """A shard for each of ``groups`` (key, weight), the heaviest first, and the bytes that shards of ``size`` have left."""
    room = [(-size, shard) for shard in range(shards)]
    heapify(room)
    placed = {}
    for key, weight in sorted(groups, key=lambda group: (-group[1], group[0])):
        free, shard = room[0]
        placed[key] = shard
        heapreplace(room, (free + weight, shard))
    return placed, [max(0, int(-free)) for free, _ in sorted(room, key=lambda x: x[1])]


def _split(rows: DataFrame, root: Node, nodes: list[Node], spare: int, room: list[int]) -> None:
    """Split all of ``nodes``, which have over one shard each, at the weighted median of their widest dimension.

    Bytes on either side are in proportion to the ``room`` of the shards there. A
    cut may miss that by half of ``spare`` bytes, or by half a point.
    """
    at = root.shard().alias("node")
    ranges = {r["node"]: r for r in rows.groupBy(at).agg(
        F.sum("size").alias("bytes"), *(f(d).alias(f"{n}_{d}") for d in DIMENSIONS for n, f in (("low", F.min), ("high", F.max)))).collect()}
    open_at: dict[int, tuple[int, int, float]] = {}  # node: interval's start and width, bytes wanted before the cut in it
    for node in nodes:
        node.dimension = DIMENSIONS[0]
        if found := ranges.get(node.first):
            node.dimension = max(DIMENSIONS, key=lambda d: found[f"high_{d}"] - found[f"low_{d}"])
            low, high = (found[f"{n}_{node.dimension}"] for n in ("low", "high"))
            node.cut = low
            open_at[node.first] = low, -(-(high - low + 1) // INTERVALS), found["bytes"] * _share(room, node)
    by_first = {node.first: node for node in nodes}
    while open_at:
        ahead, width = (F.coalesce(*(F.when(F.col("node") == first, value) for first, value in values.items())) for values in (
            {first: F.col(by_first[first].dimension) - F.lit(low).cast("long") for first, (low, _, _) in open_at.items()},
            {first: F.lit(width).cast("long") for first, (_, width, _) in open_at.items()}))
        sums: dict[int, dict[int, int]] = {first: {} for first in open_at}
        counted = (rows.withColumn("node", at).where(F.col("node").isin(list(open_at)))
                   .select("node", "size", ahead.alias("ahead"), width.alias("width"))
                   .where(F.col("ahead").between(F.lit(0), F.col("width") * INTERVALS - 1))
                   .groupBy("node", F.expr("ahead div width").alias("interval")).agg(F.sum("size").alias("bytes")))
        for row in counted.collect():  # at most INTERVALS rows a node
            sums[row["node"]][row["interval"]] = row["bytes"]
        for first, (low, width, wanted) in list(open_at.items()):
            interval = 0
            for interval in sorted(sums[first]):
                if wanted < sums[first][interval]:
                    break
                wanted -= sums[first][interval]
            else:
                interval += 1
            start, inside = low + interval * width, sums[first].get(interval, 0)
            if width == 1 or inside <= spare:
                by_first[first].cut = start + width * (2 * wanted > inside > 0)
                del open_at[first]
            else:
                open_at[first] = start, -(-width // INTERVALS), wanted
    for node in nodes:
        half = node.count // 2
        node.below, node.above = Node(node.first, half), Node(node.first + half, node.count - half)


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Rows (doc_id, size, text_crc32, shard, slot) for all of ``docs`` (doc_id, text, source, lang).

    slot numbers the rows of a shard from 0, without gaps.
    """
    text = F.coalesce("text", F.lit(""))
    slim = stored(docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                              F.xxhash64(text).alias("same"), "source", "lang", F.monotonically_increasing_id().alias("row")), "sizes")
    total, n_rows = slim.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    copies = stored(slim.groupBy("same").agg(F.sum("size").alias("weight"), F.count("*").alias("rows"), F.min("source").alias("source"),
                                             F.min("lang").alias("lang")).where("rows > 1"), "copies")
    heavy = copies.where((F.col("weight") * 100 * shards > total) & (F.col("weight") * shards <= total)).select("same", "weight")
    fixed, room = place_groups([tuple(group) for group in heavy.collect()], shards, total / shards)  # under 100 * shards groups
    fixed = F.broadcast(docs.sparkSession.createDataFrame(list(fixed.items()), "same long, fixed int"))
    # Copies that outweigh a shard are the only ones with several points.
    points = F.when(F.col("weight") * shards > total, F.ceil(F.col("weight") / max(1, total // (100 * shards)))).otherwise(1).cast("long")
    tie = F.xxhash64("same", F.pmod(F.xxhash64("row"), points))
    rows = stored(slim.join(copies.withColumnsRenamed({"source": "one_source", "lang": "one_lang"}), "same", "left")
                  .join(fixed, "same", "left").withColumns({"source": F.when(F.col("rows").isNull(), F.col("source")).otherwise(F.col("one_source")),
                                "lang": F.when(F.col("rows").isNull(), F.col("lang")).otherwise(F.col("one_lang")), "tie": tie})
                  .select("doc_id", "size", "text_crc32", "row", "fixed", _place(F.log2("size") / 40, F.col("tie")).alias("by_size"),
                          _place(_spread("source"), F.col("tie")).alias("by_source"),
                          _place(_spread("lang"), F.col("tie")).alias("by_lang")), "points")
    root = Node(0, shards)
    level = [root]
    while level := [node for node in level if node.count > 1]:
        _split(rows.where("fixed IS NULL"), root, level, total // (500 * shards), room)
        level = [child for node in level for child in (node.below, node.above)]

    placed = rows.select("doc_id", "size", "text_crc32", F.coalesce("fixed", root.shard()).alias("shard"), "row",
                         F.pmod(F.xxhash64("row"), F.lit(n_rows // NUMBERED + 1)).alias("part"))
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("here"))
    before = Window.partitionBy("shard").orderBy("part")
    starts = counts.select("shard", "part", (F.sum("here").over(before) - F.col("here")).alias("start"))
    own = Window.partitionBy("shard", "part").orderBy("row")
    return placed.join(starts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.row_number().over(own) - 1).alias("slot"))


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard and its slot in it."""
    return assign_shards(documents(spark, folder), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
