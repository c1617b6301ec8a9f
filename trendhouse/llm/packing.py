"""Packing of documents into training sequences of several permitted lengths.

Documents are dealt evenly into groups, and each group is packed on its own by
best fit: from the longest to the shortest, a piece goes into the open sequence
that it fills best. If none has room, a new one is opened with the permitted
length that costs least per token it can be filled with, given what is left to
pack. At the end each sequence shrinks to the least permitted length that holds
its pieces.

Documents longer than the longest permitted length are cut into pieces: full
ones, then the rest. Every row gets at least one piece, also one without
tokens; a missing or negative length counts as 0. Only ids and lengths are
moved, never texts.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents

#: Permitted sequence lengths in tokens.
SEQUENCE_LENGTHS = (2048, 4096, 8192, 16384)
#: Rows that are packed together. More rows leave fewer part-filled sequences; each takes about 100 bytes.
GROUP_ROWS = 100_000


def sequence_cost(length: int, start: float = 256.0, attention: float = 131_072.0) -> float:
    """Cost of training on a sequence: its tokens, a fixed part, and attention, which grows with the square."""
    return length + start + length * length / attention


def best_fit(lengths: np.ndarray, permitted: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, and each sequence's length. No piece is longer than the longest one."""
    sizes = sorted(permitted)
    costs = {size: sequence_cost(size) for size in sizes}
    order = np.argsort(-lengths, kind="stable")
    left = int(lengths.sum())
    place, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened: list[int] = []  # permitted length of each sequence
    rooms: list[int] = []  # distinct amounts of free room, ascending
    having: dict[int, list[int]] = defaultdict(list)  # sequences by free room
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            number = having[room].pop()
            if not having[room]:
                del rooms[at]
        else:
            room = min((s for s in sizes if s >= length), key=lambda s: (costs[s] / max(1, min(s, left)), s))
            number = len(opened)
            opened.append(room)
        place[item], offset[item] = number, opened[number] - room
        left -= length
        room -= length
        if not having[room]:
            insort(rooms, room)
        having[room].append(number)
    used = np.bincount(place, weights=lengths, minlength=len(opened)).astype(np.int64)
    return place, offset, np.array(sizes)[np.searchsorted(sizes, used)]


def pack(docs: DataFrame, length: Column | str, id_column: str = "doc_id",
         permitted: Sequence[int] = SEQUENCE_LENGTHS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Pieces of all rows: doc_id, piece, start and n_tokens in the document, sequence_id, offset and sequence_length."""
    longest = max(permitted)
    slim = docs.select(F.col(id_column).alias("doc_id"),
                       F.greatest(F.lit(0), F.coalesce(length if isinstance(length, Column) else F.col(length), F.lit(0)))
                       .cast("long").alias("length"), F.monotonically_increasing_id().alias("row"))
    groups = max(1, -(-docs.count() // group_rows))
    id_type = slim.schema["doc_id"].dataType.simpleString()

    def pack_group(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        pieces = np.maximum(1, -(-lengths // longest))
        owner = np.repeat(np.arange(len(lengths)), pieces)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        size = np.minimum(longest, lengths[owner] - piece * longest)
        place, offset, capacity = best_fit(size, permitted)
        group = table["group"][0].as_py() << 32
        return pa.table({"doc_id": table["doc_id"].take(pa.array(owner)), "piece": piece, "start": piece * longest, "n_tokens": size,
                         "sequence_id": place + group, "offset": offset, "sequence_length": capacity[place]})

    # groups are dealt by row number, so neither a source nor a repeated text gathers in one
    return (slim.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups))).groupBy("group")
            .applyInArrow(pack_group, f"doc_id {id_type}, piece long, start long, n_tokens long, sequence_id long, "
                                      "offset long, sequence_length long"))


def byte_tokens(text: Column | str) -> Column:
    """Tokens of a text for a byte-level model: its UTF-8 bytes and an end mark."""
    return F.coalesce(F.octet_length(text), F.lit(0)) + 1


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in byte-level training sequences."""
    return pack(documents(spark, folder), byte_tokens("text"))
