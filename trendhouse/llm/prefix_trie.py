"""A trie of all prefixes that conversations share, with what caching each prefix would save.

1. A turn's role and text become a token of fixed width: a digest and the text's
   length. A conversation is one string of tokens; equal ones are counted once.
2. These strings are dealt out by ranges, in order, so most prefixes lie in one
   shard. There each shard numbers its tokens in order and puts its strings into
   a ternary search tree, medians first, which keeps it balanced. One pass from
   the last node to the first adds up members, leaves and savings.
3. Only prefixes of a shard's first and last string may go on in other shards.
   They are merged by key, and what lies below them is added up in steps of
   1, 2, 4, ... levels.

Equal role and text make equal turns; missing ones count as empty. A
conversation without turns ends at the root. A table without conversations has
no nodes. Conversations that share an id count each for itself. Rows without id
have no place here and are left out. A conversation's tokens (40 bytes a turn)
must fit into a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import md5, sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

#: Characters of a token: 32 of its digest, 8 of the text's length.
TOKEN = 40
#: A shard's tree is closed after so many turns.
SHARD_TURNS = 500_000
#: Ids that are written out and hashed at once.
CHUNK = 10_000

NODE = ("shard long, key string, parent_key string, parent_conv_id long, conv_id long, depth long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, chars long, ends_sha256 string")


def turn_token(turn: Column) -> Column:
    """The token of a turn (role, text)."""
    role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    return F.concat(digest, F.lpad(F.hex(F.char_length(text)), 8, "0"))


def joined_id_digests(members: DataFrame) -> DataFrame:
    """Rows (leaf, ends_sha256): the SHA-256 of each leaf's conv_ids, ascending and joined by commas.

    ``members`` has leaf and conv_id. Ids are sorted and written out in many
    tasks; one task a leaf then only reads the pieces in order, one at a time.
    """

    def write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            found, ids = [], batch["conv_id"].to_pylist()
            start = 0
            for leaf, group in groupby(batch["leaf"].to_pylist()):
                size = sum(1 for _ in group)
                for k in range(start, start + size, CHUNK):
                    found.append((leaf, place, ",".join(map(str, ids[k:min(k + CHUNK, start + size)]))))
                    place += 1
                start += size
            if found:
                yield pa.record_batch(dict(zip(("leaf", "place", "ids"), zip(*found))))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (pair for batch in batches for pair in zip(batch["leaf"].to_pylist(), batch["ids"].to_pylist()))
        found = []
        for leaf, group in groupby(pieces, key=lambda pair: pair[0]):
            total = sha256(next(group)[1].encode())
            for _, ids in group:
                total.update(f",{ids}".encode())
            found.append((leaf, total.hexdigest()))
            if len(found) == CHUNK:
                yield pa.record_batch(dict(zip(("leaf", "ends_sha256"), zip(*found))))
                found = []
        if found:
            yield pa.record_batch(dict(zip(("leaf", "ends_sha256"), zip(*found))))

    pieces = (members.select("leaf", "conv_id").repartitionByRange("leaf", "conv_id").sortWithinPartitions("leaf", "conv_id")
              .mapInArrow(write_out, "leaf string, place long, ids string"))
    return pieces.repartition("leaf").sortWithinPartitions("leaf", "place").mapInArrow(digest, "leaf string, ends_sha256 string")


class TernaryTree:
    """Strings of numbers; of the nodes below one, smaller ones hang on its left and larger ones on its right."""

    def __init__(self):
        self.token, self.left, self.right, self.below, self.parent, self.depth = [-1], [0], [0], [0], [-1], [0]

    def insert(self, tokens: list[int]) -> int:
        """The node of ``tokens``, made if there is none."""
        node = 0
        for token in tokens:
            links, at = self.below, node
            while (other := links[at]) and self.token[other] != token:
                links, at = (self.left if token < self.token[other] else self.right), other
            if not other:
                other = links[at] = len(self.token)
                for values, value in ((self.token, token), (self.left, 0), (self.right, 0), (self.below, 0),
                                      (self.parent, node), (self.depth, self.depth[node] + 1)):
                    values.append(value)
            node = other
        return node


def medians_first(count: int) -> Iterator[int]:
    """The numbers below ``count``, each range's middle before the rest of it."""
    ranges = [(0, count)]
    for start, end in ranges:
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(start, middle), (middle + 1, end)]


def shard_nodes(paths: list[str], counts: list[int], ids: list[int], ends: list[str], shard: int) -> pa.RecordBatch:
    """All nodes of a shard's sorted ``paths``. Those that may go on in other shards have a key, and don't count what lies
    below other keyed nodes."""
    data = np.frombuffer("".join(paths).encode(), f"S{TOKEN}")
    dictionary, numbers = np.unique(data, return_inverse=True)
    bounds = np.cumsum([0, *(len(path) // TOKEN for path in paths)])
    numbers, tree = numbers.tolist(), TernaryTree()
    ending = {}
    for k in medians_first(len(paths)):
        ending[tree.insert(numbers[bounds[k]:bounds[k + 1]])] = k
    size = len(tree.token)
    keys: list[str | None] = [None] * size
    for k in (0, len(paths) - 1):
        for node, key in zip(_way(tree, next(n for n, i in ending.items() if i == k)), _prefix_keys(paths[k])):
            keys[node] = key
    chars = [0, *(int(dictionary[token][32:], 16) for token in tree.token[1:])]
    n_convs, children, leaves, saved = ([0] * size for _ in range(4))
    least: list[int | None] = [None] * size
    for node, k in ending.items():
        n_convs[node], least[node] = counts[k], ids[k]
    for node in range(size - 1, -1, -1):  # nodes come after those they hang below
        above = tree.parent[node]
        if keys[node] is None:
            leaves[node] = leaves[node] or 1
            saved[node] += (n_convs[node] - 1) * chars[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
        if node:
            n_convs[above] += n_convs[node]
            least[above] = least[node] if least[above] is None else min(least[above], least[node])
    parents = [None, *tree.parent[1:]]
    columns = (
        [shard] * size, keys, [None if p is None else keys[p] for p in parents], [None if p is None else least[p] for p in parents],
        least, tree.depth, n_convs, children, leaves, saved, chars, [ends[ending[n]] if n in ending else None for n in range(size)])
    names = [field.split()[0] for field in NODE.split(", ")]
    types = [pa.string() if field.endswith("string") else pa.int64() for field in NODE.split(", ")]
    return pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, types)], names)


def _way(tree: TernaryTree, node: int) -> list[int]:
    """The nodes from the root to ``node``."""
    way = [node]
    while node:
        way.append(node := tree.parent[node])
    return way[::-1]


def _prefix_keys(path: str) -> Iterator[str]:
    """A key for each prefix of ``path``, from none to all of its tokens."""
    digest = md5(usedforsecurity=False)
    yield digest.hexdigest()
    for k in range(0, len(path), TOKEN):
        digest.update(path[k:k + TOKEN].encode())
        yield digest.hexdigest()


def _build(shard_turns: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    held, size = [], 0
    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name in ("path", "n_convs", "conv_id", "ends_sha256"))):
            held.append(row)
            size += len(row[0]) // TOKEN + 1
            if size >= shard_turns:
                yield shard_nodes(*map(list, zip(*held)), shard)
                held, size, shard = [], 0, shard + 1
    if held:
        yield shard_nodes(*map(list, zip(*held)), shard)


def merge_shared(nodes: DataFrame) -> DataFrame:
    """One row for each key of ``nodes``, with all that lies below it."""
    totals = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = stored(nodes.groupBy("key").agg(
        F.min("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *totals,
        F.max("chars").alias("chars"), F.max("ends_sha256").alias("ends_sha256")), "shared-prefixes")
    children = merged.where("parent_key is not null").groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    merged = (merged.join(children, "key", "left").join(parents, "parent_key", "left")
              .withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
              .withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
              .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars")).drop("more")
              .withColumn("above", F.col("parent_key")))
    merged = stored(merged, "shared-prefixes")
    deepest, reach = merged.agg(F.max("depth")).first()[0] or 0, 1
    while reach <= deepest:  # each node has what lies less than ``reach`` levels below it; ``above`` is so many levels up
        below = merged.where("above is not null").groupBy(F.col("above").alias("key")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        up = merged.select(F.col("key").alias("above"), F.col("above").alias("higher"))
        merged = stored(merged.join(below, "key", "left").join(up, "above", "left")
                        .withColumn("n_leaves", F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0)))
                        .withColumn("saved_tokens", F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0)))
                        .withColumn("above", F.col("higher")).drop("higher", "more_leaves", "more_saved"), "shared-prefixes")
        reach *= 2
    return merged


def prefix_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct prefix of ``conversations`` (conv_id, turns: array of role and text), the empty one included.

    Columns: conv_id (the smallest member), depth, parent_conv_id (its parent's),
    n_convs (members), n_children, n_leaves (childless nodes in its subtree),
    saved_tokens (over its subtree, each node's members but one times the
    characters of its last text), ends_sha256 (of the ids of conversations that
    end here).
    """
    path = F.array_join(F.transform(F.coalesce("turns", F.array()), turn_token), "")
    members = stored(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), path.alias("path"))
                     .withColumn("leaf", F.md5("path")), "conversation-paths")
    paths = members.groupBy("path", "leaf").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    distinct = stored(paths.join(joined_id_digests(members), "leaf"), "distinct-paths")
    nodes = stored(distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(partial(_build, shard_turns), NODE), "trie-nodes")

    shared = merge_shared(nodes.where("key is not null"))
    inner = nodes.where("key is null")
    # A node's parent is looked up within its shard, so that a parent with very many children isn't one hot key.
    own = nodes.where("key is not null").select("shard", F.col("key").alias("parent_key")).join(
        shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found")), "parent_key")
    below_shared = inner.where("parent_key is not null").join(own, ["shard", "parent_key"]).withColumn("parent_conv_id", F.col("found"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    return (inner.where("parent_key is null").select(*columns).unionByName(below_shared.select(*columns))
            .unionByName(shared.select(*columns)))
