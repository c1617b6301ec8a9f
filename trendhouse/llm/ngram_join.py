"""Self-join of documents on the Jaccard similarity of their word n-gram sets.

1. Documents with the same words in the same order form one class. Only its
   member with the smallest row number, the representative, is compared.
2. Each representative gets a MinHash signature, cut into bands. Rows per band
   and number of bands follow from the threshold and the wanted recall.
3. Bands are shuffled by their hash. Members of one bucket are tied to its
   smallest member only, so a bucket makes as many rows as it has members.
4. Tied representatives are compared on their full n-gram sets, in tiles of
   bounded size. A tile counts its links by matrix products and reports, per
   representative, how many documents it is linked with and one link that
   leads to the smallest; it never reports all pairs.
5. A text that many documents share in part, like a header, can tie thousands
   of them together that are hardly alike. If it takes fewer comparisons, such
   a group is compared bucket by bucket instead, and a pair counts in the first
   band that both share only.

Words are runs of anything but white space, lower-cased. A text with fewer
than n words has one n-gram, all of its words; one without words has none and
is linked with nothing.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .repeated_passages import Beside, with_side
from .tables import documents, free_name, stored
from .words import runs, words_of

#: Representatives compared at once; a tile pairs two blocks of so many.
BLOCK = 512
TILES = "array<struct<group: long, band: int, blocks: int, block: int>>"
#: Columns of the 0/1 matrices that are multiplied at once.
FEATURES = 4096


def choose_bands(threshold: float, recall: float, most: int = 128) -> tuple[int, int]:
    """(bands, rows): the most rows per band with which pairs at ``threshold`` still meet with chance ``recall``.

    More rows mean fewer false candidates. At most ``most`` hash functions are used.
    """
    best = None
    for rows in range(1, most + 1):
        chance = threshold ** rows
        bands = math.ceil(math.log(1 - recall) / math.log1p(-chance)) if chance < 1 else 1
        if bands * rows > most:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"{most} hash functions can't reach a recall of {recall} at {threshold}")
    return best


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the texts' words and n-grams, each with the texts' bounds in it."""
    words = words_of(pc.utf8_split_whitespace(pc.utf8_lower(pc.fill_null(texts, ""))))
    distinct = pd.util.hash_array(words.distinct.to_numpy(zero_copy_only=False), categorize=False)
    distinct[pc.equal(words.distinct, "").to_numpy(zero_copy_only=False)] = 0  # what splitting leaves at the ends
    hashes = distinct[words.codes]
    real = hashes != 0
    sums = np.concatenate([[0], np.cumsum(real)])
    bounds, hashes = sums[words.bounds], hashes[real]
    counts = np.diff(bounds)
    grams = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    ends = np.cumsum(grams)
    at = np.repeat(bounds[:-1] - ends + grams, grams) + np.arange(ends[-1] if len(ends) else 0)
    last = np.repeat(bounds[1:], grams)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        out = _mix(out + np.where(at + k < last, padded[at + k], np.uint64(0)) + np.uint64(k + 1))
    return hashes, bounds, out, np.concatenate([[0], ends]).astype(np.int64)


def _signatures(n: int, bands: int, rows: int):
    seeds = np.random.default_rng(7).integers(1, 2**63, (2, bands * rows), dtype=np.uint64)
    factors, shifts = seeds[0] | np.uint64(1), seeds[1]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in runs(whole["text"], 1_000_000):
                batch = whole.slice(part.start, part.stop - part.start)
                words, word_bounds, grams, bounds = ngram_hashes(batch["text"], n)
                full = np.flatnonzero(np.diff(bounds))
                low = np.empty((len(factors), len(full)), np.uint64)
                for k in range(len(factors) if len(full) else 0):
                    low[k] = np.minimum.reduceat((grams * factors[k] + shifts[k]) >> np.uint64(16), bounds[full])
                keys = np.zeros((bands, len(full)), np.uint64)
                for k in range(len(factors)):
                    keys[k // rows] = _mix(keys[k // rows] + low[k] + np.uint64(k))
                data = words.tobytes()
                sizes = np.where(np.diff(bounds) > 0, bands, 0)
                yield pa.record_batch({
                    "row": batch["row"], "doc_id": batch["doc_id"],
                    "same": pa.array([blake2b(data[8 * a:8 * b], digest_size=16).digest() if b > a else None
                                      for a, b in zip(word_bounds, word_bounds[1:])], pa.binary()),
                    "bands": pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
                                                      np.ascontiguousarray(keys.T).view(np.int64).ravel())})

    return sign


def _sets(n: int, read: Callable[[int], pa.Table | None]):
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The n-gram sets of texts that ``read`` has a row for, with that row's columns."""
        for whole in batches:
            for batch, side in with_side(read, whole):
                if side is None or not side.num_rows:
                    continue
                texts = batch["text"].take(pc.index_in(side["row"].combine_chunks(), value_set=batch["row"]))
                for part in runs(texts, 1_000_000):
                    _, _, grams, bounds = ngram_hashes(texts[part], n)
                    own = side.slice(part.start, part.stop - part.start).combine_chunks()
                    yield pa.record_batch({
                        **{name: own[name].combine_chunks() for name in ("row", "copies", "tiles", "bands")},
                        "grams": pa.array([np.unique(grams[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())})

    return gather


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set of ``left`` shares with each of ``right``."""
    owner = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in (*left, *right)])
    _, feature, times = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    common = times > 1
    number = np.cumsum(common) - 1
    kept = common[feature]
    owner, feature = owner[kept], number[feature[kept]]
    order = np.argsort(feature, kind="stable")
    owner, feature = owner[order], feature[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(common.sum()), FEATURES):
        a, b = np.searchsorted(feature, [start, start + FEATURES])
        matrix = np.zeros((len(left) + len(right), min(FEATURES, int(common.sum()) - start)), np.float32)
        matrix[owner[a:b], feature[a:b] - start] = 1
        out += matrix[:len(left)] @ matrix[len(left):].T
    return out


def _compare(threshold: float):
    def tile(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        """Links between the tile's two blocks (or within its one block) at ``threshold`` or more."""
        _, band, first, second = key
        group = group.sort_values("row", ignore_index=True)
        sets = [np.frombuffer(x, np.uint64) for x in group["grams"]]
        rows, copies, block = (group[c].to_numpy() for c in ("row", "copies", "block"))
        a = np.flatnonzero(block == first)
        b = np.flatnonzero(block == second)
        sizes = np.array([len(x) for x in sets], float)
        shared = shared_counts([sets[k] for k in a], [sets[k] for k in b]).astype(float)
        linked = shared >= threshold * (sizes[a][:, None] + sizes[b][None, :] - shared) - 1e-9
        if first == second:
            np.fill_diagonal(linked, False)
        if band > 0:  # pairs that share an earlier band are counted there
            hashes = np.stack(group["bands"])[:, :band]
            for earlier in hashes.T:
                linked &= earlier[a][:, None] != earlier[b][None, :]
        root = np.arange(len(sets))
        while True:  # each takes the smallest root among its neighbours' until nothing changes
            old = root.copy()
            near = np.where(linked, root[b][None, :], len(sets)).min(axis=1, initial=len(sets))
            root[a] = np.minimum(root[a], near)
            near = np.where(linked, root[a][:, None], len(sets)).min(axis=0, initial=len(sets))
            root[b] = np.minimum(root[b], near)
            if (old == root).all():
                break
        links = np.zeros(len(sets), np.int64)
        links[a] = linked @ copies[b]
        if first != second:
            links[b] = copies[a] @ linked
        return pd.DataFrame({"row": rows, "to": rows[root], "links": links})[links > 0]

    return tile


def compared_groups(tied: DataFrame, bucketed: DataFrame) -> DataFrame:
    """Rows (row, tiles, by_band): the groups that each tied row is compared in, and its block in each.

    ``bucketed`` has a row (row, band, hash, low, members) for each member of a bucket.

    That is the row's component (band -1), or its buckets if a component has over
    one block and all of its buckets together make fewer pairs.
    """
    def tile(group: Column, band: Column, size: str) -> Column:
        blocks = F.ceil(F.col(size) / BLOCK).cast("int")
        return F.struct(group.alias("group"), band.cast("int").alias("band"), blocks.alias("blocks"),
                        F.pmod(F.xxhash64("row"), blocks).cast("int").alias("block"))

    nodes = tied.withColumnRenamed("node", "row")
    pairs = (bucketed.where("row = low").join(nodes, "row").groupBy("root")
             .agg(F.sum(F.col("members").cast("double") * F.col("members")).alias("pairs")))
    sizes = stored(nodes.groupBy("root").agg(F.count("*").alias("size")).join(pairs, "root", "left").select(
        "root", "size", F.coalesce((F.col("size") > BLOCK) & (F.col("pairs") < F.col("size").cast("double") * F.col("size")),
                                   F.lit(False)).alias("by_band")), "components")
    sized = nodes.join(sizes, "root")
    whole = sized.where("NOT by_band").select("row", F.array(tile(F.col("root"), F.lit(-1), "size")).alias("tiles"), "by_band")
    if sizes.where("by_band").isEmpty():
        return whole
    loose = bucketed.join(sized.where("by_band").select("row"), "row", "left_semi")
    return whole.unionByName(loose.groupBy("row").agg(F.collect_list(tile(F.col("hash"), F.col("band"), "members")).alias("tiles"))
                             .withColumn("by_band", F.lit(True)))


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 5,
                      threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """One row for each row of ``docs``: row, doc_id, class_row, n_links.

    row numbers the rows of ``docs``, which are read once and stored with their
    numbers. class_row is the smallest row that links lead to, directly or in
    steps, or the row itself. n_links counts the other rows with a similarity
    of ``threshold`` or more, copies included.
    """
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"),
                               F.col(text_column).alias("text")), "numbered")
    return _link(texts, n, threshold, recall)


def _link(texts: DataFrame, n: int = 5, threshold: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """:func:`similar_documents` for a stored table (row, doc_id, text)."""
    bands, rows = choose_bands(threshold, recall)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    signed = stored(texts.mapInArrow(_signatures(n, bands, rows),
                                     f"row long, doc_id {id_type}, same binary, bands array<long>"), "signatures")
    # The representatives' bands come along, so that no join has to fetch them.
    same = stored(signed.where("same is not null").groupBy("same").agg(F.min(F.struct("row", "bands")).alias("_low"), F.count("*").alias("copies"))
                  .select("same", F.col("_low.row").alias("first"), F.col("_low.bands").alias("bands"), "copies"), "same-words")

    banded = same.select(F.col("first").alias("row"), F.posexplode("bands").alias("band", "hash"))
    buckets = banded.groupBy("band", "hash").agg(F.min("row").alias("low"), F.count("*").alias("members")).where("members > 1")
    bucketed = stored(banded.join(stored(buckets, "buckets"), ["band", "hash"]), "bucketed")
    ties = bucketed.where("row > low").select(F.col("row").alias("a"), F.col("low").alias("b")).distinct()
    tied = stored(connected_components(ties), "candidates")

    members = compared_groups(tied, bucketed).join(same.select(F.col("first").alias("row"), "copies"), "row")
    bands_of = same.select(F.col("first").alias("row"), "bands").join(members.where("by_band").select("row"), "row", "left_semi")
    members = members.join(bands_of, "row", "left").drop("by_band")
    # Most texts are tied to none; all stay where they are, and each task reads the members among its own.
    sets = texts.select("row", "text").mapInArrow(
        _sets(n, Beside(members.select("row", "copies", "tiles", "bands"), "compared").reader()), f"row long, copies long, tiles {TILES}, bands array<long>, grams binary")
    tiles = (sets.select("row", "copies", "bands", "grams", F.inline("tiles"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("group", "band", "row", "copies", "bands", "block", "grams", F.least("block", "other").alias("i"),
                     F.greatest("block", "other").alias("j")))
    links = stored(tiles.groupBy("group", "band", "i", "j").applyInPandas(_compare(threshold), "row long, to long, links long"), "links")

    joined = connected_components(links.select(F.col("row").alias("a"), F.col("to").alias("b")))
    counts = links.groupBy("row").agg(F.sum("links").alias("links"))
    classes = (same.join(counts.withColumnRenamed("row", "first"), "first", "left")
               .join(joined.withColumnRenamed("node", "first"), "first", "left")
               .select("same", F.coalesce("root", "first").alias("class_row"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return signed.join(classes, "same", "left").select(
        "row", "doc_id", F.coalesce("class_row", "row").alias("class_row"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_similar(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **how) -> DataFrame:
    """``docs`` with the first row of each class of :func:`similar_documents`, all columns unchanged."""
    row = free_name(docs, "row")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    texts = numbered.select(F.col(row).alias("row"), F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    lost = _link(texts, **how).where("row <> class_row").select(F.col("row").alias(row))
    return numbered.join(lost, row, "left_anti").select(*docs.columns)


def ngram_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class, named by its smallest doc_id, and its number of links at five words and 0.8."""
    found = stored(similar_documents(documents(spark, folder)), "similar")
    names = found.groupBy("class_row").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return found.join(names, "class_row").select("doc_id", "class_id", "n_links", "class_size")
