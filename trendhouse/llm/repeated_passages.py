"""Removes passages that occur more than once in a corpus, by a run-length index of the places where texts may repeat.

A byte goes if it lies in a string of ``length`` bytes that also starts
somewhere else, in another document or in the same one; such strings may
overlap. All strings are judged on the texts as they came. Texts are UTF-8
bytes; a missing or empty text has none and loses none.

1. Every string of ``length`` bytes has an anchor: the one of its ``GRAM``-byte
   pieces with the least hash. Equal strings have it at the same place. About
   every 70th byte is an anchor, and only anchors are shuffled.
2. The surroundings of an anchor hold all strings that it stands for. If they
   occur twice as a whole, they go as a whole. Pieces that occur once are done.
3. All other surroundings are lined up at their anchors and indexed column by
   column, as a positional Burrows-Wheeler transform: rows are kept in the order
   of what they hold up to the column, read backwards. Rows that go on with the same byte
   form a run. Within a run, neighbours and their common length stay as they
   are, so only run ends are worked out anew. The longest match of a row that
   ends at the column is the one with a neighbour in this order.

Texts are stored once and never shuffled. What is found for them is stored by
the part of the corpus it belongs to and read beside it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .exact_dedup import frequent_digests
from .tables import documents, stored
from .token_files import open_store
from .words import runs

#: Bytes in a piece that can be an anchor.
GRAM = 32
#: Never part of UTF-8: fills the space between documents.
PAD = 255
#: Places whose hashes are held at once.
BLOCK = 1 << 17
#: Surroundings that are indexed together, unless one anchor has more.
PANEL = 20_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    return x


def _pieces(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place of ``data`` on."""
    out = _mix(np.ndarray(len(data) - 7, "<u8", data, strides=(1,)))
    step = 8
    while step < GRAM:
        out = _mix(out[:-step] * np.uint64(0x9E3779B97F4A7C15) + out[step:])
        step *= 2
    return out


def _sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` of each ``width`` values in a row."""
    step = 1
    while 2 * step <= width:
        values = best(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return best(values[:-rest], values[rest:]) if rest else values


def find_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the anchors in ``data``, hashes of their pieces and of their surroundings.

    ``data`` holds texts with at least ``length`` times ``PAD`` before, between and after them.
    """
    reach = length - GRAM
    last = np.maximum.accumulate(np.where(data == PAD, np.arange(len(data), dtype=np.int32), np.int32(0)))
    found = []
    for start in range(reach, len(data) - length, BLOCK):
        end = min(start + BLOCK, len(data) - length)
        hashes = _pieces(data[start - reach:end + length])
        least = _sliding(np.minimum, hashes, reach + 1)[:end - start + reach]
        begins = np.arange(start - reach, end)
        least = np.where(last[begins + length - 1] < begins, least, np.uint64(0))  # a string with a pad is none
        at = np.flatnonzero(_sliding(np.maximum, least, reach + 1) == hashes[reach:reach + end - start])
        around = np.zeros(len(at), np.uint64)
        for shift in (*range(0, reach + length - GRAM, GRAM), reach + length - GRAM):
            around = _mix(around * np.uint64(0x9E3779B97F4A7C15) + hashes[at + shift] + np.uint64(shift))
        found.append((at + start, hashes[at + reach], around))
    return tuple(np.concatenate(x) if x else np.empty(0, np.uint64) for x in (zip(*found) if found else ((), (), ())))


def _padded(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """All ``texts`` with pads around them, and where each begins."""
    pad = bytes([PAD]) * length
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + length
    return np.frombuffer(pad + pad.join(texts) + pad * 2, np.uint8), np.cumsum(sizes) - sizes + length


def _anchors(length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            whole = whole.filter(pc.greater_equal(pc.binary_length(whole["text"]), length))
            for part in runs(whole["text"]):
                rows, texts = (whole[name][part] for name in ("row", "text"))
                data, begins = _padded(texts.cast(pa.binary()).to_pylist(), length)
                at, piece, around = find_anchors(data, length)
                owner = np.searchsorted(begins, at, "right") - 1
                yield pa.record_batch({"row": rows.take(pa.array(owner)), "at": (at - begins[owner]).astype(np.int32),
                                       "piece": piece.view(np.int64), "around": around.view(np.int64)})

    return scan


def repeated_columns(panel: np.ndarray, length: int) -> np.ndarray:
    """For each row of ``panel`` and column, whether the ``length`` bytes from there stand in the same columns of another row."""
    rows, width = panel.shape
    columns = np.ascontiguousarray(panel.T)
    out = np.zeros((max(0, width - length + 1), rows), bool)
    order, since = np.arange(rows), np.zeros(rows + 1, np.int32)  # since: from which column on a row equals the one before it
    for column, values in enumerate(columns):
        values = values[order]
        heads = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        symbols = values[heads]
        by_symbol = np.argsort(symbols, kind="stable")  # each run now follows the one before it with the same byte
        fresh = np.full(len(heads), column + 1, np.int32)
        follows = np.flatnonzero(symbols[by_symbol[1:]] == symbols[by_symbol[:-1]])
        run, before = by_symbol[follows + 1], by_symbol[follows]
        if len(run):
            most = np.maximum.reduceat(since[:rows], heads)
            between = np.maximum.reduceat(most, np.column_stack([before + 1, run]).ravel())[::2]
            fresh[run] = np.maximum(between, since[heads[run]])
        since[heads] = fresh
        since[:rows][values == PAD] = column + 1
        moved = np.argsort(values, kind="stable")
        order, since[:rows] = order[moved], since[moved]
        since[rows] = column + 1
        if column >= length - 1:
            out[column - length + 1, order] = np.minimum(since[:-1], since[1:]) <= column + 1 - length
    return out.T


def _spans(flags: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``flags``, and the spans that strings starting at the flags of a run cover."""
    edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    owner, first = np.nonzero(edges == 1)
    return owner, first, np.nonzero(edges == -1)[1] - 1 + length


def _compare(length: int):
    reach = length - GRAM

    def index(rows: pa.Table) -> pa.RecordBatch:
        panel = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8).reshape(-1, reach + length)
        owner, first, end = _spans(repeated_columns(panel, length), length)
        begin = rows["at"].to_numpy()[owner] - reach
        return pa.record_batch({"row": rows["row"].to_numpy()[owner], "start": (begin + first).astype(np.int32),
                                "end": (begin + end).astype(np.int32)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            if count >= PANEL:  # close the panel where the piece changes
                others = np.flatnonzero(batch["piece"].to_numpy() != held[-1]["piece"][-1].as_py())
                if len(others):
                    yield index(pa.Table.from_batches([*held, batch.slice(0, others[0])]))
                    held, count, batch = [], 0, batch.slice(others[0])
            held.append(batch)
            count += batch.num_rows
        if count:
            yield index(pa.Table.from_batches(held))

    return compare


class Beside:
    """A table stored by part of the corpus, so that a task reads only what belongs to the rows it has.

    ``row`` is what ``monotonically_increasing_id`` gave: its upper bits number the part.
    """

    def __init__(self, df: DataFrame, label: str):
        self.path = new_run_dir(df.sparkSession, label)
        part = F.shiftright("row", 33).alias("part")
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df.select("*", part).repartition(n, "part").sortWithinPartitions("part", "row").write.partitionBy("part").parquet(self.path)

    def reader(self) -> Callable[[int], pa.Table | None]:
        return partial(_read_part, self.path)


@lru_cache(maxsize=1)
def _read_part(path: str, part: int) -> pa.Table | None:
    """The rows that :class:`Beside` has stored for ``part``, by row."""
    store, root = open_store(f"{path}/part={part}")
    if store.get_file_info(root).type == fs.FileType.NotFound:
        return None
    files = [x.path for x in store.get_file_info(fs.FileSelector(root)) if x.path.endswith(".parquet")]
    return pa.concat_tables([pq.ParquetFile(store.open_input_file(x)).read() for x in files]).sort_by("row")


def with_side(read: Callable[[int], pa.Table | None], batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, pa.Table | None]]:
    """``batch`` by parts of the corpus, each with the rows beside it that belong to its range of rows."""
    numbers = batch["row"].to_numpy()
    edges = [0, *(np.flatnonzero(np.diff(numbers >> 33)) + 1).tolist(), len(numbers)]
    for a, b in zip(edges, edges[1:]):
        if a < b:
            side = read(int(numbers[a] >> 33))
            if side is not None:
                low, high = np.searchsorted(side["row"].to_numpy(), [numbers[a:b].min(), numbers[a:b].max() + 1])
                side = side.slice(low, high - low)
            yield batch.slice(a, b - a), side


def _surroundings(length: int, read: Callable[[int], pa.Table | None]):
    reach = length - GRAM

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, side in with_side(read, whole):
                if side is None or not side.num_rows:
                    continue
                places = pc.index_in(side["row"], value_set=batch["row"]).to_numpy()
                needed, owner = np.unique(places, return_inverse=True)
                data, begins = _padded(batch["text"].take(pa.array(needed)).cast(pa.binary()).to_pylist(), length)
                first = begins[owner] + side["at"].to_numpy() - reach
                for k in range(0, len(first), 10_000):
                    panel = data[first[k:k + 10_000, None] + np.arange(reach + length)]
                    some = side.slice(k, 10_000).combine_chunks()
                    yield pa.record_batch({
                        **{name: some[name].combine_chunks() for name in ("row", "at", "piece")},
                        "bytes": pa.Array.from_buffers(pa.binary(reach + length), len(panel), [None, pa.py_buffer(panel.tobytes())]).cast(pa.binary())})

    return cut


def _removal(read: Callable[[int], pa.Table | None]):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, side in with_side(read, whole):
                rows = batch["row"].to_numpy()
                own = side["row"].to_numpy() if side is not None else np.empty(0, np.int64)
                bounds = np.searchsorted(own, rows), np.searchsorted(own, rows, "right")
                starts, ends = (side[x].to_numpy() if side is not None else own for x in ("start", "end"))
                starts = np.maximum(starts, 0)
                found = []
                for text, a, b in zip(batch["text"].cast(pa.binary()), *bounds):
                    text, spans = text.as_py() or b"", []
                    if a < b:
                        by_start = np.argsort(starts[a:b], kind="stable")
                        first, last = starts[a:b][by_start], np.maximum.accumulate(ends[a:b][by_start])
                        breaks = np.flatnonzero(first[1:] > last[:-1])
                        spans = list(zip(first[[0, *(breaks + 1)]].tolist(), np.minimum(last[[*breaks, -1]], len(text)).tolist()))
                    kept = b"".join(text[x:y] for x, y in zip([0, *(end for _, end in spans)], [*(start for start, _ in spans), len(text)]))
                    found.append((len(text), len(text) - len(kept), [{"start": x, "end": y} for x, y in spans], kept))
                n_bytes, n_removed, removed, kept = zip(*found)
                yield pa.record_batch({"row": batch["row"], "doc_id": batch["doc_id"], "n_bytes": pa.array(n_bytes, pa.int64()),
                                       "n_removed": pa.array(n_removed, pa.int64()),
                                       "removed": pa.array(removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                                       "kept": pa.array(kept, pa.binary())})

    return remove


def classify_anchors(anchors: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans (row, start, end) that repeat as a whole, and anchors (row, at, piece) whose surroundings are to be compared.

    Surroundings that very many places share are found by a sketch and settled
    where they lie, without a shuffle; one of them is still compared.
    """
    hot = stored(frequent_digests(anchors.select(F.col("around").alias("digest"))), "frequent-surroundings")
    hot = F.broadcast(hot.withColumnRenamed("digest", "around"))
    often = stored(anchors.join(hot, "around").groupBy("around").agg(F.min(F.struct("row", "at", "piece")).alias("first"),
                                                                     F.count("*").alias("times")), "settled-surroundings")
    settled = anchors.join(F.broadcast(often.where("times > 1").select("around")), "around").select(
        "row", "at", "piece", F.lit(True).alias("whole"), F.lit(False).alias("compared"))
    by_piece = Window.partitionBy("piece").orderBy("around")
    around = F.col("around")
    same, other = ([F.coalesce(test(f("around").over(by_piece)), F.lit(False)) for f in (F.lag, F.lead)]
                   for test in (lambda x: x == around, lambda x: x != around))
    # The first or last of equal surroundings stands for them if others with this piece lie next to it.
    rest = (anchors.join(hot, "around", "left_anti").unionByName(often.select("first.*", "around"))
            .select("row", "at", "piece", (same[0] | same[1]).alias("whole"), (other[0] | other[1]).alias("compared")))
    classes = stored(settled.unionByName(rest).where("whole or compared"), "anchor-classes")
    reach = length - GRAM
    return (classes.where("whole").select("row", (F.col("at") - reach).alias("start"), (F.col("at") + length).alias("end")),
            classes.where("compared").select("row", "at", "piece"))


def cut_repeats(docs: DataFrame, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: row, doc_id, n_bytes, n_removed, removed (spans of bytes), kept (the bytes left)."""
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"),
                               F.col(text_column).alias("text")), "numbered")
    anchors = stored(texts.select("row", "text").mapInArrow(_anchors(length), "row long, at int, piece long, around long"), "anchors")
    whole, compared = classify_anchors(anchors, length)
    around = texts.select("row", "text").mapInArrow(_surroundings(length, Beside(compared, "compared-anchors").reader()),
                                                    "row long, at int, piece long, bytes binary")
    matches = around.repartition("piece").sortWithinPartitions("piece").mapInArrow(_compare(length), "row long, start int, end int")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_removal(Beside(whole.unionByName(matches), "repeats").reader()),
                            f"row long, doc_id {id_type}, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to passages of 200 bytes or more that repeat."""
    return cut_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
