"""Token ids in binary files that give any single token without decoding a block.

Ids are held as directly addressable codes. Level 0 has the lowest eight bits of
every id, and a bitmap that says whose id goes on. Level 1 has the next eight
bits of those only, and so on. For token i of a level, the number of set bits
before i is its place in the next level; a directory with the count up to every
512th bit makes that one short read. Frequent ids take one byte and a bit.

A file holds whole documents, in ascending order of their ids, each followed by
an end id: a JSON header with the arrays' places, then the arrays. Files have a
new name for each attempt to write them, and only the manifest says which
belong to a table, so a task that is run again does no harm. A missing text
counts as an empty one; documents without id come first; those that share an id
lie side by side.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_dir
from .piece_encoding import read_file
from .tables import documents, stored
from .words import Memo, cut_after_words, joined, lay_out, runs

TOKENIZER = "byte_bpe_50k.json"
#: Words that can be encoded as one text: only their first character is a space, and their last one is no white space.
JOINABLE = re.compile(r" [^ ]*\S")
#: So many words are encoded together.
TOGETHER = 500
#: A file ends after the document that brings it to so many tokens.
FILE_TOKENS = 8_000_000
#: Bits between two entries of a rank directory.
RANK_BITS = 512


def directly_addressable(ids: np.ndarray) -> dict[str, np.ndarray]:
    """The codes' arrays by name: chunks, continuation bits and ranks of each level."""
    arrays, level, rest = {}, 0, np.asarray(ids, np.uint32)
    while level == 0 or len(rest):
        more = rest > 255
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS)) if len(more) else np.empty(0, np.int64)
        arrays |= {f"chunks{level}": rest.astype(np.uint8), f"more{level}": np.packbits(more, bitorder="little"),
                   f"ranks{level}": (np.cumsum(counts) - counts).astype(np.int64)}
        level, rest = level + 1, rest[more] >> np.uint32(8)
    return arrays


class TokenFile:
    """Reads documents and single tokens of one file."""

    def __init__(self, path: str):
        store, name = open_store(path)
        self.file = store.open_input_file(name)
        size = int.from_bytes(self.file.read(8), "little")
        self.arrays = json.loads(self.file.read(size))

    def read(self, name: str, start: int = 0, end: int | None = None) -> np.ndarray:
        """Entries ``start`` to ``end`` of an array; no other bytes are read."""
        at, count, kind = self.arrays[name]
        width, end = np.dtype(kind).itemsize, count if end is None else min(end, count)
        self.file.seek(at + start * width)
        return np.frombuffer(self.file.read(max(0, end - start) * width), kind)

    def token(self, i: int) -> int:
        """The id at place ``i`` of the file."""
        value, level = 0, 0
        while True:
            value |= int(self.read(f"chunks{level}", i, i + 1)[0]) << 8 * level
            block = i // RANK_BITS
            bits = np.unpackbits(self.read(f"more{level}", block * RANK_BITS // 8, i // 8 + 1), bitorder="little")
            if not bits[i % RANK_BITS]:
                return value
            i = int(self.read(f"ranks{level}", block, block + 1)[0]) + int(bits[:i % RANK_BITS].sum())
            level += 1

    def tokens(self) -> np.ndarray:
        """All ids of the file."""
        out, level = self.read("chunks0").astype(np.uint32), 0
        at = np.arange(len(out))
        while f"chunks{level + 1}" in self.arrays:
            at = at[np.unpackbits(self.read(f"more{level}"), count=len(at), bitorder="little").astype(bool)]
            level += 1
            out[at] |= self.read(f"chunks{level}").astype(np.uint32) << np.uint32(8 * level)
        return out


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def write_file(folder: str, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> str:
    """Write one file and return its path. ``lengths`` are the documents' numbers of ids."""
    arrays = {"filled": doc_ids.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8),
              "doc_ids": pc.fill_null(doc_ids, 0).to_numpy(zero_copy_only=False).astype(np.int64),
              "ends": np.cumsum(lengths, dtype=np.int64), **directly_addressable(ids)}

    def header(size: int) -> bytes:
        places, at = {}, 8 + size
        for name, array in arrays.items():
            places[name] = [at, len(array), array.dtype.str]
            at += array.nbytes
        return json.dumps(places).encode()

    size = len(header(0)) + 32 * len(arrays)  # places are longer numbers once the header's own size is added
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}.tokens"
    with store.open_output_stream(f"{root}/{name}") as out:
        out.write(size.to_bytes(8, "little") + header(size).ljust(size))
        for array in arrays.values():
            out.write(array.tobytes())
    return f"{folder}/{name}"


@lru_cache(maxsize=2)
def _word_ids(tokenizer: bytes) -> Memo:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
    from tokenizers import Tokenizer

    library = Tokenizer.from_buffer(tokenizer)
    space = library.encode(" ", add_special_tokens=False).tokens[0]
    opens = np.array([(library.id_to_token(i) or "").startswith(space) for i in range(library.get_vocab_size())])

    def one_by_one(words: list[str]) -> list[bytes]:
        return [np.array(x.ids, np.uint32).tobytes() for x in library.encode_batch_fast(words, add_special_tokens=False)]

    def together(words: list[str]) -> list[bytes]:
        """Joinable words are encoded as one text; each begins at an id that opens with a space."""
        ids = np.array(library.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        starts = (np.flatnonzero(opens[ids]) * 4).tolist()
        if len(starts) != len(words):
            return one_by_one(words)
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])]

    def encode(words: list[str]) -> list[bytes]:
        found, places = [b""] * len(words), {True: [], False: []}
        for k, match in enumerate(map(JOINABLE.fullmatch, words)):
            places[match is not None].append(k)
        for joinable, at in places.items():
            for k in range(0, len(at), TOGETHER):
                some = at[k:k + TOGETHER]
                for place, ids in zip(some, (together if joinable else one_by_one)([words[i] for i in some])):
                    found[place] = ids
        return found

    return Memo(encode)


def token_ids(texts: pa.Array, tokenizer: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all ``texts`` in a row, and how many each has."""
    words = cut_after_words(texts)  # tokenizers split texts there too
    distinct = words.distinct.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist()
    ids, starts, lengths = joined(_word_ids(tokenizer)(distinct), "uint32")
    lengths = lengths[words.codes]
    return lay_out(ids, starts[words.codes], lengths), np.diff(np.concatenate([[0], np.cumsum(lengths)])[words.bounds])


def write_tokens(docs: DataFrame, folder: str, tokenizer: bytes, end_id: int = 0) -> DataFrame:
    """Write ``docs`` (doc_id, text) to files in ``folder``; returns the manifest.

    Manifest rows: path, number (order of the files), start (ids in all files
    before), n_docs, n_tokens. Documents are dealt out by ranges of their ids.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def flush() -> pa.RecordBatch:
            ids = pa.concat_arrays([x[0] for x in held])
            lengths, tokens = (np.concatenate([x[k] for x in held]) for k in (1, 2))
            held.clear()
            return pa.record_batch({"path": [write_file(folder, ids, lengths, tokens)], "first_id": ids[:1],
                                    "part": [int(part)], "n_docs": [len(ids)], "n_tokens": [len(tokens)]})

        from pyspark import TaskContext

        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for some in runs(batch["text"]):
                ids, lengths = token_ids(batch["text"][some], tokenizer)
                held.append((batch["doc_id"][some], lengths + 1, np.insert(ids, np.cumsum(lengths), np.uint32(end_id))))
                if sum(len(x[2]) for x in held) >= FILE_TOKENS:
                    yield flush()
                    part += 1
        if held:
            yield flush()

    rows = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(F.col("doc_id").asc_nulls_first())
            .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text"))
    files = stored(rows.mapInArrow(write, "path string, first_id long, part long, n_docs long, n_tokens long"), "token-files")
    order = Window.orderBy(F.col("first_id").asc_nulls_first(), "part")  # a row for each file
    return files.select("path", F.row_number().over(order).alias("number"),
                        (F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_tokens")).alias("start"),
                        "n_docs", "n_tokens")


def read_tokens(manifest: DataFrame) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids_crc32) of all documents in the manifest's files.

    start counts the ids of all documents before, and the checksum covers the ids
    as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                file = TokenFile(path)
                ends, data = file.read("ends"), file.tokens().astype("<u4").tobytes()
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.record_batch({
                    "doc_id": pa.array(file.read("doc_ids"), mask=file.read("filled") == 0), "start": starts + start,
                    "n_tokens": ends - starts, "ids_crc32": [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts, ends)]})

    # Rows are tiny but files are not: without a number of partitions, all files would be read in one task.
    tasks = max(1, min(manifest.count(), int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    return manifest.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_positions(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place and checksum, read from token files of the whole table."""
    tokenizer = read_file(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_tokens(write_tokens(documents(spark, folder), new_run_dir(spark, "tokens"), tokenizer))
