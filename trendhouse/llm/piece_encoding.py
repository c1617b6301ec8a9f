"""Encoding and decoding with the BPE models of the sentencepiece library.

BPE builds a text's pieces by merging neighbours in the order of their scores.
The result can be found from left to right instead, since a row of pieces is
the right one exactly if each two neighbours are: that is, if merging their
joined text gives the two again. Texts are cut between characters that are
neighbours in no piece, as nothing is ever merged there. Then, for each distinct
part:

1. An Aho-Corasick automaton finds the longest piece that starts at a place.
2. The next piece is the longest one that is compatible with the piece before
   it. Compatibility is checked by merging the two anew. The outcome is
   remembered for each piece before and longest piece.
3. Where none fits, the piece before is shortened instead. A bit field holds the
   places from which no encoding goes on, so none is tried twice.

Characters without a piece become byte pieces. A missing text counts as an
empty one, which has no pieces. White space and all other characters are kept.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import documents
from .words import Memo, cut_where, joined, lay_out, runs

#: What the library writes for a space.
SPACE = "▁"
MODEL = "piece_bpe_32k.model"


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


class PieceEncoder:
    """Encodes words with the pieces and scores of a model file's content."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self.scores = {library.id_to_piece(i): library.get_score(i) for i in ids
                       if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))}
        self.ids = {piece: library.piece_to_id(piece) for piece in self.scores}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError("the model has pieces that reach over a space, so texts can't be cut into words")
        whole = [piece for piece in self.scores if self.merge(piece) == [piece]]
        self.automaton = ahocorasick.Automaton()
        for piece in whole:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        known = set(whole)
        self.longest: dict[str, str | None] = {"": None}  # of each beginning of a piece: the longest piece that it begins with
        for piece in whole:
            for n in range(1, len(piece) + 1):
                self.longest[piece[:n]] = piece[:n] if piece[:n] in known else self.longest[piece[:n - 1]]
        self.shorter = {piece: self.longest[piece[:-1]] for piece in whole}
        self.reach = max(map(len, whole))
        self.following: dict[tuple[str, str], str | None] = {}
        self.inner = np.zeros((256, 256), bool)  # last byte of a character, first byte of the next one in some piece
        for piece in self.scores:
            characters = [c.encode() for c in piece.replace(SPACE, " ")]
            for one, other in zip(characters, characters[1:]):
                self.inner[one[-1], other[0]] = True

    def merge(self, text: str) -> list[str]:
        """Merge neighbours by score, the leftmost first among equals, until none can be merged."""
        parts = list(text)
        while True:
            found = [(-self.scores[pair], k) for k, pair in enumerate(map("".join, zip(parts, parts[1:]))) if pair in self.scores]
            if not found:
                return parts
            k = min(found)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def follow(self, last: str, piece: str | None) -> str | None:
        """The longest piece, ``piece`` or a beginning of it, that merging leaves as it is after ``last``."""
        if len(self.following) > 1_000_000:
            self.following.clear()
        fit = piece
        while fit is not None and self.merge(last + fit) != [last, fit]:
            fit = self.shorter[fit]
        self.following[last, piece] = fit
        return fit

    def pieces(self, text: str) -> list[str]:
        """Pieces of a text; characters without a piece stay on their own."""
        out: list[str] = []
        longest, shorter, following, reach, beginning = self.longest, self.shorter, self.following, self.reach, self.automaton.longest_prefix
        start, last = 0, None  # last: the piece before start, None after a character without a piece
        failed = 0  # bit k: no encoding goes on from place k
        while start < len(text):
            ahead = text[start:start + reach]
            piece = longest[ahead[:beginning(ahead)]]
            if piece is None:
                out.append(text[start])
                start += 1
                last = None
                continue
            while True:
                if last is not None:
                    pair = last, piece
                    piece = following[pair] if pair in following else self.follow(*pair)
                if piece is None:
                    failed |= 1 << start
                    start -= len(last)
                    piece = shorter[out.pop()]
                    last = out[-1] if out and out[-1] in shorter else None
                elif failed and failed >> start + len(piece) & 1:
                    piece = shorter[piece]
                else:
                    break
            out.append(piece)
            start += len(piece)
            last = piece
        return out

    def cuts(self, text: np.ndarray) -> np.ndarray:
        """Places in UTF-8 bytes between characters that are neighbours in no piece."""
        return np.flatnonzero(~self.inner[text[:-1], text[1:]] & (text[1:] & 0xC0 != 0x80)) + 1

    def encode(self, word: str) -> bytes:
        """Ids of a word's pieces, as 32-bit integers."""
        pieces = self.pieces(word.replace(" ", SPACE))
        try:
            ids = [self.ids[piece] for piece in pieces]
        except KeyError:
            ids = [i for piece in pieces for i in ([self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()])]
        return array("i", ids).tobytes()


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> tuple[PieceEncoder, Memo]:
    encoder = PieceEncoder(model)
    return encoder, Memo(lambda words: list(map(encoder.encode, words)))


def encode_texts(texts: pa.Array, model: bytes) -> pa.Array:
    """Each text's ids, as a list of 32-bit integers."""
    (encoder, memo), parts = _encoder(model), []
    for part in runs(texts):
        filled = pc.replace_substring(pc.fill_null(texts[part], ""), SPACE, " ")
        words = cut_where(pc.if_else(pc.equal(filled, ""), "", pc.binary_join_element_wise(" ", filled, "")), encoder.cuts)
        ids, starts, lengths = joined(memo(words.distinct.to_pylist()), "int32")
        ends = np.concatenate([[0], np.cumsum(lengths[words.codes])])[words.bounds]
        parts.append(pa.ListArray.from_arrays(ends.astype(np.int32), lay_out(ids, starts[words.codes], lengths[words.codes])))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def encode(text: Column | str, model: bytes) -> Column:
    """Ids of a text column, without begin or end ids; ``model`` is the content of a model file."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return encode_texts(texts, model)

    return ids(text)


def decode_ids(lists: pa.Array, model: bytes) -> pa.Array:
    """The texts that lists of ids stand for; bytes that are no UTF-8 are left to the library."""
    library = _library(model)
    table, starts, lengths = _piece_bytes(model)
    parts = []
    for k in range(0, len(lists), 1000):
        some = lists[k:k + 1000]
        ids = some.flatten().to_numpy(zero_copy_only=False)
        data = lay_out(table, starts[ids], lengths[ids]).tobytes()
        counts = pc.fill_null(pc.list_value_length(some), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(lengths[ids])])[np.concatenate([[0], np.cumsum(counts)])]
        for row, (a, b) in enumerate(zip(ends.tolist(), ends[1:].tolist())):
            try:
                parts.append(data[a + (data[a:a + 1] == b" "):b].decode() if some[row].is_valid else None)
            except UnicodeDecodeError:
                parts.append(library.decode(some[row].values.tolist()))
    return pa.array(parts, pa.string())


@lru_cache(maxsize=2)
def _library(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@lru_cache(maxsize=2)
def _piece_bytes(model: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each id stands for, as UTF-8."""
    library = _library(model)
    return joined([bytes([int(library.id_to_piece(i)[3:5], 16)]) if library.is_byte(i)
                   else b"" if library.is_control(i) else " \u2047 ".encode() if library.is_unknown(i)
                   else library.id_to_piece(i).replace(SPACE, " ").encode() for i in range(library.get_piece_size())], "uint8")


def decode(ids: Column | str, model: bytes) -> Column:
    """Texts of a column of id lists."""

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        return decode_ids(lists, model)

    return texts(ids)


def piece_codes(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    model = read_file(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL))
    coded = documents(spark, folder).select("doc_id", encode("text", model).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2(decode("ids", model), 256).alias("decoded_sha256"))
