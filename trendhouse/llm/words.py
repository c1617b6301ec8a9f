"""Work on whole Arrow columns of text through their distinct words.

Tokenizers and hash functions are applied to each distinct word once, and the
results are laid out again in the order of the texts by array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in runs of about so many bytes, which bounds the arrays' size.
RUN_BYTES = 4_000_000


class Words(NamedTuple):
    """Words of some texts: those of text i are ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    bounds: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def runs(texts: pa.Array, size: int = RUN_BYTES) -> Iterator[slice]:
    """Slices of ``texts`` of about ``size`` bytes; a longer text has its own slice."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths) // size
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield slice(int(start), int(end))


def words_of(lists: pa.Array) -> Words:
    """``lists`` holds each text's words."""
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    return Words(bounds, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary)


def lay_out(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[starts[k]:starts[k] + lengths[k]]`` for each k, one after another."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]


class Memo:
    """Results of ``compute`` (list of words to list of bytes), kept for up to ``most`` words at a time."""

    def __init__(self, compute: Callable[[list[str]], list[bytes]], most: int = 1_000_000):
        self.compute, self.most, self.known = compute, most, {}

    def __call__(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        new = [k for k, value in enumerate(found) if value is None]
        if new:
            if len(self.known) + len(new) > self.most:
                self.known.clear()
            fresh = [words[k] for k in new]
            for k, word, value in zip(new, fresh, self.compute(fresh)):
                found[k] = value
                self.known[word] = value
        return found


def joined(parts: list[bytes], dtype: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ``parts`` as one array, with each part's start and length."""
    width = np.dtype(dtype).itemsize
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // width
    return np.frombuffer(b"".join(parts), dtype), np.cumsum(lengths) - lengths, lengths


def cut_where(texts: pa.Array, cuts: Callable[[np.ndarray], np.ndarray]) -> Words:
    """Cut ``texts`` at the places that ``cuts`` finds in their joined UTF-8 bytes; nothing is left out.

    The words share the bytes of the texts. A missing text counts as an empty one, which has no words.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if bounds[0] == bounds[-1]:
        return Words(np.zeros(len(texts) + 1, np.int64), np.empty(0, np.int32), texts[:0])
    first = np.zeros(bounds[-1] - bounds[0] + 1, bool)
    first[cuts(np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]])] = True
    first[bounds - bounds[0]] = True
    starts = np.flatnonzero(first) + bounds[0]
    coded = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data).dictionary_encode()
    return Words(np.searchsorted(starts, bounds), coded.indices.to_numpy(zero_copy_only=False), coded.dictionary)


def cut_after_words(texts: pa.Array) -> Words:
    """Cut ``texts`` before spaces that follow a character other than white space; nothing is left out.

    White space beyond ASCII is told by its first bytes, as are a few other characters (quotes and dashes among them);
    there is no cut after any of these.
    """
    def cuts(text: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(text == ord(" "))
        third, second, last = (text[np.maximum(at - k, 0)] for k in (3, 2, 1))
        wide = (second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3) & np.isin(second, (0x80, 0x81, 0x9A)))
        return at[(last > ord(" ")) & ((last < 0x80) | ~wide)]

    return cut_where(texts, cuts)
