"""Vectorised word splitting and hashing of Arrow text batches.

Texts stay in Arrow's UTF-8 buffers: one pass of NumPy operations finds the words of many
documents and gives each a 64-bit hash, without a Python object per word. Every task computes
the same hashes, so they serve as shuffle keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 20

SPACES = bytes([0x20, *range(0x09, 0x0E)])


def byte_class(excluded: bytes) -> np.ndarray:
    """A lookup table that is true for the bytes that belong to words."""
    table = np.ones(256, dtype=bool)
    table[list(excluded)] = False
    return table


#: Words are runs of anything but ASCII white space.
NOT_SPACE = byte_class(SPACES)
#: Words are runs of lower-cased ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = byte_class(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so that similar inputs get unrelated hashes."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    if fold_case:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: list[np.ndarray] = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(length: int) -> list[np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2**64, at least `length` of each."""
    if len(_powers[0]) < length:
        size = 1 << (length - 1).bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray((len(data),), dtype=">u8", buffer=padded, strides=(1,)).astype(np.uint64)


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of all elements of the given runs, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


@dataclass
class Words:
    """The words of a run of documents.

    `first[i]:first[i + 1]` are the words of document i and `offsets[i]:offsets[i + 1]` its bytes;
    `start` and `end` are byte positions in `data`; `hashes` has one 64-bit hash per word.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def owner(self) -> np.ndarray:
        """The document index of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts, end to end, and the offsets between them; null is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    texts = texts.fill_null("") if texts.null_count else texts
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, dtype=width)[texts.offset :][: len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, dtype=np.uint8)
    return data, offsets - offsets[0]


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about `size` bytes and at most 2**15 texts, so that memory stays bounded."""
    _, offsets = text_buffer(batch.column(column))
    at = 0
    while at < batch.num_rows:
        upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        upto = min(upto, at + (1 << 15))
        yield batch.slice(at, upto - at)
        at = upto


def find_words(texts: pa.Array, belongs: np.ndarray = NOT_SPACE, fold_case: bool = True) -> Words:
    """Split the texts into words and hash them; with `fold_case`, A-Z hash as a-z."""
    data, offsets = text_buffer(texts)
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(data, offsets, none, none, np.zeros(len(offsets), dtype=np.int64), none.astype(np.uint64))
    inside = belongs[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), _hashes(data, start, end, fold_case))


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool) -> np.ndarray:
    """A hash of the bytes in each span, from running sums of a polynomial modulo 2**64."""
    power, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[fold_case][data] * power[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def span_hashes(words: Words, end: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each word's start up to `end`, in lower case."""
    return _hashes(words.data, words.start, end, True) if len(words.data) else words.hashes


def find_units(texts: pa.Array) -> Words:
    """Cut the texts into units: white space and the word after it, as they stand.

    The units of a text give the text when joined; white space at its end is a unit of its own.
    """
    data, offsets = text_buffer(texts)
    cut = np.zeros(len(data) + 1, dtype=bool)
    inside = NOT_SPACE[data]
    cut[1:-1] = inside[:-1] & ~inside[1:]
    cut[offsets] = True
    bounds = np.flatnonzero(cut)
    start, end = bounds[:-1], bounds[1:]
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), _hashes(data, start, end, False))


class Remembered:
    """What is known of distinct units, by hash; it starts anew beyond `most` of them."""

    def __init__(self, most: int):
        self.most = most
        self.clear()

    def clear(self) -> None:
        self.keys, self.values = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def look_up(self, units: Words, learn: Callable[[list[str]], np.ndarray]) -> np.ndarray:
        """One value for each unit; `learn` gives the values of those that are new."""
        distinct, example, places = np.unique(units.hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), dtype=bool)
        inner = at < len(self.keys)
        new[inner] = self.keys[at[inner]] != distinct[inner]
        if new.any():
            raw = units.data.tobytes()
            texts = [raw[a:b].decode() for a, b in zip(units.start[example[new]].tolist(), units.end[example[new]].tolist(), strict=True)]
            values = learn(texts)
            self.keys = np.insert(self.keys, at[new], distinct[new])
            self.values = np.insert(self.values, at[new], values)
            at = np.searchsorted(self.keys, distinct)
        return self.values[at][places] if len(distinct) else np.zeros(0, dtype=np.int64)


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words, and their first positions by document.

    A document with fewer words, but not none, has its whole sequence as its only shingle.
    """
    n = np.diff(words.first)
    counts = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.repeat(words.first[:-1] - first[:-1], counts) + np.arange(first[-1])
    length = np.repeat(np.minimum(n, width), counts)
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(width):
        here = k < length
        word = words.hashes[np.minimum(at + k, max(len(words.hashes) - 1, 0))] if len(at) else out
        out = np.where(here, mix(out * np.uint64(0x9E3779B97F4A7C15) + word), out)
    return out, first
