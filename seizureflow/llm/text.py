"""Words, word hashes and word n-grams of whole Arrow text columns, computed with numpy.

All functions work on a column's UTF-8 bytes, so a batch of documents costs a few array operations
instead of a Python loop over its words. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes worked on at once; a longer document is worked on alone.
PIECE_BYTES = 1 << 19

WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])

LETTER_OR_DIGIT = LETTER | ((np.arange(256) >= 48) & (np.arange(256) <= 57))

_U64 = np.uint64


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection), so that sums of results serve as hashes."""
    values = values.astype(_U64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> _U64(shift)
        values *= _U64(factor)
    return values ^ (values >> _U64(31))


BYTE_HASH = mix(np.arange(1, 257, dtype=_U64) * _U64(0x9E3779B97F4A7C15))
#: The same for bytes read in lower case (A-Z only).
LOWER_HASH = BYTE_HASH[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_FACTOR = _U64(0xD6E8FEB86659FD93)


def powers(count: int, factor: np.uint64 = _FACTOR) -> np.ndarray:
    """The first `count` powers of a factor, modulo 2**64."""
    out = np.full(max(count, 1), factor, _U64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Texts(NamedTuple):
    """UTF-8 bytes of several documents on end; document i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte range and document number of every word, in order."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return Texts(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0])


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of whole rows with about `size` bytes of text each."""
    for batch in batches:
        ends = texts_of(batch.column(column)).offsets
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def words_of(texts: Texts, inside: np.ndarray = ~WHITE_SPACE) -> Words:
    """Maximal runs of bytes for which the 256-entry table `inside` is true, within documents."""
    data, offsets = texts
    if not len(data):
        return Words(*(np.zeros(0, np.int64),) * 3)
    held = inside[data]
    first, last = held.copy(), held.copy()
    first[1:] &= ~held[:-1]
    last[:-1] &= ~held[1:]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = held[begins]
    last[begins[1:] - 1] = held[begins[1:] - 1]
    start = np.flatnonzero(first)
    return Words(start, np.flatnonzero(last) + 1, np.searchsorted(offsets, start, "right") - 1)


def hash_words(texts: Texts, words: Words, table: np.ndarray = LOWER_HASH) -> np.ndarray:
    """A 64-bit hash of each word's bytes, by default without regard to the case of A-Z."""
    if not len(words.start):
        return np.zeros(0, _U64)
    length = words.end - words.start
    ends = np.cumsum(length)
    place = np.arange(ends[-1]) - np.repeat(ends - length, length)
    values = table[texts.data[np.repeat(words.start, length) + place]]
    values *= powers(int(length.max()))[place]
    return mix(np.add.reduceat(values, ends - length) + length.astype(_U64))


def ngrams(hashes: np.ndarray, doc: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every run of `size` words within a document."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, _U64), np.zeros(0, np.int64)
    total = hashes[:count].copy()
    for k in range(1, size):
        total = total * _FACTOR + hashes[k : k + count]
    whole = doc[:count] == doc[size - 1 :]
    return mix(total[whole]), doc[:count][whole]


def list_column(values: np.ndarray, rows: np.ndarray, count: int, kind: pa.DataType) -> pa.Array:
    """A list column with `count` rows from values that are ordered by row number."""
    offsets = np.searchsorted(rows, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
