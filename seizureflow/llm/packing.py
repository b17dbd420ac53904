"""Packing of documents into token sequences of one length, by multiway number partitioning.

A document's tokens and an end token are cut into whole windows and a rest. Each task gathers the
rests of some million tokens and deals them to as few windows as can hold them by Karmarkar-Karp
differencing: every rest starts as a partition of its own, the two partitions with the largest
imbalance are merged so that large loads meet small ones, until one is left, whose windows are nearly
equal. If one is still too full, the number of windows rises; where that would waste space, rests are
cut in two first. No row is shuffled, and a task holds no more than one such group, whatever the
input's size. At most the last group of a task is small.

Null and empty texts are the end token alone. Repeated rows are packed as often as they stand there.
"""

from __future__ import annotations

import os
import re
from bisect import insort
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import count
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from seizureflow.llm import text as tx

#: Tokens of rests packed together, and the part of the windows that may be added before rests are cut.
GROUP, SLACK = 1 << 20, 0.004
#: Words whose tokens a worker keeps, words looked up in one call, and the mark between them.
KEPT_WORDS, TOGETHER, MARK = 3 << 19, 64, "\x7f"
#: White space for Python's split() that is none for the tokenizer.
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: A sign at the end of a word, which then needs no entry of its own.
SIGN = re.compile(r"[,.;:!?](?<=[^\W_].)(?=\s)")
#: Bytes of text whose words are looked up together.
LOOKED_UP = 1 << 22
SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
NAMES = [field.split()[0] for field in SCHEMA.split(", ")]
KINDS = [pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
#: Whole windows of one document sent on at once.
FLUSHED = 1 << 10

by_load = itemgetter(0)


def merged(a: list, b: list, windows: int) -> list:
    """Two partial partitions in one, the smallest loads of one with the largest of the other. Each is a
    list of (load, items) with the smallest load first; windows still empty are left out."""
    shared = max(len(a) + len(b) - windows, 0)
    met = [(x + y, (own, other)) for (x, own), (y, other) in zip(a[:shared], reversed(b[:shared]))]
    rest, more = a[shared:], met + b[shared:]
    if len(more) > 1:
        return sorted(rest + more, key=by_load)
    insort(rest, more[0], key=by_load)
    return rest


def partition(sizes: list[int], windows: int) -> list[list[int]]:
    """The numbers of the items in each window, so that the sums of their sizes are nearly equal."""
    ties = count()
    heap = [(-size, next(ties), [(size, i)]) for i, size in enumerate(sizes)]
    heapify(heap)
    while len(heap) > 1:
        a, b = sorted((heappop(heap)[2], heappop(heap)[2]), key=len, reverse=True)
        both = merged(a, b, windows)
        heappush(heap, ((both[0][0] if len(both) == windows else 0) - both[-1][0], next(ties), both))
    found = []
    for _, items in heap[0][2] if heap else []:
        own, left = [], [items]
        while left:
            item = left.pop()
            left.extend(item) if isinstance(item, tuple) else own.append(item)
        found.append(sorted(own))
    return found


def dealt(rests: list[tuple], size: int) -> Iterator[list[tuple]]:
    """Windows of at most `size` tokens for (doc_id, start, ids, doc_tokens), cut only where they fit badly."""
    longest, tokens = size, sum(len(ids) for _, _, ids, _ in rests) // 4
    least = -(-tokens // size)
    while rests:
        parts = [(doc, start + at, ids[4 * at : 4 * (at + longest)], total)
                 for doc, start, ids, total in rests for at in range(0, len(ids) // 4, longest)]
        sizes = [len(ids) // 4 for _, _, ids, _ in parts]
        windows = least
        while windows <= least * (1 + SLACK):
            found = partition(sizes, windows)
            fullest = max(sum(sizes[i] for i in own) for own in found)
            if fullest <= size:
                return ([parts[i] for i in own] for own in found)
            windows = max(windows + 1, windows * fullest // size)
        longest //= 2  # with single tokens at the latest, loads are equal and fit
    return iter(())


class Words(dict):
    """Tokens of words as little-endian 32-bit integers, looked up once for each word."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def look_up(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Tokens of different words: many in one call, with a mark between them that none of them holds."""
        groups = [words[at : at + TOGETHER] for at in range(0, len(words), TOGETHER)]
        mark = int.from_bytes(self.encode(MARK), "little")
        for group, found in zip(groups, self.tokenizer.encode_batch_fast([f" {MARK} ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = (4 * np.flatnonzero(ids == mark)).tolist()
            if len(ends) == len(group) - 1:
                data = ids.tobytes()
                yield from zip(group, (data[start:end] for start, end in zip([0, *(end + 4 for end in ends)], [*ends, len(data)])))
            else:
                yield from ((word, self.encode(word)) for word in group)

    def documents(self, texts: list[str]) -> list[bytes]:
        """The same tokens as those of whole texts, for tokenizers that drop white space and part letters from signs."""
        split = [[text] if any(c in text for c in SEPARATORS) else SIGN.sub(r" \g<0>", text).split() for text in texts]
        distinct = list(set().union(*split))
        found = dict(zip(distinct, map(self.get, distinct)))
        if len(self) >= KEPT_WORDS:
            self.clear()
        new = dict(self.look_up([word for word, ids in found.items() if ids is None]))
        self.update(new)
        found.update(new)
        return [b"".join(map(found.__getitem__, words)) for words in split]


@lru_cache(1)
def words_of(path: str) -> Words:
    return Words(path)


def _pack(path: str, size: int, end: int, group: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, numbers = words_of(path), count(TaskContext.get().partitionId() << 32)
        rows, rests = [], []

        def table() -> pa.RecordBatch:
            done = pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), KINDS)], names=NAMES)
            rows.clear()
            return done

        def place(parts: list[tuple]) -> None:
            number, offset = next(numbers), 0
            for doc, start, ids, total in parts:
                rows.append((doc, start, ids, total, number, offset))
                offset += len(ids) // 4

        held = 0
        for batch in tx.pieces(batches, size=LOOKED_UP):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc, ids in zip(batch.column("doc_id").to_pylist(), words.documents(texts)):
                ids += end.to_bytes(4, "little")
                total = len(ids) // 4
                whole = total // size * size
                for start in range(0, whole, size):
                    place([(doc, start, ids[4 * start : 4 * (start + size)], total)])
                    if len(rows) >= FLUSHED:
                        yield table()
                if whole < total:
                    rests.append((doc, whole, ids[4 * whole :], total))
                    held += total - whole
                if held >= group:
                    for parts in dealt(rests, size):
                        place(parts)
                    rests, held = [], 0
                    yield table()
        for parts in dealt(rests, size):
            place(parts)
        if rows:
            yield table()
    return run


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 1, group: int = GROUP) -> DataFrame:
    """doc_id, start, ids, doc_tokens, sequence_id and offset of every piece.

    ids: the piece's tokens as little-endian 32-bit integers; start: tokens of its document before it;
    doc_tokens: all tokens of its document, the end token included; offset: its place in the sequence.
    tokenizer: path of a tokenizers file whose tokens never hold white space.
    """
    return docs.select("doc_id", "text").mapInArrow(_pack(tokenizer, size, end, group), SCHEMA)
