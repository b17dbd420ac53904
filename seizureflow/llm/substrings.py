"""Removal of long byte strings that stand in more than one place, by sorting suffixes.

A byte goes if any string of `length` bytes that covers it also starts somewhere else, in the same
or another document. So suffixes matter only up to that length. Each is written as two leading
tokens, fingerprints of its halves. Sampled splitters deal the suffixes out in ranges of tokens (ties
by place, so a string with very many copies spans several ranges), each range is sorted by itself,
equal neighbours are repeats, and the outermost suffixes of all ranges are compared once more.

Sorting a suffix for every byte would take many times the space of the texts. Every string of
`length` bytes holds an anchor, the least fingerprint among its parts of `PART` bytes, and equal
strings hold it at the same place. Neighbouring suffixes with one anchor make a run, which is first
sorted as a whole, as one longer string. Only where a whole run has no copy, but its anchor has, is
the run cut into blocks of WIDTH suffixes at fixed distances from the anchor. They are sorted in the
same way, with those of one run for each string of that anchor that has copies. A block without a
copy is cut into single suffixes only if the bytes that all its strings share stand elsewhere too.
This finds the same strings as sorting all of them.

Null texts count as empty. Texts shorter than `length` lose nothing. Rows must have different ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from seizureflow.llm import text as tx
from seizureflow.llm.graph import named_by, stored, with_slot

_U64 = np.uint64
#: An odd factor and its inverse modulo 2**64.
FACTOR = _U64(0x9E3779B97F4A7C15)
INVERSE = _U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Low bits of an anchor's rank that hold its place.
PLACE_BITS = 30
SUFFIX = "doc_id long, start long, last long, token1 long, token2 long"
#: What else is known of runs and blocks: the fingerprint that equal strings share, the anchor's place and the run's start.
SHARED = f"{SUFFIX}, anchor long, place long, run long"
#: Suffixes in a block.
WIDTH = 16


class Fingerprints:
    """Fingerprints of any part of some bytes, from running sums over their 8-byte groups."""

    def __init__(self, data: np.ndarray):
        padded = np.append(data, np.zeros(7, np.uint8))
        groups = np.lib.stride_tricks.sliding_window_view(padded, 8)
        values = tx.mix(np.ascontiguousarray(groups).view(_U64).ravel())
        self.sums = np.append(_U64(0), np.cumsum(values * tx.powers(len(values), FACTOR)))
        self.inverse = tx.powers(len(values) + 1, INVERSE)

    def of(self, start: np.ndarray, size) -> np.ndarray:
        """For parts of 8 bytes or more."""
        return tx.mix((self.sums[start + size - 7] - self.sums[start]) * self.inverse[start] + np.asarray(size).astype(_U64))


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring values."""
    rows = -(-len(values) // width)
    padded = np.full(rows * width, np.iinfo(_U64).max, _U64)
    padded[: len(values)] = values
    blocks = padded.reshape(rows, width)
    left = np.minimum.accumulate(blocks, 1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(right[: len(values) - width + 1], left[width - 1 : len(values)])


def _suffix_batch(ids: pa.Array, doc: np.ndarray, begin: np.ndarray, prints: Fingerprints, first: np.ndarray, last: np.ndarray,
                  length: int, **more: np.ndarray) -> pa.RecordBatch:
    """Suffixes first to last (places in the whole piece) as one record each: their common string. begin: where their documents start."""
    half = length // 2
    own = {"token1": prints.of(first, half), "token2": prints.of(first + half, last - first + length - half), **more}
    places = [pa.array(x - begin) for x in (first, last)]
    return pa.RecordBatch.from_arrays([ids.take(pa.array(doc)), *places, *(pa.array(x.view(np.int64)) for x in own.values())],
                                      names=["doc_id", "start", "last", *own])


def _runs(length: int, part: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.pieces(batches):
            texts = tx.texts_of(batch.column("text"))
            if len(texts.data) < length:
                continue
            prints = Fingerprints(texts.data)
            parts = prints.of(np.arange(len(texts.data) - part + 1), part)
            ranks = (parts >> _U64(PLACE_BITS) << _U64(PLACE_BITS)) | np.arange(len(parts), dtype=_U64)
            anchor = (sliding_least(ranks, length - part + 1) & _U64((1 << PLACE_BITS) - 1)).astype(np.int64)
            start = np.arange(len(anchor))
            doc = np.repeat(np.arange(batch.num_rows), np.diff(texts.offsets))[: len(anchor)]
            whole = start + length <= texts.offsets[doc + 1]
            start, anchor, doc = start[whole], anchor[whole], doc[whole]
            if len(start):
                cut = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(doc) != 0)) + 1
                first, last = np.append(0, cut), np.append(cut, len(start)) - 1
                yield _suffix_batch(batch.column("doc_id"), doc[first], texts.offsets[doc[first]], prints, start[first], start[last], length,
                                    anchor=parts[anchor[first]], place=anchor[first] - texts.offsets[doc[first]], run=start[first] - texts.offsets[doc[first]])
    return run


def _excerpts(length: int):
    """The bytes of each run's strings, so that later steps need no whole texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.pieces(batches):
            texts = tx.texts_of(batch.column("text"))
            runs = batch.column("runs")
            doc = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy(zero_copy_only=False))
            first, last, place = runs.flatten().flatten()
            begin = texts.offsets[doc] + first.to_numpy()
            data = [texts.data[x:y].tobytes() for x, y in zip(begin, begin + last.to_numpy() - first.to_numpy() + length)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc)), first, first, last, place, pa.array(data, pa.binary())],
                                             names=["doc_id", "run", "start", "last", "place", "text"])
    return run


def _blocks(length: int, width: int):
    """Suffixes start to last of each excerpt, cut into blocks at multiples of `width` bytes from the anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.pieces(batches):
            texts = tx.texts_of(batch.column("text"))
            if not batch.num_rows:
                continue
            run, start, last, place = (batch.column(c).to_numpy() for c in ("run", "start", "last", "place"))
            least, most = (place - last) // width, (place - start) // width
            n = most - least + 1
            row = np.repeat(np.arange(batch.num_rows), n)
            block = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + least[row]
            begin = (texts.offsets[:-1] - run)[row]
            first = np.maximum(start[row], place[row] - block * width - width + 1) + begin
            end = np.minimum(last[row], place[row] - block * width) + begin
            prints = Fingerprints(texts.data)
            common = prints.of(place[row] - block * width + begin, length - width + 1)
            yield _suffix_batch(batch.column("doc_id"), row, begin, prints, first, end, length, anchor=common, place=place[row], run=run[row])
    return run


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes, those equal to a neighbour, and the first and last (edge)."""
    held, begun, was = None, False, False
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        first, last, one, two = (batch.column(c).to_numpy() for c in ("start", "last", "token1", "token2"))
        size = last - first
        same = (one[1:] == one[:-1]) & (two[1:] == two[:-1]) & (size[1:] == size[:-1])
        equal = np.append(was, same) | np.append(same, False)
        edge = np.zeros(len(equal), bool)
        edge[0] = not begun
        # the last row waits for its next neighbour; a first row that waits is an edge by itself
        held, was, begun = batch.slice(batch.num_rows - 1), bool(equal[-1]), begun or batch.num_rows > 1
        keep = np.flatnonzero((equal | edge)[:-1])
        yield pa.RecordBatch.from_arrays([*batch.take(pa.array(keep)).columns, pa.array(equal[keep]), pa.array(edge[keep])],
                                         names=[*batch.schema.names, "equal", "edge"])
    if held is not None:
        yield pa.RecordBatch.from_arrays([*held.columns, pa.array([was]), pa.array([True])], names=[*held.schema.names, "equal", "edge"])


def repeated(suffixes: DataFrame) -> DataFrame:
    """doc_id, start and last of all suffixes whose string stands in another place too."""
    order = ["token1", "token2", "doc_id", "start"]
    columns = ["doc_id", "start", "last", "token1", "token2"]
    ranges = suffixes.select(*columns).repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(ranges.mapInArrow(_compare_neighbours, f"{SUFFIX}, equal boolean, edge boolean"), "neighbours")
    edges = found.where("edge").withColumn("size", F.expr("last - start"))
    key = ["token1", "token2", "size"]
    across = edges.join(edges.groupBy(*key).count().where("count > 1"), key, "left_semi").where("not equal")
    return found.where("equal").select("doc_id", "start", "last").union(across.select("doc_id", "start", "last"))


def compared(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs or blocks with a copy (doc_id, start, last), and those to be cut further (doc_id, run, start, last, place)."""
    whole = stored(repeated(rows), "repeated")
    place, kept = ["doc_id", "start"], ["doc_id", "run", "start", "last", "place"]
    # copies go first, so that no anchor of very many copies is joined as a whole
    alone = rows.join(whole, place, "left_anti").select("anchor", *kept)
    shared = rows.groupBy("anchor").count().where("count > 1")
    rest = stored(alone.join(shared, "anchor", "left_semi"), "rest")
    classes = rows.join(whole, place, "left_semi").groupBy("anchor", "token1", "token2", F.expr("last - start")).agg(F.min(F.struct(*kept)).alias("one"))
    copied = classes.join(rest.select("anchor").distinct(), "anchor", "left_semi").select("one.*")
    return whole, rest.select(*kept).union(copied)


def _spans(length: int):
    """Maximal removed runs (start, end) of each document from its repeated suffixes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for found in batch.column("runs"):
                first, last = (x.to_numpy() for x in found.values.flatten())
                order = np.argsort(first, kind="stable")
                first, end = first[order], np.maximum.accumulate(last[order] + length)
                new = np.append(True, first[1:] > end[:-1])
                lists.append([{"start": int(x), "end": int(y)} for x, y in zip(first[new], end[np.append(new[1:], True)])])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lists, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                                             names=["doc_id", "spans"])
    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tx.pieces(batches):
        texts = tx.texts_of(batch.column("text"))
        rows = []
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            data = texts.data[texts.offsets[i] : texts.offsets[i + 1]].tobytes()
            ends = [0, *(x for span in spans or [] for x in (span["start"], span["end"])), len(data)]
            kept = b"".join(data[x:y] for x, y in zip(ends[::2], ends[1::2]))
            rows.append((len(data), len(data) - len(kept), len(spans or []), hashlib.sha256(kept).hexdigest(), kept.decode(errors="replace")))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, kind) for x, kind in zip(zip(*rows), kinds))],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, length: int = 400, part: int = 100) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and kept (the rest as text;
    a character cut in two reads as U+FFFD) of every document."""
    docs = docs.select("doc_id", "text")
    by_doc = lambda rows, *columns: rows.groupBy("doc_id").agg(F.collect_list(F.struct(*columns)).alias("runs"))
    runs, rest = compared(stored(docs.mapInArrow(_runs(length, part), SHARED), "runs"))
    keep = named_by(rest)
    cut = with_slot(docs).mapInArrow(lambda batches: keep(batches, True), docs.schema)
    excerpts = stored(cut.join(by_doc(rest, "start", "last", "place"), "doc_id").mapInArrow(
        _excerpts(length), "doc_id long, run long, start long, last long, place long, text binary"), "excerpts")
    blocks, rest = compared(stored(excerpts.mapInArrow(_blocks(length, WIDTH), SHARED), "blocks"))
    cut = excerpts.select("doc_id", "run", "text").join(rest, ["doc_id", "run"])
    single = repeated(stored(cut.mapInArrow(_blocks(length, 1), SHARED).select("doc_id", "start", "last", "token1", "token2"), "suffixes"))
    spans = stored(by_doc(runs.union(blocks).union(single), "start", "last").mapInArrow(
        _spans(length), "doc_id long, spans array<struct<start: long, end: long>>"), "spans")
    touched = named_by(spans)
    result = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string"
    cut = with_slot(docs).mapInArrow(lambda batches: touched(batches, True), docs.schema).join(spans, "doc_id", "left")
    text = F.coalesce("text", F.lit(""))
    whole = with_slot(docs).mapInArrow(lambda batches: touched(batches, False), docs.schema).select(
        "doc_id", F.octet_length(text).cast("long"), F.lit(0).cast("long"), F.lit(0).cast("long"), F.sha2(text, 256), text)
    return cut.mapInArrow(_remove, result).union(whole)
