"""Benchmark items that leaked into training documents, found with a BM25 index of the items.

Every passage of every document is a query against an inverted index of the test items. Scores are
shares of the score that an item gives itself, so one threshold fits items of all lengths. Search
follows block-max WAND, for many passages at a time: items stand in blocks, of which the index knows
each term's largest impact. The commonest terms, whose long lists cost most, are passed over at
first; a passage is scored only against blocks where the largest impacts of its other terms, with
what common terms could add, reach the threshold. All items above the threshold are returned. A match then counts only if the document repeats the item's question and
its answer: the word n-grams of each must be found in it.

An item's answer is its last sentence; an item of one sentence is only a question. Null, empty and
wordless texts match nothing. Repeated rows of one id are as one; copies of an item each match.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from seizureflow.llm import text as tx
from seizureflow.llm.graph import stored

#: Items in one index; a larger benchmark is searched in several turns, so tasks hold a bounded index.
INDEX_ITEMS = 50_000
#: Items in a block of the index.
BLOCK = 16
#: Least share of an item's own BM25 score.
THRESHOLD = 0.5
#: Words in an n-gram, and the least share of a question's and an answer's n-grams.
NGRAM, OVERLAP = 5, 0.5
#: Largest share of an item's score that may rest on terms passed over at first.
COMMON = 0.2
K1, B = 1.2, 0.75
_SIEVE = np.uint64((1 << 18) - 1)


class Statistics(NamedTuple):
    """Of all items, whatever index they are in: their number, mean and greatest length, and how many hold each term."""

    items: int
    mean: float
    longest: int
    terms: np.ndarray
    counts: np.ndarray


def statistics_of(items: DataFrame) -> Statistics:
    """Counted by Spark; only a number for each term of the items reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.pieces(batches):
            texts = tx.texts_of(batch.column("text"))
            words = tx.words_of(texts, tx.LETTER_OR_DIGIT)
            pairs = np.unique(np.stack([words.doc.astype(np.uint64), tx.hash_words(texts, words)]), axis=1)
            lengths = np.bincount(words.doc, minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(lengths), tx.list_column(pairs[1].view(np.int64), pairs[0].astype(np.int64), batch.num_rows, pa.int64())],
                                             names=["length", "terms"])

    rows = stored(items.select("text").mapInArrow(run, "length long, terms array<long>"), "item-terms")
    total = rows.agg(F.count("*"), F.avg("length"), F.max("length")).first()
    found = rows.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    terms = found["term"].to_numpy().view(np.uint64)
    order = np.argsort(terms)
    return Statistics(total[0], total[1] or 1.0, total[2] or 0, terms[order], found["count"].to_numpy()[order])


class Index(NamedTuple):
    """terms: sorted hashes. Postings are ordered by term and item: key = term * n_items + item.
    sieve: whether any term's hash has these low bits. Bounds are ordered by term and block: the largest
    impacts of those terms that aren't passed over. grams: n-grams of questions (even rows) and answers (odd rows)."""

    items: np.ndarray
    terms: np.ndarray
    sieve: np.ndarray
    keys: np.ndarray
    impacts: np.ndarray
    bound_first: np.ndarray
    bound_blocks: np.ndarray
    bounds: np.ndarray
    cell: int
    grams: np.ndarray
    gram_parts: np.ndarray


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from first to last (left out) of each row, and the row of each."""
    n = last - first
    rows = np.repeat(np.arange(len(n)), n)
    return np.arange(len(rows)) - np.repeat(np.cumsum(n) - n, n) + first[rows], rows


def _part_grams(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each part; one of fewer words is matched by the n-gram of all its words."""
    texts = tx.texts_of(pa.array(parts, pa.string()))
    words = tx.words_of(texts, tx.LETTER_OR_DIGIT)
    hashes, sizes = tx.hash_words(texts, words), np.bincount(words.doc, minlength=len(parts))
    found = []
    for size in range(1, NGRAM + 1):
        grams, part = tx.ngrams(hashes, words.doc, size)
        held = sizes[part] == size if size < NGRAM else sizes[part] >= size
        found.append(np.stack([grams[held], part[held].astype(np.uint64)]))
    pairs = np.unique(np.concatenate(found, 1), axis=1)
    return pairs[0], pairs[1].astype(np.int64)


def build_index(item_ids: np.ndarray, item_texts: list[str], known: Statistics) -> Index:
    texts = tx.texts_of(pa.array(item_texts, pa.string()))
    words = tx.words_of(texts, tx.LETTER_OR_DIGIT)
    n, length = len(item_texts), np.bincount(words.doc, minlength=len(item_texts))
    terms, term = np.unique(tx.hash_words(texts, words), return_inverse=True)
    keys, tf = np.unique(term * n + words.doc, return_counts=True)
    term, item = np.divmod(keys, n)
    df = known.counts[np.searchsorted(known.terms, terms)]
    idf = np.log(1 + (known.items - df + 0.5) / (df + 0.5))
    impacts = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[item] / max(known.mean, 1)))
    impacts /= np.bincount(item, impacts, n)[item]
    # per item, its commonest terms, as long as they stay within their share
    order = np.lexsort((-df[term], item))
    run = np.cumsum(impacts[order])
    before = np.append(0, run)[np.searchsorted(item[order], item[order])]
    rare = np.ones(len(keys), bool)
    rare[order] = run - before > COMMON
    blocks = -(-n // BLOCK)
    bound_keys, at = np.unique((term * blocks + item // BLOCK)[rare], return_inverse=True)
    bounds = np.zeros(len(bound_keys))
    np.maximum.at(bounds, at, impacts[rare])
    bound_first = np.searchsorted(bound_keys, np.arange(len(terms) + 1) * blocks)
    sieve = np.zeros(int(_SIEVE) + 1, bool)
    sieve[(terms & _SIEVE).astype(np.int64)] = True
    parts = []
    for text in item_texts:
        text = (text or "").strip()
        cut = max((text.rfind(mark, 0, len(text) - 1) for mark in (". ", "? ", "! ", ".\n", "?\n", "!\n")), default=-1)
        parts += [text[: cut + 1], text[cut + 1 :]] if cut >= 0 else [text, ""]
    return Index(item_ids, terms, sieve, keys, impacts, bound_first, bound_keys % blocks, bounds, max(64, known.longest), *_part_grams(parts))


def _candidates(index: Index, term: np.ndarray, cell: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage, item and score of all matches; passage i is the cells i and i - 1."""
    size, n = len(index.terms), len(index.items)
    blocks = -(-n // BLOCK)
    at, row = _spread(index.bound_first[term], index.bound_first[term + 1])
    most = np.bincount(cell[row] * blocks + index.bound_blocks[at], index.bounds[at], cells * blocks)
    most[blocks:] += most[:-blocks].copy()
    tries = np.flatnonzero(most >= THRESHOLD - COMMON - 1e-9)
    near = np.zeros(cells + 1, bool)
    near[tries // blocks] = True
    held = [((cell + k) * size + term)[near[cell + k]] for k in (0, 1)]
    passage, term = np.divmod(np.unique(np.concatenate(held)), size)
    # the scores of the blocks' items
    at, row = _spread(np.searchsorted(passage, tries // blocks), np.searchsorted(passage, tries // blocks, "right"))
    first = term[at] * n + tries[row] % blocks * BLOCK
    last = np.minimum(first + BLOCK, (term[at] + 1) * n)
    at, sub = _spread(np.searchsorted(index.keys, first), np.searchsorted(index.keys, last))
    pair, of = np.unique(tries[row[sub]] // blocks * n + index.keys[at] % n, return_inverse=True)
    score = np.bincount(of, index.impacts[at], len(pair))
    good = score >= THRESHOLD - 1e-9
    return pair[good] // n, pair[good] % n, score[good]


def _search(index: Index):
    gram_set, gram_first = np.unique(index.grams, return_index=True)
    gram_last = np.append(gram_first[1:], len(index.grams))
    sizes = np.bincount(index.gram_parts, minlength=2 * len(index.items))
    short = np.flatnonzero((sizes == 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.pieces(batches):
            texts = tx.texts_of(batch.column("text"))
            words = tx.words_of(texts, tx.LETTER_OR_DIGIT)
            hashes = tx.hash_words(texts, words)
            known = np.flatnonzero(index.sieve[(hashes & _SIEVE).astype(np.int64)])
            place = np.minimum(np.searchsorted(index.terms, hashes[known]), len(index.terms) - 1)
            same = index.terms[place] == hashes[known]
            known, place = known[same], place[same]
            # cells of words, numbered over all documents with one left free between them
            nth = np.arange(len(hashes)) - np.searchsorted(words.doc, words.doc)
            cells = np.bincount(words.doc, minlength=batch.num_rows) // index.cell + 2
            first = np.cumsum(cells) - cells
            passage, item, score = _candidates(index, place, (first[words.doc] + nth // index.cell)[known], int(cells.sum()))
            doc = np.searchsorted(first, passage, "right") - 1
            pairs, of = np.unique(doc * len(index.items) + item, return_inverse=True)
            if not len(pairs):
                continue
            best = np.zeros(len(pairs))
            np.maximum.at(best, of, score)
            doc, item = np.divmod(pairs, len(index.items))
            # n-grams of the matched documents that any question or answer has
            inside = np.isin(words.doc, doc)
            hits = []
            for size in range(1, NGRAM + 1) if len(short) else [NGRAM]:
                grams, owner = tx.ngrams(hashes[inside], words.doc[inside], size)
                at = np.minimum(np.searchsorted(gram_set, grams), len(gram_set) - 1)
                same = gram_set[at] == grams
                hits.append(np.unique(owner[same] * len(gram_set) + at[same]))
            owner, at = np.divmod(np.unique(np.concatenate(hits)), len(gram_set))
            where, row = _spread(gram_first[at], gram_last[at])
            seen, count = np.unique(owner[row] * len(sizes) + index.gram_parts[where], return_counts=True)
            shares = []
            for part in (2 * item, 2 * item + 1):
                key = doc * len(sizes) + part
                at = np.minimum(np.searchsorted(seen, key), max(len(seen) - 1, 0))
                got = np.where(seen[at] == key, count[at], 0) if len(seen) else np.zeros(len(key))
                shares.append(np.where(sizes[part] > 0, got / np.maximum(sizes[part], 1), 1.0))
            good = (shares[0] >= OVERLAP) & (shares[1] >= OVERLAP)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc[good])), pa.array(index.items[item[good]]), pa.array(best[good]),
                 pa.array(shares[0][good]), pa.array(shares[1][good])],
                names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
    return run


def find_leaks(docs: DataFrame, items: DataFrame, index_items: int = INDEX_ITEMS) -> DataFrame:
    """One row per document and test item that it contains: doc_id, item_id, score (share of the
    item's own BM25 score in the best passage), question_overlap and answer_overlap."""
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text rlike '[0-9A-Za-z\\\\x{80}-\\\\x{10FFFF}]'")
    items = items.distinct()
    known = statistics_of(items)
    turns = -(-known.items // index_items)
    found = docs.sparkSession.createDataFrame([], schema)
    for turn in range(turns):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).orderBy("item_id", "text").toPandas()
        if len(rows):
            index = build_index(rows["item_id"].to_numpy(np.int64), rows["text"].tolist(), known)
            found = found.union(stored(docs.mapInArrow(_search(index), schema), "leaks"))  # so that one index is held at a time
    return found.groupBy("doc_id", "item_id").agg(*(F.max(c).alias(c) for c in ("score", "question_overlap", "answer_overlap")))
