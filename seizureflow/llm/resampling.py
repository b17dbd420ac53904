"""Importance resampling of documents towards a target set by hashed n-gram models.

Words and word pairs are hashed into a fixed number of slots. One smoothed bag-of-slots model is
counted over all target texts, one over all raw texts. A document's weight is the log ratio of the
chances that the two give it; adding Gumbel noise to it and keeping the k largest samples k documents
without replacement, with chances in proportion to their weights. Long texts have extreme weights, so
`evidence` may set how many n-grams' worth of their mean log ratio counts instead of all of them.

Null, empty and wordless texts have weight 0, as an average text has. The noise is a hash of doc_id
and the seed, so a rerun keeps the same documents, and copies of one text may fare differently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from seizureflow.llm import text as tx
from seizureflow.llm.graph import split_named, stored

SLOTS = 1 << 16
#: Occurrences added to each slot of both models, in all, divided evenly.
SMOOTHING = float(SLOTS)
#: Rows ranked exactly at the border between kept and dropped documents, at most.
BORDER_ROWS = 100_000


def _slots(texts: tx.Texts) -> tuple[np.ndarray, np.ndarray]:
    words = tx.words_of(texts)
    hashes = tx.hash_words(texts, words)
    pairs, doc = tx.ngrams(hashes, words.doc, 2)
    return ((np.append(hashes, pairs)) & np.uint64(SLOTS - 1)).astype(np.int64), np.append(words.doc, doc)


def _counted(texts: DataFrame) -> np.ndarray:
    """Occurrences of each slot in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in tx.pieces(batches):
            counts += np.bincount(_slots(tx.texts_of(batch.column("text")))[0], minlength=SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SLOTS)), pa.array(counts)], names=["slot", "n"])

    rows = texts.mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS)
    counts[rows["slot"].to_numpy()] = rows["n"].to_numpy()
    return counts


def log_weights(docs: DataFrame, target_ids: DataFrame, evidence: float | None = None) -> DataFrame:
    """doc_id and log_weight of every document; target_ids: doc_id of the texts to resemble."""
    docs = docs.select("doc_id", "text")
    sure, unsure = split_named(docs, target_ids)
    target = sure.union(unsure.join(target_ids.select("doc_id"), "doc_id", "left_semi"))
    counts, ratio = [_counted(texts.select("text")) for texts in (target, docs)], np.zeros(SLOTS)
    if counts[0].sum():
        ratio = np.log(np.divide(*((n + SMOOTHING / SLOTS) / (n.sum() + SMOOTHING) for n in counts)))

    def run(batches):
        for batch in tx.pieces(batches):
            slots, doc = _slots(tx.texts_of(batch.column("text")))
            n = np.bincount(doc, minlength=batch.num_rows)
            total = np.bincount(doc, ratio[slots], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total if evidence is None else evidence * total / np.maximum(n, 1))], names=["doc_id", "log_weight"])

    return docs.mapInArrow(run, "doc_id long, log_weight double")


def largest(rows: DataFrame, k: int, column: str, tie: str) -> DataFrame:
    """The k rows with the largest values, ties to the smaller `tie`, without sorting all rows in one task.

    The k-th value is closed in between quantiles until few rows, or rows of one value only, lie
    between the bounds; those are ranked, and all rows above them are kept.
    """
    value, low, high, above = F.col(column), float("-inf"), float("inf"), 0
    while True:
        between = rows.where((value >= low) & (value < high))
        count, cuts = between.agg(F.count("*"), F.percentile_approx(column, [x / 64 for x in range(1, 64)], 10_000)).first()
        cuts = sorted({c for c in cuts or () if low < c < high})
        if count <= BORDER_ROWS or not cuts:
            break
        step = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= value))
        sizes = dict(between.groupBy(step).count().collect())
        i = len(cuts)
        while i and above + sizes.get(i, 0) < k:
            above += sizes.get(i, 0)
            i -= 1
        low, high = [low, *cuts, high][i : i + 2]
    return rows.where(value >= high).unionByName(between.orderBy(value.desc(), tie).limit(max(0, k - above)))


def resample(docs: DataFrame, target_ids: DataFrame, share: float = 0.8, seed: int = 0,
             evidence: float | None = None) -> DataFrame:
    """doc_id and log_weight of a sample with `share` of the documents (rounded up), weighted towards the target."""
    even = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = stored(log_weights(docs, target_ids, evidence).withColumn("gumbel_key", F.col("log_weight") - F.log(-F.log(even))), "weights")
    return largest(keyed, int(np.ceil(share * keyed.count())), "gumbel_key", "doc_id")
