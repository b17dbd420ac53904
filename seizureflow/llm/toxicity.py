"""Toxic passages by maximum-scoring segments of token log-odds.

A word is judged by its leading letters, which also catches inflected and compound forms: by that
of a few beginnings that says most. Each beginning's score is the log-odds ratio between toxic and
clean labelled texts, with a Dirichlet prior that divides it between the classes as all tokens are,
less two standard deviations, so rare ones stay near zero. Every occurrence of a word counts, but the
n-th within a passage's length only 1/n, as it says less than another word would. A linear scan then finds every maximal segment whose scores add up to more than they could by chance. Scores of clean
texts follow an extreme-value law, fitted on the labelled rows; it turns the segments of a text
into an expected number of equally bad segments in a clean text of that length, and that into a
score between 0 and 1.

The model is a table of fixed size (`SLOTS` hashed tokens), so it may be sent to every task.
Null and empty texts score 0. Repeated rows are scored one by one. Without labels of both kinds
nothing is known and every text scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from seizureflow.llm import text as tx

#: Leading characters of a word that make its tokens.
STEMS = (8, 6, 5, 4)
#: Standard deviations by which a token's log-odds are drawn to zero.
CAUTION = 2.0
#: Counts of each length of token are kept by hash in this many slots.
SLOTS = 1 << 18
#: Labelled rows used for fitting, at most; chosen by a hash of their id.
MAX_LABELLED = 100_000
#: Weight of the prior on each token, in occurrences, divided like all tokens between the classes.
PRIOR = 5.0
#: Taken off each token's score, so that segments end where the toxic words do.
LENGTH_COST = 0.1
#: Words back to which an earlier occurrence of a word damps its score.
PASSAGE = 50
#: Expected number of chance segments at which a text is as likely clean as toxic.
SIGNIFICANCE = 0.005


class ToxicityModel(NamedTuple):
    """scores: by token slot; rate and log_size: extreme-value law of segments in clean texts."""

    scores: np.ndarray
    rate: float
    log_size: float


def token_slots(texts: tx.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of every word's tokens, a row for each length of `STEMS`, the hash of its longest token, and its document."""
    words = tx.words_of(texts, tx.LETTER)
    if not len(words.start):
        return np.zeros((len(STEMS), 0), np.int64), np.zeros(0, np.uint64), words.doc
    begins = np.append(np.flatnonzero((texts.data & 0xC0) != 0x80), len(texts.data))
    first = np.searchsorted(begins, words.start, "left")
    ends = [np.minimum(words.end, begins[np.minimum(first + n, len(begins) - 1)]) for n in STEMS]
    hashes = np.stack([tx.hash_words(texts, words._replace(end=end)) for end in ends])
    return (hashes & np.uint64(SLOTS - 1)).astype(np.int64), hashes[0], words.doc


def earlier_occurrences(place: np.ndarray, word: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """How often each word stands in the `PASSAGE` words before it in its document. place: ascending."""
    if not len(place):
        return place
    order = np.lexsort((word, doc))
    word, doc, at = word[order], doc[order], place[order]
    group = np.append(0, np.cumsum((word[1:] != word[:-1]) | (doc[1:] != doc[:-1])))
    at = group * (place[-1] + PASSAGE + 1) + at
    count = np.empty(len(place), np.int64)
    count[order] = np.arange(len(at)) - np.searchsorted(at, at - PASSAGE)
    return count


def word_scores(model: ToxicityModel, slots: np.ndarray, word: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Score of each word: that of its strongest token, damped if it stood shortly before, less the cost of length."""
    scores = np.zeros(slots.shape[1], np.float32)
    for table, slot in zip(model.scores, slots):
        scores = np.where(np.abs(table[slot]) > np.abs(scores), table[slot], scores)
    telling = np.flatnonzero(scores)
    scores[telling] /= 1 + earlier_occurrences(telling, word[telling], doc[telling])
    return scores - np.float32(LENGTH_COST)


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, end, score) of a sequence, in linear time.

    Each candidate keeps the running total before and after it. A new positive score is joined
    with the nearest earlier candidate that began at a lower total, if its end was lower too.
    """
    found: list[tuple[int, int, float, float]] = []
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        first, low, high = i, before, total
        k = len(found) - 1
        while k >= 0:
            while k >= 0 and found[k][2] >= low:
                k -= 1
            if k < 0 or found[k][3] >= high:
                break
            first, _, low, _ = found[k]
            del found[k:]
            k -= 1
        found.append((first, i + 1, low, high))
    return [(a, b, high - low) for a, b, low, high in found]


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """The same for an array; neighbours of one sign are joined first, which changes no result."""
    if not len(scores):
        return []
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(scores > 0)) + 1])
    ends = np.append(cuts[1:], len(scores))
    runs = np.add.reduceat(scores, cuts).tolist()
    return [(int(cuts[a]), int(ends[b - 1]), s) for a, b, s in maximal_segments(runs)]


def _score_batches(model: ToxicityModel, keep: list[str], schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.pieces(batches):
            texts = tx.texts_of(batch.column("text"))
            slots, word, doc = token_slots(texts)
            scores = word_scores(model, slots, word, doc)
            at = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            best, expected, passages = [], [], []
            for a, b in zip(at[:-1], at[1:]):
                found = segments(scores[a:b])
                top = max((s for *_, s in found), default=0.0)
                chance = model.log_size + np.log(max(b - a, 1))
                # log of the number of segments as bad that a clean text of this length has
                rare = [(x, y, s, e) for x, y, s in found if (e := chance - model.rate * s) < np.log(SIGNIFICANCE)]
                best.append(top)
                expected.append(sum(e for *_, e in rare) if rare else chance - model.rate * top)
                passages.append([{"first_token": x, "end_token": y, "score": s} for x, y, s, _ in rare])
            expected = np.array(expected)
            odds = np.where(np.array(best) > 0, np.log(SIGNIFICANCE) - expected, -np.inf)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(best, pa.float64()), pa.array(np.where(np.isinf(odds), 0.0, 1 / (1 + np.exp(-odds.clip(-700, 700))))),
                 pa.array(np.diff(at)), pa.array(passages, schema.field("passages").type)], schema=schema)
    return run


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = len(STEMS) * SLOTS
    counts = np.zeros((2, size), np.int32)
    for batch in tx.pieces(batches):
        slots, _, doc = token_slots(tx.texts_of(batch.column("text")))
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for k, slot in enumerate(slots):  # each token counts once in a document
            rows, slot = np.divmod(np.unique(doc * SLOTS + slot), SLOTS)
            np.add.at(counts, (toxic[rows], slot + k * SLOTS), 1)
    used = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used], pa.int64()), pa.array(counts[1, used], pa.int64())],
                                     names=["slot", "clean", "toxic"])


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn token scores and the extreme-value law from labelled rows.

    labels: doc_id and toxic (0 or 1; other values are ignored). At most `max_labelled` of them
    are used, which bounds what is sent to the tasks and back.
    """
    used = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    known = docs.select("doc_id", "text").join(F.broadcast(used), "doc_id").select("doc_id", "text", "toxic")
    held_back = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)) == 0  # for the extreme-value law
    rows = (known.where(~held_back).mapInArrow(_count_batches, "slot long, clean long, toxic long")
            .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    counts = np.zeros((2, len(STEMS) * SLOTS))
    counts[:, rows["slot"].to_numpy()] = [rows["clean"].to_numpy(), rows["toxic"].to_numpy()]
    counts = counts.reshape(2, len(STEMS), SLOTS)
    total = counts.sum((1, 2))
    if not total.all():
        return ToxicityModel(np.zeros((len(STEMS), SLOTS), np.float32), 1.0, 0.0)
    share = (total / total.sum())[:, None, None]
    clean, toxic = counts + PRIOR * share
    odds = np.log(toxic / clean) - np.log(share[1] / share[0])
    odds = np.sign(odds) * np.maximum(0, np.abs(odds) - CAUTION * np.sqrt(1 / toxic + 1 / clean))
    model = ToxicityModel(odds.astype(np.float32), 1.0, 0.0)
    # P(best segment of n clean tokens < s) = exp(-n K exp(-rate s)): fitted at the median and the 9th decile
    clean = score_texts(known.where(held_back).where("toxic = 0"), model).where("n_tokens > 0")
    (half, tenth), size = clean.agg(F.percentile("best", F.array(F.lit(0.5), F.lit(0.9))), F.avg(F.log("n_tokens"))).first() or ((0, 0), 0)
    at_half, at_tenth = -np.log(-np.log([0.5, 0.9]))
    rate = (at_tenth - at_half) / max(tenth - half, 0.5)
    return model._replace(rate=float(rate), log_size=float(rate * half - at_half - size))


def score_texts(docs: DataFrame, model: ToxicityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every text: the columns of `keep`, then best (its highest segment), score (0 to 1), n_tokens and
    passages (token range and score of each segment that chance doesn't explain)."""
    passage = pa.struct([("first_token", pa.int64()), ("end_token", pa.int64()), ("score", pa.float64())])
    source = docs.select(*keep, *([] if "text" in keep else ["text"]))
    kinds = [f"`{c}` {source.schema[c].dataType.simpleString()}" for c in keep]

    def run(batches):
        for batch in batches:
            own = [(c, batch.schema.field(c).type) for c in keep]
            schema = pa.schema([*own, ("best", pa.float64()), ("score", pa.float64()), ("n_tokens", pa.int64()),
                                ("passages", pa.list_(passage))])
            yield from _score_batches(model, list(keep), schema)(iter([batch]))

    return source.mapInArrow(run, ", ".join(
        [*kinds, "best double, score double, n_tokens long",
         "passages array<struct<first_token: long, end_token: long, score: double>>"]))
