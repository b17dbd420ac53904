"""Documents linked by the Jaccard similarity of their word n-grams, by prefix filtering.

Two sets as similar as asked for must share one of their few rarest n-grams, so only those prefixes
are joined. Length and positional filters drop most other pairs in the join, a suffix filter (counts
of n-grams by hash range bound the overlap) most of the rest, and each pair left is verified once on
the whole sets.

Documents with the same set are collapsed first. Families of near copies would still give a pair
for every two members, so each prefix n-gram first pairs its documents only with the first of them.
Verified links join most of a family into one component; then only pairs between different
components are tried. Every link that could change a component is tested, whatever the sizes.

Words are lower-cased for A-Z only. A text with fewer words than an n-gram counts as one n-gram;
null, empty and blank texts have none and are linked with nothing. Repeated rows of one id are as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from seizureflow.llm import text as tx
from seizureflow.llm.graph import components, stored

#: N-gram frequencies are estimated by hash in this many slots; they only order the n-grams.
SLOTS = 1 << 18
#: Size of the bit map that says which documents' whole sets are wanted.
MAP_BYTES = 1 << 20
#: Hash ranges whose counts bound the overlap of two sets. Few n-grams a range make a close bound.
RANGE_BITS = 9
RANGES = 1 << RANGE_BITS
#: Counts are kept in a byte. This one stands for itself and all above, and bounds nothing.
MANY = 127
_BITS = np.uint64(48)
_LOW = np.uint64((1 << 48) - 1)


def sets_of(texts: tx.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams (48-bit hashes) of each document, ordered by document and hash."""
    words = tx.words_of(texts)
    hashes = tx.hash_words(texts, words)
    grams, doc = tx.ngrams(hashes, words.doc, size)
    count = np.bincount(words.doc, minlength=len(texts.offsets) - 1)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        first = np.searchsorted(words.doc, short)
        for n in range(1, size):
            these = count[short] == n
            total = np.full(these.sum(), n, np.uint64)
            for k in range(n):
                total = tx.mix(total) + hashes[first[these] + k]
            grams, doc = np.append(grams, tx.mix(total)), np.append(doc, short[these])
    keys = np.unique((doc.astype(np.uint64) << _BITS) | (grams & _LOW))
    return keys & _LOW, (keys >> _BITS).astype(np.int64)


def _pieces(batches):
    for batch in tx.pieces(batches):
        for first in range(0, batch.num_rows, 1 << 16):
            yield batch.slice(first, 1 << 16)


def _frequencies(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in _pieces(batches):
            grams, _ = sets_of(tx.texts_of(batch.column("text")), size)
            counts += np.bincount((grams & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])
    return run


def _heads(size: int, percent: int, level: np.ndarray):
    """Size, fingerprint, rarest n-grams and counts by hash range of each document's set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            grams, doc = sets_of(tx.texts_of(batch.column("text")), size)
            rows = batch.num_rows
            n = np.bincount(doc, minlength=rows)
            at = np.append(0, np.cumsum(n))
            prints = [np.append(0, np.cumsum(tx.mix(grams + np.uint64(k))))[at] for k in (1, 2)]
            ranges = np.bincount(doc * RANGES + (grams >> (_BITS - np.uint64(RANGE_BITS))).astype(np.int64), minlength=rows * RANGES)
            rare = level[(grams & np.uint64(SLOTS - 1)).astype(np.int64)].astype(np.uint64)
            order = np.argsort((doc.astype(np.uint64) << _BITS) | (rare << np.uint64(40)) | (grams >> np.uint64(8)), kind="stable")
            # a partner shares at least percent of this set, so one n-gram of so many is shared
            prefix = np.where(n, n - -(-n * percent // 100) + 1, 0)
            held = np.arange(len(doc)) - at[doc] < prefix[doc]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), *(pa.array(np.diff(p).view(np.int64)) for p in prints),
                 tx.list_column(grams[order][held].view(np.int64), doc[held], rows, pa.int64()),
                 tx.list_column(ranges.clip(max=MANY).astype(np.int8), np.repeat(np.arange(rows), RANGES), rows, pa.int8())],
                names=["doc_id", "n", "print1", "print2", "prefix", "ranges"])
    return run


def _whole_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """doc_id and grams (the whole set) of the documents named by `ids`, and of a few others.

    The ids go to the tasks as a bit map of fixed size, so texts are read where they lie instead of
    being shuffled. With more ids than bits more sets are made than needed, which costs only time.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(8 * MAP_BYTES))
    used = ids.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()
    wanted = np.zeros(8 * MAP_BYTES, bool)
    wanted[used] = True
    wanted = np.packbits(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            batch = batch.filter(pa.array(wanted[slots >> 3] >> (7 - (slots & 7)) & 1 == 1))
            for piece in _pieces(iter([batch])):
                grams, doc = sets_of(tx.texts_of(piece.column("text")), size)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("doc_id"), tx.list_column(grams.view(np.int64), doc, piece.num_rows, pa.int64())],
                    names=["doc_id", "grams"])

    return docs.select("doc_id", "text", slot.alias("slot")).mapInArrow(run, "doc_id long, grams array<long>")


def _verified(pairs: DataFrame, docs: DataFrame, leads: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough: the suffix filter, then the exact overlap.

    Pairs are stored before each join, so that Spark knows how few they are next to what they join.
    """
    pairs = stored(pairs, "candidates")
    for side in ("a", "b"):
        pairs = pairs.join(leads.select(F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"),
                                        F.col("ranges").alias(f"ranges_{side}")), side)
    need = F.lit(percent) * (F.col("n_a") + F.col("n_b"))
    both = F.zip_with("ranges_a", "ranges_b", lambda x, y: F.least(x, y))
    most = F.when(F.array_contains(both, F.lit(MANY).cast("tinyint")), F.least("n_a", "n_b")).otherwise(
        F.aggregate(both, F.lit(0).cast("long"), lambda x, y: x + y))
    pairs = stored(pairs.where((100 + percent) * most >= need).select("a", "b", need.alias("need")), "pairs")
    sets = stored(_whole_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), size), "sets")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("grams").alias(f"grams_{side}")), side)
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    return stored(pairs.where((100 + percent) * overlap >= F.col("need")).select("a", "b"), "links")


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of each document.

    Two documents are linked if their sets of word n-grams of `size` words overlap by at least
    `percent` hundredths of their union.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    counts = docs.mapInArrow(_frequencies(size), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    level = np.zeros(SLOTS, np.uint8)
    level[counts["slot"].to_numpy()] = (8 * np.log2(1 + counts["n"].to_numpy())).clip(0, 255)
    heads = stored(docs.mapInArrow(_heads(size, percent, level), "doc_id long, n long, print1 long, print2 long, "
                                   "prefix array<long>, ranges array<tinyint>"), "heads")
    same = ["n", "print1", "print2"]
    classes = stored(heads.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("first")), "classes")
    leads = stored(heads.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"), "leads")

    rows = leads.select("doc_id", "n", F.posexplode("prefix").alias("place", "gram"))
    # size and place of the first document in one number, as both are needed with it
    spot = F.shiftleft("n", 32) + F.col("place")
    shared = rows.groupBy("gram").agg(F.count("*").alias("docs"), F.min("doc_id").alias("lead"), F.min_by(spot, "doc_id").alias("spot"))
    rows = stored(rows.join(shared.where("docs > 1").drop("docs"), "gram"), "prefixes")

    def close(n: Column, place: Column, other_n: Column, other_place: Column) -> Column:
        """The length and positional filters."""
        rest = F.least(n - place, other_n - other_place)
        return (100 * F.least(n, other_n) >= percent * F.greatest(n, other_n)) & ((100 + percent) * rest >= percent * (n + other_n))

    first = (F.shiftright("spot", 32), F.col("spot").bitwiseAND(0xFFFFFFFF))
    firsts = (rows.where((F.col("doc_id") > F.col("lead")) & close(F.col("n"), F.col("place"), *first))
              .select(F.col("lead").alias("a"), F.col("doc_id").alias("b")).distinct())
    links = _verified(firsts, docs, leads, size, percent)
    parts = components(links)
    # what is left: documents outside the component of their n-gram's first document, with all others
    named = rows.drop("spot")
    for node, component in (("doc_id", "part"), ("lead", "main")):
        named = (named.join(parts.select(F.col("node").alias(node), F.col("component").alias(component)), node, "left")
                 .withColumn(component, F.coalesce(component, node)))
    named = stored(named, "named")
    l, r = named.where("part <> main").alias("l"), named.where("doc_id <> lead").alias("r")
    rest = (l.join(r, (F.col("l.gram") == F.col("r.gram")) & F.expr("l.part <> r.part and (r.part = r.main or l.doc_id < r.doc_id)")
                   & close(*map(F.col, ("l.n", "l.place", "r.n", "r.place"))))
            .select(F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b")).distinct())
    known = parts.select(F.col("node").alias("a"), F.col("component").alias("b"))
    parts = components(known.union(_verified(rest, docs, leads, size, percent)))
    return (heads.join(classes, same, "left").join(parts.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "first", "doc_id").alias("component_id")))
