"""How far the sources of a language differ in the words they use, by a quadtree over word counts.

Every (language, source) group gives each of the language's terms a smoothed share of its words, in
whole billionths, and the divergence of two groups adds up (p - q)**2 / q over all terms. Most groups
use few of the terms. So each task takes a block of one language's terms and keeps the matrix of groups
and terms as a K-squared tree: a square is cut into four until it is empty or a tile of SIDE by SIDE.
All pairs of groups go down the tree together. Where a square is empty for both, its terms cost the
same for each pair of groups and are priced at once; only tiles that one of the two fills are read.

All arithmetic is in whole numbers and exact. Null text, language and source read as empty. Repeated
rows count as documents of their own. A group without words keeps its rows, with zero counts; a
language without terms has divergence 0. A task holds a number for each pair of a language's sources.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from seizureflow.llm import text as tx
from seizureflow.llm.graph import stored

#: Runs of letters A-Z and of characters beyond ASCII, in lower-cased UTF-8.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Terms counted in a task before they are passed on, and counts in one block.
HELD, BLOCK = 1 << 18, 1 << 17
#: Rows and columns of a leaf, and pairs of squares looked at together.
SIDE, TOGETHER = 4, 1 << 14
UNIT = 1_000_000_000

COUNTS = "lang string, source string, term string, n long, docs long"
FOUND = "lang string, source string, part string, item string, value long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every term in every group; the empty term stands for the group itself."""
    seen, docs = defaultdict(Counter), defaultdict(Counter)

    def table() -> pa.RecordBatch:
        rows = [(*group, term.decode(errors="replace"), words[term], n) for group, words in seen.items() for term, n in docs[group].items()]
        seen.clear(), docs.clear()
        kinds = [*[pa.string()] * 3, *[pa.int64()] * 2]
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=["lang", "source", "term", "n", "docs"])

    for batch in tx.pieces(batches):
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            words, group = TERM.findall((text or "").encode().lower()), (lang or "", source or "")
            seen[group].update(words)
            docs[group].update({b"", *words})
        if sum(map(len, docs.values())) >= HELD:
            yield table()
    if seen:
        yield table()


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * counts / total), digit by digit, so that counts may be as large as 2**53."""
    share, rest = np.divmod(counts, total)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        share = share * 1000 + digit
    return share + 1


def pair_sums(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, empty: np.ndarray, width: int) -> np.ndarray:
    """For each pair of rows g, h of a matrix the sum over its columns of (g - h)**2 // h.

    `values` stand at `rows` and `columns`; all other cells of a row hold its number in `empty`.
    """
    height, bands = len(empty), -(-len(empty) // SIDE)
    levels = max(bands, -(-width // SIDE), 1).bit_length()
    squares = [np.unique((rows // SIDE >> level) << 32 | columns // SIDE >> level) for level in range(levels + 1)]

    def find(level: int, band: np.ndarray, column: np.ndarray) -> np.ndarray:
        """Numbers of squares, -1 for empty ones."""
        code, known = band << 32 | column, squares[level]
        if not len(known):
            return np.full(len(code), -1)
        at = np.minimum(np.searchsorted(known, code), len(known) - 1)
        return np.where(known[at] == code, at, -1)

    fill = np.append(empty, np.ones(bands * SIDE - height, np.int64)).reshape(bands, SIDE)
    tiles = np.repeat(fill[squares[0] >> 32][:, :, None], SIDE, 2)
    tiles[find(0, rows // SIDE, columns // SIDE), rows % SIDE, columns % SIDE] = values
    sums, unused = np.zeros((2, bands * SIDE, bands * SIDE), np.int64)
    steps = np.zeros((bands + 1, bands + 1), np.int64)  # columns empty for both, as steps along both axes
    below = np.indices((2, 2, 2)).reshape(3, 1, 8)
    left = [(levels, np.zeros((3, 1), np.int64))]
    while left:
        level, at = left.pop()
        if at.shape[1] > TOGETHER:
            left += [(level, half) for half in np.array_split(at, 2, 1)]
            continue
        g, h, column = at
        one, two = find(level, g, column), find(level, h, column)
        bare = (one < 0) & (two < 0)
        size = SIDE << level
        span = np.minimum((column[bare] + 1) * size, width) - column[bare] * size
        starts = [x[bare] << level for x in (g, h)]
        ends = [np.minimum(x[bare] + 1 << level, bands) for x in (g, h)]
        for x, y, sign in ((starts[0], starts[1], 1), (ends[0], ends[1], 1), (starts[0], ends[1], -1), (ends[0], starts[1], -1)):
            np.add.at(steps, (x, y), sign * span)
        at, one, two = at[:, ~bare], one[~bare], two[~bare]
        if level:
            at = (2 * at[:, :, None] + below).reshape(3, -1)
            at = at[:, (np.maximum(at[0], at[1]) << level - 1 < bands) & (at[2] * (size // 2) < width)]
            if at.shape[1]:
                left.append((level - 1, at))
            continue
        g, h, column = at
        p, q = (np.where((found < 0)[:, None, None], fill[band][:, :, None], tiles[found] if len(tiles) else 1) for band, found in ((g, one), (h, two)))
        p, q = p[:, :, None, :], q[:, None, :, :]
        costs = (p - q) ** 2 // q * (column[:, None] * SIDE + np.arange(SIDE) < width)[:, None, None, :]
        corner = np.arange(SIDE)
        np.add.at(sums, ((g[:, None] * SIDE + corner)[:, :, None], (h[:, None] * SIDE + corner)[:, None, :]), costs.sum(3))
    unpriced = np.repeat(np.repeat(steps.cumsum(0).cumsum(1)[:bands, :bands], SIDE, 0), SIDE, 1)
    return (sums + unpriced * ((fill.reshape(-1, 1) - fill.reshape(1, -1)) ** 2 // fill.reshape(1, -1)))[:height, :height]


def _compare(top: int):
    def compare(block: pa.Table) -> pa.Table:
        """Rows without a term name a source of the language, with its words; the others are its counts."""
        groups, cells = block.filter(block["term"].is_null()).sort_by("source"), block.filter(block["term"].is_valid())
        names, words, terms = (groups[c].to_numpy() for c in ("source", "n", "terms"))
        number = {name: i for i, name in enumerate(names)}
        encoded = cells["term"].combine_chunks().dictionary_encode()
        n, row = cells["n"].to_numpy(), np.array([number[s] for s in cells["source"].to_pylist()], np.int64)
        column, width = encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)
        if terms[0]:
            # terms that stand in the same sources lie side by side, which leaves larger empty squares
            order = np.lexsort((np.bincount(column, row, width), np.bincount(column, minlength=width))) if width else column
            place = np.empty(width, np.int64)
            place[order] = np.arange(width)
            total = words + terms
            own = shares(n + 1, total[row])
            sums = pair_sums(row, place[column], own, shares(np.ones_like(total), total), width)
            common = np.zeros(width, np.int64)
            np.add.at(common, column, n)
            q = shares(common + 1, np.full(width, words.sum() + terms[0]))[column]
        else:
            sums, own, q = np.zeros((len(names), len(names)), np.int64), n, n
        g, h = np.nonzero(~np.eye(len(names), dtype=bool))
        over = np.flatnonzero(own > q)
        value = (own[over] - q[over]) ** 2 // q[over]
        spelling = np.empty(width, np.int64)
        spelling[pc.sort_indices(encoded.dictionary).to_numpy()] = np.arange(width)
        order = np.lexsort((spelling[column[over]], -value, row[over]))
        user = row[over][order]
        best = np.arange(len(order)) - np.searchsorted(user, user) < top
        order, user = order[best], user[best]
        source = np.concatenate([names[g], names[user]])
        return pa.table({"lang": pa.array([block["lang"][0].as_py()] * len(source), pa.string()), "source": pa.array(source, pa.string()),
                         "part": pa.array(["pair"] * len(g) + ["term"] * len(order), pa.string()),
                         "item": pa.concat_arrays([pa.array(names[h], pa.string()), encoded.dictionary.take(pa.array(column[over][order]))]),
                         "value": pa.array(np.concatenate([sums[g, h], value[order]]))})
    return compare


def compare_sources(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """lang, source, part, item, value and rank for every group of docs (text, lang, source).

    Part `pair`: the divergence of the source from each other source of its language. Part `term`: the
    `top` terms that the source uses more than its language does, by their divergence from it. Terms
    stand in `least_docs` documents of the language or more. Ranks fall with the value, ties by item.
    """
    by_term = Window.partitionBy("lang", "term")
    counts = docs.select("lang", "source", "text").mapInArrow(_count_terms, COUNTS)
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = stored(counts.select("lang", "source", "term", "n", F.sum("docs").over(by_term).alias("all_docs"),
                                  (F.min("source").over(by_term) == F.col("source")).alias("first"))
                    .where((F.col("term") == "") | (F.col("all_docs") >= least_docs)), "term-counts")
    terms = F.sum(F.when((F.col("term") != "") & F.col("first"), 1).otherwise(0))
    groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"), terms.alias("terms"))
    groups = groups.withColumn("terms", F.sum("terms").over(Window.partitionBy("lang")))
    blocks = counts.count() // BLOCK + 1
    named = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), "n", "terms", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    cells = counts.where("term <> ''").select("lang", "source", "term", "n", F.lit(0).cast("long").alias("terms"), F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"))
    found = stored(named.union(cells).groupBy("lang", "block").applyInArrow(_compare(top), FOUND), "divergence")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    pairs = found.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    return ranked(pairs).union(ranked(found.where("part = 'term'")).where(F.col("rank") <= top))
