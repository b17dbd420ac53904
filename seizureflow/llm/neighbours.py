"""Nearest neighbours by cosine with multi-index hashing of learned binary codes.

A sample of the vectors teaches a rotation whose coordinates' signs serve as a code: vectors at a
small angle differ in few bits. Codes are cut into substrings, and each substring is an index of its
own. Two codes within a Hamming radius r must be within r / m in one of their m substrings, so only
the rows of such substrings are compared by whole code, and those within the radius by their vectors.
The radius is learned too: the smallest with which a sample's neighbours are found as often as asked.

Rows are dealt out in shards and queries in groups, both of bounded size; every group meets every
shard in a task of its own. A query that finds fewer than k rows within the radius in a shard is
compared with all of that shard. Vectors that are null, zero or of another length than most, or that
hold nulls or non-finite numbers take no part. Ids must differ.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Vectors that the codes are learned from, and how many of them test the radius, at most.
SAMPLE, TESTS = 20_000, 500
#: Substrings of a code, and the bits of each.
SUBSTRINGS, BITS = 16, 8
SHARD_ROWS, GROUP_ROWS = 20_000, 20_000
#: Share of true neighbours within the radius, as measured on the sample.
RECALL = 0.98
_ONES = np.array([bin(i).count("1") for i in range(1 << BITS)], np.uint8)


class Codes(NamedTuple):
    """A code's bits are the signs of (vector / its length - centre) @ rotation."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def encode(codes: Codes, units: np.ndarray) -> np.ndarray:
    """The code of each unit vector: one byte for each substring."""
    return np.packbits((units - codes.centre) @ codes.rotation > 0, axis=1)


def learn(vectors: np.ndarray, k: int, seed: int = 0) -> Codes:
    """Rotations that lose least when coordinates are reduced to signs, found by turns, each from a
    random start; as many on end as fill the code."""
    units, random = _unit(vectors), np.random.default_rng(seed)
    size = units.shape[1]
    centre = units.mean(0)
    turned = []
    for _ in range(-(-SUBSTRINGS * BITS // size)):
        rotation = np.linalg.qr(random.normal(size=(size, size)))[0]
        for _ in range(20):
            signs = np.sign((units - centre) @ rotation)
            left, _, right = np.linalg.svd((units - centre).T @ signs)
            rotation = left @ right
        turned.append(rotation)
    codes = Codes(centre, np.concatenate(turned, 1)[:, : SUBSTRINGS * BITS], 0)
    tests = random.permutation(len(units))[:TESTS]
    cosines = units[tests] @ units.T
    cosines[np.arange(len(tests)), tests] = -2
    nearest = np.argsort(-cosines, axis=1)[:, : min(k, max(len(units) - 1, 1))]
    bits = encode(codes, units)
    apart = _ONES[bits[tests][:, None] ^ bits[nearest]].sum(2)
    return codes._replace(radius=int(np.quantile(apart, RECALL, method="higher")))


def within_radius(codes: np.ndarray, queries: np.ndarray, radius: int):
    """For each query, the rows whose codes are within the radius, through the substrings' indexes."""
    orders = [np.argsort(codes[:, i], kind="stable") for i in range(SUBSTRINGS)]
    starts = [np.searchsorted(codes[order, i], np.arange((1 << BITS) + 1)) for i, order in enumerate(orders)]
    values = np.arange(1 << BITS)
    # by pigeonhole, some substring differs in radius // SUBSTRINGS bits at most; of those after the
    # first few, fewer bits are enough
    most, rest = divmod(radius, SUBSTRINGS)
    for query in queries:
        seen = np.zeros(len(codes), bool)
        for i in range(SUBSTRINGS):
            allowed = most if i <= rest else most - 1
            for value in values[_ONES[values ^ query[i]] <= allowed] if allowed >= 0 else ():
                seen[orders[i][starts[i][value] : starts[i][value + 1]]] = True
        rows = np.flatnonzero(seen)
        yield rows[_ONES[codes[rows] ^ query].sum(1) <= radius]


def _usable(vector: str) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def nearest(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score (cosine) of the k nearest rows found for each query.

    rows and queries: vec_id and vector; a query doesn't find its own vec_id.
    """
    double = F.col("vector").cast("array<double>").alias("vector")
    rows, queries = (x.select(F.col("vec_id").cast("long").alias("vec_id"), double).where(_usable("vector")) for x in (rows, queries))
    result = "query_id long, vec_id long, score double"
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, count = sizes
    rows, queries = (x.where(F.size("vector") == size) for x in (rows, queries))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    codes = learn(np.stack(sample["vector"].to_numpy()), k)
    shards, groups = -(-count // SHARD_ROWS), max(1, -(-queries.count() // GROUP_ROWS))

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, vectors = own["vec_id"].to_numpy(), np.stack(own["vector"].to_numpy())
        order = np.argsort(ids)
        ids, vectors = ids[order], vectors[order]
        lengths, wanted = np.linalg.norm(vectors, axis=1), np.stack(asked["vector"].to_numpy())
        found = within_radius(encode(codes, _unit(vectors)), encode(codes, _unit(wanted)), codes.radius)
        out = []
        for query, vector, near in zip(asked["vec_id"].to_numpy(), wanted, found):
            near = near[ids[near] != query]
            if len(near) < k:
                near = np.flatnonzero(ids != query)
            scores = vectors[near] @ vector / (lengths[near] * np.linalg.norm(vector))
            best = np.lexsort((ids[near], -scores))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": scores[best]}))
        return pd.concat(out)

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("part", every(groups))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).withColumn("shard", every(shards))
    found = own.groupBy("shard", "part").cogroup(asked.groupBy("shard", "part")).applyInPandas(search, result)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
