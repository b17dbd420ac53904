"""Connected components of a graph whose edges may be as many as the documents, and other steps over keyed tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from seizureflow.llm import text as tx
from seizureflow.session import work_dir


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back, which cuts its lineage."""
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node of the edges (a, b).

    Alternates two steps until nothing changes: every node points its larger neighbours, then its
    smaller ones, at the smallest it knows. The number of steps grows with the logarithm of the
    graph; no node's neighbours are ever gathered in one place.
    """
    edges = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .where("u <> v").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("u", "least"))
        larger = (both.join(least, "u").where("v > u")
                  .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = (larger.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
                   .union(least.select("u", "least")))
        edges = stored(smaller.where("u <> v").distinct(), "edges")


#: Bits of the map that `named_by` sends to the tasks; a fixed size of 4 MB.
MAP_BITS = 1 << 25


def with_slot(rows: DataFrame) -> DataFrame:
    """Rows with the place of their doc_id in the map."""
    return rows.withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.lit(MAP_BITS)))


def named_by(ids: DataFrame) -> Callable[[Iterator[pa.RecordBatch], bool], Iterator[pa.RecordBatch]]:
    """A filter for batches of texts from `with_slot`: rows whose doc_id may be among ids, or surely is not.

    It spares a join the rows that it wouldn't match, texts above all. With more ids than the map has
    bits it spares few, and the join takes them as it would have anyway.
    """
    word = F.col("slot").cast("long")
    words = with_slot(ids.select("doc_id")).groupBy(F.shiftright(word, 5).cast("int").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot % 32 as int)))").alias("bits")).toArrow()
    bits = np.zeros(MAP_BITS // 32, "<u4")
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()

    def keep(batches: Iterator[pa.RecordBatch], named: bool) -> Iterator[pa.RecordBatch]:
        for batch in tx.pieces(batches):
            slot = batch.column("slot").to_numpy()
            yield batch.filter(pa.array((bits[slot >> 5] >> (slot & 31) & 1 == 1) == named)).drop_columns(["slot"])
    return keep


def split_named(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Texts whose doc_id surely is among ids, and texts that only a join with ids can tell.

    The second are those whose place in the map belongs to a doc_id among ids and to another one.
    They are few up to millions of documents, so a join of them shuffles few texts.
    """
    within = named_by(ids)
    others = named_by(docs.select("doc_id").join(ids.select("doc_id"), "doc_id", "left_anti"))
    named = with_slot(docs).mapInArrow(lambda batches: within(batches, True), docs.schema)
    return (with_slot(named).mapInArrow(lambda batches: others(batches, False), docs.schema),
            with_slot(named).mapInArrow(lambda batches: others(batches, True), docs.schema))
