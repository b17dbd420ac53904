"""Cleaning of a document corpus in five stages, from raw documents to token ids.

Each stage takes (spark, docs, folder), where docs has the columns doc_id, text, lang, source and
n_chars, and folder holds the other tables. All stages but the last return the documents they keep,
with the same columns. run() stores what each stage returns before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from seizureflow.llm import decontamination, jaccard, secrets, sentencepieces, toxicity
from seizureflow.llm.graph import stored
from seizureflow.llm.jobs import TOXIC, read, tokenizer_model


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays under the threshold."""
    model = toxicity.fit(docs, read(spark, folder, "labels"))
    own = {c: c if c == "text" else f"own_{c}" for c in docs.columns}  # scores come as columns that docs may have too
    scored = toxicity.score_texts(docs.select(*(F.col(c).alias(name) for c, name in own.items())), model, tuple(own.values()))
    return scored.where(F.col("score") < TOXIC).select(*(F.col(name).alias(c) for c, name in own.items()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by similar word 5-grams: that with the smallest id."""
    groups = jaccard.link_documents(docs, size=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = decontamination.find_leaks(docs, read(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced in their texts and n_chars brought up to date."""
    clean = secrets.redact(docs, secrets.scan_secrets(docs))
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return sentencepieces.encode_documents(docs, tokenizer_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the token ids of what is kept."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
