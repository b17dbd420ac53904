"""Ready-to-run corpus jobs: each reads its tables from a folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from seizureflow.llm import (centroids, decontamination, divergence, jaccard, neighbours, packing, pages, resampling, secrets,
                             sentencepieces, substrings, toxicity, urls)

#: Score from which a text counts as toxic.
TOXIC = 0.7
#: Which hosts and paths are welcome, as (host and path prefix, verdict).
URL_RULES = [
    ("com/", urls.ALLOW),
    ("example.com/en/", urls.BLOCK),
    ("www.example.com/en/", urls.ALLOW),
    ("net/es/", urls.BLOCK),
    ("net/fr/", urls.BLOCK),
]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, with the result of decoding them again."""
    return sentencepieces.encode_documents(read(spark, folder, "documents"), tokenizer_model())


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours by cosine of every 50th embedding."""
    rows = read(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest(rows, rows.where("vec_id % 50 = 0"), k=5)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when strings of 400 bytes that stand anywhere else are removed."""
    return substrings.remove_repeats(read(spark, folder, "documents")).drop("kept")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by its host's links."""
    return urls.judge_urls(read(spark, folder, "pages"), URL_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_texts(read(spark, folder, "pages"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document. A third of the rows, chosen by doc_id, is held out from
    fitting (held_out), so their scores can be compared with their labels."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = toxicity.score_texts(docs, toxicity.fit(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, one row for each such pair."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in documents: doc_id, start, length and score. The secrets themselves are left out."""
    found = secrets.scan_secrets(read(spark, folder, "documents"))
    return found.select("doc_id", "start", F.length("value").alias("length"), "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more of their 4-word shingles."""
    return jaccard.link_documents(read(spark, folder, "documents"), size=4, percent=85)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of four fifths of the documents, weighted towards those labelled as good."""
    good = read(spark, folder, "labels").where("quality = 1").select("doc_id")
    return resampling.resample(read(spark, folder, "documents"), good, evidence=20.0)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens and an end token in sequences of at most 2048: one row for each piece, with a checksum of its tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read(spark, folder, "documents"), tokenizer, size=2048, end=1).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding after three rounds with 16 centroids, with a checksum of its centroid."""
    rows = read(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return centroids.cluster(rows, clusters=16, rounds=3).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words differ from those of its language's other sources, and the terms that set it apart."""
    return divergence.compare_sources(read(spark, folder, "documents"), least_docs=3, top=200)
