"""Stages of the corpus pipeline on documents with further columns, on small rows made up for the tests."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_all_columns_and_clean_documents(spark, scratch_dir):
    r = random.Random(21)
    words = lambda n: " ".join(f"w{r.randrange(4000)}" for _ in range(n))
    toxic = " vile wretchedly foul rotten"  # made-up insults
    rows = [(i, words(80) + (toxic + " " + words(5)) * (i % 5 == 0), "kept", 1.0, 2) for i in range(300)]
    rows += [(300, rows[1][1], "copy", 1.0, 2), (301, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, best string, score double, n_tokens long")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, scratch_dir)
    assert clean.columns == docs.columns
    kept = {tuple(x) for x in clean.collect()}
    assert kept <= set(rows) and {x[0] for x in kept} >= {i for i in range(302) if i % 5} - {300} and sum(x[0] % 5 == 0 for x in kept) < 5
    single = corpus_pipeline.drop_near_copies(spark, docs, scratch_dir)
    assert single.columns == docs.columns and {x.doc_id for x in single.collect()} == set(range(302)) - {300}
