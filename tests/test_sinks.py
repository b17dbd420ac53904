"""Sinks and the landing job: exact round trips through files and tables."""

from __future__ import annotations

import os

import pytest
from compare import assert_rows_equal

import hand_fixture as fx
from seizureflow import jobs, schemas
from seizureflow.plans.report import build_report
from seizureflow.sources.landing import load_seizure_tables
from seizureflow.sources.tables import load_tables, tables_from_rows


@pytest.fixture(scope="module")
def tables(spark):
    return tables_from_rows(spark, fx.rows())


def rows(df):
    return [tuple(r) for r in df.orderBy("id").collect()]


def test_landing_counts_and_rejects(spark, data_dir, scratch_dir):
    location = os.path.join(data_dir, "odd")
    counts = {r.table: r for r in load_seizure_tables(spark, location, scratch_dir).collect()}
    assert set(counts) == {v[0] for v in schemas.INPUTS.values()}
    for r in counts.values():
        assert r.rows_read == r.rows_written + r.rows_rejected
    # A rerun replaces rather than appends.
    again = {r.table: r for r in load_seizure_tables(spark, location, scratch_dir).collect()}
    assert {k: tuple(v) for k, v in again.items()} == {k: tuple(v) for k, v in counts.items()}
    landed = load_tables(spark, scratch_dir, suffix="")
    assert landed.seizures.count() == counts["seizures"].rows_written


def test_landing_rejects_unreadable_text_rows(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    os.makedirs(src)
    # Made-up rows: the second id is not a number, the third has no country.
    with open(os.path.join(src, "general_origins.csv"), "w") as fh:
        fh.write("seizure_id,country_id\n1,2\nx,3\n4,\n")
    from seizureflow.sources.landing import land_table
    assert land_table(spark, src, "general_origins", os.path.join(scratch_dir, "out"), "csv") == (3, 1, 2)
    kept = spark.read.parquet(os.path.join(scratch_dir, "out", "quarantine"))
    assert any('"x"' in r.row for r in kept.collect())


def test_write_report_csv_job(spark, data_dir):
    back = jobs.write_report_csv(spark, os.path.join(data_dir, "sf0.001"))
    expected = jobs.le_report(spark, os.path.join(data_dir, "sf0.001"))
    assert_rows_equal(rows(back), rows(expected))
