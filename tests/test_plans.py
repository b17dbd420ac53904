"""Plan checks: no Python evaluation, filters reach the scan, and the report's shuffles stay few.

Broadcast joins are switched off while the plans are built, so the checks
see the plans a large cluster would run rather than the broadcasts that
small test tables allow.
"""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from seizureflow import jobs
from seizureflow.operators import facts
from seizureflow.plans import analysis, report, tracing
from seizureflow.sources.tables import load_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas")

# Shuffles of one report: link rows by seizure, eligible seizures by seizure, the
# country-year sums, the per-country cells, the country codes, the year set and
# the single partition that ranks the countries.
REPORT_EXCHANGES = 7


@pytest.fixture()
def large_plans(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield spark
    spark.conf.set(key, before)


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Keep scan details (pushed filters, read schema) whole in the plan text."""
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    yield
    spark.conf.set(key, before)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_tables(plan: str) -> Counter:
    return Counter(re.findall(r"FileScan parquet .*?Location: \w+\([^)]*\)\[[^\]]*/(\w+)\.parquet", plan))


def test_quantities_read_once_with_pushed_scope_and_no_shuffle(spark, data_dir):
    plan = plan_of(jobs.seizure_quantities(spark, os.path.join(data_dir, "sf0.001")))
    assert "Exchange" not in plan
    assert scanned_tables(plan) == Counter({"seizures": 1})
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    for predicate in ("GreaterThanOrEqual(seizure_year,1900)", "LessThanOrEqual(seizure_year,2100)",
                      "GreaterThanOrEqual(status_id,3)"):
        assert predicate in pushed
    read_schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "notes" not in read_schema and "recorded_at" not in read_schema


PLANS = {
    "le_report": report.le_report,
    "trade_report": report.trade_report,
    "threshold_report": lambda tables: report.threshold_report(tables, 50.0),
    "threshold_sweep": report.threshold_sweep,
    "mode_comparison": analysis.mode_comparison,
    "adjustment_audit_le": lambda tables: report.build_report(tables).audit.orderBy("id"),
    "inout_unadjusted_le": lambda tables: report.build_report(tables).unadjusted,
    "top_implicated_countries": tracing.top_implicated_countries,
}


@pytest.mark.parametrize("name", PLANS)
def test_report_plans_are_single_pass(large_plans, data_dir, name):
    plan = plan_of(PLANS[name](load_tables(large_plans, os.path.join(data_dir, "sf0.001"))))
    assert not any(node in plan for node in PYTHON_NODES)
    exchanges = re.findall(r"(?<!Reused)Exchange (?:hashpartitioning|rangepartitioning|SinglePartition|RoundRobinPartitioning)", plan)
    assert len(exchanges) <= REPORT_EXCHANGES, plan
    scans = scanned_tables(plan)
    # The seizures feed the eligible side of the join, the per-seizure rows and the year set.
    assert scans.pop("seizures") <= 3
    assert set(scans.values()) == {1}, scans


def test_tasks_grow_in_number_not_in_size(large_plans, data_dir, monkeypatch):
    tables = load_tables(large_plans, os.path.join(data_dir, "sf0.001"))
    rows = facts.count_keyed_rows(tables)
    assert rows >= facts.keyed_rows(tables).count() > 0
    monkeypatch.setattr(facts, "TASK_ROWS", rows // 20)
    plan = plan_of(report.le_report(tables))
    # Both sides of the join on the seizure id.
    tasks = [int(n) for n in re.findall(r"Exchange hashpartitioning\(seizure_id#\d+L?, (\d+)\)", plan)]
    assert len(tasks) == 2 and set(tasks) <= {20, 21}, tasks
