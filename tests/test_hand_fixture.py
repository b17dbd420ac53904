"""Golden tests on the hand-worked fixture."""

from __future__ import annotations

import pytest
from compare import assert_rows_equal

import hand_fixture as fx
from seizureflow.operators import origins, quantities
from seizureflow.plans.report import build_report
from seizureflow.scope import LE, TRADE
from seizureflow.sources.tables import tables_from_rows


@pytest.fixture(scope="module")
def tables(spark):
    return tables_from_rows(spark, fx.rows())


def report_rows(tables, mode, size_min=0.0):
    df = build_report(tables, mode=mode, size_min=size_min).report.orderBy("id")
    return [tuple(r) for r in df.collect()]


def test_quantities(tables):
    df = quantities.seizure_quantities(tables.seizures, tables.weight_model).orderBy("seizure_id")
    got = [(r.seizure_id, r.raw_weight, r.worked_weight, r.rie_raw, r.rie_wkd, r.rie)
           for r in df.collect()]
    assert_rows_equal(got, fx.EXPECTED_QUANTITIES)


def test_mismatch(tables):
    q = quantities.seizure_quantities(tables.seizures, tables.weight_model)
    df = origins.origin_mismatch(origins.origin_records(tables), q)
    got = sorted(tuple(r) for r in df.collect())
    assert_rows_equal(got, fx.EXPECTED_MISMATCH)


def test_le_report(tables):
    assert_rows_equal(report_rows(tables, LE), fx.EXPECTED_LE_0)


def test_trade_report(tables):
    assert_rows_equal(report_rows(tables, TRADE), fx.EXPECTED_TRADE_0)


def test_le_threshold_report(tables):
    assert_rows_equal(report_rows(tables, LE, 20.0), fx.EXPECTED_LE_20)


def test_unadjusted_grid_sizes(tables):
    assert build_report(tables, mode=LE).unadjusted.count() == 14
    assert build_report(tables, mode=TRADE).unadjusted.count() == 16


def test_audit_matches_report(tables):
    run = build_report(tables, mode=LE)
    audit = {r.id: r for r in run.audit.collect()}
    for r in run.report.collect():
        assert audit[r.id].wt_out_adj == r.wt_out
        assert audit[r.id].sz_out_adj == r.sz_out


def test_mode_comparison_matches_both_reports(tables):
    from seizureflow.plans.analysis import mode_comparison

    le = {(r.country_id, r.year): r
          for r in build_report(tables, mode=LE).report_by_country.collect()}
    trade = {(r.country_id, r.year): r
             for r in build_report(tables, mode=TRADE).report_by_country.collect()}
    got = {(r.country_id, r.year): r for r in mode_comparison(tables).collect()}
    assert set(got) == set(trade)
    assert len(le) < len(trade)
    for key, row in got.items():
        assert (row.trade_sz_out, row.trade_wt_out) == pytest.approx(
            (trade[key].sz_out, trade[key].wt_out))
        if key in le:
            assert (row.le_sz_out, row.le_wt_out) == pytest.approx((le[key].sz_out, le[key].wt_out))
        else:
            assert row.le_sz_out is None and row.le_wt_out is None
