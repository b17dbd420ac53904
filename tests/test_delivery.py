"""Delivered outputs, corrections, and figures traced to their seizures, on the hand-worked fixture and small made-up rows."""

from __future__ import annotations

import os

import pytest
from compare import assert_rows_equal

import hand_fixture as fx
from seizureflow import jobs, schemas
from seizureflow.operators import records
from seizureflow.plans import delivery, tracing
from seizureflow.plans.report import build_report
from seizureflow.scope import LE, TRADE
from seizureflow.sources.tables import tables_from_rows


@pytest.fixture(scope="module")
def tables(spark):
    return tables_from_rows(spark, fx.rows())


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def files_under(folder):
    return {os.path.join(root, name): os.path.getmtime(os.path.join(root, name)) for root, _, names in os.walk(folder) for name in names}


def test_outputs_agree_and_hold_the_report(spark, tables, scratch_dir):
    first = rows(delivery.report_run(spark, tables, scratch_dir), "mode", "output")
    assert [r[:3] for r in first] == [
        ("le", "audit", "LE_1900_2100_CHK"), ("le", "csv", "LE_1900_2100"), ("le", "matrices", "LE_1900_2100_TABLE"), ("le", "table", "szwt_le_inout"),
        ("trade", "audit", "Trade_1900_2100_CHK"), ("trade", "csv", "Trade_1900_2100"), ("trade", "matrices", "Trade_1900_2100_TABLE"),
        ("trade", "table", "szwt_trade_inout")]
    expected = {"le": fx.EXPECTED_LE_0, "trade": fx.EXPECTED_TRADE_0}
    for r in first:
        assert r[3:] == pytest.approx([sum(x[i] for x in expected[r[0]]) for i in (3, 4, 5, 6)])
    assert_rows_equal(rows(spark.table("szwt_le_inout"), "id"), fx.EXPECTED_LE_0)
    assert_rows_equal(rows(delivery.report_run(spark, tables, scratch_dir), "mode", "output"), first)


def test_scoped_report_leaves_the_published_table(spark, data_dir, scratch_dir):
    location = os.path.join(data_dir, "sf0.001")
    full = rows(jobs.le_report(spark, location, folder=scratch_dir), "id")
    jobs.le_report_scoped(spark, location, folder=scratch_dir)
    assert {"LE_1900_2100.csv", "LE_1900_2100_CHK.csv", "LE_2000_2020.csv", "LE_2000_2020_CHK.csv"} <= set(os.listdir(scratch_dir))
    assert_rows_equal(rows(spark.table("szwt_le_inout"), "id"), full)


def test_contributions_add_up_to_the_report(tables):
    for mode in (LE, TRADE):
        report = {(r.country_id, r.year): r for r in build_report(tables, mode=mode).report_by_country.collect()}
        sums = {}
        for r in tracing.report_contributions(tables, mode).collect():
            cell = sums.setdefault((r.country_id, r.year), [0, 0, 0, 0])
            cell[0 if r.side == "in" else 1] += r.sz - r.sz_deducted
            cell[2 if r.side == "in" else 3] += r.wt - r.wt_deducted
        assert all(sums.get(key, [0] * 4) == pytest.approx([r.sz_in, r.sz_out, r.wt_in, r.wt_out]) for key, r in report.items())
        by_seizer = {}
        for r in tracing.out_by_discoverer(tables, mode).collect():
            assert r.country_id != r.seized_by
            cell = by_seizer.setdefault((r.country_id, r.year), [0, 0])
            cell[0] += r.sz_out
            cell[1] += r.wt_out
        assert all(by_seizer.get(key, [0, 0]) == pytest.approx([r.sz_out, r.wt_out]) for key, r in report.items())


def test_top_countries_rank_ties_by_id(tables):
    found = tracing.top_implicated_countries(tables, k=3).filter("year = 2010")
    # 220 kg, 170 kg, then 100 kg each for countries 3 and 5
    assert [(r.rank, r.country_id, r.wt_out) for r in found.orderBy("rank").collect()] == [(1, 1, 220), (2, 2, 170), (3, 3, 100)]
    more = tracing.top_implicated_countries(tables, k=50)
    assert more.filter("rank <= 3 and year = 2010").exceptAll(found).count() == 0 and more.count() == len(fx.EXPECTED_LE_0)


def test_exempt_transits_shield_in_trade_mode_only(spark):
    made_up = {
        "seizures": [(i, 3, 2010, disc, None, None, 100.0, None, None) for i, disc in ((1, 9), (2, 9), (3, 5), (4, None), (5, 9), (6, 9))],
        "countries": [(5, "KE"), (9, "FR")],
        "raw_origins": [(i, i, 5, 40.0) for i in range(1, 7)] + [(9, 1, 5, 40.0)],
        "transits": [(i, 5, i != 6) for i in range(1, 7)], "exports": [(2, 5)],
        "transit_exemptions": [(1,), (2,), (3,), (4,)], "weight_model": fx.WEIGHT_MODEL,
    }
    proposals = spark.createDataFrame([(4,), (6,)], "seizure_id long")
    found = tracing.exempt_transit_check(tables_from_rows(spark, made_up), proposals)
    # 1: deducted once the transit is exempt; 2: also an exporter; 3: the discoverer; 4: no known discoverer;
    # 5: neither exempt nor proposed; 6: no opportunity to seize
    assert rows(found, "seizure_id") == [(1, 5, 1, 40.0, 1, 100.0), (2, 5, 1, 100.0, 1, 100.0), (3, 5, 0, 0.0, 0, 0.0), (4, 5, 1, 100.0, 1, 100.0)]


@pytest.fixture()
def changes(spark):
    late = [(1, 2, False, None, 3, 2012, 4, None, None, None, 70.0, None),  # made-up changes
            (1, 1, True, None, *[None] * 8), (2, 1, True, None, *[None] * 8), (2, 1, True, None, *[None] * 8),
            (5, 3, True, None, *[None] * 8), (5, 2, False, None, 3, 2012, 4, None, None, None, 9.0, None),
            (90, 1, False, None, 3, 2013, 8, None, None, None, 5.0, None), (91, 4, True, None, *[None] * 8)]
    return spark.createDataFrame(late, schemas.CHANGES)


def test_repeated_seizures_in_large_groups(spark):
    nan = float("nan")
    entries = [(i, 3, 2000, 1, None, 2, 5.0, None, nan if i % 2 else None) for i in range(3000)]  # one seizure entered very often
    entries += [(9001, 1, None, 1, None, 2, 5.0, None, None), (9002, 1, None, 1, None, 2, 5.0, None, None),  # no year
                (9003, 3, 2001, 1, None, 2, None, None, None), (9004, 3, 2001, 1, None, 2, None, None, None),  # no weight
                (9005, 3, 2001, 1, 7, None, 4.0, 0, None), (9006, 1, 2001, 1, None, None, 4.0, None, None),  # 0 and NULL differ
                (9008, 3, 2002, 1, 7, None, 0.0, 0, 1.0), (9007, 1, 2002, 1, None, None, -0.0, 0, 1.0)]
    found = records.repeated_seizures(tables_from_rows(spark, {"seizures": entries}).seizures)
    assert rows(found, "seizure_id") == [*((i, 0, 3000) for i in range(3000)), (9007, 9007, 2), (9008, 9007, 2)]


def test_suspect_weights_on_both_sides_of_the_factor(spark):
    # the model expects 9 kg for 3 raw pieces and 7 kg for 15 worked ones in 2012
    entries = [(1, 3, 2012, 1, None, 3, 450.1, None, None), (2, 3, 2012, 1, None, 3, 449.9, None, None), (3, 3, 2012, None, None, None, None, 15, 0.1399),
               (4, 3, 2012, 2, None, None, None, 15, 0.1401), (5, 3, 2012, 2, None, 0, 900.0, None, None), (6, 2, 2012, 2, None, 3, 900.0, None, None)]
    t = tables_from_rows(spark, {"seizures": entries, "weight_model": fx.WEIGHT_MODEL})
    found = records.suspect_weights(t.seizures, t.weight_model, factor=50.0).orderBy("seizure_id").collect()
    assert [(r.seizure_id, r.kind, r.pieces) for r in found] == [(1, "raw", 3), (3, "worked", 15)]
    assert found[0].estimate == pytest.approx(9) and found[0].in_share == pytest.approx(450.1 / 900) and found[1].in_share is None
