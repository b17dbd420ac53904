"""Analyses without reference SQL, checked against brute force, and properties of the report."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from seizureflow import jobs
from seizureflow.plans import analysis
from seizureflow.plans.report import build_report, threshold_sweep
from seizureflow.scope import LE, TRADE
from seizureflow.sources.tables import load_tables, tables_from_rows


@pytest.fixture(scope="module")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def test_size_quantiles_within_rank_error(spark, sf001):
    got = {(r.country_id, r.year): r for r in jobs.approx_seizure_size_quantiles(spark, sf001).collect()}
    cells: dict[tuple, list[float]] = {}
    for r in jobs.seizure_quantities(spark, sf001).collect():
        if r.discovered_country_id is not None:
            cells.setdefault((r.discovered_country_id, r.seizure_year), []).append(r.rie)
    assert set(got) == set(cells)
    for key, values in cells.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{key}: {value} is not a value of the cell"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n, (key, q, value)


def _training_rows(location: str, kind: str):
    """In-scope seizures with the kind's pieces known and a positive recorded weight."""
    t = pq.read_table(os.path.join(location, "seizures.parquet")).to_pandas()
    w = t[f"{kind}_weight"]
    keep = (t.seizure_year.between(1900, 2100) & (t.status_id >= 3) & t[f"{kind}_pieces"].notna()
            & w.notna() & (w > 0))
    return t[keep]


def test_weight_model_fit_matches_least_squares(spark, sf001):
    model = pq.read_table(os.path.join(sf001, "weight_model.parquet")).to_pandas()
    fitted = {(r.kind, r.x_power, r.year_power): r.coef
              for r in jobs.weight_model_fit(spark, sf001).collect()}
    assert set(fitted) == {(r.kind, r.x_power, r.year_power) for r in model.itertuples()}
    for kind in ("raw", "worked"):
        terms = model[model.kind == kind].drop_duplicates(["x_power", "year_power"])
        lam = float(terms.power_lambda.iloc[0])
        rows = _training_rows(sf001, kind)
        x = np.log(rows[f"{kind}_pieces"].to_numpy(float) + 1.0)
        y = rows.seizure_year.to_numpy(float)
        design = np.column_stack([x ** t.x_power * y ** t.year_power for t in terms.itertuples()])
        target = rows[f"{kind}_weight"].to_numpy(float) ** lam
        beta = np.linalg.lstsq(design, target, rcond=None)[0]
        ours = np.array([fitted[(kind, t.x_power, t.year_power)] for t in terms.itertuples()])
        # Compare fitted values, which stay well defined when terms are nearly collinear.
        assert np.allclose(design @ ours, design @ beta, rtol=1e-6, atol=1e-6 * np.abs(target).max())


def test_weight_model_fit_recovers_exact_coefficients(spark):
    # Invented seizures whose weights follow a known model exactly.
    coefs = {(0, 0): 0.5, (1, 0): 2.0, (2, 0): -0.25}
    seizures = []
    for i, pieces in enumerate(range(1, 40)):
        year = 1990 + i % 30
        x = math.log(pieces + 1)
        weight = sum(c * x ** xp for (xp, _), c in coefs.items())
        seizures.append((i + 1, 3, year, 1, None, pieces, weight, None, None))
    model = [("raw", xp, yp, 0.0, 1.0) for (xp, yp) in coefs]
    tables = tables_from_rows(spark, {"seizures": seizures, "weight_model": model})
    got = {(r.x_power, r.year_power): r.coef
           for r in analysis.weight_model_fit(tables.seizures, tables.weight_model).collect()}
    for key, coef in coefs.items():
        assert got[key] == pytest.approx(coef, rel=1e-9, abs=1e-9)


def test_country_clusters_cover_every_country(spark, data_dir):
    location = os.path.join(data_dir, "sf0.001")
    clusters = jobs.country_clusters(spark, location).collect()
    report = build_report(load_tables(spark, location), size_min=jobs.DEFAULT_SIZE_MIN).report
    ctrys = [r.ctry for r in report.select("ctry").distinct().collect()]
    assert sorted(map(str, (r.ctry for r in clusters))) == sorted(map(str, ctrys))
    assert all(0 <= r.cluster < 4 for r in clusters)


def _report_rows(tables, **kw):
    return sorted(tuple(r) for r in build_report(tables, **kw).report.collect())


def _close_rows(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-9) or (math.isnan(u) and math.isnan(v))
            else:
                assert u == v


def test_repeated_links_and_row_order_change_nothing(spark, odd):
    tables = load_tables(spark, odd)
    shuffled = tables.replace(
        general_origins=tables.general_origins.unionByName(tables.general_origins).repartition(7),
        exports=tables.exports.unionByName(tables.exports).repartition(5),
        transits=tables.transits.unionByName(tables.transits).repartition(3),
        raw_origins=tables.raw_origins.repartition(9),
        seizures=tables.seizures.repartition(4))
    for mode in (LE, TRADE):
        _close_rows(_report_rows(shuffled, mode=mode), _report_rows(tables, mode=mode))


def test_trade_out_never_below_le_and_in_ignores_mode(spark, odd):
    tables = load_tables(spark, odd)
    le = {(r.country_id, r.year): r for r in build_report(tables, mode=LE).grid.collect()}
    trade = {(r.country_id, r.year): r for r in build_report(tables, mode=TRADE).grid.collect()}
    assert len(le) == build_report(tables, mode=LE).grid.count()
    assert set(le) <= set(trade)
    for key, row in le.items():
        other = trade[key]
        assert other.sz_in == row.sz_in and other.wt_in == pytest.approx(row.wt_in)
        assert other.sz_out >= row.sz_out
        assert other.wt_out >= row.wt_out - 1e-9 * max(1.0, abs(row.wt_out))


def test_cutoff_zero_is_the_plain_report_and_in_ignores_cutoff(spark, odd):
    tables = load_tables(spark, odd)
    _close_rows(_report_rows(tables, size_min=0.0), _report_rows(tables))
    plain = {r.id: r for r in build_report(tables).report.collect()}
    for r in build_report(tables, size_min=50.0).report.collect():
        assert (r.sz_in, r.ctry, r.year) == (plain[r.id].sz_in, plain[r.id].ctry, plain[r.id].year)


def test_sweep_rows_equal_single_cutoff_reports(spark, odd):
    tables = load_tables(spark, odd)
    stacked = threshold_sweep(tables, (0, 50)).collect()
    for cutoff in (0.0, 50.0):
        part = sorted(tuple(r)[1:] for r in stacked if r.size_min == cutoff)
        _close_rows(part, _report_rows(tables, size_min=cutoff))
