"""Summaries, past releases, trade chains, model selection and streamed corrections against plain recomputation."""

from __future__ import annotations

import os
import statistics
from itertools import combinations

import numpy as np
import pytest

import hand_fixture as fx
from seizureflow import jobs, schemas
from seizureflow.operators.quantities import impute_weights
from seizureflow.plans import chains, history, summaries, weights
from seizureflow.plans.report import build_report
from seizureflow.plans.tracing import report_contributions
from seizureflow.scope import LE, TRADE
from seizureflow.sources.tables import load_tables, tables_from_rows

TOTALS = ("sz_in", "sz_out", "wt_in", "wt_out")


@pytest.fixture(scope="module")
def tables(spark):
    return tables_from_rows(spark, fx.rows())


@pytest.fixture(params=["odd", "sf0.001"])
def location(request, data_dir):
    return os.path.join(data_dir, request.param)


def cells(df, *keys, columns=TOTALS):
    found = {tuple(r[k] for k in keys): [r[c] for c in columns] for r in df.collect()}
    assert df.count() == len(found)
    return found


def assert_cells(found, expected):
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, rel=1e-9, abs=1e-6), key


def test_summary_equals_plain_statistics(spark, location, scratch_dir):
    t = load_tables(spark, location)
    estimated = {r.id: r for r in impute_weights(t.seizures, t.weight_model).collect()}
    groups = {}
    for r in build_report(t).quantities.collect():
        country, year = r.discovered_country_id, r.seizure_year
        part = r.rie_raw * estimated[r.seizure_id].raw_imputed + r.rie_wkd * estimated[r.seizure_id].worked_imputed
        for key in (("all", None, None), ("year", None, year), ("country", country, None), ("country_year", country, year)):
            groups.setdefault(key, []).append((r.rie_raw, r.rie_wkd, part, r.rie))
    expected = {key: [len(rows), *[sum(r[i] for r in rows) for i in range(3)], statistics.median(r[3] for r in rows), max(r[3] for r in rows)]
                for key, rows in groups.items()}
    found = jobs.seizure_summary(spark, location, folder=scratch_dir)
    assert_cells(cells(found, "level", "country_id", "year", columns=found.columns[3:]), expected)


def test_medians_of_ties_and_pairs(spark):
    # made-up weights: many equal ones, an even number, values of one narrow band, and far apart ones
    groups = {1: [5.0] * 501 + [7.0] * 500, 2: [1.0, 2.0], 3: [1000.0, 1000.1, 1000.2, 1000.3], 4: [-3.0, 0.0, 1e9], 5: [0.0], 6: [3.0, 3.0, 9.0, 9.0]}
    rows = spark.createDataFrame([(c or None, 2000, v) for c, vs in groups.items() for v in vs], "country_id int, year int, rie double")
    found = {r.country_id: r.median_rie for r in summaries.exact_medians(rows).filter("level = 'country'").collect()}
    assert found == pytest.approx({c: statistics.median(vs) for c, vs in groups.items()})
    assert summaries.exact_medians(rows.limit(0)).count() == 0


def test_country_reports_profile_and_files(spark, location, scratch_dir):
    t = load_tables(spark, location)
    run = build_report(t, mode=LE)
    totals, seizers, roles = {}, {}, {}
    for r in run.report_by_country.collect():
        row = totals.setdefault(r.country_id, [r.ctry, 0, 0, 0.0, 0.0])
        for i, c in enumerate(TOTALS):
            row[i + 1] += r[c]
    discoverer = {r.seizure_id: r.discovered_country_id for r in run.eligible.collect()}
    for r in run.implicated.collect():
        if discoverer[r.seizure_id] is not None:
            made = seizers.setdefault(r.country_id, {})
            made[discoverer[r.seizure_id]] = made.get(discoverer[r.seizure_id], 0) + 1
    for r in run.route.collect():
        role = {"export": "exporter", "transit": "transit", "destination": "destination"}.get(r.role.replace("exporter", "export"), "origin")
        roles.setdefault((r.country_id, role), set()).add(r.seizure_id)
    found = jobs.country_reports(spark, location, folder=scratch_dir).collect()
    assert {r.country_id for r in found} == set(totals) and len(found) == len(totals)
    for r in found:
        assert [r.ctry, *[r[c] for c in TOTALS]] == [totals[r.country_id][0], *[pytest.approx(v, abs=1e-5) for v in totals[r.country_id][1:]]]
        assert [r[f"as_{role}"] for role in ("origin", "exporter", "transit", "destination")] == [
            len(roles.get((r.country_id, role), ())) for role in ("origin", "exporter", "transit", "destination")]
        best = min(seizers.get(r.country_id, {None: 0}).items(), key=lambda kv: (-kv[1], kv[0] or 0))
        assert (r.main_seizer, r.main_seizer_sz) == best
    assert {f"country_id={c}" for c in totals} <= set(os.listdir(os.path.join(scratch_dir, "LE_1900_2100_COUNTRIES.csv")))


def test_late_and_superseded_versions(spark):
    # made-up changes: 2 before 1 in time, a withdrawal that is taken back, one change before its record was entered
    day = lambda year: np.datetime64(f"{year}-06-01").astype("datetime64[us]").item()
    seizures = spark.createDataFrame([(1, day(2000)), (2, day(2001)), (3, day(2005))], "id long, recorded_at timestamp_ntz").selectExpr(
        "id", "recorded_at", *[f"cast({'1' if c == 'discovered_country_id' else 'null'} as {schemas.SEIZURES[c].dataType.simpleString()}) {c}" for c in schemas.REVISED])
    values = lambda country: [3, 2000, country, None, None, None, 1.0, None]
    changes = spark.createDataFrame([(1, 2, False, day(2002), *values(2)), (1, 1, False, day(2003), *values(9)),
                                     (2, 1, True, day(2002), *values(None)), (2, 2, False, day(2004), *values(4)),
                                     (3, 1, False, day(2003), *values(5)), (3, 1, False, day(2003), *values(5))], schemas.CHANGES)
    found = history.record_versions(seizures, changes, 2006).orderBy("id", "first_release")
    assert [(r.id, r.first_release, r.last_release, r.discovered_country_id) for r in found.collect()] == [
        (1, 2000, 2001, 1), (1, 2002, 2006, 2), (2, 2001, 2001, 1), (2, 2004, 2006, 4), (3, 2003, 2006, 5)]


@pytest.mark.parametrize("min_share", [0.1, 0.2, 0.4])
def test_recurring_routes_equal_counting_all_sets(tables, min_share):
    named, weight = {}, {}
    for r in report_contributions(tables, TRADE).collect():
        named.setdefault(r.seizure_id, set()).add(r.country_id)
        weight[r.seizure_id] = r.wt
    n, sets = build_report(tables).eligible.count(), {}
    for seizure, countries in named.items():
        for size in range(1, len(countries) + 1):
            for chosen in combinations(sorted(countries), size):
                sets.setdefault(chosen, []).append(weight[seizure])
    expected = {(key,): [len(ws), sum(ws), len(ws) / n / np.prod([len(sets[c,]) / n for c in key])]
                for key, ws in sets.items() if len(key) > 1 and len(ws) / n >= min_share}
    found = {(tuple(r.countries),): [r.sz, r.wt, r.lift] for r in chains.recurring_routes(tables, min_share).collect()}
    assert_cells(found, expected)


def test_search_for_recurring_routes_merges_equal_lists(spark):
    lists = spark.createDataFrame([([], [1, 2, 3], 5, 1.0), ([], [2, 3], 7, 2.0), ([1], [3], 1, 4.0), ([], [], 9, 8.0)],
                                  "countries array<int>, later array<int>, sz long, wt double")
    found = {(tuple(r.countries), tuple(r.later)): (r.sz, r.wt) for r in chains._grown(lists).collect()}
    assert found == {((1,), (2, 3)): (5, 1.0), ((2,), (3,)): (12, 3.0), ((3,), ()): (12, 3.0), ((1, 3), ()): (1, 4.0)}


def test_no_seizures_give_empty_results(spark, scratch_dir):
    empty = tables_from_rows(spark, {"weight_model": fx.WEIGHT_MODEL})
    no_changes = spark.createDataFrame([], schemas.CHANGES)
    assert chains.recurring_routes(empty).count() == 0
    assert summaries.seizure_summary(empty).count() == 0
    assert history.release_history(empty, no_changes).count() == 0
    assert [df.count() for df in weights.select_weight_model(spark, empty.seizures, empty.weight_model)] == [0, 0]


def test_chosen_power_is_the_likeliest_fit(spark, location, scratch_dir):
    found = jobs.weight_model_selection(spark, location, folder=scratch_dir).orderBy("kind", "power_percent").collect()
    t = load_tables(spark, location)
    stored = {(r.kind, r.x_power, r.year_power): r for r in spark.read.parquet(f"{scratch_dir}/weight_model.parquet").collect()}
    assert {r[0] for r in stored} == {"raw", "worked"} and len(found) == 40
    terms = {kind: sorted(k[1:] for k in stored if k[0] == kind) for kind in ("raw", "worked")}
    rows = {kind: np.array([r[1:] for r in weights.training_rows(t.seizures, [kind]).collect()]) for kind in terms}
    likelihoods = {}
    for r in found:
        x, year, weight = rows[r.kind].T
        power, basis = r.power_percent / 100, np.column_stack([x ** a * ((year - 2000) / 10) ** b for a, b in terms[r.kind]])
        target = weight ** power
        fitted = basis @ np.linalg.lstsq(basis, target, rcond=None)[0]
        likelihoods[r.kind, r.power_percent] = likelihood = len(x) * (np.log(power) - np.log(np.mean((target - fitted) ** 2)) / 2) + (power - 1) * np.log(weight).sum()
        with np.errstate(invalid="ignore"):
            estimates = np.nan_to_num(fitted ** (1 / power), nan=0.0)
        assert r.n == len(x) and r.log_likelihood == pytest.approx(likelihood, rel=1e-9)
        assert r.total_ratio == pytest.approx(estimates.sum() / weight.sum(), rel=1e-7)
        if r.chosen:
            model = sum(stored[r.kind, a, b].coef * x ** a * year ** b for a, b in terms[r.kind])
            assert np.allclose(model, fitted, rtol=1e-6, atol=1e-8) and stored[r.kind, 0, 0].power_lambda == power
    assert [(r.kind, r.power_percent) for r in found if r.chosen] == [
        max((k for k in likelihoods if k[0] == kind), key=likelihoods.get) for kind in ("raw", "worked")]
