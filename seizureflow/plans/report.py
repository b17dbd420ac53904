"""The in/out report: one plan from the input tables to the adjusted table.

`build_report` takes the scope, accounting mode and share-size threshold
once and wires every stage from them, so no two stages can disagree. All
frames are lazy; only the weight-model terms and the number of table rows
reach the driver while the plan is built. The report, its audit and the unadjusted grid come from the
seizure-and-country facts (`operators.facts`) in one seizure-keyed join and
one country-year aggregation; the per-stage properties (route, shares,
deductions, ...) expose each intermediate result of the same rules for
inspection and for the jobs that list them.

Law-enforcement mode ("le") leaves the destination out of the route and
ignores the transits of exempt seizures; trade mode counts the destination
as part of the route, shields it from deductions and exempts nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seizureflow.operators import adjust, facts, inout, origins, quantities, routes
from seizureflow.scope import DEFAULT_SCOPE, LE, TRADE, Scope, check_mode
from seizureflow.sources.tables import SeizureTables


def report_stem(scope: Scope = DEFAULT_SCOPE, mode: str = LE, size_min: float = 0.0) -> str:
    """Output name stem: LE_ or Trade_, the year range, and _min_<size> for a threshold run."""
    prefix = "LE" if check_mode(mode) == LE else "Trade"
    stem = f"{prefix}_{scope.year_from}_{scope.year_to}"
    if size_min > 0:
        stem += f"_min_{float(size_min):g}"
    return stem


@dataclass
class ReportRun:
    """Every stage of one report run, as lazy DataFrames built on demand."""

    tables: SeizureTables
    scope: Scope = DEFAULT_SCOPE
    mode: str = LE
    size_min: float = 0.0
    # Extra share-size cutoffs computed in the same pass (see `report_for`).
    sweep: tuple[float, ...] = ()

    def __post_init__(self) -> None:
        check_mode(self.mode)
        if self.size_min < 0 or any(v < 0 for v in self.sweep):
            raise ValueError("size_min must not be negative")

    @property
    def cutoffs(self) -> tuple[float, ...]:
        """The run's size_min followed by the sweep's cutoffs."""
        return (float(self.size_min), *(float(v) for v in self.sweep))

    @property
    def stem(self) -> str:
        return report_stem(self.scope, self.mode, self.size_min)

    # Seizure level ---------------------------------------------------------
    @cached_property
    def eligible(self) -> DataFrame:
        """Eligible seizures with completed weights, RIE and destination."""
        return quantities.eligible_seizures(self.tables.seizures, self.tables.weight_model,
                                            self.scope)

    @cached_property
    def quantities(self) -> DataFrame:
        return self.eligible.select(*quantities.QUANTITY_COLUMNS)

    # Routes and the unadjusted grid ----------------------------------------
    @cached_property
    def route(self) -> DataFrame:
        return routes.route(self.eligible, self.tables, self.mode)

    @cached_property
    def implicated(self) -> DataFrame:
        return routes.implicated_countries(self.route, self.mode)

    @cached_property
    def totals_in(self) -> DataFrame:
        return inout.totals_in(self.eligible)

    @cached_property
    def totals_out(self) -> DataFrame:
        return inout.totals_out(self.implicated)

    @cached_property
    def universe(self) -> DataFrame:
        return routes.country_universe(self.eligible, self.route, self.tables.countries)

    @cached_property
    def years(self) -> list[int]:
        """Observed years as a list, for callers that need them as columns (year matrices)."""
        return inout.observed_years(self.eligible)

    @cached_property
    def pairs(self) -> DataFrame:
        """One row per (eligible seizure, country) with roles and deduction candidates."""
        return facts.pair_facts(self.eligible, self.tables, self.cutoffs, self.scope,
                                rows=facts.count_keyed_rows(self.tables))

    @cached_property
    def cells(self) -> DataFrame:
        """In, out and every cutoff's deduction sums per (country_id, year) present."""
        return facts.country_year_cells(
            facts.contributions(self.pairs, self.mode, len(self.cutoffs)))

    @cached_property
    def grid(self) -> DataFrame:
        """Numbered country-year grid with unadjusted totals, deduction sums and the code."""
        return inout.country_year_grid(self.cells, inout.year_set(self.eligible),
                                       self.tables.countries)

    @cached_property
    def unadjusted(self) -> DataFrame:
        return inout.inout_unadjusted(self.grid)

    # Origins and deductions -----------------------------------------------
    @cached_property
    def origin_rows(self) -> DataFrame:
        """Every origin row of an eligible seizure."""
        return origins.origins_long(self.tables).join(
            self.eligible.select("seizure_id"), "seizure_id", "left_semi")

    @cached_property
    def shares(self) -> DataFrame:
        return origins.split_shares(self.tables, self.eligible)

    @cached_property
    def thresholded(self) -> DataFrame:
        return adjust.size_threshold(self.shares, self.size_min)

    @cached_property
    def exclusive(self) -> DataFrame:
        return adjust.exclusive_origins(self.thresholded, self.tables, self.mode)

    @cached_property
    def deductions(self) -> DataFrame:
        return adjust.share_deductions(self.exclusive)

    @cached_property
    def weighted(self) -> DataFrame:
        return adjust.mismatch_multiplicity(self.deductions, self.origin_rows)

    @cached_property
    def deduction_totals(self) -> DataFrame:
        return adjust.deduction_totals(self.weighted)

    # Results ---------------------------------------------------------------
    def audit_for(self, i: int = 0) -> DataFrame:
        """The audit of the i-th cutoff (0 is size_min), with the country id as last column."""
        return adjust.adjustment_audit(self.grid.select(
            "id", "country_id", "year", "code", *facts.TOTAL_COLUMNS, *facts.cutoff_columns(i)))

    def report_for(self, i: int = 0) -> DataFrame:
        """The report of the i-th cutoff (0 is size_min), with the country id as last column."""
        return adjust.adjusted_report(self.audit_for(i))

    @cached_property
    def audit_by_country(self) -> DataFrame:
        """The audit with the country id as an extra last column."""
        return self.audit_for(0)

    @cached_property
    def report_by_country(self) -> DataFrame:
        """The report with the country id as an extra last column."""
        return self.report_for(0)

    @cached_property
    def audit(self) -> DataFrame:
        return self.audit_by_country.drop("country_id")

    @cached_property
    def report(self) -> DataFrame:
        return self.report_by_country.drop("country_id")


def build_report(tables: SeizureTables, scope: Scope = DEFAULT_SCOPE, mode: str = LE,
                 size_min: float = 0.0, sweep: tuple[float, ...] = ()) -> ReportRun:
    return ReportRun(tables, scope, mode, float(size_min), tuple(sweep))


def le_report(tables: SeizureTables, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Law-enforcement report, ordered by id."""
    return build_report(tables, scope, LE).report.orderBy("id")


def trade_report(tables: SeizureTables, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Trade-flow report, ordered by id."""
    return build_report(tables, scope, TRADE).report.orderBy("id")


def threshold_report(tables: SeizureTables, size_min: float, scope: Scope = DEFAULT_SCOPE,
                     mode: str = LE) -> DataFrame:
    """Either report with a cutoff on origin share size, ordered by id."""
    return build_report(tables, scope, mode, size_min).report.orderBy("id")


def threshold_sweep(tables: SeizureTables, size_mins=(0, 10, 50, 100, 500),
                    scope: Scope = DEFAULT_SCOPE, mode: str = LE) -> DataFrame:
    """Reports for several cutoffs stacked, tagged with size_min.

    All cutoffs are computed in one pass: the per-pair deduction candidates
    and the country-year sums carry one set of columns per cutoff, and each
    grid row is then expanded into one row per cutoff before the audit and
    ratios are computed. Stacking by expansion rather than by a union of
    per-cutoff reports keeps a single plan, so nothing upstream runs twice.
    """
    values = [float(v) for v in size_mins]
    if not values:
        raise ValueError("size_mins must not be empty")
    run = build_report(tables, scope, mode, values[0], sweep=tuple(values[1:]))
    per_cutoff = F.explode(F.array(*[
        F.struct(F.lit(v).alias("size_min"), *facts.cutoff_columns(i)) for i, v in enumerate(values)
    ])).alias("_cutoff")
    stacked = run.grid.select("id", "country_id", "year", "code", *facts.TOTAL_COLUMNS, per_cutoff)
    rows = stacked.select("*", "_cutoff.*").drop("_cutoff")
    audit = adjust.adjustment_audit(rows, carry=("size_min",))
    return adjust.adjusted_report(audit, carry=("size_min",)).drop("country_id")
