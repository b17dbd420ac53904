"""Ready-to-run jobs: each reads the input tables from a folder and returns a DataFrame.

Every job takes ``(spark, location)``, where ``location`` is the folder of
the nine input tables, and uses the default scope (1900-2100, status 3 or
better) unless its name says otherwise. Jobs that write files or tables
write under the session's shared checkpoint folder and return what they
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seizureflow import schemas
from seizureflow.operators import adjust, inout, origins, quality, quantities, records, routes
from seizureflow.plans import analysis, chains, corrections, delivery, history, report, summaries, tracing, weights
from seizureflow.plans.report import build_report
from seizureflow.scope import DEFAULT_SCOPE, LE, TRADE, Scope
from seizureflow.session import output_dir, work_dir
from seizureflow.sinks import files, tables as published
from seizureflow.sources.landing import load_seizure_tables as land_tables
from seizureflow.sources.tables import CHANGES_FILE, load_tables, read_changes, read_exemption_proposals, read_table

# Share-size cutoff used by the threshold reports when none is given (kg of RIE).
DEFAULT_SIZE_MIN = 50.0


def _raw_seizures(spark: SparkSession, location: str) -> DataFrame:
    """The seizures table exactly as stored (declared types, NaN kept)."""
    stem, schema, _ = schemas.INPUTS["seizures"]
    return spark.read.schema(schema).parquet(f"{location.rstrip('/')}/{stem}.parquet")


# Seizure level ---------------------------------------------------------------

def seizure_quantities(spark: SparkSession, location: str) -> DataFrame:
    """One row per eligible seizure with completed weights (missing ones estimated) and RIE."""
    t = load_tables(spark, location)
    return quantities.seizure_quantities(t.seizures, t.weight_model, DEFAULT_SCOPE)


def filter_quantified(spark: SparkSession, location: str) -> DataFrame:
    """Seizures recording at least one positive piece count or weight, NaN weights read as NULL."""
    return quantities.filter_quantified(load_tables(spark, location).seizures)


def filter_scope(spark: SparkSession, location: str) -> DataFrame:
    """Seizures in the default year range (1900-2100) with review status 3 or better, as stored."""
    return quantities.filter_scope(_raw_seizures(spark, location), DEFAULT_SCOPE)


def impute_weights(spark: SparkSession, location: str) -> DataFrame:
    """Every seizure's raw and worked weight, estimated from pieces and year where missing, with flags."""
    t = load_tables(spark, location)
    return quantities.impute_weights(t.seizures, t.weight_model)


def ivory_equivalent(spark: SparkSession, location: str) -> DataFrame:
    """Raw ivory equivalent of every seizure from its recorded weights only."""
    return quantities.ivory_equivalent(load_tables(spark, location).seizures)


def year_bounds(spark: SparkSession, location: str) -> DataFrame:
    """The default year range narrowed to the years of quantified seizures."""
    return quantities.year_bounds(load_tables(spark, location).seizures, DEFAULT_SCOPE)


def totals_in(spark: SparkSession, location: str) -> DataFrame:
    """Count and RIE of eligible seizures by discovering country and year."""
    return build_report(load_tables(spark, location)).totals_in


# Routes ----------------------------------------------------------------------

def transit_opportunity(spark: SparkSession, location: str) -> DataFrame:
    """Distinct transit pairs that had a chance to seize the shipment."""
    return routes.transit_opportunity(load_tables(spark, location).transits)


def transit_exemption(spark: SparkSession, location: str) -> DataFrame:
    """Counted transit pairs after law-enforcement exemptions."""
    t = load_tables(spark, location)
    return routes.transit_exemption(t.transits, t.transit_exemptions, LE)


def exclude_discovery(spark: SparkSession, location: str) -> DataFrame:
    """Every (seizure, role, country) named anywhere, less the discovering country."""
    return routes.exclude_discovery(load_tables(spark, location))


def normalize_codes(spark: SparkSession, location: str) -> DataFrame:
    """Country codes as reports show them: 'NA' for a missing code, and its lower case."""
    return routes.normalize_codes(load_tables(spark, location).countries)


def label_countries(spark: SparkSession, location: str) -> DataFrame:
    """Every seizure with the stored codes of its discovery and destination countries."""
    t = load_tables(spark, location)
    return routes.label_countries(t.seizures, t.countries)


def route_roles(spark: SparkSession, location: str) -> DataFrame:
    """Distinct (seizure, role, country) rows of eligible seizures' routes, law-enforcement mode."""
    return routes.route_roles(build_report(load_tables(spark, location), mode=LE).route)


def implicated_countries(spark: SparkSession, location: str) -> DataFrame:
    """Distinct (seizure, country) pairs on law-enforcement routes, with year and RIE."""
    return build_report(load_tables(spark, location), mode=LE).implicated


def totals_out(spark: SparkSession, location: str) -> DataFrame:
    """Count and RIE of implicating seizures by country and year, law-enforcement mode."""
    return build_report(load_tables(spark, location), mode=LE).totals_out


def country_universe(spark: SparkSession, location: str) -> DataFrame:
    """Countries of the law-enforcement grid with their report codes."""
    return build_report(load_tables(spark, location), mode=LE).universe


def route_combinations(spark: SparkSession, location: str) -> DataFrame:
    """Review listing: one row per combination of an eligible seizure's link rows."""
    t = load_tables(spark, location)
    return routes.route_combinations(build_report(t).eligible, t)


def route_listing(spark: SparkSession, location: str) -> DataFrame:
    """Review listing: every country named for an eligible seizure by role, with how often it is listed and counted."""
    t = load_tables(spark, location)
    return routes.route_listing(build_report(t).eligible, t)


# Grid ------------------------------------------------------------------------

def country_year_grid(spark: SparkSession, location: str) -> DataFrame:
    """Every used country and observed year with in and out totals, law-enforcement mode."""
    return build_report(load_tables(spark, location), mode=LE).grid.select(
        "country_id", "year", "sz_in", "sz_out", "wt_in", "wt_out")


def grid_row_ids(spark: SparkSession, location: str) -> DataFrame:
    """Row numbers of the law-enforcement grid, by year and then country id."""
    return inout.grid_row_ids(build_report(load_tables(spark, location), mode=LE).grid)


def inout_unadjusted_le(spark: SparkSession, location: str) -> DataFrame:
    """The dense in/out table before deductions, law-enforcement accounting."""
    return build_report(load_tables(spark, location), mode=LE).unadjusted


def inout_unadjusted_trade(spark: SparkSession, location: str) -> DataFrame:
    """The dense in/out table before deductions, trade-flow accounting."""
    return build_report(load_tables(spark, location), mode=TRADE).unadjusted


def flow_ratios(spark: SparkSession, location: str) -> DataFrame:
    """Share of each country's involvement that it seized itself, before deductions."""
    return inout.flow_ratios(build_report(load_tables(spark, location), mode=LE).unadjusted)


# Origins ---------------------------------------------------------------------

def origin_records(spark: SparkSession, location: str) -> DataFrame:
    """Raw and worked origin rows of in-scope seizures, with year and status."""
    return origins.origin_records(load_tables(spark, location), DEFAULT_SCOPE)


def dual_origin_records(spark: SparkSession, location: str) -> DataFrame:
    """Origin rows of in-scope seizures that list both raw and worked origins."""
    return origins.dual_origin_records(origins.origin_records(load_tables(spark, location)))


def origin_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Origin rows whose country is missing from the other kind's origins, with that kind's RIE."""
    t = load_tables(spark, location)
    return origins.origin_mismatch(origins.origin_records(t), build_report(t).quantities)


def origin_shares(spark: SparkSession, location: str) -> DataFrame:
    """Split-origin rows of eligible seizures with the RIE attributed to each share."""
    t = load_tables(spark, location)
    return origins.origin_shares(build_report(t).shares, t.countries)


def split_origin_seizures(spark: SparkSession, location: str) -> DataFrame:
    """Ids of eligible seizures with a split origin of either kind."""
    return origins.split_origin_seizures(build_report(load_tables(spark, location)).shares)


def split_origin_discoveries(spark: SparkSession, location: str) -> DataFrame:
    """Quantities and discovery code of each seizure with a split origin."""
    t = load_tables(spark, location)
    run = build_report(t)
    return origins.split_origin_discoveries(run.quantities, run.shares, t.countries)


def split_origin_routes(spark: SparkSession, location: str) -> DataFrame:
    """Review listing: labelled route combinations of each seizure with a split origin."""
    t = load_tables(spark, location)
    run = build_report(t)
    disc = origins.split_origin_discoveries(run.quantities, run.shares, t.countries)
    return origins.split_origin_routes(disc, t, t.countries)


def origin_destination_flows(spark: SparkSession, location: str) -> DataFrame:
    """Seizures and RIE on their way from each country of origin to each destination, by kind and year."""
    t = load_tables(spark, location)
    return origins.origin_destination_flows(build_report(t).eligible, t)


# Deductions ------------------------------------------------------------------

_THRESHOLD_COLUMNS = ["origin_id", "seizure_id", "kind", "country_id", "proportion",
                      "kind_rie", "share_rie", "small"]


def size_threshold(spark: SparkSession, location: str) -> DataFrame:
    """Split-origin shares large enough to correct at the default cutoff, flagged when small."""
    run = build_report(load_tables(spark, location), size_min=DEFAULT_SIZE_MIN)
    return run.thresholded.select(*_THRESHOLD_COLUMNS)


def origin_role_flags(spark: SparkSession, location: str) -> DataFrame:
    """For each split origin, whether its country also discovered, exported or transited."""
    t = load_tables(spark, location)
    return adjust.origin_role_flags(build_report(t, mode=LE).shares, t, LE)


def exclusive_origins(spark: SparkSession, location: str) -> DataFrame:
    """Split origins whose country holds no shielding role in the seizure."""
    return build_report(load_tables(spark, location), mode=LE).exclusive.select(*_THRESHOLD_COLUMNS)


def share_deductions(spark: SparkSession, location: str) -> DataFrame:
    """Weight and count each exclusive split origin takes from its country's out."""
    return build_report(load_tables(spark, location), mode=LE).deductions.select(
        "seizure_id", "kind", "country_id", "proportion", "seizure_year", "reduce", "sz_reduce")


def cross_kind_deductions(spark: SparkSession, location: str) -> DataFrame:
    """Share deductions with the other kind's RIE attached where the country is missing there."""
    return adjust.cross_kind_deductions(build_report(load_tables(spark, location), mode=LE).weighted)


def deduction_totals(spark: SparkSession, location: str) -> DataFrame:
    """The six deduction sums per country and year, law-enforcement mode."""
    return build_report(load_tables(spark, location), mode=LE).deduction_totals


# Reports ---------------------------------------------------------------------

def _delivered(spark: SparkSession, location: str, output: str, mode: str, size_min: float = 0.0,
               scope: Scope = DEFAULT_SCOPE, folder: str | None = None) -> DataFrame:
    """Deliver a run's audit and one output to a folder; that output as read back, ordered by id."""
    run = build_report(load_tables(spark, location), scope, mode, size_min)
    outputs = {delivery.AUDIT: (), delivery.CSV: (delivery.CSV,), delivery.TABLE: (delivery.CSV, delivery.TABLE)}[output]
    return delivery.deliver(spark, run, folder or output_dir(spark), outputs)[output][1].orderBy("id")


def le_report(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """The flagship law-enforcement report: in, adjusted out and flow ratios per country and year.

    Writes the report and its audit as CSV and replaces the published table, which it returns.
    """
    return _delivered(spark, location, delivery.TABLE, LE, folder=folder)


def trade_report(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """The trade-flow report, delivered like `le_report`: destinations count in out and shield from deductions."""
    return _delivered(spark, location, delivery.TABLE, TRADE, folder=folder)


def threshold_report(spark: SparkSession, location: str, size_min: float = DEFAULT_SIZE_MIN,
                     folder: str | None = None) -> DataFrame:
    """The law-enforcement report with a share-size cutoff, written as CSV with its audit."""
    return _delivered(spark, location, delivery.CSV, LE, size_min, folder=folder)


def trade_threshold_report(spark: SparkSession, location: str, size_min: float = DEFAULT_SIZE_MIN,
                           folder: str | None = None) -> DataFrame:
    """The trade-flow report with a share-size cutoff, written as CSV with its audit."""
    return _delivered(spark, location, delivery.CSV, TRADE, size_min, folder=folder)


def le_report_scoped(spark: SparkSession, location: str, year_from: int = 2000, year_to: int = 2020,
                     status_min: int = 4, folder: str | None = None) -> DataFrame:
    """The law-enforcement report of a chosen period and review status, as CSV with its audit; nothing is published."""
    return _delivered(spark, location, delivery.CSV, LE, scope=Scope(year_from, year_to, status_min), folder=folder)


def adjustment_audit_le(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Audit of the law-enforcement report, written as CSV: unadjusted totals beside every deduction sum."""
    return _delivered(spark, location, delivery.AUDIT, LE, folder=folder)


def adjustment_audit_trade(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Audit of the trade-flow report, written as CSV: unadjusted totals beside every deduction sum."""
    return _delivered(spark, location, delivery.AUDIT, TRADE, folder=folder)


def report_run(spark: SparkSession, location: str, scope: Scope = DEFAULT_SCOPE, size_min: float = 0.0,
               outputs: tuple[str, ...] = delivery.OUTPUTS, folder: str | None = None) -> DataFrame:
    """Deliver both reports with all their outputs; the totals of each output, which agree within a mode."""
    return delivery.report_run(spark, load_tables(spark, location), folder or output_dir(spark), scope, size_min, outputs)


def corrected_report(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Apply later corrections and withdrawals, publish the corrected report, show each figure before and after."""
    return corrections.corrected_report(spark, load_tables(spark, location), read_changes(spark, location),
                                        folder or work_dir(spark, "corrections"))


def report_contributions(spark: SparkSession, location: str, mode: str = LE) -> DataFrame:
    """What each seizure adds to each country's in or out, and what is deducted for it."""
    return tracing.report_contributions(load_tables(spark, location), mode)


def out_by_discoverer(spark: SparkSession, location: str, mode: str = LE) -> DataFrame:
    """Which countries made the seizures that implicate a country, by year, after all deductions."""
    return tracing.out_by_discoverer(load_tables(spark, location), mode)


def top_implicated_countries(spark: SparkSession, location: str, k: int = 10) -> DataFrame:
    """The k countries with the largest adjusted weight out of each year."""
    return tracing.top_implicated_countries(load_tables(spark, location), k)


def trade_report_exempt_check(spark: SparkSession, location: str) -> DataFrame:
    """What exempt and proposed seizures count for in both reports where a transit is a split origin too."""
    return tracing.exempt_transit_check(load_tables(spark, location), read_exemption_proposals(spark, location))


def release_history(spark: SparkSession, location: str) -> DataFrame:
    """What each yearly release of the law-enforcement report showed, from the records as they stood then."""
    return history.release_history(load_tables(spark, location), read_changes(spark, location))


def country_reports(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Write each country's yearly figures as files of its own; a profile of every country."""
    return summaries.country_reports(spark, load_tables(spark, location), folder or output_dir(spark))


def threshold_sweep(spark: SparkSession, location: str) -> DataFrame:
    """Law-enforcement reports for cutoffs 0, 10, 50, 100 and 500, stacked, in one pass."""
    return report.threshold_sweep(load_tables(spark, location))


def mode_comparison(spark: SparkSession, location: str) -> DataFrame:
    """Adjusted out of both accounting modes side by side on the trade grid, in one pass."""
    return analysis.mode_comparison(load_tables(spark, location))


def asof_report(spark: SparkSession, location: str,
                as_of: str = analysis.DEFAULT_AS_OF) -> DataFrame:
    """The law-enforcement report from the seizure records entered by ``as_of``."""
    return analysis.asof_report(load_tables(spark, location), as_of)


# Analyses --------------------------------------------------------------------

def approx_seizure_size_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 90th percentile of seizure RIE per country and year."""
    return analysis.approx_size_quantiles(build_report(load_tables(spark, location)).quantities)


def recording_lag(spark: SparkSession, location: str) -> DataFrame:
    """Eligible seizures per seizure year by years until recorded, with the share recorded so far."""
    return analysis.recording_lag(build_report(load_tables(spark, location)).eligible)


def weight_model_fit(spark: SparkSession, location: str) -> DataFrame:
    """Least-squares refit of the weight model's coefficients from recorded weights."""
    t = load_tables(spark, location)
    return analysis.weight_model_fit(t.seizures, t.weight_model, DEFAULT_SCOPE)


def weight_model_selection(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Compare powers for the weight model, store the likeliest models, return the comparison."""
    t = load_tables(spark, location)
    comparison, models = weights.select_weight_model(spark, t.seizures, t.weight_model)
    models.write.mode("overwrite").parquet(f"{folder or output_dir(spark)}/weight_model.parquet")
    return comparison


def seizure_summary(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Store and return the summary tables: seizures, weights and their estimated part by year and country."""
    return summaries.write_summary(spark, summaries.seizure_summary(load_tables(spark, location)), folder or output_dir(spark))


def recurring_routes(spark: SparkSession, location: str, min_share: float = 0.0005) -> DataFrame:
    """Sets of countries that recur together on seizures, with their weight and lift."""
    return chains.recurring_routes(load_tables(spark, location), min_share)


def country_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Countries grouped by their in/out profile in the threshold report (k-means)."""
    run = build_report(load_tables(spark, location), size_min=DEFAULT_SIZE_MIN)
    return analysis.country_clusters(run.report_by_country)


# Data checks -----------------------------------------------------------------

def seizure_validation(spark: SparkSession, location: str) -> DataFrame:
    """Check the seizure records, write the failing ones to a review table, return it."""
    t = load_tables(spark, location)
    problems = quality.seizure_validation(_raw_seizures(spark, location), t.countries)
    path = f"{work_dir(spark, 'review')}/seizure_problems"
    quality.write_review_table(problems, _raw_seizures(spark, location), path)
    return spark.read.parquet(path).select("id", "problem")


def repeated_seizures(spark: SparkSession, location: str) -> DataFrame:
    """Seizures that look entered more than once, with the smallest id and the number of entries."""
    return records.repeated_seizures(load_tables(spark, location).seizures)


def suspect_weights(spark: SparkSession, location: str, factor: float = 50.0) -> DataFrame:
    """Recorded weights far from the model's estimate, with the share of a country's year that rests on each."""
    t = load_tables(spark, location)
    return records.suspect_weights(t.seizures, t.weight_model, factor)


def orphan_link_rows(spark: SparkSession, location: str) -> DataFrame:
    """Distinct link rows naming an unknown seizure or country."""
    return quality.orphan_link_rows(load_tables(spark, location))


def key_violations(spark: SparkSession, location: str) -> DataFrame:
    """NULL or repeated (ctry, year) keys of the law-enforcement report, with counts."""
    return quality.key_violations(build_report(load_tables(spark, location), mode=LE).report,
                                  ["ctry", "year"])


# Outputs ---------------------------------------------------------------------

def load_seizure_tables(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Land the nine tables as typed tables in a folder, where a rerun replaces them; counts per table."""
    return land_tables(spark, location, target or f"{output_dir(spark)}/landed")


def write_report_csv(spark: SparkSession, location: str, mode: str = LE,
                     size_min: float = 0.0) -> DataFrame:
    """Write the report CSV (and, as always, its audit) and return the CSV read back."""
    run = build_report(load_tables(spark, location), DEFAULT_SCOPE, mode, size_min)
    out = work_dir(spark, "reports")
    path = files.write_report_csv(run.report, out, run.stem)
    files.write_audit_csv(run.audit, out, run.stem)
    return files.read_report_csv(spark, path).orderBy("id")


def write_audit_csv(spark: SparkSession, location: str, mode: str = LE,
                    size_min: float = 0.0) -> DataFrame:
    """Write the audit CSV of a run and return it read back."""
    run = build_report(load_tables(spark, location), DEFAULT_SCOPE, mode, size_min)
    path = files.write_audit_csv(run.audit, work_dir(spark, "reports"), run.stem)
    return files.read_audit_csv(spark, path).orderBy("id")


def publish_report_table(spark: SparkSession, location: str, mode: str = LE) -> DataFrame:
    """Replace the mode's published table with the full-run report; returns the table."""
    run = build_report(load_tables(spark, location), DEFAULT_SCOPE, mode, 0.0)
    root = f"{work_dir(spark, 'published').rsplit('/', 1)[0]}/published"
    return published.publish_report(spark, run.report, root, run.scope, mode, run.size_min)


def year_matrix(spark: SparkSession, location: str, measure: str = "wt_out") -> DataFrame:
    """One measure of the law-enforcement report as a country-by-year matrix."""
    run = build_report(load_tables(spark, location), mode=LE)
    return files.year_matrix(run.report, measure, run.years)


def write_matrices(spark: SparkSession, location: str) -> DataFrame:
    """Write the six matrices of the law-enforcement report; returns them read back."""
    run = build_report(load_tables(spark, location), mode=LE)
    path = files.write_matrices(run.report, run.years, work_dir(spark, "reports"), run.stem)
    return files.read_matrices(spark, path, run.years)


def read_tables(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """All nine input tables by name, for interactive use."""
    return {name: read_table(spark, location, name) for name in schemas.INPUTS}


# Streams ---------------------------------------------------------------------
# Each stream keeps its table and checkpoint in ``folder``: run again with the same folder, it goes on
# where it stopped. Without one it starts afresh in a new shared folder.

def _table_source(location: str, name: str) -> tuple[str, str]:
    """The folder of the input tables and the file name of one of them, as a stream source."""
    return location.rstrip("/"), f"{schemas.INPUTS[name][0]}.parquet"


def streaming_seizure_quantities(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Stream the seizures table through the quantities job into a stored table."""
    from seizureflow.streaming.quantities import stream_seizure_quantities

    out = folder or work_dir(spark, "stream-quantities")
    return stream_seizure_quantities(spark, _table_source(location, "seizures"),
                                     load_tables(spark, location).weight_model,
                                     f"{out}/table", f"{out}/checkpoint")


def streaming_in_totals(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Stream the seizures table into running in-totals per country and year."""
    from seizureflow.streaming.quantities import stream_totals_in

    out = folder or work_dir(spark, "stream-totals")
    return stream_totals_in(spark, _table_source(location, "seizures"),
                            load_tables(spark, location).weight_model,
                            f"{out}/table", f"{out}/checkpoint")


def streaming_le_report(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Stream seizures and link rows and keep the law-enforcement report current."""
    from seizureflow.streaming.report import STREAMED, stream_le_report

    out = folder or work_dir(spark, "stream-report")
    sources = {name: _table_source(location, name) for name in STREAMED}
    return stream_le_report(spark, sources, load_tables(spark, location), f"{out}/landed",
                            f"{out}/report", f"{out}/checkpoint", state_dir=f"{out}/state")


def streaming_corrected_totals(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Stream corrections and withdrawals and keep in and out totals per country and year current."""
    from seizureflow.streaming.corrections import stream_corrected_totals

    return stream_corrected_totals(spark, (location.rstrip("/"), CHANGES_FILE), load_tables(spark, location),
                                   folder or work_dir(spark, "stream-corrections"))
