"""Delivery of a report: every output of one run from one stored audit.

The audit holds all that the report needs: unadjusted totals, deductions
and adjusted out per country and year. It is written first, as the CSV that
goes with every run; the report, its matrices and the published table are
then derived from that file, so the report is computed once and its outputs
cannot disagree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seizureflow.operators import adjust
from seizureflow.plans.report import ReportRun, build_report
from seizureflow.scope import DEFAULT_SCOPE, MODES, Scope
from seizureflow.sinks import files, tables as published
from seizureflow.sources.tables import SeizureTables

AUDIT, CSV, TABLE, MATRICES = "audit", "csv", "table", "matrices"
OUTPUTS = (CSV, TABLE, MATRICES)


def deliver(spark: SparkSession, run: ReportRun, folder: str,
            outputs: tuple[str, ...] = OUTPUTS) -> dict[str, tuple[str, DataFrame]]:
    """Write the audit and the wanted outputs of a run; returns each one's name and its rows as read back.

    Files go to ``folder``, where a rerun replaces them. Asking for the
    published table on a run that is not a full run raises
    `PartialRunError` before anything is written.
    """
    if not set(outputs) <= set(OUTPUTS):
        raise ValueError(f"outputs must be among {OUTPUTS}, got {outputs}")
    if TABLE in outputs:
        published.check_publishable(run.scope, run.size_min)
    audit = files.read_audit_csv(spark, files.write_audit_csv(run.audit, folder, run.stem))
    report = adjust.adjusted_report(audit)
    done = {AUDIT: (f"{run.stem}_CHK", audit)}
    if CSV in outputs:
        path = files.write_report_csv(report, folder, run.stem)
        done[CSV] = (run.stem, files.read_report_csv(spark, path))
    if MATRICES in outputs:
        # At most one year for each year of the scope.
        years = sorted(row.year for row in audit.select("year").distinct().collect())
        path = files.write_matrices(report, years, folder, run.stem)
        done[MATRICES] = (f"{run.stem}_TABLE", files.read_matrices(spark, path, years))
    if TABLE in outputs:
        table = published.publish_report(spark, report, f"{folder}/tables", run.scope, run.mode, run.size_min)
        done[TABLE] = (published.table_name(run.mode), table)
    return done


def output_totals(output: str, rows: DataFrame) -> DataFrame:
    """One row with the sums of sz_in, sz_out, wt_in and wt_out over everything an output holds."""
    if output == MATRICES:
        years = [c for c in rows.columns if c not in ("ctry", "measure")]
        value = reduce(lambda a, b: a + b, (F.coalesce(F.col(y), F.lit(0.0)) for y in years), F.lit(0.0))
        cells = {m: F.when(F.col("measure") == m, value) for m in ("sz_in", "sz_out", "wt_in", "wt_out")}
    else:
        suffix = "_adj" if output == AUDIT else ""
        cells = {"sz_in": F.col("sz_in"), "sz_out": F.col(f"sz_out{suffix}"),
                 "wt_in": F.col("wt_in"), "wt_out": F.col(f"wt_out{suffix}")}
    return rows.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint" if m.startswith("sz") else "double").alias(m)
                      for m, c in cells.items()])


def report_run(spark: SparkSession, tables: SeizureTables, folder: str, scope: Scope = DEFAULT_SCOPE,
               size_min: float = 0.0, outputs: tuple[str, ...] = OUTPUTS) -> DataFrame:
    """Deliver the reports of both accounting modes; one row of totals per mode and output, for comparison."""
    runs = {mode: deliver(spark, build_report(tables, scope, mode, size_min), folder, outputs) for mode in MODES}
    parts = [output_totals(output, rows).select(F.lit(mode).alias("mode"), F.lit(output).alias("output"),
                                                F.lit(name).alias("name"), "*")
             for mode, done in runs.items() for output, (name, rows) in done.items()]
    return reduce(DataFrame.unionByName, parts)
