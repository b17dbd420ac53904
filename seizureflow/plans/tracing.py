"""From the figures of a report back to the seizures behind them.

Everything here reads the (seizure, country) facts that the report itself
is summed from, so each answer adds up to the report by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seizureflow.operators.facts import adjusted_out_by_mode, seizure_contributions
from seizureflow.plans.incremental import only
from seizureflow.plans.report import build_report
from seizureflow.scope import DEFAULT_SCOPE, LE, Scope
from seizureflow.sources.tables import SeizureTables


def report_contributions(tables: SeizureTables, mode: str = LE, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """What every eligible seizure adds to each country's in or out, and what is deducted for it."""
    return seizure_contributions(build_report(tables, scope, mode).pairs, mode)


def out_by_discoverer(tables: SeizureTables, mode: str = LE, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """A country's adjusted out by the country that made the seizures, per year.

    Seizures without a known discoverer form one group, with seized_by NULL.
    """
    rows = seizure_contributions(build_report(tables, scope, mode).pairs, mode, carry=("discovered_country_id",))
    return (rows.filter(F.col("side") == "out")
            .groupBy("country_id", F.col("discovered_country_id").alias("seized_by"), "year")
            .agg(F.sum(F.col("sz") - F.col("sz_deducted")).alias("sz_out"),
                 F.sum(F.col("wt") - F.col("wt_deducted")).alias("wt_out")))


def top_implicated_countries(tables: SeizureTables, k: int = 10, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The k countries with the largest adjusted weight out of each year in the law-enforcement report.

    Weights are compared to six decimals, so that sums in another order give
    the same ranks; equal ones are ranked by country id.
    """
    by_weight = Window.partitionBy("year").orderBy(F.round("wt_out", 6).desc(), "country_id")
    report = build_report(tables, scope, LE).report_by_country
    return (report.withColumn("rank", F.row_number().over(by_weight)).filter(F.col("rank") <= k)
            .select("year", "rank", "country_id", "ctry", "sz_out", "wt_out"))


def exempt_transit_check(tables: SeizureTables, proposals: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """What exempt seizures count for in both reports where a transit country is a split origin too.

    ``proposals`` (seizure_id) are treated as if they were exempt already,
    to show what deciding on them would change. Only exempt seizures are
    read; both modes come from one pass over their facts.
    """
    exempt = tables.transit_exemptions.select("seizure_id").union(proposals.select("seizure_id")).distinct()
    run = build_report(only(tables, exempt).replace(transit_exemptions=exempt), scope)
    return adjusted_out_by_mode(run.pairs.filter(F.col("is_split") & F.col("is_transit")))
