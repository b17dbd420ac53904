"""Past releases of the report, each from the records as they stood at the time.

A seizure record changes only when a correction arrives, so its history is a
few versions, each holding for a span of releases. The report's facts are
computed once for each version, summed by span, and only those sums are
repeated for every release of their span. Work therefore grows with the
number of versions, not with releases times seizures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seizureflow import schemas
from seizureflow.operators import adjust, facts, quantities
from seizureflow.scope import DEFAULT_SCOPE, LE, Scope
from seizureflow.sources.tables import SeizureTables

SPAN = ("first_release", "last_release")


def record_versions(seizures: DataFrame, changes: DataFrame, last_release: int) -> DataFrame:
    """Every version of each seizure record with the first and last release (a year) that shows it.

    A release knows what was entered by the end of its year. Of the changes
    known by then the highest revision holds, whenever it was made; without
    one the original record does. Withdrawn versions are left out, as are
    those that a later revision of the same year replaced.
    """
    values = [f"v.{name}" for name in ("withdrawn", *schemas.REVISED)]
    original = seizures.filter(F.col("recorded_at").isNotNull()).select(
        "id", F.year("recorded_at").alias("first_release"),
        F.struct(F.lit(0).alias("changed"), F.lit(0).alias("revision")).alias("place"),
        F.struct(F.lit(False).alias("withdrawn"), *schemas.REVISED).alias("v"))
    revised = changes.select(
        F.col("seizure_id").alias("id"), F.year("revised_at").alias("first_release"),
        F.struct(F.lit(1).alias("changed"), "revision").alias("place"),
        F.struct("withdrawn", *schemas.REVISED).alias("v"))
    by_year = original.unionByName(revised).groupBy("id", "first_release").agg(
        F.max("place").alias("place"), F.max_by("v", "place").alias("v"))
    history = Window.partitionBy("id").orderBy("first_release")
    earlier = F.max("place").over(history.rowsBetween(Window.unboundedPreceding, -1))
    shown = by_year.withColumn("_earlier", earlier).filter(F.col("_earlier").isNull() | (F.col("place") > F.col("_earlier")))
    spans = shown.withColumn("last_release", F.coalesce(F.lead("first_release").over(history) - 1, F.lit(last_release)))
    return spans.select("id", *SPAN, *values).filter(~F.coalesce(F.col("withdrawn"), F.lit(False))).drop("withdrawn")


def _each_release(rows: DataFrame) -> DataFrame:
    """Rows repeated for every release of their span."""
    return rows.withColumn("release", F.explode(F.sequence(*SPAN))).drop(*SPAN)


def release_history(tables: SeizureTables, changes: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The figures that each yearly release of the law-enforcement report showed.

    One release for every year from the first entry to the last one, with
    the cells of its own grid: all countries used by then in all years seen
    by then.
    """
    entered = (tables.seizures.select(F.year("recorded_at").alias("year"))
               .unionByName(changes.select(F.year("revised_at").alias("year"))))
    last = entered.agg(F.max("year")).first()[0] or 0
    versions = record_versions(tables.seizures, changes, last)
    eligible = quantities.eligible_seizures(versions, tables.weight_model, scope)
    pairs = facts.pair_facts(eligible, tables.replace(seizures=versions), (0.0,), scope, version=SPAN,
                             rows=facts.count_keyed_rows(tables))
    weight, count = adjust.reduce_totals("{}_0")
    parts = facts.contributions(pairs, LE, carry=SPAN).select(
        "country_id", "year", *SPAN, "sz_in", (F.col("sz_out") - count).cast("bigint").alias("sz_out"),
        "wt_in", (F.col("wt_out") - weight).alias("wt_out"))

    def summed(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in facts.TOTAL_COLUMNS])

    cells = summed(_each_release(summed(parts, "country_id", "year", *SPAN)), "release", "country_id", "year")
    # Per release and country at most one entry for each year of the scope.
    by_country = cells.groupBy("release", "country_id").agg(F.map_from_entries(F.collect_list(
        F.struct("year", F.struct(*facts.TOTAL_COLUMNS)))).alias("_cells"))
    seen = _each_release(eligible.select(F.col("seizure_year").alias("year"), *SPAN).distinct())
    years = seen.groupBy("release").agg(F.collect_set("year").alias("_years"))
    grid = by_country.join(years, "release").select("release", "country_id", "_cells", F.explode("_years").alias("year"))
    cell = F.col("_cells")[F.col("year")]
    return grid.select("release", "country_id", "year", *[
        F.coalesce(cell[c], F.lit(0).cast(cells.schema[c].dataType)).alias(c) for c in facts.TOTAL_COLUMNS])
