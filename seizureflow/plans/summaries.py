"""Summaries for administrators and for single countries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seizureflow.operators import quantities
from seizureflow.plans.report import build_report
from seizureflow.scope import DEFAULT_SCOPE, LE, Scope
from seizureflow.sinks import files
from seizureflow.sources.tables import SeizureTables

# Levels of the summary and the columns that group each of them.
LEVELS = {"all": (), "year": ("year",), "country": ("country_id",), "country_year": ("country_id", "year")}
GROUP = ("level", "country_id", "year")

SUMMARY = ("level STRING, country_id INT, year INT, sz BIGINT, rie_raw DOUBLE, rie_wkd DOUBLE, "
           "rie_estimated DOUBLE, median_rie DOUBLE, largest_rie DOUBLE")


def _levels(rows: DataFrame) -> DataFrame:
    """Rows of countries and years repeated for every level, with NULL in the columns that a level leaves out."""
    return (rows.withColumnsRenamed({"country_id": "_country", "year": "_year"})
            .withColumn("_g", F.explode(F.array(*[
                F.struct(F.lit(level).alias("level"),
                         (F.col("_country") if "country_id" in by else F.lit(None).cast("int")).alias("country_id"),
                         (F.col("_year") if "year" in by else F.lit(None).cast("int")).alias("year"))
                for level, by in LEVELS.items()])))
            .select("_g.*", *[c for c in rows.columns if c not in ("country_id", "year")]))


def _band(value: Column) -> Column:
    """A number that never falls as the value rises; values of one band differ by about 0.1 % at most."""
    return F.signum(value) * F.rint(F.log1p(F.abs(value)) * 1000)


def _middle(counts: DataFrame, by: str) -> DataFrame:
    """Of rows with n seizures each, those that hold one of a group's two middle ranks when ordered by ``by``.

    ``_before`` (seizures in lower rows that aren't given) and ``_total`` are
    columns of ``counts``.
    """
    running = Window.partitionBy(*GROUP).orderBy(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    upto = F.col("_before") + F.sum("n").over(running)
    low, high = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    return (counts.withColumn("_upto", upto)
            .filter((F.col("_upto") >= low) & (F.col("_upto") - F.col("n") < high)))


def exact_medians(values: DataFrame) -> DataFrame:
    """The exact median of rie at every level of (country_id, year).

    Seizures are counted by narrow bands of values first, which finds the
    band that the middle ranks fall in. Only values of that band are then
    ordered, each distinct one once, so no task ever holds all values of a
    large group.
    """
    banded = values.withColumn("band", _band(F.col("rie")))
    bands = (_levels(banded.groupBy("country_id", "year", "band").agg(F.count(F.lit(1)).alias("n")))
             .groupBy(*GROUP, "band").agg(F.sum("n").alias("n"))
             .withColumns({"_total": F.sum("n").over(Window.partitionBy(*GROUP)), "_before": F.lit(0)}))
    middle = _middle(bands, "band").groupBy(*GROUP).agg(
        F.min("band").alias("low"), F.max("band").alias("high"), F.first("_total").alias("_total"),
        F.min(F.col("_upto") - F.col("n")).alias("_before")).alias("m")
    # Of two bands, the upper one's lowest value and the lower one's highest are the middle ones.
    wanted = middle.withColumn("band", F.explode(F.array_distinct(F.array("low", "high")))).drop("low", "high").alias("m")
    counted = _levels(banded.groupBy("country_id", "year", "band", "rie").agg(F.count(F.lit(1)).alias("n"))).alias("v")
    same = F.col("v.band") == F.col("m.band")
    for name in GROUP:
        same = same & F.col(f"v.{name}").eqNullSafe(F.col(f"m.{name}"))
    inside = (counted.join(wanted, same).select("v.*", "_total", "_before")
              .groupBy(*GROUP, "rie").agg(F.sum("n").alias("n"), F.first("_total").alias("_total"), F.first("_before").alias("_before")))
    return _middle(inside, "rie").groupBy(*GROUP).agg(((F.min("rie") + F.max("rie")) / 2).alias("median_rie"))


def seizure_summary(tables: SeizureTables, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Seizures, weights, their estimated part, median and largest, by year, by country, by both and in all.

    Seizures without a known discoverer are a group of their own where
    countries are told apart.
    """
    marked = tables.seizures.withColumns({f"_{kind}_missing": F.col(f"{kind}_weight").isNull() for kind in quantities.KINDS})
    eligible = quantities.eligible_seizures(marked, tables.weight_model, scope)
    values = eligible.select(
        F.col("discovered_country_id").alias("country_id"), F.col("seizure_year").alias("year"), "rie_raw", "rie_wkd", "rie",
        (F.when(F.col("_raw_missing"), F.col("rie_raw")).otherwise(0.0)
         + F.when(F.col("_worked_missing"), F.col("rie_wkd")).otherwise(0.0)).alias("rie_estimated"))
    sums = ("rie_raw", "rie_wkd", "rie_estimated")
    cells = values.groupBy("country_id", "year").agg(
        F.count(F.lit(1)).alias("sz"), *[F.sum(c).alias(c) for c in sums], F.max("rie").alias("largest_rie"))
    totals = _levels(cells).groupBy(*GROUP).agg(
        F.sum("sz").alias("sz"), *[F.sum(c).alias(c) for c in sums], F.max("largest_rie").alias("largest_rie")).alias("t")
    medians = exact_medians(values.select("country_id", "year", "rie")).alias("m")
    same = F.col("t.level") == F.col("m.level")
    for name in GROUP[1:]:
        same = same & F.col(f"t.{name}").eqNullSafe(F.col(f"m.{name}"))
    return totals.join(medians, same).select(*[f"t.{c}" for c in (*GROUP, "sz", *sums)], "median_rie", "largest_rie")


def write_summary(spark: SparkSession, summary: DataFrame, folder: str) -> DataFrame:
    """Store the summary as CSV, a folder for each level; a rerun replaces it. Returns it as read back."""
    path = f"{folder}/seizure_summary.csv"
    files.write_csv(summary, path, partition_by=("level",))
    schema = spark.createDataFrame([], SUMMARY).schema
    return files.read_csv(spark, path, schema).select(*schema.names)


def country_profiles(tables: SeizureTables, report: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """One row per country of a law-enforcement report: totals, roles and the country that seized most of its ivory.

    ``report`` is that report with its country_id. A seizure counts once per
    role. Among countries that made equally many seizures the smallest id is
    the main one.
    """
    totals = report.groupBy("country_id").agg(
        F.first("ctry").alias("ctry"), *[F.sum(c).alias(c) for c in ("sz_in", "sz_out", "wt_in", "wt_out")])
    pairs = build_report(tables, scope, LE).pairs
    elsewhere = ~F.col("country_id").eqNullSafe(F.col("discovered_country_id"))
    named = {"as_origin": F.col("is_general") | (F.col("n_raw") > 0) | (F.col("n_wkd") > 0), "as_exporter": F.col("is_export"),
             "as_transit": F.col("is_transit") & ~F.col("exempt"), "as_destination": F.col("is_destination")}
    on_route = named["as_origin"] | named["as_exporter"] | named["as_transit"]
    by_seizer = (pairs.filter(elsewhere & F.col("country_id").isNotNull())
                 .groupBy("country_id", F.col("discovered_country_id").alias("seizer"))
                 .agg(*[F.count_if(c).alias(name) for name, c in named.items()], F.count_if(on_route).alias("n")))
    # The greatest count wins, then the smallest id.
    best = F.max(F.when(F.col("seizer").isNotNull() & (F.col("n") > 0), F.struct("n", (-F.col("seizer")).alias("id"))))
    roles = by_seizer.groupBy("country_id").agg(*[F.sum(name).alias(name) for name in named], best.alias("_best"))
    return totals.join(roles, "country_id", "left").select(
        *totals.columns, *[F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for name in named],
        (-F.col("_best.id")).cast("int").alias("main_seizer"),
        F.coalesce(F.col("_best.n"), F.lit(0)).cast("bigint").alias("main_seizer_sz"))


def country_reports(spark: SparkSession, tables: SeizureTables, folder: str, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Write every country's yearly figures to files of its own; returns the profile of each country.

    The files are one CSV dataset with a folder for each country id. Totals
    are summed from what was written.
    """
    run = build_report(tables, scope, LE)
    report = run.report_by_country
    path = f"{folder}/{run.stem}_COUNTRIES.csv"
    files.write_csv(report.repartition("country_id").sortWithinPartitions("country_id", "year"), path, partition_by=("country_id",))
    return country_profiles(tables, files.read_csv(spark, path, report.schema), scope)
