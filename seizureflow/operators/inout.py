"""Country-by-year in/out totals on a dense grid.

Totals are grouped with partial (map-side) aggregation, so a country that
makes a large share of all seizures costs one pre-aggregated row per task,
not a hot shuffle partition. The grid itself is small: used countries times
observed years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seizureflow.functions import columns as C
from seizureflow.scope import Scope


def totals_in(quantities: DataFrame) -> DataFrame:
    """Count and RIE of eligible seizures by discovering country and year."""
    return (quantities.filter(F.col("discovered_country_id").isNotNull())
            .groupBy(F.col("discovered_country_id").alias("country_id"),
                     F.col("seizure_year").alias("year"))
            .agg(F.count(F.lit(1)).alias("sz_in"), F.sum("rie").alias("wt_in")))


def totals_out(implicated: DataFrame) -> DataFrame:
    """Count and RIE of implicating seizures by country and year."""
    return (implicated.groupBy("country_id", F.col("seizure_year").alias("year"))
            .agg(F.count(F.lit(1)).alias("sz_out"), F.sum("rie").alias("wt_out")))


def observed_years(quantities: DataFrame) -> list[int]:
    """Sorted distinct years of eligible seizures.

    The list is bounded by the scope's year span, so it is safe to bring to
    the driver and place in the plan as a literal.
    """
    return sorted(r[0] for r in quantities.select("seizure_year").distinct().collect())


def year_set(quantities: DataFrame) -> DataFrame:
    """One row holding the sorted distinct years of eligible seizures as ``years``.

    Each task sends at most one year per year of the scope, so the set stays
    small however many seizures there are.
    """
    return quantities.agg(F.array_sort(F.collect_set("seizure_year")).alias("years"))


def country_year_grid(cells: DataFrame, years: DataFrame, countries: DataFrame) -> DataFrame:
    """Every used country for every observed year with its cell values, zeros for empty cells.

    ``cells`` holds the values per (country_id, year) present: the in and
    out totals and any deduction sums; its countries are the grid's
    countries. ``years`` is the one-row result of `year_set`. The cells are
    read once: they are gathered per country into a map from year to values
    (at most one entry per year of the scope, so its size is bounded); the
    year list reaches every country row through a window over the country
    rows, which are as many as the country dimension; each country row is
    then expanded by the year list and looks its values up. No join between
    countries and years is needed, and the row number (by year, then
    country id) comes from the year's position and the country's rank, so
    the grid itself is never sorted.
    """
    values = [f for f in cells.schema.fields if f.name not in ("country_id", "year")]
    per_country = cells.groupBy("country_id").agg(F.map_from_entries(F.collect_list(
        F.struct("year", F.struct(*[f.name for f in values])))).alias("_cells"))
    labelled = per_country.join(
        countries.select(F.col("id").alias("country_id"), "code", F.lit(True).alias("_known")),
        "country_id", "left").select(
        "country_id", "_cells", C.report_code(F.col("code"), F.col("_known").isNotNull()).alias("code"),
        F.lit(None).cast("array<int>").alias("_years"))
    year_row = years.select(F.lit(None).cast(labelled.schema["country_id"].dataType).alias("country_id"),
                            F.lit(None).cast(labelled.schema["_cells"].dataType).alias("_cells"),
                            F.lit(None).cast("string").alias("code"),
                            F.col("years").cast("array<int>").alias("_years"))
    everything = Window.partitionBy()
    countries_with_years = (labelled.unionByName(year_row)
                            .withColumn("_all_years", F.max("_years").over(everything))
                            .filter(F.col("_years").isNull()))
    ranked = countries_with_years.select(
        "country_id", "_cells", "code", "_all_years",
        (F.row_number().over(Window.orderBy("country_id")) - 1).alias("_cidx"),
        F.count(F.lit(1)).over(everything).alias("_ncountries"))
    grid = ranked.select(
        "country_id", "code", "_cidx", "_ncountries", "_cells",
        F.posexplode("_all_years").alias("_yidx", "year"))
    # One map lookup per grid row; the values are then read from its struct.
    looked_up = grid.select(
        (F.col("_yidx") * F.col("_ncountries") + F.col("_cidx") + 1).cast("int").alias("id"),
        "country_id", "year", "code", F.col("_cells")[F.col("year")].alias("_cell"))
    return looked_up.select(
        "id", "country_id", "year", "code",
        *[F.coalesce(F.col("_cell")[f.name], F.lit(0).cast(f.dataType)).alias(f.name) for f in values])


def grid_row_ids(grid: DataFrame) -> DataFrame:
    """Row numbers of the grid: 1, 2, ... by year, then country id."""
    return grid.select("id", "country_id", "year")


def inout_unadjusted(numbered_grid: DataFrame) -> DataFrame:
    """The unadjusted table: id, code as stored ('NA' for NULL), year and the four totals."""
    return numbered_grid.select("id", F.col("code").alias("ctry"), "year",
                                "sz_in", "sz_out", "wt_in", "wt_out")


def flow_ratios(table: DataFrame) -> DataFrame:
    """Share of each country's involvement that it seized itself, by count and weight."""
    return table.select("id", "ctry", "year",
                        C.ratio(F.col("sz_in"), F.col("sz_out")).alias("sz_flow"),
                        C.ratio(F.col("wt_in"), F.col("wt_out")).alias("wt_flow"))
