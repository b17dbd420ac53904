"""Seizure routes in long form: one row per (seizure, role, country).

The link tables are stacked instead of joined with each other, so the
cost is linear in link rows and a seizure with many links never fans out.
Every large join here is keyed on the seizure id, which spreads evenly;
distinct route rows per seizure are bounded by roles x countries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seizureflow.functions import columns as C
from seizureflow.scope import LE, TRADE, check_mode
from seizureflow.sources.tables import SeizureTables

LINK_ROLES = ("general", "raw", "worked", "export", "transit")
ROUTE_KEY = ["seizure_id", "role", "country_id"]


def transit_opportunity(transits: DataFrame) -> DataFrame:
    """Distinct (seizure, country) pairs with at least one transit row marked as an opportunity."""
    return (transits.filter(F.col("seizure_opportunity"))
            .select("seizure_id", "country_id").distinct())


def counted_transits(transits: DataFrame, exemptions: DataFrame, mode: str = LE) -> DataFrame:
    """Transit rows that count for the mode, repeats kept.

    In law-enforcement mode every transit of an exempt seizure is dropped.
    The exemption list grows with the data, so the planner picks the join
    strategy from its measured size instead of a forced broadcast.
    """
    check_mode(mode)
    rows = transits.filter(F.col("seizure_opportunity")).select("seizure_id", "country_id")
    if mode == LE:
        rows = rows.join(exemptions.select("seizure_id"), "seizure_id", "left_anti")
    return rows


def transit_exemption(transits: DataFrame, exemptions: DataFrame, mode: str = LE) -> DataFrame:
    """Distinct counted transit pairs after the mode's exemptions."""
    return counted_transits(transits, exemptions, mode).distinct()


def _tagged(df: DataFrame, role: str) -> DataFrame:
    return df.select("seizure_id", F.lit(role).alias("role"), "country_id")


def link_roles(tables: SeizureTables, transits: DataFrame | None = None) -> DataFrame:
    """Link rows of all five tables stacked as (seizure_id, role, country_id), repeats kept.

    ``transits`` replaces the transit table (for counted transits); by
    default every transit row is listed whatever its opportunity flag.
    """
    if transits is None:
        transits = tables.transits
    parts = [_tagged(tables.general_origins, "general"), _tagged(tables.raw_origins, "raw"),
             _tagged(tables.worked_origins, "worked"), _tagged(tables.exports, "export"),
             _tagged(transits, "transit")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def exclude_discovery(tables: SeizureTables) -> DataFrame:
    """Every (seizure, role, country) named anywhere, less the discovering country.

    Covers all seizures (no scope), every transit row and the destination.
    A NULL discoverer removes nothing.
    """
    seizures = tables.seizures.select(F.col("id").alias("seizure_id"),
                                      "discovered_country_id", "destination_country_id")
    links = link_roles(tables).join(seizures, "seizure_id")
    dest = seizures.filter(F.col("destination_country_id").isNotNull()).select(
        "seizure_id", F.lit("destination").alias("role"),
        F.col("destination_country_id").alias("country_id"), "discovered_country_id")
    rows = links.select(*ROUTE_KEY, "discovered_country_id").unionByName(dest)
    return (rows.filter(C.differs(F.col("country_id"), F.col("discovered_country_id")))
            .select(*ROUTE_KEY).distinct())


def route(eligible: DataFrame, tables: SeizureTables, mode: str = LE) -> DataFrame:
    """Distinct route rows of eligible seizures with the seizure's year and RIE.

    Roles are the five link roles (transits as counted for the mode) and
    the destination, which is kept in both modes; the discoverer is removed
    from every role. Columns: seizure_id, role, country_id, seizure_year, rie.
    """
    check_mode(mode)
    seizure_cols = eligible.select("seizure_id", "discovered_country_id",
                                   "destination_country_id", "seizure_year", "rie")
    transits = counted_transits(tables.transits, tables.transit_exemptions, mode)
    links = link_roles(tables, transits).join(seizure_cols, "seizure_id")
    dest = seizure_cols.filter(F.col("destination_country_id").isNotNull()).select(
        "seizure_id", F.lit("destination").alias("role"),
        F.col("destination_country_id").alias("country_id"),
        "discovered_country_id", "destination_country_id", "seizure_year", "rie")
    rows = links.unionByName(dest)
    return (rows.filter(C.differs(F.col("country_id"), F.col("discovered_country_id")))
            .select(*ROUTE_KEY, "seizure_year", "rie").distinct())


def route_roles(route_df: DataFrame) -> DataFrame:
    """The distinct (seizure_id, role, country_id) rows of a route."""
    return route_df.select(*ROUTE_KEY)


def implicated_countries(route_df: DataFrame, mode: str = LE) -> DataFrame:
    """Distinct (seizure, country) pairs on the route for the mode, with year and RIE.

    The destination is part of the route only in trade mode.
    """
    check_mode(mode)
    rows = route_df if mode == TRADE else route_df.filter(F.col("role") != "destination")
    return rows.select("seizure_id", "country_id", "seizure_year", "rie").distinct()


def normalize_codes(countries: DataFrame) -> DataFrame:
    """Country labels: the stored code or 'NA' where it is NULL, and its lower-case form."""
    code = F.coalesce(F.col("code"), F.lit("NA"))
    return countries.select("id", code.alias("code"), F.lower(code).alias("ctry"))


def country_universe(eligible: DataFrame, route_df: DataFrame, countries: DataFrame) -> DataFrame:
    """Discoverers of eligible seizures and every route country (destinations included).

    code is the stored code, 'NA' if it is NULL, NULL for an id missing
    from the country table.
    """
    ids = (eligible.select(F.col("discovered_country_id").alias("country_id"))
           .filter(F.col("country_id").isNotNull())
           .unionByName(route_df.select("country_id")).distinct())
    return label_universe(ids, countries)


def label_universe(ids: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct country ids with their report code: 'NA' for a NULL code, NULL if unknown."""
    dims = countries.select(F.col("id").alias("country_id"), "code", F.lit(True).alias("_known"))
    return ids.join(dims, "country_id", "left").select(
        "country_id", C.report_code(F.col("code"), F.col("_known").isNotNull()).alias("code"))


def label_countries(seizures: DataFrame, countries: DataFrame) -> DataFrame:
    """Seizures with the stored codes of their discovery and destination countries."""
    disc = countries.select(F.col("id").alias("discovered_country_id"), F.col("code").alias("disc_code"))
    dest = countries.select(F.col("id").alias("destination_country_id"), F.col("code").alias("dest_code"))
    return (seizures.select("id", "discovered_country_id", "destination_country_id")
            .join(disc, "discovered_country_id", "left")
            .join(dest, "destination_country_id", "left")
            .select("id", "discovered_country_id", "disc_code", "destination_country_id", "dest_code"))


def _listing(df: DataFrame, name: str) -> DataFrame:
    return df.select("seizure_id", F.col("country_id").alias(name))


def route_combinations(eligible: DataFrame, tables: SeizureTables,
                       include_general: bool = True) -> DataFrame:
    """Wide review listing: one row per combination of a seizure's link rows.

    Each of the lists (general origins, raw and worked origins, exporters,
    transits) contributes one element per row, or a single NULL when the
    seizure has none; transits without an opportunity show as NULL, and so
    does any country equal to the discoverer. This listing is the product of
    the lists by definition, so it is meant for review, not for totals.
    """
    base = eligible.select("seizure_id", "seizure_year", "discovered_country_id",
                           "destination_country_id")
    transits = tables.transits.select(
        "seizure_id", F.when(F.col("seizure_opportunity"), F.col("country_id")).alias("country_id"))
    lists = [("raw_origin", tables.raw_origins), ("worked_origin", tables.worked_origins),
             ("exporter", tables.exports), ("transit", transits)]
    if include_general:
        lists.insert(0, ("general_origin", tables.general_origins))
    out = base
    for name, df in lists:
        out = out.join(_listing(df, name), "seizure_id", "left")
    disc = F.col("discovered_country_id")
    masked = {name: F.when(C.differs(F.col(name), disc), F.col(name)) for name, _ in lists}
    masked["destination"] = F.when(C.differs(F.col("destination_country_id"), disc),
                                   F.col("destination_country_id"))
    return out.withColumns(masked).select(
        "seizure_id", "seizure_year", "discovered_country_id", *[n for n, _ in lists], "destination")


def route_listing(eligible: DataFrame, tables: SeizureTables) -> DataFrame:
    """Every country named for an eligible seizure, by role, with how often it is listed and counted.

    A long listing: one row per seizure, role and country, so it never
    outgrows the link rows plus two per seizure, whereas combinations of the
    roles grow with their product. Counted are the rows that put the country
    on the route: none for the discoverer itself, and of transits only those
    with an opportunity to seize. split_origin marks all rows of a seizure
    whose raw or worked origins include a share below 100 percent.
    """
    true, false = F.lit(True), F.lit(False)
    below = F.coalesce(F.col("proportion") < 100, false)
    parts = [(tables.general_origins, "general", true, false), (tables.raw_origins, "raw", true, below),
             (tables.worked_origins, "worked", true, below), (tables.exports, "export", true, false),
             (tables.transits, "transit", F.coalesce("seizure_opportunity", false), false)]
    links = None
    for df, role, counts, split in parts:
        part = df.select("seizure_id", F.lit(role).alias("role"), "country_id", counts.alias("_counts"), split.alias("_split"))
        links = part if links is None else links.unionByName(part)
    # Repeated rows collapse before they are dealt out by seizure.
    listed = links.groupBy(*ROUTE_KEY).agg(F.count(F.lit(1)).alias("listed"), F.count(F.when(F.col("_counts"), 1)).alias("counted"),
                                           F.max("_split").alias("_split"))
    own = eligible.select("seizure_id", F.explode(F.array(
        F.struct(F.lit("discoverer").alias("role"), F.col("discovered_country_id").alias("country_id")),
        F.struct(F.lit("destination").alias("role"), F.col("destination_country_id").alias("country_id")))).alias("_r")).select(
        "seizure_id", "_r.role", "_r.country_id", F.lit(1).cast("bigint").alias("listed"), F.lit(1).cast("bigint").alias("counted"), false.alias("_split"))
    rows = listed.unionByName(own).join(eligible.select("seizure_id", "discovered_country_id"), "seizure_id")
    rows = rows.withColumn("split_origin", F.max("_split").over(Window.partitionBy("seizure_id"))).filter(F.col("country_id").isNotNull())
    codes = tables.countries.select(F.col("id").alias("country_id"), "code")
    return rows.join(codes, "country_id", "left").select(
        "seizure_id", "role", "country_id", "code", "listed",
        F.when(C.differs(F.col("country_id"), F.col("discovered_country_id")), F.col("counted")).otherwise(0).cast("bigint").alias("counted"),
        "split_origin")
