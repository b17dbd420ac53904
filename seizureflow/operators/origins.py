"""Origin rows of raw and worked ivory: shares and cross-kind mismatches.

Raw and worked origins are one long frame with a ``kind`` column, so the
two kinds share one plan instead of twin code paths. All joins are keyed
on the seizure id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seizureflow.functions import columns as C
from seizureflow.scope import DEFAULT_SCOPE, Scope
from seizureflow.sources.tables import SeizureTables

ORIGIN_COLUMNS = ["origin_id", "kind", "seizure_id", "country_id", "proportion"]


def origins_long(tables: SeizureTables) -> DataFrame:
    """Raw and worked origin rows stacked with a kind tag."""
    def tagged(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.col("id").alias("origin_id"), F.lit(kind).alias("kind"),
                         "seizure_id", "country_id", "proportion")
    return tagged(tables.raw_origins, "raw").unionByName(tagged(tables.worked_origins, "worked"))


def other_kind(kind: Column) -> Column:
    return F.when(kind == "raw", F.lit("worked")).otherwise(F.lit("raw"))


def kind_rie(kind: Column) -> Column:
    """The RIE of the origin row's own kind."""
    return F.when(kind == "raw", F.col("rie_raw")).otherwise(F.col("rie_wkd"))


def origin_records(tables: SeizureTables, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Origin rows of in-scope seizures (no quantity test) with year and status."""
    seizures = tables.seizures.filter(C.in_scope(scope)).select(
        F.col("id").alias("seizure_id"), "seizure_year", "status_id")
    return origins_long(tables).join(seizures, "seizure_id").select(
        *ORIGIN_COLUMNS, "seizure_year", "status_id")


def dual_origin_records(records: DataFrame) -> DataFrame:
    """Origin records of seizures that list at least one raw and one worked origin."""
    both = (records.groupBy("seizure_id")
            .agg(F.max(F.col("kind") == "raw").alias("has_raw"),
                 F.max(F.col("kind") == "worked").alias("has_worked"))
            .filter(F.col("has_raw") & F.col("has_worked")).select("seizure_id"))
    return records.join(both, "seizure_id", "left_semi").select(*records.columns)


def origin_mismatch(records: DataFrame, quantities: DataFrame) -> DataFrame:
    """Origin rows whose country is absent from the seizure's origins of the other kind.

    Only seizures with origins of both kinds are compared. other_rie is the
    other kind's RIE, NULL if the seizure is not eligible. Repeated origin
    rows give repeated output rows.
    """
    dual = dual_origin_records(records)
    # Each origin row tagged with the other kind: a row of kind k from country c
    # matches when the seizure lists c among its origins of the other kind.
    # Repeats on this side of the anti join change nothing, so no distinct.
    other = dual.select("seizure_id", other_kind(F.col("kind")).alias("kind"), "country_id")
    rows = dual.join(other, ["seizure_id", "kind", "country_id"], "left_anti")
    rie = quantities.select("seizure_id", "rie_raw", "rie_wkd")
    return rows.join(rie, "seizure_id", "left").select(
        "seizure_id", "kind", "country_id",
        F.when(F.col("kind") == "raw", F.col("rie_wkd")).otherwise(F.col("rie_raw")).alias("other_rie"))


def split_shares(tables: SeizureTables, eligible: DataFrame) -> DataFrame:
    """Split-origin rows (proportion below 100) of eligible seizures with the seizure's columns.

    Columns: the origin columns, seizure_year, discovered_country_id,
    destination_country_id, rie_raw, rie_wkd, rie, kind_rie and share_rie.
    """
    seizure_cols = eligible.select("seizure_id", "seizure_year", "discovered_country_id",
                                   "destination_country_id", "rie_raw", "rie_wkd", "rie")
    rows = origins_long(tables).filter(F.col("proportion") < 100).join(seizure_cols, "seizure_id")
    rie = kind_rie(F.col("kind"))
    return rows.withColumns({"kind_rie": rie,
                             "share_rie": rie * F.col("proportion") / F.lit(100.0)})


def origin_shares(shares: DataFrame, countries: DataFrame) -> DataFrame:
    """Split-origin rows with the seizure's RIEs, the share's RIE and the origin's code."""
    codes = countries.select(F.col("id").alias("country_id"), "code")
    return shares.join(codes, "country_id", "left").select(
        "origin_id", "seizure_id", "kind", "country_id", "proportion", "seizure_year",
        "rie_raw", "rie_wkd", "rie", "share_rie", "code")


def split_origin_seizures(shares: DataFrame) -> DataFrame:
    """Ids of eligible seizures with a split origin of either kind."""
    return shares.select("seizure_id").distinct()


def split_origin_discoveries(quantities: DataFrame, shares: DataFrame,
                             countries: DataFrame) -> DataFrame:
    """Quantities and discovery code of each seizure with a split origin."""
    codes = countries.select(F.col("id").alias("discovered_country_id"), F.col("code").alias("disc_code"))
    return (quantities.join(shares.select("seizure_id"), "seizure_id", "left_semi")
            .join(codes, "discovered_country_id", "left")
            .select(*quantities.columns, "disc_code"))


def split_origin_routes(discoveries: DataFrame, tables: SeizureTables,
                        countries: DataFrame) -> DataFrame:
    """Labelled route combinations of each split-origin seizure, for review.

    The seizures are narrowed first, so only their link rows take part in
    the listing.
    """
    from seizureflow.operators.routes import route_combinations

    keep = discoveries.select("seizure_id")
    narrowed = tables.replace(**{
        name: getattr(tables, name).join(keep, "seizure_id", "left_semi")
        for name in ("raw_origins", "worked_origins", "exports", "transits")})
    base = discoveries.join(
        tables.seizures.select(F.col("id").alias("seizure_id"), "destination_country_id"),
        "seizure_id")
    combos = route_combinations(base, narrowed, include_general=False)
    codes = countries.select(F.col("id").alias("_cid"), F.col("code").alias("_code"))
    labels = {"discovered_country_id": "disc_code", "raw_origin": "raw_code",
              "worked_origin": "worked_code", "exporter": "exporter_code",
              "transit": "transit_code", "destination": "destination_code"}
    out = combos
    for col, label in labels.items():
        out = (out.join(codes, F.col(col) == F.col("_cid"), "left")
               .withColumnRenamed("_code", label).drop("_cid"))
    return out.select("seizure_id", "discovered_country_id", "disc_code", "raw_origin", "raw_code",
                      "worked_origin", "worked_code", "exporter", "exporter_code",
                      "transit", "transit_code", "destination", "destination_code")


def origin_destination_flows(eligible: DataFrame, tables: SeizureTables) -> DataFrame:
    """Seizures and RIE on their way from each country of origin to each destination, by kind and year.

    An origin row carries its share of the kind's RIE; one without a usable
    share carries all of it. Equal rows count once, the same country with
    another share counts again, and unknown destinations are one group.
    """
    share = F.col("proportion")
    rows = (origins_long(tables).select("seizure_id", "kind", "country_id", "proportion").distinct()
            .join(eligible.select("seizure_id", "destination_country_id", "seizure_year", "rie_raw", "rie_wkd"), "seizure_id"))
    rie = F.when(F.col("kind") == "raw", F.col("rie_raw")).otherwise(F.col("rie_wkd"))
    carried = rie * F.when(share <= 100, share).otherwise(100.0) / 100.0
    # Several shares of one country add up within the seizure first, which then counts once.
    key = ["kind", F.col("country_id").alias("origin"), F.col("destination_country_id").alias("destination"), F.col("seizure_year").alias("year")]
    per_seizure = rows.groupBy("seizure_id", *key).agg(F.sum(carried).alias("wt"))
    return per_seizure.groupBy("kind", "origin", "destination", "year").agg(F.count(F.lit(1)).alias("sz"), F.sum("wt").alias("wt"))
