"""Deductions from "out" for split and mismatched origins.

A seizure whose ivory came from several countries should not count in
full against each of them. Each split origin that holds no other role in
the seizure gives back the part of the seizure that was not its share,
and, where the other kind of ivory did not come from it at all, that other
kind's RIE as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seizureflow.functions import columns as C
from seizureflow.operators.routes import counted_transits
from seizureflow.scope import LE, TRADE, check_mode
from seizureflow.sources.tables import SeizureTables

DEDUCTION_KEY = ["seizure_id", "kind", "country_id", "proportion"]
SUM_COLUMNS = ["raw_reduce", "raw_sz_reduce", "wkd_reduce", "wkd_sz_reduce", "wkd_double", "raw_double"]


def size_threshold(shares: DataFrame, size_min: float = 0.0) -> DataFrame:
    """Shares whose kind's RIE reaches size_min, flagged where the share's own RIE is below it."""
    return (shares.filter(F.col("kind_rie") >= F.lit(float(size_min)))
            .withColumn("small", F.col("share_rie") < F.lit(float(size_min))))


def shielding_pairs(tables: SeizureTables, mode: str = LE) -> DataFrame:
    """(seizure, country) pairs whose role protects an origin from deduction.

    Exporters and transits counted for the mode; the discoverer and, in
    trade mode, the destination are tested on the seizure row itself.
    Repeats are harmless because the pairs are only used in an anti join.
    """
    return (tables.exports.select("seizure_id", "country_id")
            .unionByName(counted_transits(tables.transits, tables.transit_exemptions, mode)))


def origin_role_flags(shares: DataFrame, tables: SeizureTables, mode: str = LE) -> DataFrame:
    """Whether each split origin's country also discovered, exported, transited or received it."""
    check_mode(mode)
    roles = (tables.exports.select("seizure_id", "country_id", F.lit(True).alias("_e"),
                                   F.lit(False).alias("_t"))
             .unionByName(counted_transits(tables.transits, tables.transit_exemptions, mode)
                          .select("seizure_id", "country_id", F.lit(False).alias("_e"),
                                  F.lit(True).alias("_t")))
             .groupBy("seizure_id", "country_id")
             .agg(F.max("_e").alias("is_exporter"), F.max("_t").alias("is_transit")))
    country = F.col("country_id")
    if mode == TRADE:
        is_destination = F.coalesce(country == F.col("destination_country_id"), F.lit(False))
    else:
        is_destination = F.lit(False)
    return shares.join(roles, ["seizure_id", "country_id"], "left").select(
        "origin_id", "kind", "seizure_id", "country_id",
        (country == F.col("discovered_country_id")).alias("is_discoverer"),
        F.coalesce("is_exporter", F.lit(False)).alias("is_exporter"),
        F.coalesce("is_transit", F.lit(False)).alias("is_transit"),
        is_destination.alias("is_destination"))


def exclusive_origins(thresholded: DataFrame, tables: SeizureTables, mode: str = LE) -> DataFrame:
    """Thresholded shares whose country has no shielding role in the seizure.

    An unknown discoverer disqualifies the row. General origins and
    transits without an opportunity do not shield.
    """
    check_mode(mode)
    country = F.col("country_id")
    keep = F.col("discovered_country_id").isNotNull() & (country != F.col("discovered_country_id"))
    if mode == TRADE:
        keep = keep & C.differs(country, F.col("destination_country_id"))
    return (thresholded.filter(keep)
            .join(shielding_pairs(tables, mode), ["seizure_id", "country_id"], "left_anti"))


def share_deductions(exclusive: DataFrame) -> DataFrame:
    """Weight and count each exclusive share takes from its country's out total.

    A small share takes the kind's whole RIE and one seizure; any other
    share takes the part that is not its own, (100 - p) * R / 100, and no
    seizure. Rows equal in seizure, kind, country and proportion count once.
    The seizure's RIEs are carried for the cross-kind step.
    """
    rie = F.col("kind_rie")
    return exclusive.select(
        *DEDUCTION_KEY, "seizure_year", "rie_raw", "rie_wkd",
        F.when(F.col("small"), rie)
         .otherwise((F.lit(100.0) - F.col("proportion")) * rie / F.lit(100.0)).alias("reduce"),
        F.when(F.col("small"), F.lit(1)).otherwise(F.lit(0)).alias("sz_reduce"),
    ).distinct()


def mismatch_multiplicity(deductions: DataFrame, origin_rows: DataFrame) -> DataFrame:
    """Attach to each deduction how many mismatch rows it matches, and the other kind's RIE.

    ``origin_rows`` are all origin rows of the eligible seizures. A
    deduction of kind k on (seizure, country) matches one mismatch row per
    origin row of kind k from that country, provided the seizure lists
    origins of the other kind and none of them is from that country. The
    multiplicity is counted by aggregation, so repeated origin rows are
    pre-aggregated before any shuffle instead of multiplying join rows.
    """
    per_pair = (origin_rows.groupBy("seizure_id", "country_id")
                .agg(F.count(F.when(F.col("kind") == "raw", 1)).alias("_n_raw"),
                     F.count(F.when(F.col("kind") == "worked", 1)).alias("_n_wkd")))
    per_seizure = (origin_rows.groupBy("seizure_id")
                   .agg(F.max(F.col("kind") == "raw").alias("_has_raw"),
                        F.max(F.col("kind") == "worked").alias("_has_wkd")))
    raw = F.col("kind") == "raw"
    matches = (F.when(raw & F.col("_has_wkd") & (F.col("_n_wkd") == 0), F.col("_n_raw"))
               .when(~raw & F.col("_has_raw") & (F.col("_n_raw") == 0), F.col("_n_wkd"))
               .otherwise(F.lit(0)))
    other = F.when(raw, F.col("rie_wkd")).otherwise(F.col("rie_raw"))
    return (deductions.join(per_pair, ["seizure_id", "country_id"], "left")
            .join(per_seizure, "seizure_id", "left")
            .withColumn("_m", F.coalesce(matches, F.lit(0)))
            .select(*DEDUCTION_KEY, "seizure_year", "reduce", "sz_reduce",
                    F.when(F.col("_m") > 0, other).otherwise(F.lit(0.0)).alias("double"),
                    F.greatest(F.col("_m"), F.lit(1)).cast("bigint").alias("mult")))


def cross_kind_deductions(weighted: DataFrame) -> DataFrame:
    """One row per deduction and matching mismatch row (one row with double 0 if none)."""
    return (weighted.select("*", F.explode(F.sequence(F.lit(1), F.col("mult").cast("int"))).alias("_k"))
            .select(*DEDUCTION_KEY, "seizure_year", "reduce", "sz_reduce", "double"))


def deduction_totals(weighted: DataFrame) -> DataFrame:
    """Six deduction sums by country and year, each deduction counted as often as it is taken."""
    mult = F.col("mult")
    raw = F.col("kind") == "raw"
    worked = F.col("kind") == "worked"

    def total(cond, value, dtype):
        return F.coalesce(F.sum(F.when(cond, value * mult)), F.lit(0)).cast(dtype)

    return (weighted.groupBy("country_id", F.col("seizure_year").alias("year"))
            .agg(total(raw, F.col("reduce"), "double").alias("raw_reduce"),
                 total(raw, F.col("sz_reduce"), "bigint").alias("raw_sz_reduce"),
                 total(worked, F.col("reduce"), "double").alias("wkd_reduce"),
                 total(worked, F.col("sz_reduce"), "bigint").alias("wkd_sz_reduce"),
                 total(raw, F.col("double"), "double").alias("wkd_double"),
                 total(worked, F.col("double"), "double").alias("raw_double")))


def reduce_totals(name: str = "{}") -> tuple[Column, Column]:
    """Total weight and count deducted, from the six sums whose names follow ``name``."""
    def c(sum_name: str) -> Column:
        return F.col(name.format(sum_name))
    return (c("raw_reduce") + c("wkd_reduce") + c("wkd_double") + c("raw_double"),
            c("raw_sz_reduce") + c("wkd_sz_reduce"))


def adjustment_audit(grid: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The grid's totals with each deduction sum, their totals and the adjusted out (not clamped).

    ``grid`` carries id, country_id, year, code, the unadjusted totals and
    the six deduction sums; ``carry`` names extra columns placed first. The
    country id is kept as the last column so that reports of different
    modes can be matched on it.
    """
    total_reduce, total_sz = reduce_totals()
    return grid.select(
        *carry,
        "id", F.lower(F.col("code")).alias("ctry"), "year", "sz_in", "sz_out", "wt_in", "wt_out",
        *SUM_COLUMNS,
        total_reduce.alias("total_reduce"), total_sz.alias("total_sz_reduce"),
        (F.col("wt_out") - total_reduce).alias("wt_out_adj"),
        (F.col("sz_out") - total_sz).alias("sz_out_adj"), "country_id")


def adjusted_report(audit: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The report: adjusted out totals and flow ratios (``carry`` columns placed first)."""
    return audit.select(
        *carry,
        "id", "ctry", "year", "sz_in", F.col("sz_out_adj").alias("sz_out"), "wt_in",
        F.col("wt_out_adj").alias("wt_out"),
        C.ratio(F.col("sz_in"), F.col("sz_out_adj")).alias("sz_flow"),
        C.ratio(F.col("wt_in"), F.col("wt_out_adj")).alias("wt_flow"),
        *[c for c in ("country_id",) if c in audit.columns])
