"""Declared schemas of the input tables and of the main results.

Inputs are always read with these schemas, never inferred, so that a
mis-typed file fails loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

SEIZURES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("seizure_year", T.IntegerType()),
    T.StructField("discovered_country_id", T.IntegerType()),
    T.StructField("destination_country_id", T.IntegerType()),
    T.StructField("raw_pieces", T.IntegerType()),
    T.StructField("raw_weight", T.DoubleType()),
    T.StructField("worked_pieces", T.IntegerType()),
    T.StructField("worked_weight", T.DoubleType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("notes", T.StringType()),
])

ORIGINS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("seizure_id", T.LongType()),
    T.StructField("country_id", T.IntegerType()),
    T.StructField("proportion", T.DoubleType()),
])

SEIZURE_COUNTRY = T.StructType([
    T.StructField("seizure_id", T.LongType()),
    T.StructField("country_id", T.IntegerType()),
])

TRANSITS = T.StructType([
    T.StructField("seizure_id", T.LongType()),
    T.StructField("country_id", T.IntegerType()),
    T.StructField("seizure_opportunity", T.BooleanType()),
])

EXEMPTIONS = T.StructType([
    T.StructField("seizure_id", T.LongType()),
])

COUNTRIES = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

WEIGHT_MODEL = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("x_power", T.IntegerType()),
    T.StructField("year_power", T.IntegerType()),
    T.StructField("coef", T.DoubleType()),
    T.StructField("power_lambda", T.DoubleType()),
])

# Logical table name -> (file stem, schema, columns the row's key needs).
INPUTS: dict[str, tuple[str, T.StructType, tuple[str, ...]]] = {
    "seizures": ("seizures", SEIZURES, ("id",)),
    "weight_model": ("weight_model", WEIGHT_MODEL, ()),
    "countries": ("countries", COUNTRIES, ("id",)),
    "general_origins": ("general_origins", SEIZURE_COUNTRY, ("seizure_id", "country_id")),
    "raw_origins": ("raw_origins", ORIGINS, ("id", "seizure_id", "country_id")),
    "worked_origins": ("worked_origins", ORIGINS, ("id", "seizure_id", "country_id")),
    "exports": ("export_countries", SEIZURE_COUNTRY, ("seizure_id", "country_id")),
    "transits": ("transit_countries", TRANSITS, ("seizure_id", "country_id")),
    "transit_exemptions": ("transit_exemptions", EXEMPTIONS, ("seizure_id",)),
}

# Columns whose NaN values are read as NULL.
NAN_AS_NULL: dict[str, tuple[str, ...]] = {
    "seizures": ("raw_weight", "worked_weight"),
    "raw_origins": ("proportion",),
    "worked_origins": ("proportion",),
}

QUANTITIES = T.StructType([
    T.StructField("seizure_id", T.LongType()),
    T.StructField("seizure_year", T.IntegerType()),
    T.StructField("discovered_country_id", T.IntegerType()),
    T.StructField("raw_pieces", T.IntegerType()),
    T.StructField("raw_weight", T.DoubleType()),
    T.StructField("worked_pieces", T.IntegerType()),
    T.StructField("worked_weight", T.DoubleType()),
    T.StructField("rie_raw", T.DoubleType()),
    T.StructField("rie_wkd", T.DoubleType()),
    T.StructField("rie", T.DoubleType()),
])

UNADJUSTED = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("ctry", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("sz_in", T.LongType()),
    T.StructField("sz_out", T.LongType()),
    T.StructField("wt_in", T.DoubleType()),
    T.StructField("wt_out", T.DoubleType()),
])

REPORT = T.StructType(UNADJUSTED.fields + [
    T.StructField("sz_flow", T.DoubleType()),
    T.StructField("wt_flow", T.DoubleType()),
])

AUDIT = T.StructType(UNADJUSTED.fields + [
    T.StructField("raw_reduce", T.DoubleType()),
    T.StructField("raw_sz_reduce", T.LongType()),
    T.StructField("wkd_reduce", T.DoubleType()),
    T.StructField("wkd_sz_reduce", T.LongType()),
    T.StructField("wkd_double", T.DoubleType()),
    T.StructField("raw_double", T.DoubleType()),
    T.StructField("total_reduce", T.DoubleType()),
    T.StructField("total_sz_reduce", T.LongType()),
    T.StructField("wt_out_adj", T.DoubleType()),
    T.StructField("sz_out_adj", T.LongType()),
])

# Columns of a seizure record that a later change replaces.
REVISED = ("status_id", "seizure_year", "discovered_country_id", "destination_country_id",
           "raw_pieces", "worked_pieces", "raw_weight", "worked_weight")

# Later changes to seizure records; the highest revision of a seizure holds.
CHANGES = T.StructType([
    T.StructField("seizure_id", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("withdrawn", T.BooleanType()),
    T.StructField("revised_at", T.TimestampNTZType()),
] + [SEIZURES[name] for name in REVISED])
