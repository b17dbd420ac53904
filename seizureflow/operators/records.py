"""Reviews of the seizure records themselves: double entries and unlikely weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seizureflow.functions import columns as C
from seizureflow.operators.inout import totals_in
from seizureflow.operators.quantities import KINDS, estimate_weight, eligible_seizures, model_terms
from seizureflow.scope import DEFAULT_SCOPE, WORKED_YIELD, Scope

# What two entries of one seizure agree in. Other columns are often filled in only once.
ALIKE = ("seizure_year", "discovered_country_id", "raw_pieces", "raw_weight", "worked_pieces", "worked_weight")

# Parts into which the rows of a group of equal entries are dealt when they are labelled.
PARTS = 16


def repeated_seizures(seizures: DataFrame) -> DataFrame:
    """Seizures that agree with another one in year, discoverer, pieces and weights (NULL with NULL).

    Each gets the smallest id of its group as case_id and the group's size.
    Only seizures with a known year and discoverer and a positive weight are
    compared. Groups are found by partial aggregation and carried back to
    their seizures in several parts, so a record entered very many times
    never gathers in one task.
    """
    asked = seizures.filter(F.col("seizure_year").isNotNull() & F.col("discovered_country_id").isNotNull()
                            & (C.positive(F.col("raw_weight")) | C.positive(F.col("worked_weight"))))
    cases = (asked.groupBy(*ALIKE).agg(F.min("id").alias("case_id"), F.count(F.lit(1)).alias("entries"))
             .filter(F.col("entries") > 1)
             .withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))))
    rows = asked.select("id", *ALIKE, F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int").alias("_part")).alias("a")
    same = F.col("a._part") == F.col("b._part")
    for name in ALIKE:
        same = same & F.col(f"a.{name}").eqNullSafe(F.col(f"b.{name}"))
    return rows.join(cases.alias("b"), same).select(F.col("id").alias("seizure_id"), "case_id", "entries")


def _per_kind(cells: dict[str, tuple[Column, ...]], names: tuple[str, ...]) -> Column:
    """One row per kind of ivory, with the given columns."""
    return F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), *[c.alias(n) for c, n in zip(cols, names)])
                               for kind, cols in cells.items()]))


def suspect_weights(seizures: DataFrame, weight_model: DataFrame, factor: float = 50.0,
                    scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Recorded weights at least ``factor`` times, or at most 1/factor of, what the model expects.

    in_share is the part of the discoverer's reported weight in of that year
    that rests on the recorded weight; NULL without a discoverer or weight.
    """
    models = model_terms(weight_model)
    year = F.col("seizure_year")
    cells = {kind: (F.col(f"{kind}_pieces"), F.col(f"{kind}_weight"), estimate_weight(models[kind], F.col(f"{kind}_pieces"), year))
             for kind in KINDS}
    recorded = (seizures.filter(C.in_scope(scope) & C.is_quantified())
                .select(F.col("id").alias("seizure_id"), F.col("discovered_country_id").alias("country_id"),
                        year.alias("year"), _per_kind(cells, ("pieces", "weight", "estimate")).alias("k"))
                .select("seizure_id", "country_id", "year", "k.*"))
    estimate, weight = F.col("estimate"), F.col("weight")
    suspects = recorded.filter(
        (F.col("pieces") > 0) & (weight > 0) & (estimate > 0) & (estimate < float("inf"))
        & ((weight >= F.lit(float(factor)) * estimate) | (weight <= estimate / F.lit(float(factor)))))
    made = totals_in(eligible_seizures(seizures, weight_model, scope)).select("country_id", "year", "wt_in")
    rie = F.when(F.col("kind") == "worked", weight / F.lit(WORKED_YIELD)).otherwise(weight)
    return suspects.join(made, ["country_id", "year"], "left").select(
        "seizure_id", "kind", "pieces", "weight", "estimate", (weight / estimate).alias("ratio"),
        F.when(F.col("wt_in") != 0, rie / F.col("wt_in")).alias("in_share"))
