"""Seizure-level quantities: eligibility, weight estimation and raw ivory equivalent.

Everything here is a narrow transformation of the seizures scan (filters
and projections only), so it runs in one stage with no shuffle and its
year and status filters reach the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seizureflow.functions import columns as C
from seizureflow.scope import DEFAULT_SCOPE, WORKED_YIELD, Scope

KINDS = ("raw", "worked")

QUANTITY_COLUMNS = ["seizure_id", "seizure_year", "discovered_country_id", "raw_pieces",
                    "raw_weight", "worked_pieces", "worked_weight", "rie_raw", "rie_wkd", "rie"]


@dataclass(frozen=True)
class KindModel:
    """Terms ``coef * ln(pieces + 1)^x_power * year^year_power`` and the power lambda."""

    terms: tuple[tuple[int, int, float], ...]
    power_lambda: float | None


def model_terms(weight_model: DataFrame) -> dict[str, KindModel]:
    """Collect the model terms per kind (a regression model's terms, not data rows).

    Rows equal in kind, x_power and year_power are copies of one term and
    count once.
    """
    rows = weight_model.dropDuplicates(["kind", "x_power", "year_power"]).collect()
    out = {}
    for kind in KINDS:
        kind_rows = sorted((r for r in rows if r["kind"] == kind),
                           key=lambda r: (r["x_power"], r["year_power"]))
        lambdas = {r["power_lambda"] for r in kind_rows}
        if len(lambdas) > 1:
            raise ValueError(f"power_lambda differs within kind {kind!r}: {sorted(lambdas)}")
        out[kind] = KindModel(
            terms=tuple((r["x_power"], r["year_power"], r["coef"]) for r in kind_rows),
            power_lambda=lambdas.pop() if lambdas else None)
    return out


def estimate_weight(model: KindModel, pieces: Column, year: Column) -> Column:
    """The model's weight estimate, ``(sum of terms)^(1 / lambda)``; NULL without a model."""
    if not model.terms or not model.power_lambda:
        return F.lit(None).cast("double")
    x = F.log(pieces.cast("double") + F.lit(1.0))
    y = year.cast("double")
    pred = None
    for x_power, year_power, coef in model.terms:
        term = F.lit(coef) * F.pow(x, F.lit(float(x_power))) * F.pow(y, F.lit(float(year_power)))
        pred = term if pred is None else pred + term
    return F.pow(pred, F.lit(1.0 / model.power_lambda))


def filter_quantified(seizures: DataFrame) -> DataFrame:
    """Seizures with at least one positive piece count or weight."""
    return seizures.filter(C.is_quantified())


def filter_scope(df: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Seizures in the inclusive year range with at least the minimum status."""
    return df.filter(C.in_scope(scope))


def impute_weights(seizures: DataFrame, weight_model: DataFrame) -> DataFrame:
    """Each missing weight estimated from pieces and year; recorded weights kept.

    A weight is estimated where it is NULL and the piece count is known (0
    included); an estimate that is not a number is NULL.
    """
    models = model_terms(weight_model)
    cols = [F.col("id")]
    for kind in KINDS:
        pieces, weight = F.col(f"{kind}_pieces"), F.col(f"{kind}_weight")
        imputed = weight.isNull() & pieces.isNotNull()
        estimate = C.not_nan(estimate_weight(models[kind], pieces, F.col("seizure_year")))
        cols += [F.when(imputed, estimate).otherwise(weight).alias(f"{kind}_weight"),
                 imputed.alias(f"{kind}_imputed")]
    return seizures.select(*cols)


def ivory_equivalent(seizures: DataFrame, worked_yield: float = WORKED_YIELD) -> DataFrame:
    """Raw ivory equivalent of the recorded weights, with no estimate."""
    raw = C.zero_if_missing(F.col("raw_weight"))
    worked = C.zero_if_missing(F.col("worked_weight"))
    return seizures.select(
        "id",
        C.null_if_zero(raw).alias("raw_weight"),
        C.null_if_zero(worked).alias("worked_weight"),
        raw.alias("rie_raw"),
        (worked / F.lit(worked_yield)).alias("rie_wkd"),
        (raw + worked / F.lit(worked_yield)).alias("rie"))


def with_quantities(seizures: DataFrame, weight_model: DataFrame,
                    worked_yield: float = WORKED_YIELD) -> DataFrame:
    """Add completed weights and RIE columns to every seizure row.

    The completed weight is the recorded one, else the estimate where
    pieces are known; a NaN or missing estimate counts as 0. Shown weights
    are NULL where the completed weight is NULL or 0; RIEs use 0 there.
    """
    models = model_terms(weight_model)
    completed = {}
    for kind in KINDS:
        pieces, weight = F.col(f"{kind}_pieces"), F.col(f"{kind}_weight")
        estimate = C.zero_if_missing(estimate_weight(models[kind], pieces, F.col("seizure_year")))
        completed[kind] = F.when(weight.isNotNull(), weight).when(pieces.isNotNull(), estimate)
    raw = F.coalesce(completed["raw"], F.lit(0.0))
    worked = F.coalesce(completed["worked"], F.lit(0.0))
    return seizures.withColumns({
        "raw_weight": C.null_if_zero(completed["raw"]),
        "worked_weight": C.null_if_zero(completed["worked"]),
        "rie_raw": raw,
        "rie_wkd": worked / F.lit(worked_yield),
    }).withColumn("rie", F.col("rie_raw") + F.col("rie_wkd"))


def eligible_seizures(seizures: DataFrame, weight_model: DataFrame,
                      scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Eligible seizures (in scope and quantified) with completed weights and RIE.

    Keeps the destination for route building; quantity and scope filters
    are applied before the weight columns are replaced.
    """
    df = seizures.filter(C.in_scope(scope) & C.is_quantified())
    return with_quantities(df, weight_model).withColumnRenamed("id", "seizure_id")


def seizure_quantities(seizures: DataFrame, weight_model: DataFrame,
                       scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """One row per eligible seizure with completed weights and raw ivory equivalent."""
    return eligible_seizures(seizures, weight_model, scope).select(*QUANTITY_COLUMNS)


def year_bounds(seizures: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """The requested year range narrowed to the years of quantified seizures."""
    years = filter_quantified(seizures).filter(F.col("seizure_year").isNotNull())
    lo, hi = F.min("seizure_year"), F.max("seizure_year")
    return years.agg(
        F.when(lo.isNotNull(), F.greatest(lo, F.lit(scope.year_from))).cast("int").alias("year_from"),
        F.when(hi.isNotNull(), F.least(hi, F.lit(scope.year_to))).cast("int").alias("year_to"))
