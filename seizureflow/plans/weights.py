"""A new weight model: compare powers of the weight and keep the likeliest fit."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seizureflow import schemas
from seizureflow.functions import columns as C
from seizureflow.operators.quantities import KINDS, model_terms
from seizureflow.scope import DEFAULT_SCOPE, Scope

# Candidate powers of the weight, in percent.
POWERS = tuple(range(5, 101, 5))

SELECTION = "kind STRING, power_percent INT, n BIGINT, log_likelihood DOUBLE, total_ratio DOUBLE, chosen BOOLEAN"


def training_rows(seizures: DataFrame, kinds: list[str], scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """In-scope seizures with known pieces and a positive recorded weight, one row per kind: kind, x, year, weight."""
    rows = seizures.filter(C.in_scope(scope)).select(F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.log(F.col(f"{kind}_pieces").cast("double") + 1.0).alias("x"),
                 F.col("seizure_year").cast("double").alias("year"), F.col(f"{kind}_weight").alias("weight"))
        for kind in kinds])).alias("r")).select("r.*")
    return rows.filter(F.col("x").isNotNull() & (F.col("weight") > 0))


def _term(x_power: int, year_power: int):
    return F.pow("x", F.lit(float(x_power))) * F.pow("year", F.lit(float(year_power)))


def select_weight_model(spark: SparkSession, seizures: DataFrame, weight_model: DataFrame,
                        scope: Scope = DEFAULT_SCOPE) -> tuple[DataFrame, DataFrame]:
    """Fit each kind's terms to weight^L for every candidate L; returns the comparison and the chosen models.

    Three passes over the training rows: means and spreads of the terms,
    cross products of the standardised terms with every candidate's target,
    and the residuals and estimates of every fit. Only these sums, one row
    for each kind and candidate, reach the driver, which solves the small
    systems. The models have the form of the weight model table.
    """
    terms = {k: [(x, y) for x, y, _ in m.terms] for k, m in model_terms(weight_model).items() if m.terms}
    varying = sorted({t for ts in terms.values() for t in ts} - {(0, 0)})
    comparison, models = [], []
    if terms:
        rows = training_rows(seizures, [k for k in KINDS if k in terms], scope).select(
            "kind", "weight", *[_term(*t).alias(f"t{i}") for i, t in enumerate(varying)])
        spread = {r["kind"]: r for r in rows.groupBy("kind").agg(
            F.count(F.lit(1)).alias("n"), F.sum("weight").alias("total"), F.sum(F.log("weight")).alias("logs"),
            *[F.avg(f"t{i}").alias(f"m{i}") for i in range(len(varying))],
            *[F.stddev_pop(f"t{i}").alias(f"s{i}") for i in range(len(varying))]).collect()}
        spread = {kind: r for kind, r in spread.items() if r["n"] > len(terms[kind])}
        comparison, models = _compare(spark, rows, terms, varying, spread) if spread else ([], [])
    return spark.createDataFrame(comparison, SELECTION), spark.createDataFrame(models, schemas.WEIGHT_MODEL)


def _compare(spark: SparkSession, rows: DataFrame, terms: dict, varying: list, spread: dict) -> tuple[list, list]:
    """Rows of the comparison and of the chosen models."""
    span = range(len(varying))
    # Without a constant term the fit passes through the origin, so nothing may be shifted.
    shift = {k: [r[f"m{i}"] if (0, 0) in terms[k] else 0.0 for i in span] for k, r in spread.items()}
    scale = {k: [r[f"s{i}"] or 1.0 for i in span] for k, r in spread.items()}
    scales = spark.createDataFrame([(k, shift[k], scale[k]) for k in spread], "kind string, shift array<double>, scale array<double>")
    standard = rows.join(F.broadcast(scales), "kind").select(  # one row per kind
        "kind", "weight", *[((F.col(f"t{i}") - F.col("shift")[i]) / F.col("scale")[i]).alias(f"z{i}") for i in span])
    power = F.col("power_percent") / F.lit(100.0)
    target = F.pow("weight", power)
    sums = standard.withColumn("power_percent", F.explode(F.array(*[F.lit(p) for p in POWERS]))).groupBy("kind", "power_percent").agg(
        F.avg(target).alias("mean"), *[F.sum(F.col(f"z{i}") * target).alias(f"xy{i}") for i in span],
        *[F.sum(F.col(f"z{i}") * F.col(f"z{j}")).alias(f"xx{i}_{j}") for i in span for j in span if i <= j]).collect()
    fits = {}
    for r in sums:
        own = [i for i in span if varying[i] in terms[r["kind"]]]
        xx = np.array([[r[f"xx{min(i, j)}_{max(i, j)}"] for j in own] for i in own]).reshape(len(own), len(own))
        solved = np.linalg.lstsq(xx, np.array([r[f"xy{i}"] for i in own]), rcond=None)[0] if own else []
        slopes = dict(zip(own, map(float, solved)))
        fits[r["kind"], r["power_percent"]] = (r["mean"] if (0, 0) in terms[r["kind"]] else 0.0, [slopes.get(i, 0.0) for i in span])
    fitted = spark.createDataFrame([(*key, *fit) for key, fit in fits.items()],
                                   "kind string, power_percent int, level double, slopes array<double>")
    value = F.col("level")
    for i in span:
        value = value + F.col("slopes")[i] * F.col(f"z{i}")
    misses = standard.join(F.broadcast(fitted), "kind").select(  # one row per kind and candidate
        "kind", "power_percent", power.alias("power"), target.alias("target"), value.alias("value")).groupBy("kind", "power_percent").agg(
        F.sum(F.pow(F.col("target") - F.col("value"), F.lit(2.0))).alias("rss"),
        F.sum(C.zero_if_missing(F.pow("value", 1.0 / F.col("power")))).alias("estimated")).collect()

    comparison, best = [], {}
    for r in sorted(misses, key=lambda r: (r["kind"], r["power_percent"])):
        kind, percent, seen = r["kind"], r["power_percent"], spread[r["kind"]]
        n, p = seen["n"], percent / 100
        spread_term = math.log(r["rss"] / n) / 2 if r["rss"] > 0 else -math.inf
        likelihood = n * (math.log(p) - spread_term) + (p - 1) * seen["logs"]
        comparison.append((kind, percent, n, likelihood, r["estimated"] / seen["total"]))
        if kind not in best or likelihood > best[kind][1]:
            best[kind] = (percent, likelihood)
    models = []
    for kind, (percent, _) in best.items():
        level, slopes = fits[kind, percent]
        coefs = {t: slopes[i] / scale[kind][i] for i, t in enumerate(varying)}
        coefs[0, 0] = level - sum(coefs[t] * shift[kind][i] for i, t in enumerate(varying))
        models += [(kind, *t, coefs[t], percent / 100) for t in terms[kind]]
    return [(*row, row[1] == best[row[0]][0]) for row in comparison], models
