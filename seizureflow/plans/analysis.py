"""Analyses built on the report: mode comparison, past states, size quantiles,
weight-model refits and country profiles.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seizureflow.operators import adjust, facts, inout
from seizureflow.operators.quantities import KINDS, model_terms
from seizureflow.plans.report import build_report
from seizureflow.scope import DEFAULT_SCOPE, LE, TRADE, Scope
from seizureflow.sources.tables import SeizureTables

# Moment used by the point-in-time report when none is given.
DEFAULT_AS_OF = "2015-01-01 00:00:00"

# Accuracy of the quantile sketch: the rank error is at most n / accuracy, here 0.1 % of a
# cell, well inside the 1 % that sizing cutoffs needs; a larger value only makes every
# partial sketch (one per country, year and task) bigger.
QUANTILE_ACCURACY = 1_000


def mode_comparison(tables: SeizureTables, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Adjusted out totals of both accounting modes side by side, on the trade grid.

    Both modes are read from one set of seizure-and-country facts and summed
    in one country-year aggregation. Cells are matched on country id and
    year; the law-enforcement columns are NULL for a country outside its
    grid (the trade grid holds every country of the law-enforcement one).
    """
    run = build_report(tables, scope, TRADE)
    cells = facts.country_year_cells(facts.both_modes_contributions(run.pairs))
    grid = inout.country_year_grid(cells, inout.year_set(run.eligible), tables.countries)
    in_le_grid = F.max(F.col("le_presence") > 0).over(Window.partitionBy("country_id"))
    adjusted = {}
    for mode in ("le", "trade"):
        total_reduce, total_sz = adjust.reduce_totals(f"{mode}_{{}}_0")
        adjusted[f"{mode}_sz_out"] = F.col(f"{mode}_sz_out") - total_sz
        adjusted[f"{mode}_wt_out"] = F.col(f"{mode}_wt_out") - total_reduce
    return grid.select(
        "country_id", "year",
        F.when(in_le_grid, adjusted["le_sz_out"]).cast("bigint").alias("le_sz_out"),
        F.when(in_le_grid, adjusted["le_wt_out"]).alias("le_wt_out"),
        adjusted["trade_sz_out"].cast("bigint").alias("trade_sz_out"),
        adjusted["trade_wt_out"].alias("trade_wt_out"))


def asof_report(tables: SeizureTables, as_of: str, scope: Scope = DEFAULT_SCOPE,
                size_min: float = 0.0) -> DataFrame:
    """The law-enforcement report from the seizure records entered by ``as_of``.

    Link rows of later seizures drop out because every stage joins links to
    the eligible seizures; countries, the model and exemptions are used whole.
    """
    cutoff = F.lit(as_of).cast("timestamp_ntz")
    known = tables.replace(seizures=tables.seizures.filter(F.col("recorded_at") <= cutoff))
    return build_report(known, scope, LE, size_min).report.orderBy("id")


def approx_size_quantiles(quantities: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of seizure RIE per discovering country and year.

    The quantile sketches are merged from partial aggregates, so a country
    with a large share of all seizures is summarised map-side first.
    """
    return (quantities.filter(F.col("discovered_country_id").isNotNull())
            .groupBy(F.col("discovered_country_id").alias("country_id"),
                     F.col("seizure_year").alias("year"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("rie", 0.5, accuracy).alias("p50"),
                 F.percentile_approx("rie", 0.9, accuracy).alias("p90")))


def recording_lag(eligible: DataFrame) -> DataFrame:
    """How long after the seizure year eligible seizures were recorded, per seizure year.

    Records keep arriving for years after a seizure, so the latest years
    of a report are incomplete. For each seizure year and lag (year of
    recorded_at minus seizure year; negative for a mistyped future year),
    n and rie are the count and RIE of the seizures recorded with that lag,
    and share_recorded is the fraction of that year's seizures recorded
    with this lag or less. The running sum is a window over the already
    aggregated rows of one seizure year, a few dozen at most.
    """
    lag = (F.year(F.col("recorded_at")) - F.col("seizure_year")).alias("lag_years")
    cells = (eligible.groupBy("seizure_year", lag)
             .agg(F.count(F.lit(1)).alias("n"), F.sum("rie").alias("rie")))
    by_year = Window.partitionBy("seizure_year")
    running = by_year.orderBy("lag_years").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cells.select(
        "seizure_year", "lag_years", "n", "rie",
        (F.sum("n").over(running) / F.sum("n").over(by_year)).alias("share_recorded"))


def _term(x, y, x_power: int, year_power: int):
    return F.pow(x, F.lit(float(x_power))) * F.pow(y, F.lit(float(year_power)))


def weight_model_fit(seizures: DataFrame, weight_model: DataFrame,
                     scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Least-squares refit of each kind's weight-model coefficients.

    Training rows: in-scope seizures with the kind's pieces known and a
    positive recorded weight. Target: weight^lambda; terms as in the model.
    Both kinds share two aggregation passes over the seizures: every term
    and target column is NULL outside its kind's training rows, so each
    aggregate sees only its own kind. The first pass takes counts and means,
    the second the centred cross-product sums (which keeps the system well
    conditioned); only the small k x k systems are solved on the driver.
    """
    from seizureflow.functions.columns import in_scope

    spark = SparkSession.getActiveSession()
    models = model_terms(weight_model)
    kinds = [k for k in KINDS if models[k].terms and models[k].power_lambda]
    terms = {k: [(xp, yp) for xp, yp, _ in models[k].terms] for k in kinds}
    names = {k: [f"{k}_t{i}" for i in range(len(terms[k]))] for k in kinds}
    cols = []
    for kind in kinds:
        pieces, weight = F.col(f"{kind}_pieces"), F.col(f"{kind}_weight")
        train = pieces.isNotNull() & (weight > 0) & ~F.isnan(weight)
        x = F.log(pieces.cast("double") + F.lit(1.0))
        yr = F.col("seizure_year").cast("double")
        cols += [F.when(train, _term(x, yr, xp, yp)).alias(n) for (xp, yp), n in zip(terms[kind], names[kind])]
        cols.append(F.when(train, F.pow(weight, F.lit(models[kind].power_lambda))).alias(f"{kind}_y"))
    frame = seizures.filter(in_scope(scope)).select(*cols) if cols else None
    stats = (frame.agg(*[F.count(f"{k}_y").alias(f"{k}_n") for k in kinds],
                       *[F.avg(c).alias(c) for k in kinds for c in names[k] + [f"{k}_y"]]).first()
             if frame is not None else None)

    def centred(kind: str) -> tuple[list[int], list[int], bool]:
        intercept = [i for i, t in enumerate(terms[kind]) if t == (0, 0)]
        return intercept, [i for i in range(len(terms[kind])) if i not in intercept], bool(intercept)

    sums = []
    for kind in kinds:
        if not stats[f"{kind}_n"]:
            continue
        intercept, varying, centre = centred(kind)

        def dev(c: str):
            return F.col(c) - F.lit(stats[c]) if centre else F.col(c)

        target = f"{kind}_y"
        for a in varying:
            for b in varying:
                if b >= a:
                    sums.append(F.sum(dev(names[kind][a]) * dev(names[kind][b])).alias(f"{kind}_xx_{a}_{b}"))
            sums.append(F.sum(dev(names[kind][a]) * dev(target)).alias(f"{kind}_xy_{a}"))
    products = frame.agg(*sums).first() if sums else None

    out_rows = []
    for kind in kinds:
        coefs = [float("nan")] * len(terms[kind])
        if stats[f"{kind}_n"]:
            intercept, varying, centre = centred(kind)
            k = len(varying)
            xtx, xty = np.zeros((k, k)), np.zeros(k)
            for i, a in enumerate(varying):
                xty[i] = products[f"{kind}_xy_{a}"]
                for j, b in enumerate(varying):
                    xtx[i, j] = products[f"{kind}_xx_{min(a, b)}_{max(a, b)}"]
            beta = np.linalg.lstsq(xtx, xty, rcond=None)[0] if k else np.zeros(0)
            for i, a in enumerate(varying):
                coefs[a] = float(beta[i])
            if centre:
                coefs[intercept[0]] = float(stats[f"{kind}_y"] - sum(
                    beta[i] * stats[names[kind][a]] for i, a in enumerate(varying)))
        for (xp, yp), coef in zip(terms[kind], coefs):
            out_rows.append((kind, xp, yp, coef, models[kind].power_lambda))
    schema = T.StructType([T.StructField("kind", T.StringType()),
                           T.StructField("x_power", T.IntegerType()),
                           T.StructField("year_power", T.IntegerType()),
                           T.StructField("coef", T.DoubleType()),
                           T.StructField("power_lambda", T.DoubleType())])
    return spark.createDataFrame(out_rows, schema)


def _signed_log(col):
    return F.signum(col) * F.log1p(F.abs(col))


def country_clusters(report: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group countries by their in/out profile over all report years with k-means.

    ``report`` is a report that keeps its country_id, as countries may share
    a code. Features per country: signed log totals of seizures and RIE made and
    implicating, and the share of RIE it seized itself. The model is fitted
    with Spark ML on the per-country profiles.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    profile = (report.groupBy("country_id", "ctry")
               .agg(F.count(F.lit(1)).alias("n_years"),
                    F.sum("sz_in").alias("sz_in"), F.sum("sz_out").alias("sz_out"),
                    F.sum("wt_in").alias("wt_in"), F.sum("wt_out").alias("wt_out")))
    total = F.abs(F.col("wt_in")) + F.abs(F.col("wt_out"))
    feats = profile.select(
        "*",
        _signed_log(F.col("sz_in")).alias("f_sz_in"), _signed_log(F.col("sz_out")).alias("f_sz_out"),
        _signed_log(F.col("wt_in")).alias("f_wt_in"), _signed_log(F.col("wt_out")).alias("f_wt_out"),
        F.when(total > 0, F.col("wt_in") / total).otherwise(F.lit(0.0)).alias("f_share"))
    cols = ["f_sz_in", "f_sz_out", "f_wt_in", "f_wt_out", "f_share"]
    vec = VectorAssembler(inputCols=cols, outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True,
                            withStd=True).fit(vec).transform(vec)
    n = scaled.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="_features",
                   predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(
        "ctry", "n_years", "sz_in", "sz_out", "wt_in", "wt_out",
        F.col("f_share").alias("wt_share"), F.col("cluster").cast("int").alias("cluster"))

