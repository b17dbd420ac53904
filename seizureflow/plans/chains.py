"""Trade chains: countries that recur together on seizures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seizureflow.operators.facts import seizure_contributions
from seizureflow.plans.report import build_report
from seizureflow.scope import DEFAULT_SCOPE, TRADE, Scope
from seizureflow.session import work_dir
from seizureflow.sources.tables import SeizureTables

CHAINS = "countries ARRAY<INT>, sz BIGINT, wt DOUBLE, lift DOUBLE"


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _grown(rows: DataFrame) -> DataFrame:
    """Every set longer by each country that may follow; rows that then agree become one."""
    return rows.select("countries", "later", "sz", "wt", F.posexplode("later").alias("_at", "_next")).groupBy(
        F.concat("countries", F.array("_next")).alias("countries"),
        F.slice("later", F.col("_at") + 2, F.size("later")).alias("later")).agg(F.sum("sz").alias("sz"), F.sum("wt").alias("wt"))


def recurring_routes(tables: SeizureTables, min_share: float = 0.0005, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Sets of two or more countries that at least ``min_share`` of all eligible seizures name together.

    A seizure's countries are its discoverer and its route, destination
    included. lift compares how often the set occurs with how often it would
    if its countries came up independently.

    Sets grow by one country at a time, in ascending order, and only from
    sets that are frequent themselves. Each row stands for all seizures that
    name its set and the same later countries, so the search reads distinct
    country lists, not seizures, and gets counts and weights together.
    """
    spark = tables.seizures.sparkSession
    run = build_report(tables, scope, TRADE)
    seizures = F.lit(float(run.eligible.count()))
    lists = (seizure_contributions(run.pairs, TRADE).groupBy("seizure_id").agg(
        F.array_sort(F.collect_set("country_id")).alias("later"), F.first("wt").alias("wt"))
        .groupBy("later").agg(F.count(F.lit(1)).alias("sz"), F.sum("wt").alias("wt")))
    rows = _stored(lists.select(F.array().cast("array<int>").alias("countries"), "later", "sz", "wt"), "country-lists")
    levels = []
    while True:
        rows = _stored(_grown(rows), "country-sets")
        sets = _stored(rows.groupBy("countries").agg(F.sum("sz").alias("sz"), F.sum("wt").alias("wt"))
                       .filter(F.col("sz") / seizures >= F.lit(min_share)), "recurring-sets")
        if sets.isEmpty():
            break
        levels.append(sets)
        rows = rows.filter(F.size("later") > 0).join(sets.select("countries"), "countries", "left_semi")
    if len(levels) < 2:
        return spark.createDataFrame([], CHAINS)
    alone = levels[0].select(F.col("countries")[0].alias("country_id"), (F.col("sz") / seizures).alias("share"))
    found = reduce(DataFrame.unionAll, levels[1:])
    by_chance = (found.select("countries", F.explode("countries").alias("country_id")).join(alone, "country_id")
                 .groupBy("countries").agg(F.product("share").alias("by_chance")))
    return found.join(by_chance, "countries").select(
        "countries", "sz", "wt", (F.col("sz") / seizures / F.col("by_chance")).alias("lift"))
