"""Seizure-and-country facts: the plan behind the in/out report and its audit.

Every fact the report needs about a country's part in a seizure (its roles,
how many origin rows of each kind name it, and the deductions its split
origins earn) depends only on that seizure's rows. So all rows keyed on a
seizure are stacked into one long table, meet the eligible seizures in a
single join keyed on the seizure id, and are then reduced by aggregations
and a window that are all clustered on the seizure id. Spark plans those
without another shuffle, because the join's output is already hash
partitioned by the seizure id. The last step is one partially aggregated
country-year sum that yields in, out and the six deduction sums at once.

The stacked rows are the five link tables, one "discoverer" and one
"destination" row per eligible seizure (so that a seizure without link rows
still counts for its discoverer, and a destination-only country still
appears in the grid) and one "exempt" row per exempt seizure. Transit rows
without an opportunity to seize are dropped at the scan. These facts hold
for both accounting modes, which differ only in how they are read.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seizureflow.functions import columns as C
from seizureflow.operators.adjust import SUM_COLUMNS, reduce_totals
from seizureflow.scope import DEFAULT_SCOPE, LE, TRADE, Scope, check_mode
from seizureflow.sources.tables import SeizureTables

SEIZURE_COLUMNS = ["seizure_year", "discovered_country_id", "destination_country_id",
                   "rie_raw", "rie_wkd", "rie"]
TOTAL_COLUMNS = ["sz_in", "sz_out", "wt_in", "wt_out"]

# Keyed rows that one task reduces. Over all its steps a row takes about a kilobyte of
# memory, but only some ten bytes of a shuffle, by which Spark would size the tasks.
TASK_ROWS = 250_000


def _rows(df: DataFrame, role: str, with_share: bool = False,
          country: Column | None = None) -> DataFrame:
    return df.select(
        "seizure_id",
        (F.col("country_id") if country is None else country).alias("country_id"),
        F.lit(role).alias("role"),
        (F.col("proportion") if with_share else F.lit(None).cast("double")).alias("proportion"))


def keyed_rows(tables: SeizureTables, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """All rows keyed on a seizure as (seizure_id, country_id, role, proportion), repeats kept."""
    seizures = tables.seizures.filter(C.in_scope(scope) & C.is_quantified()).select(
        F.col("id").alias("seizure_id"),
        F.explode(F.array(
            F.struct(F.col("discovered_country_id").alias("country_id"),
                     F.lit("discoverer").alias("role")),
            F.struct(F.col("destination_country_id").alias("country_id"),
                     F.lit("destination").alias("role")))).alias("_r"))
    parts = [
        seizures.filter(F.col("_r.country_id").isNotNull()).select(
            "seizure_id", "_r.country_id", "_r.role", F.lit(None).cast("double").alias("proportion")),
        _rows(tables.general_origins, "general"),
        _rows(tables.raw_origins, "raw", with_share=True),
        _rows(tables.worked_origins, "worked", with_share=True),
        _rows(tables.exports, "export"),
        _rows(tables.transits.filter(F.col("seizure_opportunity")), "transit"),
        _rows(tables.transit_exemptions, "exempt", country=F.lit(None).cast("int")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def count_keyed_rows(tables: SeizureTables) -> int:
    """At most how many rows `keyed_rows` gives; for stored tables this reads no column."""
    links = (tables.general_origins, tables.raw_origins, tables.worked_origins, tables.exports, tables.transits,
             tables.transit_exemptions)
    # A seizure has a discoverer and a destination.
    each = [tables.seizures.select(F.lit(2).alias("n")), *(df.select(F.lit(1).alias("n")) for df in links)]
    return reduce(DataFrame.unionAll, each).agg(F.sum("n")).first()[0] or 0


def by_seizure(keyed: DataFrame, rows: int | None = None) -> DataFrame:
    """Hash partition rows by seizure id, in tasks of about TASK_ROWS if there are many.

    Without ``rows``, their number, or with few of them, Spark sizes the tasks.
    """
    if rows is None or rows <= 4 * TASK_ROWS:
        return keyed.repartition("seizure_id")
    # With fewer partitions than the session's number, Spark would shuffle again for the join.
    least = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartition(max(least, math.ceil(rows / TASK_ROWS)), "seizure_id")


def _share_terms(kind: str, kind_rie: Column, size_min: float) -> tuple[Column, Column, Column]:
    """Condition, weight and count of a distinct split-origin row of one kind.

    A share whose own part is below size_min takes the kind's whole RIE and
    one seizure; any other takes (100 - p) * R / 100 and none. Kinds whose
    RIE is below size_min earn nothing.
    """
    p = F.col("proportion")
    split = (F.col("role") == kind) & (p < 100) & (kind_rie >= F.lit(size_min))
    small = kind_rie * p / F.lit(100.0) < F.lit(size_min)
    weight = F.when(small, kind_rie).otherwise((F.lit(100.0) - p) * kind_rie / F.lit(100.0))
    count = F.when(small, F.lit(1)).otherwise(F.lit(0))
    return split, weight, count


def pair_facts(eligible: DataFrame, tables: SeizureTables, size_mins: tuple[float, ...] = (0.0,),
               scope: Scope = DEFAULT_SCOPE, version: tuple[str, ...] = (), rows: int | None = None) -> DataFrame:
    """One row per (eligible seizure, country) with the country's roles and deduction candidates.

    Columns: the seizure's id, country_id, the seizure columns, role flags
    (is_discoverer, is_general, is_export, is_transit, is_destination, is_split),
    origin row counts n_raw and n_wkd, the seizure-wide flags has_raw,
    has_wkd and exempt, and for the i-th cutoff in ``size_mins`` the sums
    over the distinct split-origin rows of each kind: raw_red_i, raw_sz_i,
    raw_cnt_i, wkd_red_i, wkd_sz_i and wkd_cnt_i. Several cutoffs share one
    pass over the data. The facts do not depend on the accounting mode;
    `contributions` reads them for one mode or both.

    ``eligible`` and the seizures table may hold several versions of a
    seizure, told apart by the columns ``version``. Each version then has
    its own rows, from its own values and the seizure's link rows.

    ``rows`` is the number of keyed rows (`count_keyed_rows`), which keeps
    the memory of a task the same however large the tables are.
    """
    seizure_cols = eligible.select("seizure_id", *version, *SEIZURE_COLUMNS)
    # Hash partitioning the keyed rows by seizure id serves the join whether
    # Spark shuffles the seizures to match or broadcasts them, and lets the
    # aggregations and the window below run without another shuffle.
    keyed = by_seizure(keyed_rows(tables, scope), rows)
    # Repeated rows (same seizure, country, role and share) collapse before
    # the join and keep their number, which the mismatch multiplicity needs.
    distinct_rows = (keyed.groupBy("seizure_id", "country_id", "role", "proportion")
                     .agg(F.count(F.lit(1)).alias("n"))
                     .join(seizure_cols, "seizure_id"))
    role = F.col("role")
    if version:
        # These two roles come from the record itself, so another version's country doesn't count.
        for own in ("discoverer", "destination"):
            column = "discovered_country_id" if own == "discoverer" else "destination_country_id"
            distinct_rows = distinct_rows.filter((role != own) | F.col("country_id").eqNullSafe(F.col(column)))

    def has(name: str) -> Column:
        return F.max(role == name)

    sums = []
    for i, size_min in enumerate(size_mins):
        for kind, prefix, rie in (("raw", "raw", "rie_raw"), ("worked", "wkd", "rie_wkd")):
            split, weight, count = _share_terms(kind, F.col(rie), float(size_min))
            sums += [F.coalesce(F.sum(F.when(split, weight)), F.lit(0.0)).alias(f"{prefix}_red_{i}"),
                     F.coalesce(F.sum(F.when(split, count)), F.lit(0)).alias(f"{prefix}_sz_{i}"),
                     F.count(F.when(split, F.lit(1))).alias(f"{prefix}_cnt_{i}")]
    pairs = distinct_rows.groupBy("seizure_id", *version, "country_id").agg(
        # Seizure columns depend on the seizure alone, so any row's value will do.
        *[F.first(c).alias(c) for c in SEIZURE_COLUMNS],
        has("discoverer").alias("is_discoverer"), has("general").alias("is_general"),
        has("export").alias("is_export"), has("transit").alias("is_transit"),
        has("destination").alias("is_destination"), has("exempt").alias("_exempt"),
        F.max(role.isin("raw", "worked") & F.coalesce(F.col("proportion") < 100, F.lit(False))).alias("is_split"),
        F.coalesce(F.sum(F.when(role == "raw", F.col("n"))), F.lit(0)).alias("n_raw"),
        F.coalesce(F.sum(F.when(role == "worked", F.col("n"))), F.lit(0)).alias("n_wkd"),
        *sums)
    # Seizure-wide flags: a window over the seizure id, which the rows are
    # already partitioned by, so it needs a sort but no shuffle.
    seizure = Window.partitionBy("seizure_id", *version)
    return pairs.select(
        "*",
        F.max(F.col("n_raw") > 0).over(seizure).alias("has_raw"),
        F.max(F.col("n_wkd") > 0).over(seizure).alias("has_wkd"),
        F.max("_exempt").over(seizure).alias("exempt")).drop("_exempt")


def _in_columns() -> tuple[Column, list[Column]]:
    """Whether a pair is the seizure's known discoverer, and what it adds to in."""
    is_in = F.col("is_discoverer") & F.col("discovered_country_id").isNotNull()
    return is_in, [F.when(is_in, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("sz_in"),
                   F.when(is_in, F.col("rie")).otherwise(F.lit(0.0)).alias("wt_in")]


def _mode_columns(mode: str, n_cutoffs: int, prefix: str = "") -> tuple[Column, list[Column]]:
    """Whether a pair puts its country in the mode's grid, and what it adds to out and deductions.

    In law-enforcement mode a transit of an exempt seizure counts for
    nothing and the destination is off the route; in trade mode every
    transit with an opportunity counts and the destination is on the route
    and shielded from deductions. The destination puts its country in the
    grid in both modes.
    """
    check_mode(mode)
    country, disc = F.col("country_id"), F.col("discovered_country_id")
    not_disc = C.differs(country, disc)
    transit = F.col("is_transit") & ~F.col("exempt") if mode == LE else F.col("is_transit")
    linked = (F.col("is_general") | (F.col("n_raw") > 0) | (F.col("n_wkd") > 0)
              | F.col("is_export") | transit)
    present = (linked | F.col("is_destination")) & not_disc
    out = ((linked | F.col("is_destination")) if mode == TRADE else linked) & not_disc
    shielded = F.col("is_export") | transit
    if mode == TRADE:
        shielded = shielded | F.col("is_destination")
    exclusive = disc.isNotNull() & not_disc & ~shielded
    # Mismatch rows: origin rows of one kind from a country that none of the
    # seizure's origins of the other kind name, when there are such origins.
    m_raw = F.when(F.col("has_wkd") & (F.col("n_wkd") == 0), F.col("n_raw")).otherwise(F.lit(0))
    m_wkd = F.when(F.col("has_raw") & (F.col("n_raw") == 0), F.col("n_wkd")).otherwise(F.lit(0))
    mult_raw, mult_wkd = F.greatest(m_raw, F.lit(1)), F.greatest(m_wkd, F.lit(1))

    def taken(value: Column, dtype: str, name: str) -> Column:
        return F.when(exclusive, value).otherwise(F.lit(0)).cast(dtype).alias(prefix + name)

    cols = [F.when(out, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias(prefix + "sz_out"),
            F.when(out, F.col("rie")).otherwise(F.lit(0.0)).alias(prefix + "wt_out")]
    for i in range(n_cutoffs):
        cols += [
            taken(F.col(f"raw_red_{i}") * mult_raw, "double", f"raw_reduce_{i}"),
            taken(F.col(f"raw_sz_{i}") * mult_raw, "bigint", f"raw_sz_reduce_{i}"),
            taken(F.col(f"wkd_red_{i}") * mult_wkd, "double", f"wkd_reduce_{i}"),
            taken(F.col(f"wkd_sz_{i}") * mult_wkd, "bigint", f"wkd_sz_reduce_{i}"),
            taken(F.col("rie_wkd") * m_raw * F.col(f"raw_cnt_{i}"), "double", f"wkd_double_{i}"),
            taken(F.col("rie_raw") * m_wkd * F.col(f"wkd_cnt_{i}"), "double", f"raw_double_{i}")]
    return present, cols


def contributions(pairs: DataFrame, mode: str = LE, n_cutoffs: int = 1, carry: tuple[str, ...] = ()) -> DataFrame:
    """What each (seizure, country) pair adds to its country's cell in the seizure's year.

    A pair on the route adds the seizure once to out; the discoverer adds
    it to in; an exclusive split origin adds its deductions, each taken as
    often as the seizure lists mismatched origin rows for it. Pairs that
    add nothing but presence (a destination in law-enforcement mode) keep
    a zero row so that their country is part of the grid. ``carry`` names
    further columns of ``pairs`` to keep.
    """
    is_in, in_cols = _in_columns()
    present, cols = _mode_columns(mode, n_cutoffs)
    return pairs.filter(present | is_in).select(
        "country_id", F.col("seizure_year").alias("year"), *carry, *in_cols, *cols)


def seizure_contributions(pairs: DataFrame, mode: str = LE, carry: tuple[str, ...] = ()) -> DataFrame:
    """What each seizure adds to each country's in or out, and what its split origins take back.

    The same rows as `contributions`, one per (seizure, country) that counts,
    before they are summed by country and year: side is 'in' for the
    discoverer and 'out' for a country on the route. ``carry`` names further
    columns of ``pairs`` to keep.
    """
    _, in_cols = _in_columns()
    _, out_cols = _mode_columns(mode, 1)
    weight, count = reduce_totals("{}_0")
    rows = pairs.select("seizure_id", "country_id", F.col("seizure_year").alias("year"), *carry, *in_cols, *out_cols)
    is_in = F.col("sz_in") > 0
    return rows.filter(is_in | (F.col("sz_out") > 0)).select(
        "seizure_id", "country_id", "year", *carry,
        F.when(is_in, "in").otherwise("out").alias("side"),
        (F.col("sz_in") + F.col("sz_out")).alias("sz"), (F.col("wt_in") + F.col("wt_out")).alias("wt"),
        count.cast("bigint").alias("sz_deducted"), weight.alias("wt_deducted"))


def adjusted_out_by_mode(pairs: DataFrame) -> DataFrame:
    """What each seizure adds to each country's out after deductions, under both modes side by side."""
    rows = pairs.select("seizure_id", "country_id", *_mode_columns(LE, 1, "le_")[1], *_mode_columns(TRADE, 1, "trade_")[1])
    cols = []
    for mode in (LE, TRADE):
        weight, count = reduce_totals(f"{mode}_{{}}_0")
        cols += [(F.col(f"{mode}_sz_out") - count).cast("bigint").alias(f"{mode}_sz_out"),
                 (F.col(f"{mode}_wt_out") - weight).alias(f"{mode}_wt_out")]
    return rows.select("seizure_id", "country_id", *cols)


def both_modes_contributions(pairs: DataFrame) -> DataFrame:
    """Contributions of each pair under both accounting modes, side by side, in one pass.

    Columns: country_id, year, sz_in, wt_in, le_presence (1 where the pair
    puts its country in the law-enforcement grid), then sz_out, wt_out and
    the six deduction sums of cutoff 0 prefixed ``le_`` and ``trade_``.
    Every pair in the law-enforcement grid is in the trade grid too, so the
    rows are those of the trade grid.
    """
    is_in, in_cols = _in_columns()
    le_present, le_cols = _mode_columns(LE, 1, "le_")
    trade_present, trade_cols = _mode_columns(TRADE, 1, "trade_")
    return pairs.filter(trade_present | is_in).select(
        "country_id", F.col("seizure_year").alias("year"), *in_cols,
        F.when(le_present | is_in, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("le_presence"),
        *le_cols, *trade_cols)


def country_year_cells(contrib: DataFrame) -> DataFrame:
    """In, out and every deduction sum per (country_id, year) present.

    Partial aggregation sums each task's rows before the shuffle, so a
    country involved in a large share of all seizures sends one row per
    task and year rather than one per seizure.
    """
    values = [c for c in contrib.columns if c not in ("country_id", "year")]
    return contrib.groupBy("country_id", "year").agg(*[F.sum(c).alias(c) for c in values])


def cutoff_columns(i: int) -> list[Column]:
    """The six deduction sums of the i-th cutoff under their plain names."""
    return [F.col(f"{c}_{i}").alias(c) for c in SUM_COLUMNS]
