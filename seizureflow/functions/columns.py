"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seizureflow.scope import Scope


def positive(col: Column) -> Column:
    """True only for a number above 0; NULL counts as false."""
    return F.coalesce(col > 0, F.lit(False))


def is_quantified(prefix: str = "") -> Column:
    """At least one positive piece count or weight (NaN already read as NULL)."""
    return (positive(F.col(f"{prefix}raw_pieces")) | positive(F.col(f"{prefix}raw_weight"))
            | positive(F.col(f"{prefix}worked_pieces")) | positive(F.col(f"{prefix}worked_weight")))


def in_scope(scope: Scope, year: str = "seizure_year", status: str = "status_id") -> Column:
    """Filter for the inclusive year range and minimum status.

    A NULL year or status makes the predicate NULL, which a filter treats
    as false, so such seizures are out of scope. The plain comparisons are
    pushed down to the Parquet reader, which skips row groups outside the
    scope by their statistics. Use it in filters only.
    """
    return (F.col(year) >= scope.year_from) & (F.col(year) <= scope.year_to) & (
        F.col(status) >= scope.status_min)


def not_nan(col: Column) -> Column:
    """NULL where the value is NaN."""
    return F.when(~F.isnan(col), col)


def zero_if_missing(col: Column) -> Column:
    """0 for NULL and NaN, the value otherwise."""
    return F.coalesce(F.nanvl(col, F.lit(None).cast("double")), F.lit(0.0))


def null_if_zero(col: Column) -> Column:
    return F.when(col != 0, col)


def differs(a: Column, b: Column) -> Column:
    """True unless both sides are equal; a NULL on either side never matches."""
    return ~a.eqNullSafe(b)


def ratio(num: Column, other: Column) -> Column:
    """num / (num + other): 0 if num is 0, infinite if the sum is 0, else the quotient.

    Written with `when` so that ANSI mode never raises on a zero divisor and
    no -0.0 appears.
    """
    total = num + other
    return (F.when(num == 0, F.lit(0.0))
            .when(total == 0, F.when(num > 0, F.lit(float("inf"))).otherwise(F.lit(float("-inf"))))
            .otherwise(num.cast("double") / total.cast("double")))


def report_code(code: Column, known: Column) -> Column:
    """Code as shown in reports: 'NA' for a NULL code, NULL for an unknown id."""
    return F.when(known, F.coalesce(code, F.lit("NA")))
