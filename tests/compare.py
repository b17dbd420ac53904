"""Comparison of a Spark result with the same query run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

VIEWS = ("seizures", "weight_model", "countries", "general_origins", "raw_origins",
         "worked_origins", "export_countries", "transit_countries", "transit_exemptions", "exemption_proposals",
         "seizure_changes")


def duckdb_rows(location: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        path = os.path.join(location, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _key(value):
    if value is None:
        return (0, "")
    if isinstance(value, bool):
        return (1, str(value))
    if isinstance(value, (int, float)):
        v = float(value)
        if math.isnan(v):
            return (3, "nan")
        if math.isinf(v):
            return (4, str(v))
        return (2, round(v, 4) + 0.0)
    return (5, str(value))


def normalise(rows):
    return sorted(tuple(_key(v) for v in r) for r in rows)


def same_value(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def diff_rows(spark_rows, duck_rows, tol=1e-6, limit=5):
    """Differences between two row multisets, matched after sorting; empty if equal."""
    problems = []
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row count {len(spark_rows)} != {len(duck_rows)}")
    a = sorted(spark_rows, key=lambda r: tuple(_key(v) for v in r))
    b = sorted(duck_rows, key=lambda r: tuple(_key(v) for v in r))
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(same_value(x, y, tol) for x, y in zip(ra, rb)):
            problems.append(f"{ra} != {rb}")
            if len(problems) >= limit:
                break
    return problems


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_rows_equal(actual, expected, tol=1e-6):
    """Compare two lists of tuples in order, doubles with a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert close(x, y, tol), f"row {i} col {j}: {x!r} != {y!r}\n{a}\n{e}"
