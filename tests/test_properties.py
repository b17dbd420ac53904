"""Random small tables: the reports equal the reference SQL whatever the rows look like.

Every table here is made up by the test: seizures with missing, zero,
negative and NaN values, unknown countries, repeated link rows, NULL and
repeated shares, exemptions and transits with and without an opportunity.
"""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from compare import diff_rows, duckdb_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import hand_fixture as fx
from seizureflow import jobs
from seizureflow.reference_sql import (LE_REPORT_SQL, MODE_COMPARISON_SQL, THRESHOLD_REPORT_SQL,
                                      TRADE_REPORT_SQL)

COUNTRY_IDS = [1, 2, 3, 4, 5]
COUNTRIES = [(1, "KE", "Kenya"), (2, "TZ", "Tanzania"), (3, None, "Namibia"), (4, "CN", "China"),
             (5, "VN", "Viet Nam ")]

SCHEMAS = {
    "seizures": pa.schema([("id", pa.int64()), ("status_id", pa.int32()), ("seizure_year", pa.int32()),
                           ("discovered_country_id", pa.int32()), ("destination_country_id", pa.int32()),
                           ("raw_pieces", pa.int32()), ("raw_weight", pa.float64()),
                           ("worked_pieces", pa.int32()), ("worked_weight", pa.float64()),
                           ("recorded_at", pa.timestamp("us")), ("notes", pa.string())]),
    "raw_origins": pa.schema([("id", pa.int64()), ("seizure_id", pa.int64()), ("country_id", pa.int32()),
                              ("proportion", pa.float64())]),
    "general_origins": pa.schema([("seizure_id", pa.int64()), ("country_id", pa.int32())]),
    "transit_countries": pa.schema([("seizure_id", pa.int64()), ("country_id", pa.int32()),
                                    ("seizure_opportunity", pa.bool_())]),
    "transit_exemptions": pa.schema([("seizure_id", pa.int64())]),
    "countries": pa.schema([("id", pa.int32()), ("code", pa.string()), ("name", pa.string())]),
    "weight_model": pa.schema([("kind", pa.string()), ("x_power", pa.int32()), ("year_power", pa.int32()),
                               ("coef", pa.float64()), ("power_lambda", pa.float64())]),
}
SCHEMAS["worked_origins"] = SCHEMAS["raw_origins"]
SCHEMAS["export_countries"] = SCHEMAS["general_origins"]
# The reference SQL's views need these two; the reports don't read them, so they stay empty.
SCHEMAS["exemption_proposals"] = SCHEMAS["transit_exemptions"]
SCHEMAS["seizure_changes"] = pa.schema([
    ("seizure_id", pa.int64()), ("revision", pa.int32()), ("withdrawn", pa.bool_()), ("revised_at", pa.timestamp("us")),
    *[SCHEMAS["seizures"].field(i) for i in range(1, 9)]])

country = st.sampled_from(COUNTRY_IDS + [999])
maybe_country = st.one_of(st.none(), country)
weight = st.sampled_from([None, 0.0, 10.0, 100.0, 250.0, -5.0, math.nan])
pieces = st.sampled_from([None, 0, 1, 5])
share = st.sampled_from([None, 10.0, 25.0, 50.0, 60.0, 100.0])


@st.composite
def tables(draw):
    n = draw(st.integers(1, 12))
    ids = st.integers(1, n)
    seizures = [(i, draw(st.sampled_from([None, 2, 3, 4])), draw(st.sampled_from([None, 2010, 2011, 2012])),
                 draw(maybe_country), draw(maybe_country), draw(pieces), draw(weight), draw(pieces),
                 draw(weight), dt.datetime(2013, 1, 1) + dt.timedelta(days=i), None)
                for i in range(1, n + 1)]
    pairs = st.lists(st.tuples(ids, country), max_size=12)
    raw = draw(st.lists(st.tuples(ids, country, share), max_size=14))
    worked = draw(st.lists(st.tuples(ids, country, share), max_size=14))
    return {
        "seizures": seizures,
        "raw_origins": [(k + 1, s, c, p) for k, (s, c, p) in enumerate(raw)],
        "worked_origins": [(1000 + k, s, c, p) for k, (s, c, p) in enumerate(worked)],
        "general_origins": draw(pairs),
        "export_countries": draw(pairs),
        "transit_countries": draw(st.lists(st.tuples(ids, country, st.sampled_from([True, False, None])),
                                           max_size=12)),
        "transit_exemptions": [(s,) for s in sorted(draw(st.sets(ids, max_size=3)))],
        "countries": COUNTRIES,
        "weight_model": fx.WEIGHT_MODEL,
    }


def write(rows: dict[str, list]) -> str:
    folder = tempfile.mkdtemp(prefix="seizureflow-props-")
    for name, schema in SCHEMAS.items():
        columns = list(zip(*rows[name])) if rows.get(name) else [[] for _ in schema]
        table = pa.table({f.name: pa.array(list(col), type=f.type) for f, col in zip(schema, columns)},
                         schema=schema)
        # Without column statistics: DuckDB folds isnan() to false from min/max
        # statistics that leave NaN out, which would break the reference SQL.
        pq.write_table(table, f"{folder}/{name}.parquet", write_statistics=False)
    return folder


@settings(max_examples=8, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow,
                                 HealthCheck.data_too_large])
@given(rows=tables())
def test_reports_equal_reference_sql(spark, rows):
    folder = write(rows)
    for job, sql in ((jobs.le_report, LE_REPORT_SQL), (jobs.trade_report, TRADE_REPORT_SQL),
                     (jobs.threshold_report, THRESHOLD_REPORT_SQL),
                     (jobs.mode_comparison, MODE_COMPARISON_SQL)):
        df = job(spark, folder)
        cols, expected = duckdb_rows(folder, sql)
        assert df.columns == cols
        problems = diff_rows([tuple(r) for r in df.collect()], expected)
        assert not problems, (job.__name__, problems)
