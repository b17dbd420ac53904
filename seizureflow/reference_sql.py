"""Reference SQL (DuckDB dialect) that states what each job returns.

Each constant computes one job's result directly from the input tables,
registered as views under their file names (seizures, weight_model,
countries, general_origins, raw_origins, worked_origins, export_countries,
transit_countries, transit_exemptions, exemption_proposals, seizure_changes). The SQL is deliberately naive: it
follows the definitions row by row, with no attention to cost, so that
tests can compare the Spark jobs against an independent statement of the
same rules.
"""

from __future__ import annotations

from seizureflow.scope import DEFAULT_SCOPE, LE, TRADE, Scope

YF, YT, SM = DEFAULT_SCOPE.year_from, DEFAULT_SCOPE.year_to, DEFAULT_SCOPE.status_min


def _ctes(mode: str = LE, size_min: float = 0.0, scope: Scope = DEFAULT_SCOPE,
          seizure_filter: str = "TRUE", seizures: str = "seizures") -> str:
    yf, yt, sm = scope.year_from, scope.year_to, scope.status_min
    exempt = ("AND NOT EXISTS (SELECT 1 FROM transit_exemptions x WHERE x.seizure_id = t.seizure_id)"
              if mode == LE else "")
    implicated_filter = "WHERE role <> 'destination'" if mode == LE else ""
    dest_shield = "AND t.country_id IS DISTINCT FROM t.dest" if mode == TRADE else ""
    return f"""
s AS (
  SELECT id, status_id, seizure_year, discovered_country_id AS disc, destination_country_id AS dest,
         raw_pieces, CASE WHEN isnan(raw_weight) THEN NULL ELSE raw_weight END AS raw_weight,
         worked_pieces, CASE WHEN isnan(worked_weight) THEN NULL ELSE worked_weight END AS worked_weight,
         recorded_at
  FROM {seizures} WHERE {seizure_filter}),
wm AS (SELECT DISTINCT kind, x_power, year_power, coef, power_lambda FROM weight_model),
elig AS (
  SELECT * FROM s
  WHERE seizure_year BETWEEN {yf} AND {yt} AND status_id >= {sm}
    AND (raw_pieces > 0 OR raw_weight > 0 OR worked_pieces > 0 OR worked_weight > 0)),
est AS (
  SELECT e.id, m.kind,
         pow(sum(m.coef * pow(ln((CASE WHEN m.kind = 'raw' THEN e.raw_pieces ELSE e.worked_pieces END) + 1.0),
                              m.x_power) * pow(CAST(e.seizure_year AS DOUBLE), m.year_power)),
             1.0 / max(m.power_lambda)) AS w
  FROM elig e JOIN wm m ON TRUE
  GROUP BY e.id, m.kind),
q0 AS (
  SELECT e.id AS seizure_id, e.seizure_year, e.disc, e.dest, e.raw_pieces, e.worked_pieces,
         CASE WHEN e.raw_weight IS NOT NULL THEN e.raw_weight
              WHEN e.raw_pieces IS NOT NULL THEN coalesce(CASE WHEN isnan(er.w) THEN 0 ELSE er.w END, 0) END AS rw,
         CASE WHEN e.worked_weight IS NOT NULL THEN e.worked_weight
              WHEN e.worked_pieces IS NOT NULL THEN coalesce(CASE WHEN isnan(ew.w) THEN 0 ELSE ew.w END, 0) END AS ww
  FROM elig e
  LEFT JOIN est er ON er.id = e.id AND er.kind = 'raw'
  LEFT JOIN est ew ON ew.id = e.id AND ew.kind = 'worked'),
quant AS (
  SELECT seizure_id, seizure_year, disc, dest, raw_pieces, nullif(rw, 0) AS raw_weight,
         worked_pieces, nullif(ww, 0) AS worked_weight,
         coalesce(rw, 0) AS rie_raw, coalesce(ww, 0) / CAST(0.7 AS DOUBLE) AS rie_wkd,
         coalesce(rw, 0) + coalesce(ww, 0) / CAST(0.7 AS DOUBLE) AS rie
  FROM q0),
ct AS (
  SELECT t.seizure_id, t.country_id FROM transit_countries t
  WHERE t.seizure_opportunity {exempt}),
links AS (
  SELECT seizure_id, 'general' AS role, country_id FROM general_origins
  UNION ALL SELECT seizure_id, 'raw', country_id FROM raw_origins
  UNION ALL SELECT seizure_id, 'worked', country_id FROM worked_origins
  UNION ALL SELECT seizure_id, 'export', country_id FROM export_countries
  UNION ALL SELECT seizure_id, 'transit', country_id FROM ct),
route AS (
  SELECT l.seizure_id, l.role, l.country_id, q.seizure_year, q.rie
  FROM links l JOIN quant q USING (seizure_id) WHERE l.country_id IS DISTINCT FROM q.disc
  UNION
  SELECT seizure_id, 'destination', dest, seizure_year, rie FROM quant
  WHERE dest IS NOT NULL AND dest IS DISTINCT FROM disc),
implicated AS (SELECT DISTINCT seizure_id, country_id, seizure_year, rie FROM route {implicated_filter}),
tin AS (
  SELECT disc AS country_id, seizure_year AS year, count(*) AS sz_in, sum(rie) AS wt_in
  FROM quant WHERE disc IS NOT NULL GROUP BY 1, 2),
tout AS (
  SELECT country_id, seizure_year AS year, count(*) AS sz_out, sum(rie) AS wt_out
  FROM implicated GROUP BY 1, 2),
universe AS (
  SELECT DISTINCT u.country_id,
         CASE WHEN c.id IS NULL THEN NULL ELSE coalesce(c.code, 'NA') END AS code
  FROM (SELECT disc AS country_id FROM quant WHERE disc IS NOT NULL
        UNION SELECT country_id FROM route) u
  LEFT JOIN countries c ON c.id = u.country_id),
years AS (SELECT DISTINCT seizure_year AS year FROM quant),
grid AS (
  SELECT CAST(row_number() OVER (ORDER BY y.year, u.country_id) AS INTEGER) AS id,
         u.country_id, y.year, u.code,
         CAST(coalesce(i.sz_in, 0) AS BIGINT) AS sz_in, CAST(coalesce(o.sz_out, 0) AS BIGINT) AS sz_out,
         CAST(coalesce(i.wt_in, 0) AS DOUBLE) AS wt_in, CAST(coalesce(o.wt_out, 0) AS DOUBLE) AS wt_out
  FROM universe u CROSS JOIN years y
  LEFT JOIN tin i ON i.country_id = u.country_id AND i.year = y.year
  LEFT JOIN tout o ON o.country_id = u.country_id AND o.year = y.year),
olong AS (
  SELECT id AS origin_id, 'raw' AS kind, seizure_id, country_id,
         CASE WHEN isnan(proportion) THEN NULL ELSE proportion END AS proportion FROM raw_origins
  UNION ALL
  SELECT id, 'worked', seizure_id, country_id,
         CASE WHEN isnan(proportion) THEN NULL ELSE proportion END FROM worked_origins),
shares AS (
  SELECT o.origin_id, o.kind, o.seizure_id, o.country_id, o.proportion, q.seizure_year, q.disc, q.dest,
         q.rie_raw, q.rie_wkd, q.rie,
         CASE WHEN o.kind = 'raw' THEN q.rie_raw ELSE q.rie_wkd END AS kind_rie,
         (CASE WHEN o.kind = 'raw' THEN q.rie_raw ELSE q.rie_wkd END) * o.proportion / 100.0 AS share_rie
  FROM olong o JOIN quant q USING (seizure_id) WHERE o.proportion < 100),
thr AS (SELECT *, share_rie < {float(size_min)} AS small FROM shares WHERE kind_rie >= {float(size_min)}),
shield AS (SELECT seizure_id, country_id FROM export_countries UNION ALL SELECT seizure_id, country_id FROM ct),
excl AS (
  SELECT t.* FROM thr t
  WHERE t.disc IS NOT NULL AND t.country_id <> t.disc {dest_shield}
    AND NOT EXISTS (SELECT 1 FROM shield h WHERE h.seizure_id = t.seizure_id AND h.country_id = t.country_id)),
ded AS (
  SELECT DISTINCT seizure_id, kind, country_id, proportion, seizure_year,
         CASE WHEN small THEN kind_rie ELSE (100.0 - proportion) * kind_rie / 100.0 END AS reduce,
         CAST(CASE WHEN small THEN 1 ELSE 0 END AS INTEGER) AS sz_reduce
  FROM excl),
recs AS (
  SELECT o.origin_id, o.kind, o.seizure_id, o.country_id, o.proportion, x.seizure_year, x.status_id
  FROM olong o JOIN s x ON x.id = o.seizure_id
  WHERE x.seizure_year BETWEEN {yf} AND {yt} AND x.status_id >= {sm}),
dual AS (
  SELECT * FROM recs r
  WHERE EXISTS (SELECT 1 FROM recs a WHERE a.seizure_id = r.seizure_id AND a.kind = 'raw')
    AND EXISTS (SELECT 1 FROM recs b WHERE b.seizure_id = r.seizure_id AND b.kind = 'worked')),
mism AS (
  SELECT d.seizure_id, d.kind, d.country_id,
         CASE WHEN d.kind = 'raw' THEN q.rie_wkd ELSE q.rie_raw END AS other_rie
  FROM dual d LEFT JOIN quant q USING (seizure_id)
  WHERE NOT EXISTS (SELECT 1 FROM dual z WHERE z.seizure_id = d.seizure_id AND z.kind <> d.kind
                    AND z.country_id = d.country_id)),
crossk AS (
  SELECT d.seizure_id, d.kind, d.country_id, d.proportion, d.seizure_year, d.reduce, d.sz_reduce,
         coalesce(m.other_rie, 0) AS dbl
  FROM ded d LEFT JOIN mism m USING (seizure_id, kind, country_id)),
dtot AS (
  SELECT country_id, seizure_year AS year,
         sum(CASE WHEN kind = 'raw' THEN reduce ELSE 0 END) AS raw_reduce,
         CAST(sum(CASE WHEN kind = 'raw' THEN sz_reduce ELSE 0 END) AS BIGINT) AS raw_sz_reduce,
         sum(CASE WHEN kind = 'worked' THEN reduce ELSE 0 END) AS wkd_reduce,
         CAST(sum(CASE WHEN kind = 'worked' THEN sz_reduce ELSE 0 END) AS BIGINT) AS wkd_sz_reduce,
         sum(CASE WHEN kind = 'raw' THEN dbl ELSE 0 END) AS wkd_double,
         sum(CASE WHEN kind = 'worked' THEN dbl ELSE 0 END) AS raw_double
  FROM crossk GROUP BY 1, 2),
audit0 AS (
  SELECT g.id, g.country_id, lower(g.code) AS ctry, g.year, g.sz_in, g.sz_out, g.wt_in, g.wt_out,
         CAST(coalesce(d.raw_reduce, 0) AS DOUBLE) AS raw_reduce,
         CAST(coalesce(d.raw_sz_reduce, 0) AS BIGINT) AS raw_sz_reduce,
         CAST(coalesce(d.wkd_reduce, 0) AS DOUBLE) AS wkd_reduce,
         CAST(coalesce(d.wkd_sz_reduce, 0) AS BIGINT) AS wkd_sz_reduce,
         CAST(coalesce(d.wkd_double, 0) AS DOUBLE) AS wkd_double,
         CAST(coalesce(d.raw_double, 0) AS DOUBLE) AS raw_double
  FROM grid g LEFT JOIN dtot d ON d.country_id = g.country_id AND d.year = g.year),
audit AS (
  SELECT *, raw_reduce + wkd_reduce + wkd_double + raw_double AS total_reduce,
         raw_sz_reduce + wkd_sz_reduce AS total_sz_reduce,
         wt_out - (raw_reduce + wkd_reduce + wkd_double + raw_double) AS wt_out_adj,
         sz_out - (raw_sz_reduce + wkd_sz_reduce) AS sz_out_adj
  FROM audit0),
report AS (
  SELECT id, country_id, ctry, year, sz_in, sz_out_adj AS sz_out, wt_in, wt_out_adj AS wt_out,
         {_ratio('sz_in', 'sz_out_adj')} AS sz_flow,
         {_ratio('wt_in', 'wt_out_adj')} AS wt_flow
  FROM audit)"""


def _ratio(num: str, other: str) -> str:
    return (f"CASE WHEN {num} = 0 THEN CAST(0 AS DOUBLE) "
            f"WHEN {num} + {other} = 0 THEN CASE WHEN {num} > 0 THEN CAST('Infinity' AS DOUBLE) "
            f"ELSE CAST('-Infinity' AS DOUBLE) END "
            f"ELSE CAST({num} AS DOUBLE) / CAST({num} + {other} AS DOUBLE) END")


def _with(body: str, **kw) -> str:
    return f"WITH {_ctes(**kw)}\n{body}"


REPORT_COLUMNS = "id, ctry, year, sz_in, sz_out, wt_in, wt_out, sz_flow, wt_flow"
AUDIT_COLUMNS = ("id, ctry, year, sz_in, sz_out, wt_in, wt_out, raw_reduce, raw_sz_reduce, wkd_reduce, "
                 "wkd_sz_reduce, wkd_double, raw_double, total_reduce, total_sz_reduce, wt_out_adj, "
                 "sz_out_adj")
SEIZURE_COLUMNS = ("id, status_id, seizure_year, discovered_country_id, destination_country_id, "
                   "raw_pieces, raw_weight, worked_pieces, worked_weight, recorded_at, notes")
QUANTITY_COLUMNS = ("seizure_id, seizure_year, disc AS discovered_country_id, raw_pieces, raw_weight, "
                    "worked_pieces, worked_weight, rie_raw, rie_wkd, rie")
THRESHOLD_COLUMNS = "origin_id, seizure_id, kind, country_id, proportion, kind_rie, share_rie, small"

SEIZURE_QUANTITIES_SQL = _with(f"SELECT {QUANTITY_COLUMNS} FROM quant")

FILTER_QUANTIFIED_SQL = f"""
SELECT id, status_id, seizure_year, discovered_country_id, destination_country_id, raw_pieces,
       CASE WHEN isnan(raw_weight) THEN NULL ELSE raw_weight END AS raw_weight, worked_pieces,
       CASE WHEN isnan(worked_weight) THEN NULL ELSE worked_weight END AS worked_weight, recorded_at, notes
FROM seizures
WHERE raw_pieces > 0 OR (raw_weight > 0 AND NOT isnan(raw_weight)) OR worked_pieces > 0
   OR (worked_weight > 0 AND NOT isnan(worked_weight))"""

FILTER_SCOPE_SQL = f"""
SELECT {SEIZURE_COLUMNS} FROM seizures
WHERE seizure_year BETWEEN {YF} AND {YT} AND status_id >= {SM}"""

IMPUTE_WEIGHTS_SQL = """
WITH wm AS (SELECT DISTINCT kind, x_power, year_power, coef, power_lambda FROM weight_model),
s AS (
  SELECT id, seizure_year, raw_pieces, worked_pieces,
         CASE WHEN isnan(raw_weight) THEN NULL ELSE raw_weight END AS raw_weight,
         CASE WHEN isnan(worked_weight) THEN NULL ELSE worked_weight END AS worked_weight
  FROM seizures),
est AS (
  SELECT x.id, m.kind,
         pow(sum(m.coef * pow(ln((CASE WHEN m.kind = 'raw' THEN x.raw_pieces ELSE x.worked_pieces END) + 1.0),
                              m.x_power) * pow(CAST(x.seizure_year AS DOUBLE), m.year_power)),
             1.0 / max(m.power_lambda)) AS w
  FROM s x JOIN wm m ON TRUE GROUP BY x.id, m.kind)
SELECT x.id,
       CASE WHEN x.raw_weight IS NULL AND x.raw_pieces IS NOT NULL
            THEN CASE WHEN isnan(er.w) THEN NULL ELSE er.w END ELSE x.raw_weight END AS raw_weight,
       x.raw_weight IS NULL AND x.raw_pieces IS NOT NULL AS raw_imputed,
       CASE WHEN x.worked_weight IS NULL AND x.worked_pieces IS NOT NULL
            THEN CASE WHEN isnan(ew.w) THEN NULL ELSE ew.w END ELSE x.worked_weight END AS worked_weight,
       x.worked_weight IS NULL AND x.worked_pieces IS NOT NULL AS worked_imputed
FROM s x
LEFT JOIN est er ON er.id = x.id AND er.kind = 'raw'
LEFT JOIN est ew ON ew.id = x.id AND ew.kind = 'worked'"""

IVORY_EQUIVALENT_SQL = """
WITH w AS (
  SELECT id, CASE WHEN isnan(raw_weight) THEN 0 ELSE coalesce(raw_weight, 0) END AS r,
         CASE WHEN isnan(worked_weight) THEN 0 ELSE coalesce(worked_weight, 0) END AS k
  FROM seizures)
SELECT id, nullif(r, 0) AS raw_weight, nullif(k, 0) AS worked_weight, r AS rie_raw,
       k / CAST(0.7 AS DOUBLE) AS rie_wkd, r + k / CAST(0.7 AS DOUBLE) AS rie
FROM w"""

YEAR_BOUNDS_SQL = f"""
SELECT CAST(CASE WHEN min(seizure_year) IS NULL THEN NULL ELSE greatest(min(seizure_year), {YF}) END AS INTEGER) AS year_from,
       CAST(CASE WHEN max(seizure_year) IS NULL THEN NULL ELSE least(max(seizure_year), {YT}) END AS INTEGER) AS year_to
FROM seizures
WHERE seizure_year IS NOT NULL
  AND (raw_pieces > 0 OR (raw_weight > 0 AND NOT isnan(raw_weight)) OR worked_pieces > 0
       OR (worked_weight > 0 AND NOT isnan(worked_weight)))"""

TOTALS_IN_SQL = _with("SELECT country_id, year, CAST(sz_in AS BIGINT) AS sz_in, wt_in FROM tin")
TOTALS_OUT_SQL = _with("SELECT country_id, year, CAST(sz_out AS BIGINT) AS sz_out, wt_out FROM tout")

TRANSIT_OPPORTUNITY_SQL = """
SELECT DISTINCT seizure_id, country_id FROM transit_countries WHERE seizure_opportunity"""

TRANSIT_EXEMPTION_SQL = """
SELECT DISTINCT t.seizure_id, t.country_id FROM transit_countries t
WHERE t.seizure_opportunity
  AND NOT EXISTS (SELECT 1 FROM transit_exemptions x WHERE x.seizure_id = t.seizure_id)"""

EXCLUDE_DISCOVERY_SQL = """
WITH links AS (
  SELECT seizure_id, 'general' AS role, country_id FROM general_origins
  UNION ALL SELECT seizure_id, 'raw', country_id FROM raw_origins
  UNION ALL SELECT seizure_id, 'worked', country_id FROM worked_origins
  UNION ALL SELECT seizure_id, 'export', country_id FROM export_countries
  UNION ALL SELECT seizure_id, 'transit', country_id FROM transit_countries
  UNION ALL SELECT id, 'destination', destination_country_id FROM seizures
            WHERE destination_country_id IS NOT NULL)
SELECT DISTINCT l.seizure_id, l.role, l.country_id
FROM links l JOIN seizures s ON s.id = l.seizure_id
WHERE l.country_id IS DISTINCT FROM s.discovered_country_id"""

NORMALIZE_CODES_SQL = """
SELECT id, coalesce(code, 'NA') AS code, lower(coalesce(code, 'NA')) AS ctry FROM countries"""

LABEL_COUNTRIES_SQL = """
SELECT s.id, s.discovered_country_id, a.code AS disc_code, s.destination_country_id, b.code AS dest_code
FROM seizures s
LEFT JOIN countries a ON a.id = s.discovered_country_id
LEFT JOIN countries b ON b.id = s.destination_country_id"""

ROUTE_ROLES_SQL = _with("SELECT DISTINCT seizure_id, role, country_id FROM route")
IMPLICATED_COUNTRIES_SQL = _with("SELECT seizure_id, country_id, seizure_year, rie FROM implicated")
COUNTRY_UNIVERSE_SQL = _with("SELECT country_id, code FROM universe")

ROUTE_COMBINATIONS_SQL = _with("""
SELECT q.seizure_id, q.seizure_year, q.disc AS discovered_country_id,
       CASE WHEN g.country_id IS DISTINCT FROM q.disc THEN g.country_id END AS general_origin,
       CASE WHEN r.country_id IS DISTINCT FROM q.disc THEN r.country_id END AS raw_origin,
       CASE WHEN w.country_id IS DISTINCT FROM q.disc THEN w.country_id END AS worked_origin,
       CASE WHEN e.country_id IS DISTINCT FROM q.disc THEN e.country_id END AS exporter,
       CASE WHEN t.c IS DISTINCT FROM q.disc THEN t.c END AS transit,
       CASE WHEN q.dest IS DISTINCT FROM q.disc THEN q.dest END AS destination
FROM quant q
LEFT JOIN general_origins g ON g.seizure_id = q.seizure_id
LEFT JOIN raw_origins r ON r.seizure_id = q.seizure_id
LEFT JOIN worked_origins w ON w.seizure_id = q.seizure_id
LEFT JOIN export_countries e ON e.seizure_id = q.seizure_id
LEFT JOIN (SELECT seizure_id, CASE WHEN seizure_opportunity THEN country_id END AS c
           FROM transit_countries) t ON t.seizure_id = q.seizure_id""")

COUNTRY_YEAR_GRID_SQL = _with("SELECT country_id, year, sz_in, sz_out, wt_in, wt_out FROM grid")
GRID_ROW_IDS_SQL = _with("SELECT id, country_id, year FROM grid")
INOUT_UNADJUSTED_LE_SQL = _with(
    "SELECT id, code AS ctry, year, sz_in, sz_out, wt_in, wt_out FROM grid ORDER BY id")
INOUT_UNADJUSTED_TRADE_SQL = _with(
    "SELECT id, code AS ctry, year, sz_in, sz_out, wt_in, wt_out FROM grid ORDER BY id", mode=TRADE)
FLOW_RATIOS_SQL = _with(
    f"SELECT id, code AS ctry, year, {_ratio('sz_in', 'sz_out')} AS sz_flow, "
    f"{_ratio('wt_in', 'wt_out')} AS wt_flow FROM grid")

ORIGIN_RECORDS_SQL = _with("SELECT * FROM recs")
DUAL_ORIGIN_RECORDS_SQL = _with("SELECT * FROM dual")
ORIGIN_MISMATCH_SQL = _with("SELECT * FROM mism")
ORIGIN_SHARES_SQL = _with("""
SELECT h.origin_id, h.seizure_id, h.kind, h.country_id, h.proportion, h.seizure_year,
       h.rie_raw, h.rie_wkd, h.rie, h.share_rie, c.code
FROM shares h LEFT JOIN countries c ON c.id = h.country_id""")
SPLIT_ORIGIN_SEIZURES_SQL = _with("SELECT DISTINCT seizure_id FROM shares")
SPLIT_ORIGIN_DISCOVERIES_SQL = _with(f"""
SELECT {QUANTITY_COLUMNS.replace('disc AS', 'q.disc AS')}, c.code AS disc_code
FROM quant q LEFT JOIN countries c ON c.id = q.disc
WHERE q.seizure_id IN (SELECT seizure_id FROM shares)""".replace("SELECT seizure_id,", "SELECT q.seizure_id,"))

SPLIT_ORIGIN_ROUTES_SQL = _with("""
SELECT x.seizure_id, x.discovered_country_id, c0.code AS disc_code,
       x.raw_origin, c1.code AS raw_code, x.worked_origin, c2.code AS worked_code,
       x.exporter, c3.code AS exporter_code, x.transit, c4.code AS transit_code,
       x.destination, c5.code AS destination_code
FROM (
  SELECT q.seizure_id, q.disc AS discovered_country_id,
         CASE WHEN r.country_id IS DISTINCT FROM q.disc THEN r.country_id END AS raw_origin,
         CASE WHEN w.country_id IS DISTINCT FROM q.disc THEN w.country_id END AS worked_origin,
         CASE WHEN e.country_id IS DISTINCT FROM q.disc THEN e.country_id END AS exporter,
         CASE WHEN t.c IS DISTINCT FROM q.disc THEN t.c END AS transit,
         CASE WHEN q.dest IS DISTINCT FROM q.disc THEN q.dest END AS destination
  FROM quant q
  LEFT JOIN raw_origins r ON r.seizure_id = q.seizure_id
  LEFT JOIN worked_origins w ON w.seizure_id = q.seizure_id
  LEFT JOIN export_countries e ON e.seizure_id = q.seizure_id
  LEFT JOIN (SELECT seizure_id, CASE WHEN seizure_opportunity THEN country_id END AS c
             FROM transit_countries) t ON t.seizure_id = q.seizure_id
  WHERE q.seizure_id IN (SELECT seizure_id FROM shares)) x
LEFT JOIN countries c0 ON c0.id = x.discovered_country_id
LEFT JOIN countries c1 ON c1.id = x.raw_origin
LEFT JOIN countries c2 ON c2.id = x.worked_origin
LEFT JOIN countries c3 ON c3.id = x.exporter
LEFT JOIN countries c4 ON c4.id = x.transit
LEFT JOIN countries c5 ON c5.id = x.destination""")

SIZE_THRESHOLD_SQL = _with(f"SELECT {THRESHOLD_COLUMNS} FROM thr", size_min=50.0)
EXCLUSIVE_ORIGINS_SQL = _with(f"SELECT {THRESHOLD_COLUMNS} FROM excl")
ORIGIN_ROLE_FLAGS_SQL = _with("""
SELECT h.origin_id, h.kind, h.seizure_id, h.country_id,
       h.country_id = h.disc AS is_discoverer,
       EXISTS (SELECT 1 FROM export_countries e WHERE e.seizure_id = h.seizure_id AND e.country_id = h.country_id) AS is_exporter,
       EXISTS (SELECT 1 FROM ct WHERE ct.seizure_id = h.seizure_id AND ct.country_id = h.country_id) AS is_transit,
       FALSE AS is_destination
FROM shares h""")
SHARE_DEDUCTIONS_SQL = _with(
    "SELECT seizure_id, kind, country_id, proportion, seizure_year, reduce, sz_reduce FROM ded")
CROSS_KIND_DEDUCTIONS_SQL = _with(
    "SELECT seizure_id, kind, country_id, proportion, seizure_year, reduce, sz_reduce, dbl AS \"double\" FROM crossk")
DEDUCTION_TOTALS_SQL = _with("""
SELECT country_id, year, CAST(raw_reduce AS DOUBLE) AS raw_reduce, raw_sz_reduce,
       CAST(wkd_reduce AS DOUBLE) AS wkd_reduce, wkd_sz_reduce,
       CAST(wkd_double AS DOUBLE) AS wkd_double, CAST(raw_double AS DOUBLE) AS raw_double
FROM dtot""")

LE_REPORT_SQL = _with(f"SELECT {REPORT_COLUMNS} FROM report ORDER BY id")
TRADE_REPORT_SQL = _with(f"SELECT {REPORT_COLUMNS} FROM report ORDER BY id", mode=TRADE)
THRESHOLD_REPORT_SQL = _with(f"SELECT {REPORT_COLUMNS} FROM report ORDER BY id", size_min=50.0)
TRADE_THRESHOLD_REPORT_SQL = _with(f"SELECT {REPORT_COLUMNS} FROM report ORDER BY id",
                                   mode=TRADE, size_min=50.0)
ADJUSTMENT_AUDIT_LE_SQL = _with(f"SELECT {AUDIT_COLUMNS} FROM audit ORDER BY id")
ADJUSTMENT_AUDIT_TRADE_SQL = _with(f"SELECT {AUDIT_COLUMNS} FROM audit ORDER BY id", mode=TRADE)

THRESHOLD_SWEEP_SQL = "\nUNION ALL\n".join(
    "(" + _with(f"SELECT CAST({v} AS DOUBLE) AS size_min, {REPORT_COLUMNS} FROM report",
                size_min=float(v)) + ")"
    for v in (0, 10, 50, 100, 500))

MODE_COMPARISON_SQL = f"""
WITH t AS ({_with("SELECT country_id, year, sz_out, wt_out FROM report", mode=TRADE)}),
l AS ({_with("SELECT country_id, year, sz_out, wt_out FROM report", mode=LE)})
SELECT t.country_id, t.year, l.sz_out AS le_sz_out, l.wt_out AS le_wt_out,
       t.sz_out AS trade_sz_out, t.wt_out AS trade_wt_out
FROM t LEFT JOIN l ON l.country_id = t.country_id AND l.year = t.year"""

ASOF_REPORT_SQL = _with(f"SELECT {REPORT_COLUMNS} FROM report ORDER BY id",
                        seizure_filter="recorded_at <= TIMESTAMP '2015-01-01 00:00:00'")

SEIZURE_VALIDATION_SQL = f"""
WITH s AS (
  SELECT x.*, a.id IS NOT NULL AS disc_known, b.id IS NOT NULL AS dest_known
  FROM seizures x
  LEFT JOIN countries a ON a.id = x.discovered_country_id
  LEFT JOIN countries b ON b.id = x.destination_country_id)
SELECT id, 'status_missing' AS problem FROM s WHERE status_id IS NULL
UNION ALL SELECT id, 'year_missing' FROM s WHERE seizure_year IS NULL
UNION ALL SELECT id, 'year_implausible' FROM s WHERE seizure_year < 1900 OR seizure_year > year(recorded_at)
UNION ALL SELECT id, 'unknown_country' FROM s
  WHERE (discovered_country_id IS NOT NULL AND NOT disc_known)
     OR (destination_country_id IS NOT NULL AND NOT dest_known)
UNION ALL SELECT id, 'bad_weight' FROM s
  WHERE isnan(raw_weight) OR raw_weight < 0 OR isnan(worked_weight) OR worked_weight < 0
UNION ALL SELECT id, 'no_quantity' FROM s
  WHERE NOT coalesce(raw_pieces > 0 OR (raw_weight > 0 AND NOT isnan(raw_weight)) OR worked_pieces > 0
                     OR (worked_weight > 0 AND NOT isnan(worked_weight)), FALSE)"""

ORPHAN_LINK_ROWS_SQL = """
WITH links AS (
  SELECT 'general_origins' AS link_table, seizure_id, country_id FROM general_origins
  UNION ALL SELECT 'raw_origins', seizure_id, country_id FROM raw_origins
  UNION ALL SELECT 'worked_origins', seizure_id, country_id FROM worked_origins
  UNION ALL SELECT 'export_countries', seizure_id, country_id FROM export_countries
  UNION ALL SELECT 'transit_countries', seizure_id, country_id FROM transit_countries
  UNION ALL SELECT 'transit_exemptions', seizure_id, CAST(NULL AS INTEGER) FROM transit_exemptions)
SELECT DISTINCT link_table, seizure_id, country_id, 'unknown_seizure' AS problem FROM links l
WHERE NOT EXISTS (SELECT 1 FROM seizures s WHERE s.id = l.seizure_id)
UNION
SELECT DISTINCT link_table, seizure_id, country_id, 'unknown_country' FROM links l
WHERE link_table <> 'transit_exemptions'
  AND NOT EXISTS (SELECT 1 FROM countries c WHERE c.id = l.country_id)"""

RECORDING_LAG_SQL = _with("""
SELECT seizure_year, lag_years, n, rie,
       CAST(sum(n) OVER (PARTITION BY seizure_year ORDER BY lag_years) AS DOUBLE)
         / sum(n) OVER (PARTITION BY seizure_year) AS share_recorded
FROM (SELECT e.seizure_year, CAST(year(e.recorded_at) - e.seizure_year AS INTEGER) AS lag_years,
             count(*) AS n, sum(q.rie) AS rie
      FROM elig e JOIN quant q ON q.seizure_id = e.id
      GROUP BY 1, 2)""")

KEY_VIOLATIONS_SQL = _with("""
SELECT ctry, year, count(*) AS n FROM report GROUP BY ctry, year
HAVING ctry IS NULL OR year IS NULL OR count(*) > 1""")


LE_REPORT_SCOPED_SQL = _with(f"SELECT {REPORT_COLUMNS} FROM report ORDER BY id", scope=Scope(2000, 2020, 4))

CONTRIBUTIONS = """
SELECT seizure_id, disc AS country_id, seizure_year AS year, 'in' AS side, CAST(1 AS BIGINT) AS sz, rie AS wt,
       CAST(0 AS BIGINT) AS sz_deducted, CAST(0 AS DOUBLE) AS wt_deducted
FROM quant WHERE disc IS NOT NULL
UNION ALL
SELECT i.seizure_id, i.country_id, i.seizure_year, 'out', 1, i.rie, coalesce(d.sz, 0), coalesce(d.wt, 0)
FROM implicated i LEFT JOIN (
  SELECT seizure_id, country_id, sum(sz_reduce) AS sz, sum(reduce + dbl) AS wt FROM crossk GROUP BY 1, 2) d
  ON d.seizure_id = i.seizure_id AND d.country_id = i.country_id"""
REPORT_CONTRIBUTIONS_SQL = _with(CONTRIBUTIONS)
OUT_BY_DISCOVERER_SQL = _with(f"""
SELECT c.country_id, q.disc AS seized_by, c.year, CAST(sum(c.sz - c.sz_deducted) AS BIGINT) AS sz_out,
       sum(c.wt - c.wt_deducted) AS wt_out
FROM ({CONTRIBUTIONS}) c JOIN quant q USING (seizure_id) WHERE c.side = 'out' GROUP BY ALL""")
TOP_IMPLICATED_COUNTRIES_SQL = _with("""
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY round(wt_out, 6) DESC, country_id) AS INTEGER) AS rank,
       country_id, ctry, sz_out, wt_out FROM report QUALIFY rank <= 10""")

EXEMPT_TRANSIT_SQL = "SELECT seizure_id FROM transit_exemptions UNION SELECT seizure_id FROM exemption_proposals"


def _exempted(mode: str) -> str:
    """Contributions of one mode with the proposals exempt too."""
    return _with(CONTRIBUTIONS, mode=mode).replace("FROM transit_exemptions x", f"FROM ({EXEMPT_TRANSIT_SQL}) x")


TRADE_REPORT_EXEMPT_CHECK_SQL = f"""
SELECT t.seizure_id, t.country_id,
       CAST(CASE WHEN t.side = 'in' THEN 0 ELSE l.sz - l.sz_deducted END AS BIGINT) AS le_sz_out,
       CASE WHEN t.side = 'in' THEN 0 ELSE l.wt - l.wt_deducted END AS le_wt_out,
       CAST(CASE WHEN t.side = 'in' THEN 0 ELSE t.sz - t.sz_deducted END AS BIGINT) AS trade_sz_out,
       CASE WHEN t.side = 'in' THEN 0 ELSE t.wt - t.wt_deducted END AS trade_wt_out
FROM ({_exempted(LE)}) l JOIN ({_exempted(TRADE)}) t ON l.seizure_id = t.seizure_id AND l.country_id = t.country_id
WHERE t.seizure_id IN ({EXEMPT_TRANSIT_SQL})
  AND (t.seizure_id, t.country_id) IN (SELECT (seizure_id, country_id) FROM raw_origins WHERE proportion < 100
                                       UNION SELECT (seizure_id, country_id) FROM worked_origins WHERE proportion < 100)
  AND (t.seizure_id, t.country_id) IN (SELECT (seizure_id, country_id) FROM transit_countries WHERE seizure_opportunity)"""

SUSPECT_WEIGHTS_SQL = _with("""
SELECT k.*, CASE WHEN i.wt_in <> 0 THEN (CASE WHEN k.kind = 'worked' THEN k.weight / CAST(0.7 AS DOUBLE) ELSE k.weight END) / i.wt_in END AS in_share
FROM (
  SELECT e.id AS seizure_id, m.kind, CASE WHEN m.kind = 'raw' THEN e.raw_pieces ELSE e.worked_pieces END AS pieces,
         CASE WHEN m.kind = 'raw' THEN e.raw_weight ELSE e.worked_weight END AS weight, m.w AS estimate, weight / m.w AS ratio
  FROM elig e JOIN est m USING (id)
  WHERE pieces > 0 AND weight > 0 AND m.w > 0 AND isfinite(m.w) AND (weight >= 50 * m.w OR weight <= m.w / 50)) k
JOIN elig e ON e.id = k.seizure_id LEFT JOIN tin i ON i.country_id = e.disc AND i.year = e.seizure_year""")

REPEATED_SEIZURES_SQL = _with("""
SELECT a.id AS seizure_id, min(b.id) AS case_id, count(*) AS entries
FROM s a JOIN s b ON a.seizure_year = b.seizure_year AND a.disc = b.disc
  AND a.raw_pieces IS NOT DISTINCT FROM b.raw_pieces AND a.raw_weight IS NOT DISTINCT FROM b.raw_weight
  AND a.worked_pieces IS NOT DISTINCT FROM b.worked_pieces AND a.worked_weight IS NOT DISTINCT FROM b.worked_weight
WHERE a.raw_weight > 0 OR a.worked_weight > 0
GROUP BY a.id HAVING count(*) > 1""")

ROUTE_LISTING_SQL = _with("""
SELECT l.seizure_id, l.role, l.country_id, c.code, count(*) AS listed,
       CASE WHEN l.country_id IS NOT DISTINCT FROM q.disc THEN 0 ELSE count(*) FILTER (l.counts) END AS counted,
       l.seizure_id IN (SELECT seizure_id FROM olong WHERE proportion < 100) AS split_origin
FROM (SELECT seizure_id, 'general' AS role, country_id, TRUE AS counts FROM general_origins
      UNION ALL SELECT seizure_id, kind, country_id, TRUE FROM olong
      UNION ALL SELECT seizure_id, 'export', country_id, TRUE FROM export_countries
      UNION ALL SELECT seizure_id, 'transit', country_id, coalesce(seizure_opportunity, FALSE) FROM transit_countries
      UNION ALL SELECT seizure_id, 'discoverer', disc, TRUE FROM quant
      UNION ALL SELECT seizure_id, 'destination', dest, TRUE FROM quant) l
JOIN quant q USING (seizure_id) LEFT JOIN countries c ON c.id = l.country_id
WHERE l.country_id IS NOT NULL GROUP BY l.seizure_id, l.role, l.country_id, c.code, q.disc""")

ORIGIN_DESTINATION_FLOWS_SQL = _with("""
SELECT o.kind, o.country_id AS origin, q.dest AS destination, q.seizure_year AS year, count(DISTINCT q.seizure_id) AS sz,
       sum((CASE WHEN o.kind = 'raw' THEN q.rie_raw ELSE q.rie_wkd END)
           * (CASE WHEN o.proportion <= 100 THEN o.proportion ELSE 100 END) / 100) AS wt
FROM (SELECT DISTINCT seizure_id, kind, country_id, proportion FROM olong) o JOIN quant q USING (seizure_id) GROUP BY ALL""")

CORRECTED_SEIZURES = """(
  SELECT id, status_id, seizure_year, discovered_country_id, destination_country_id, raw_pieces, raw_weight,
         worked_pieces, worked_weight, recorded_at
  FROM seizures WHERE id NOT IN (SELECT seizure_id FROM seizure_changes)
  UNION ALL
  SELECT DISTINCT seizure_id, status_id, seizure_year, discovered_country_id, destination_country_id, raw_pieces, raw_weight,
         worked_pieces, worked_weight, NULL
  FROM seizure_changes c WHERE NOT withdrawn
    AND revision = (SELECT max(revision) FROM seizure_changes d WHERE d.seizure_id = c.seizure_id))"""
CELLS = "SELECT country_id, year, sz_in, sz_out, wt_in, wt_out FROM report"
CORRECTED_REPORT_SQL = f"""
SELECT country_id, year, b.sz_in AS before_sz_in, b.sz_out AS before_sz_out, b.wt_in AS before_wt_in, b.wt_out AS before_wt_out,
       a.sz_in AS after_sz_in, a.sz_out AS after_sz_out, a.wt_in AS after_wt_in, a.wt_out AS after_wt_out
FROM ({_with(CELLS)}) b FULL JOIN ({_with(CELLS, seizures=CORRECTED_SEIZURES)}) a USING (country_id, year)"""

REPORT_RUN_SQL = "\nUNION ALL\n".join(f"""
SELECT '{mode}' AS mode, o.output, o.name, CAST(sum(sz_in) AS BIGINT) AS sz_in, CAST(sum(sz_out) AS BIGINT) AS sz_out,
       sum(wt_in) AS wt_in, sum(wt_out) AS wt_out
FROM ({_with(CELLS, mode=mode)}) r, (VALUES ('audit', '{stem}_CHK'), ('csv', '{stem}'), ('matrices', '{stem}_TABLE'),
                                     ('table', 'szwt_{mode}_inout')) o(output, name) GROUP BY ALL"""
    for mode, stem in ((LE, "LE_1900_2100"), (TRADE, "Trade_1900_2100")))


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL, for every job whose result the SQL states exactly."""
    return {
        "seizure_quantities": SEIZURE_QUANTITIES_SQL,
        "filter_quantified": FILTER_QUANTIFIED_SQL,
        "filter_scope": FILTER_SCOPE_SQL,
        "impute_weights": IMPUTE_WEIGHTS_SQL,
        "ivory_equivalent": IVORY_EQUIVALENT_SQL,
        "year_bounds": YEAR_BOUNDS_SQL,
        "totals_in": TOTALS_IN_SQL,
        "transit_opportunity": TRANSIT_OPPORTUNITY_SQL,
        "transit_exemption": TRANSIT_EXEMPTION_SQL,
        "exclude_discovery": EXCLUDE_DISCOVERY_SQL,
        "normalize_codes": NORMALIZE_CODES_SQL,
        "label_countries": LABEL_COUNTRIES_SQL,
        "route_roles": ROUTE_ROLES_SQL,
        "implicated_countries": IMPLICATED_COUNTRIES_SQL,
        "totals_out": TOTALS_OUT_SQL,
        "country_universe": COUNTRY_UNIVERSE_SQL,
        "route_combinations": ROUTE_COMBINATIONS_SQL,
        "country_year_grid": COUNTRY_YEAR_GRID_SQL,
        "grid_row_ids": GRID_ROW_IDS_SQL,
        "inout_unadjusted_le": INOUT_UNADJUSTED_LE_SQL,
        "inout_unadjusted_trade": INOUT_UNADJUSTED_TRADE_SQL,
        "flow_ratios": FLOW_RATIOS_SQL,
        "origin_records": ORIGIN_RECORDS_SQL,
        "dual_origin_records": DUAL_ORIGIN_RECORDS_SQL,
        "origin_mismatch": ORIGIN_MISMATCH_SQL,
        "origin_shares": ORIGIN_SHARES_SQL,
        "split_origin_seizures": SPLIT_ORIGIN_SEIZURES_SQL,
        "split_origin_discoveries": SPLIT_ORIGIN_DISCOVERIES_SQL,
        "split_origin_routes": SPLIT_ORIGIN_ROUTES_SQL,
        "size_threshold": SIZE_THRESHOLD_SQL,
        "origin_role_flags": ORIGIN_ROLE_FLAGS_SQL,
        "exclusive_origins": EXCLUSIVE_ORIGINS_SQL,
        "share_deductions": SHARE_DEDUCTIONS_SQL,
        "cross_kind_deductions": CROSS_KIND_DEDUCTIONS_SQL,
        "deduction_totals": DEDUCTION_TOTALS_SQL,
        "le_report": LE_REPORT_SQL,
        "trade_report": TRADE_REPORT_SQL,
        "threshold_report": THRESHOLD_REPORT_SQL,
        "trade_threshold_report": TRADE_THRESHOLD_REPORT_SQL,
        "adjustment_audit_le": ADJUSTMENT_AUDIT_LE_SQL,
        "adjustment_audit_trade": ADJUSTMENT_AUDIT_TRADE_SQL,
        "threshold_sweep": THRESHOLD_SWEEP_SQL,
        "mode_comparison": MODE_COMPARISON_SQL,
        "asof_report": ASOF_REPORT_SQL,
        "seizure_validation": SEIZURE_VALIDATION_SQL,
        "orphan_link_rows": ORPHAN_LINK_ROWS_SQL,
        "key_violations": KEY_VIOLATIONS_SQL,
        "recording_lag": RECORDING_LAG_SQL,
        "write_report_csv": LE_REPORT_SQL,
        "write_audit_csv": ADJUSTMENT_AUDIT_LE_SQL,
        "publish_report_table": LE_REPORT_SQL,
        "streaming_seizure_quantities": SEIZURE_QUANTITIES_SQL,
        "streaming_in_totals": TOTALS_IN_SQL,
        "streaming_le_report": LE_REPORT_SQL,
        "le_report_scoped": LE_REPORT_SCOPED_SQL,
        "report_contributions": REPORT_CONTRIBUTIONS_SQL,
        "out_by_discoverer": OUT_BY_DISCOVERER_SQL,
        "top_implicated_countries": TOP_IMPLICATED_COUNTRIES_SQL,
        "trade_report_exempt_check": TRADE_REPORT_EXEMPT_CHECK_SQL,
        "suspect_weights": SUSPECT_WEIGHTS_SQL,
        "repeated_seizures": REPEATED_SEIZURES_SQL,
        "route_listing": ROUTE_LISTING_SQL,
        "origin_destination_flows": ORIGIN_DESTINATION_FLOWS_SQL,
        "corrected_report": CORRECTED_REPORT_SQL,
        "report_run": REPORT_RUN_SQL,
    }
