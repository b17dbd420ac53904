"""A twelve-seizure fixture whose results were worked out by hand.

Every value is made up for the test. The weight model gives round
numbers: raw = (1 + log2(pieces + 1))^2 and
worked = sqrt(12.25 * log2(pieces + 1) + 10 * (year - 2012)).
"""

from __future__ import annotations

import math

N = None

SEIZURES = [
    # id, status, year, disc, dest, raw_pieces, raw_weight, worked_pieces, worked_weight
    (1, 3, 2010, 1, 4, 10, 100.0, N, N),
    (2, 3, 2010, 4, 4, N, 50.0, N, 7.0),
    (3, 4, 2010, 4, 2, N, 200.0, N, 14.0),
    (4, 3, 2010, 2, N, N, N, 1, N),
    (5, 3, 2012, 1, 7, 3, N, 15, N),
    (6, 3, 2012, 4, N, N, 40.0, N, 28.0),
    (7, 3, 2012, N, N, N, 30.0, N, N),
    (8, 3, 2012, 3, N, 0, N, N, 7.0),
    (9, 2, 2012, 8, N, N, 500.0, N, N),
    (10, 3, 2011, 8, N, 0, 0.0, N, N),
    (11, 3, 2012, 1, N, 5, 0.0, N, 35.0),
    (12, 3, 1899, 8, N, N, 5.0, N, N),
]

COUNTRIES = [(1, "KE"), (2, "TZ"), (3, "UG"), (4, "CN"), (5, "SG"), (6, N), (7, "VN"),
             (8, "FR"), (9, "AE")]

GENERAL_ORIGINS = [(4, 1), (5, 1), (9, 2)]

RAW_ORIGINS = [(1, 1, 2, 60.0), (2, 1, 3, 40.0), (3, 2, 1, 100.0), (4, 3, 1, 75.0),
               (5, 3, 2, 25.0), (6, 6, 3, 10.0), (7, 6, 2, 90.0), (8, 7, 1, 50.0),
               (9, 7, 2, 50.0), (10, 8, 6, 50.0), (11, 10, 1, 100.0)]

WORKED_ORIGINS = [(1, 2, 2, 100.0), (2, 3, 1, 50.0), (3, 3, 6, 50.0), (4, 6, 3, 10.0),
                  (5, 6, 2, 90.0), (6, 10, 2, 100.0)]

EXPORTS = [(1, 3), (5, 2), (5, 2), (11, 1)]

TRANSITS = [(1, 5, True), (4, 5, False), (4, 3, N), (11, 9, True)]

TRANSIT_EXEMPTIONS = [(11,)]

LOG2E = 1 / math.log(2)
WEIGHT_MODEL = [("raw", 0, 0, 1.0, 0.5), ("raw", 1, 0, LOG2E, 0.5),
                ("worked", 0, 0, -20120.0, 2.0), ("worked", 0, 1, 10.0, 2.0),
                ("worked", 1, 0, 12.25 * LOG2E, 2.0)]


def rows() -> dict[str, list]:
    return {
        "seizures": SEIZURES, "countries": COUNTRIES, "general_origins": GENERAL_ORIGINS,
        "raw_origins": RAW_ORIGINS, "worked_origins": WORKED_ORIGINS, "exports": EXPORTS,
        "transits": TRANSITS, "transit_exemptions": TRANSIT_EXEMPTIONS,
        "weight_model": WEIGHT_MODEL,
    }


# seizure_id, raw_weight, worked_weight, rie_raw, rie_wkd, rie
EXPECTED_QUANTITIES = [
    (1, 100, N, 100, 0, 100), (2, 50, 7, 50, 10, 60), (3, 200, 14, 200, 20, 220),
    (4, N, N, 0, 0, 0), (5, 9, 7, 9, 10, 19), (6, 40, 28, 40, 40, 80), (7, 30, N, 30, 0, 30),
    (8, 1, 7, 1, 10, 11), (11, N, 35, 0, 50, 50),
]

# seizure_id, kind, country_id, other_rie
EXPECTED_MISMATCH = [(2, "raw", 1, 10), (2, "worked", 2, 50), (3, "raw", 2, 20),
                     (3, "worked", 6, 200), (10, "raw", 1, N), (10, "worked", 2, N)]

INF = float("inf")

# id, ctry, year, sz_in, sz_out, wt_in, wt_out, sz_flow, wt_flow
EXPECTED_LE_0 = [
    (1, "ke", 2010, 1, 3, 100, 220, 0.25, 0.3125),
    (2, "tz", 2010, 1, 3, 0, 170, 0.25, 0),
    (3, "ug", 2010, 0, 1, 0, 100, 0, 0),
    (4, "cn", 2010, 2, 0, 280, 0, 1, 1),
    (5, "sg", 2010, 0, 1, 0, 100, 0, 0),
    (6, "na", 2010, 0, 1, 0, 10, 0, 0),
    (7, "vn", 2010, 0, 0, 0, 0, 0, 0),
    (8, "ke", 2012, 2, 1, 69, 30, 2 / 3, 69 / 99),
    (9, "tz", 2012, 0, 3, 0, 121, 0, 0),
    (10, "ug", 2012, 1, 1, 11, 8, 0.5, 11 / 19),
    (11, "cn", 2012, 1, 0, 80, 0, 1, 1),
    (12, "sg", 2012, 0, 0, 0, 0, 0, 0),
    (13, "na", 2012, 0, 1, 0, 10.5, 0, 0),
    (14, "vn", 2012, 0, 0, 0, 0, 0, 0),
]

EXPECTED_TRADE_0 = [
    (1, "ke", 2010, 1, 3, 100, 220, 0.25, 0.3125),
    (2, "tz", 2010, 1, 3, 0, 340, 0.25, 0),
    (3, "ug", 2010, 0, 1, 0, 100, 0, 0),
    (4, "cn", 2010, 2, 1, 280, 100, 2 / 3, 280 / 380),
    (5, "sg", 2010, 0, 1, 0, 100, 0, 0),
    (6, "na", 2010, 0, 1, 0, 10, 0, 0),
    (7, "vn", 2010, 0, 0, 0, 0, 0, 0),
    (8, "ae", 2010, 0, 0, 0, 0, 0, 0),
    (9, "ke", 2012, 2, 1, 69, 30, 2 / 3, 69 / 99),
    (10, "tz", 2012, 0, 3, 0, 121, 0, 0),
    (11, "ug", 2012, 1, 1, 11, 8, 0.5, 11 / 19),
    (12, "cn", 2012, 1, 0, 80, 0, 1, 1),
    (13, "sg", 2012, 0, 0, 0, 0, 0, 0),
    (14, "na", 2012, 0, 1, 0, 10.5, 0, 0),
    (15, "vn", 2012, 0, 1, 0, 19, 0, 0),
    (16, "ae", 2012, 0, 1, 0, 50, 0, 0),
]

EXPECTED_LE_20 = [
    (1, "ke", 2010, 1, 2, 100, 210, 1 / 3, 100 / 310),
    (2, "tz", 2010, 1, 3, 0, 170, 0.25, 0),
    (3, "ug", 2010, 0, 1, 0, 100, 0, 0),
    (4, "cn", 2010, 2, 0, 280, 0, 1, 1),
    (5, "sg", 2010, 0, 1, 0, 100, 0, 0),
    (6, "na", 2010, 0, 0, 0, 0, 0, 0),
    (7, "vn", 2010, 0, 0, 0, 0, 0, 0),
    (8, "ke", 2012, 2, 1, 69, 30, 2 / 3, 69 / 99),
    (9, "tz", 2012, 0, 3, 0, 121, 0, 0),
    (10, "ug", 2012, 1, -1, 11, 0, INF, 1),
    (11, "cn", 2012, 1, 0, 80, 0, 1, 1),
    (12, "sg", 2012, 0, 0, 0, 0, 0, 0),
    (13, "na", 2012, 0, 1, 0, 11, 0, 0),
    (14, "vn", 2012, 0, 0, 0, 0, 0, 0),
]
