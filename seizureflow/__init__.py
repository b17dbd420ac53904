"""seizureflow: country reports of ivory seizures on Spark.

From seizure records and the countries on their routes, estimate missing
weights, convert raw and worked ivory to raw ivory equivalent (RIE), and
report for each country and year what it seized itself ("in") and what
involved it but was seized elsewhere ("out"), corrected for shipments
with several countries of origin.
"""

from seizureflow.plans.report import (ReportRun, build_report, le_report, report_stem,
                                      threshold_report, trade_report)
from seizureflow.scope import DEFAULT_SCOPE, LE, TRADE, Scope
from seizureflow.sources.tables import SeizureTables, load_tables

__all__ = ["DEFAULT_SCOPE", "LE", "TRADE", "ReportRun", "Scope", "SeizureTables", "build_report",
           "le_report", "load_tables", "report_stem", "threshold_report", "trade_report"]
