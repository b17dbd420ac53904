"""Run parameters shared by every stage of a report.

A single `Scope` is passed to every stage so that quantities, routes,
origins and deductions can never disagree about which seizures count.
"""

from __future__ import annotations

from dataclasses import dataclass

LE = "le"
TRADE = "trade"
MODES = (LE, TRADE)

# Yield of worked ivory from raw ivory: 1 kg worked counts as 1/0.7 kg raw.
WORKED_YIELD = 0.7


@dataclass(frozen=True)
class Scope:
    """Inclusive year range and minimum review status of eligible seizures."""

    year_from: int = 1900
    year_to: int = 2100
    status_min: int = 3

    @property
    def is_full(self) -> bool:
        """True for the default scope, the only one that may be published."""
        return (self.year_from, self.year_to, self.status_min) == (1900, 2100, 3)

    @property
    def max_years(self) -> int:
        """Upper bound on the number of distinct years a report can hold."""
        return max(self.year_to - self.year_from + 1, 0)


DEFAULT_SCOPE = Scope()


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    return mode
