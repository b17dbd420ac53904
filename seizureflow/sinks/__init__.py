"""Writers of reports, audits, matrices and published tables."""
