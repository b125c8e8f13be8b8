"""Data quality checks, reports, constraints and cross-layer reconciliation."""
