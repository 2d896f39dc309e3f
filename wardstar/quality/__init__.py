"""Data quality checks, audits, and reconciliation of source reports against star schema reports."""
