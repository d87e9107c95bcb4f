"""Data quality: checks, the pre-publish quality gate, source contracts and reconciliation."""
