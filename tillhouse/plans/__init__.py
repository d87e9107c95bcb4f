"""Batch jobs that read from storage, apply operators, and write tables in a failure-safe order."""
