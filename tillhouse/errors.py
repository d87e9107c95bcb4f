"""Exceptions raised to abort a job when its input data is missing or invalid."""

from __future__ import annotations

from collections.abc import Iterable


class DataError(Exception):
    """Base class for input data errors. The message tells an operator what to fix."""


class MissingSourcesError(DataError):
    """Raised when one or more required source files are missing."""

    def __init__(self, paths: Iterable[str]):
        self.paths = sorted(paths)
        super().__init__(f"Source files not found: {', '.join(self.paths)}")


class MissingColumnsError(DataError):
    """Raised when a table is missing required columns."""

    def __init__(self, table: str, columns: Iterable[str]):
        self.columns = sorted(columns)
        super().__init__(f"{table} lacks required columns: {', '.join(self.columns)}")


class QualityGateError(DataError):
    """Raised when the candidate fact table fails quality checks. Nothing is published."""

    def __init__(self, failed_checks: Iterable[str]):
        self.failed_checks = sorted(failed_checks)
        super().__init__(
            f"Not published; failed checks: {', '.join(self.failed_checks)}"
        )


class EmptyArmError(DataError):
    """Raised when an experiment arm has no orders, so the arms cannot be compared."""
