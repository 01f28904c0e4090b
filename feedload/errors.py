"""Errors a load raises instead of writing bad data."""

from __future__ import annotations

from pyspark.sql import DataFrame


class LoadError(Exception):
    """Base class of every refusal to load."""


class SchemaMismatch(LoadError):
    """A file's columns cannot be matched to the target by position."""


class MissingFile(LoadError):
    """A file the load must read does not exist."""


class BadStatus(LoadError):
    """Fetching a month's file returned a status that is neither found nor missing."""


class IncompleteFile(LoadError):
    """A fetched file is not as long as what its URL returned."""


class LoadRejected(LoadError):
    """The audit found rows that the target cannot store.

    ``violations`` is a DataFrame over the staged batch that lists the
    offending keys and rows with a ``reason``; nothing was written.
    """

    def __init__(self, message: str, violations: DataFrame | None = None):
        super().__init__(message)
        self.violations = violations


class LogUnreadable(LoadError):
    """The load log exists but cannot be read."""
