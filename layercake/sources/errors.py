"""Errors about the tables and files that jobs read."""

from __future__ import annotations


class MissingColumnsError(ValueError):
    """A layer job's input lacks columns the job needs."""
