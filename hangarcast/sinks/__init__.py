"""Data sinks: atomically replaced outputs, incrementally updated tables and scratch storage."""

from hangarcast.sinks.versions import obsolete_folders, read_published

__all__ = ["obsolete_folders", "read_published"]
