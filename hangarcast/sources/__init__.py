"""Data sources: files, catalog tables, databases and the landing folder."""

from hangarcast.sources.base import CatalogTable, FileSource, JobOutput, Source
from hangarcast.sources.columns import SchemaMismatch
from hangarcast.sources.fleet import FleetData
from hangarcast.sources.jdbc import JdbcSource
from hangarcast.sources.landing import LandingFolder

__all__ = [
    "CatalogTable",
    "FileSource",
    "FleetData",
    "JdbcSource",
    "JobOutput",
    "LandingFolder",
    "SchemaMismatch",
    "Source",
]
