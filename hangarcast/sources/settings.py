"""Resolve sources from the session configuration, keeping URLs and credentials out of the code.

::

    spark.hangarcast.source.aircraft_utilization.format    jdbc
    spark.hangarcast.source.aircraft_utilization.url       env:WAREHOUSE_URL
    spark.hangarcast.source.aircraft_utilization.dbtable   facts.utilization
    spark.hangarcast.source.aircraft_utilization.user      env:WAREHOUSE_USER
    spark.hangarcast.source.aircraft_utilization.password  env:WAREHOUSE_PASSWORD

``format`` is ``jdbc``, ``table`` (with ``name``), or ``landing``, ``output`` or any Spark file
format (with ``path``). All other settings are Spark reader options. ``env:NAME`` resolves to
the value of the environment variable ``NAME``.
"""

import os

from pyspark.sql import SparkSession

from hangarcast.sources.base import CatalogTable, FileSource, JobOutput, Source
from hangarcast.sources.jdbc import JdbcSource
from hangarcast.sources.landing import LandingFolder

SETTINGS_PREFIX = "spark.hangarcast.source"
ENV_VAR_PREFIX = "env:"


def build_source_settings(table: str, **options: str) -> dict[str, str]:
    """Build the session settings that configure a table's source with the given options."""
    return {
        f"{SETTINGS_PREFIX}.{table}.{name}": value for name, value in options.items()
    }


def get_configured_source(spark: SparkSession, table: str) -> Source | None:
    """Return the source configured for a table in the session, or ``None`` if there is none."""
    prefix = f"{SETTINGS_PREFIX}.{table}."
    if spark.conf.get(prefix + "format", None) is None:
        return None
    options = {
        key.removeprefix(prefix): _resolve_env_var(key, value)
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }

    def pop_required(name: str) -> str:
        if name not in options:
            raise ValueError(f"{prefix}{name} is not set")
        return options.pop(name)

    match pop_required("format"):
        case "jdbc":
            return JdbcSource(options)
        case "table":
            return CatalogTable(pop_required("name"))
        case "output":
            return JobOutput(pop_required("path"))
        case "landing":
            return LandingFolder(pop_required("path"), options)
        case file_format:
            return FileSource(pop_required("path"), file_format, options)


def _resolve_env_var(key: str, value: str) -> str:
    if not value.startswith(ENV_VAR_PREFIX):
        return value
    env_var = value.removeprefix(ENV_VAR_PREFIX)
    if env_var not in os.environ:
        raise ValueError(
            f"{key} refers to the environment variable {env_var}, which is not set"
        )
    return os.environ[env_var]
