"""Unified access to all input tables, regardless of where they are stored."""

from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from hangarcast.schemas import TABLE_SCHEMAS
from hangarcast.session import session_defaults
from hangarcast.sources.base import FileSource, Source
from hangarcast.sources.columns import conform_to_schema, has_code
from hangarcast.sources.deliveries import (
    Deliveries,
    deliveries_by_file,
    single_delivery,
)
from hangarcast.sources.settings import get_configured_source


@dataclass(frozen=True)
class FleetData:
    """The fleet's input tables, validated and cast to their declared schemas.

    A table's source is resolved from ``sources`` first, then from the session configuration
    (see ``sources.settings``), and defaults to ``<data_dir>/<table>.parquet``. Sources are
    opened lazily, when a job requests them.
    """

    spark: SparkSession
    data_dir: str | None = None
    sources: Mapping[str, Source] = field(default_factory=dict)

    def source(self, table: str) -> Source:
        if source := self.sources.get(table) or get_configured_source(
            self.spark, table
        ):
            return source
        if self.data_dir is None:
            raise ValueError(
                f"no source is configured for {table}, and no data folder is given"
            )
        return FileSource(f"{self.data_dir}/{table}.parquet")

    def tuned_for(self, table: str) -> AbstractContextManager[None]:
        """Return a context manager that applies the session defaults for a table's source."""
        return session_defaults(self.spark, self.source(table).settings(self.spark))

    def read(self, table: str) -> DataFrame:
        return conform_to_schema(
            self.source(table).read(self.spark, table), TABLE_SCHEMAS[table], table
        )

    def stream(self, table: str) -> DataFrame:
        return conform_to_schema(
            self.source(table).stream(self.spark, table), TABLE_SCHEMAS[table], table
        )

    def deliveries(self, table: str) -> Deliveries:
        """Split a table into deliveries, the units used to detect new rows incrementally."""
        source = self.source(table)
        to_deliveries = (
            deliveries_by_file if source.is_file_scan(self.spark) else single_delivery
        )
        return to_deliveries(source.read(self.spark, table), table)

    def flight_files(self) -> DataFrame:
        """Read the raw, unparsed flight files, one row per file."""
        return self.read("sensor_files")

    def readings(self) -> DataFrame:
        """Read the archived sensor readings."""
        return self.read("sensor_readings")

    def utilization(self) -> DataFrame:
        """Read the warehouse's daily utilization facts, including duplicates and restatements."""
        return self.read("aircraft_utilization")

    def interruptions(self, subsystem: str | None = None) -> DataFrame:
        """Read the maintenance log, pushing the optional subsystem filter down to the source."""
        table = "operation_interruptions"
        interruptions_df = self.source(table).read(self.spark, table)
        if subsystem is not None:
            interruptions_df = interruptions_df.filter(
                has_code(interruptions_df, "subsystem", subsystem)
            )
        return conform_to_schema(interruptions_df, TABLE_SCHEMAS[table], table)

    def requests(self) -> DataFrame:
        """Read the raw prediction requests as they were entered."""
        return self.read("prediction_requests")

    def saved_matrix(self) -> DataFrame:
        """Read the saved training matrix as numbered rows with unparsed string fields."""
        return self.read("stored_matrix")

    def tree_nodes(self) -> DataFrame:
        """Read the saved decision trees, one row per node."""
        return self.read("stored_tree")
