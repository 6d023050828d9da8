"""The labelled matrix, updated incrementally from three input streams."""

from pyspark.sql import Column, DataFrame, SparkSession

from hangarcast.operators.ledger import (
    LEDGER_SCHEMA,
    LEDGER_AGGREGATIONS,
    fact_aggregations,
    build_ledger_facts,
    ledger_to_matrix,
)
from hangarcast.schemas import DAY_KEY, FEATURES
from hangarcast.sinks.daily_table import DailyTable
from hangarcast.sinks.scratch import create_scratch_folder
from hangarcast.sinks.stored_table import Batch
from hangarcast.sources import FleetData
from hangarcast.streaming.job import StreamJob


class StoredMatrix(DailyTable):
    """The persisted labelled matrix, populated from ``build_ledger_facts``.

    It also stores aircraft-days that are still missing utilization or readings, so source data
    may arrive in any order.
    """

    SCHEMA = LEDGER_SCHEMA
    TOTALS = LEDGER_AGGREGATIONS

    def summarize(self) -> list[Column]:
        return fact_aggregations()

    def matrix(self) -> DataFrame:
        return ledger_to_matrix(self.read()).select(*DAY_KEY, *FEATURES, "label")


class LiveMatrix(StreamJob):
    """Upserts new, restated and relabelled aircraft-days into a stored matrix.

    The streams are unioned rather than joined, so the result does not depend on which stream
    delivers data for an aircraft-day first, or on how far the others lag behind.
    """

    def __init__(self, data: FleetData, folder: str) -> None:
        super().__init__(data, folder)
        self.table = StoredMatrix(data.spark, f"{folder}/matrix")

    def source(self) -> DataFrame:
        return build_ledger_facts(
            self.data.stream("aircraft_utilization"),
            self.data.stream("sensor_readings"),
            self.data.stream("operation_interruptions"),
        ).select(*self.table.schema.names)

    def apply(self, batch: Batch, batch_df: DataFrame) -> None:
        self.table.add(batch, batch_df)

    def result(self) -> DataFrame:
        return self.table.matrix()


def stream_labelled_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the labelled matrix from streams of utilization, readings and interruptions."""
    folder = output or create_scratch_folder(spark, "live-matrix")
    return LiveMatrix(FleetData(spark, data_dir), folder).run(every)
