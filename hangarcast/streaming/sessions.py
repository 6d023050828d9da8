"""Gap-based sessionization of aircraft sensor readings into flight sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.functions.dates import truncate_to_month, to_epoch_seconds
from hangarcast.operators.projection import sum_columns
from hangarcast.operators.sensor import (
    filter_dated_readings,
    mean_value,
    value_total_aggs,
)
from hangarcast.operators.sequences import sessionize_intervals
from hangarcast.sinks.scratch import create_scratch_folder
from hangarcast.sinks.stored_table import PARTITION_COLUMN, Batch, StoredTable
from hangarcast.sources import FleetData
from hangarcast.streaming.job import StreamJob

SESSION_GAP_SECONDS = 30 * 60
SESSION_SCHEMA = """
    aircraftid string, first_at timestamp_ntz, last_at timestamp_ntz, n_readings bigint,
    n_values bigint, value_sum double
"""


class _PartialSessions(StoredTable):
    """Partial sessions, partitioned by month and merged on read and during compaction."""

    def __init__(self, spark: SparkSession, path: str, max_gap_seconds: int) -> None:
        super().__init__(spark, path, SESSION_SCHEMA, truncate_to_month("first_at"))
        self._max_silence = max_gap_seconds

    def sessions(self) -> DataFrame:
        return self._joined(self.read(), ["aircraftid"])

    def compacted(self, partials_df: DataFrame) -> DataFrame:
        return self._joined(
            partials_df.select("*", self.partition), ["aircraftid", PARTITION_COLUMN]
        )

    def _joined(self, partials_df: DataFrame, keys: list[str]) -> DataFrame:
        start = to_epoch_seconds("first_at")
        end = to_epoch_seconds("last_at")
        return sessionize_intervals(
            partials_df, keys, start, end, self._max_silence
        ).agg(
            *_session_bound_aggs("first_at", "last_at"),
            *sum_columns("n_readings", "n_values", "value_sum"),
        )


class FlightSessions(StreamJob):
    """Maintains flight sessions that late-arriving readings can extend or merge.

    Readings are pre-aggregated into time buckets as wide as the session gap. A session boundary
    cannot fall inside a bucket, so the result is unchanged, and even a heavily skewed aircraft is
    reduced to a few dozen rows per day. Each micro-batch writes only its own buckets.
    """

    def __init__(
        self,
        data: FleetData,
        output_dir: str,
        max_silence_seconds: int = SESSION_GAP_SECONDS,
    ) -> None:
        super().__init__(data, output_dir)
        self.max_silence = max_silence_seconds
        self.table = _PartialSessions(
            data.spark, f"{output_dir}/sessions", max_silence_seconds
        )

    def source(self) -> DataFrame:
        readings_df = filter_dated_readings(self.data.stream("sensor_readings"))
        return readings_df.select("aircraftid", "read_at", "sensor_value")

    def apply(self, batch: Batch, batch_df: DataFrame) -> None:
        partials_df = batch_df.groupBy(
            "aircraftid", F.floor(to_epoch_seconds("read_at") / self.max_silence)
        ).agg(
            *_session_bound_aggs("read_at", "read_at"),
            F.count("*").alias("n_readings"),
            *value_total_aggs(),
        )
        self.table.append(batch, partials_df)

    def result(self) -> DataFrame:
        sessions_df = self.table.sessions()
        return sessions_df.select(
            "aircraftid", "first_at", "last_at", "n_readings", mean_value()
        )


def _session_bound_aggs(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("first_at"), F.max(end_col).alias("last_at")]


def stream_flight_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    max_silence_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Sessionize streaming readings, splitting on gaps over ``max_silence_seconds`` (default 30 min)."""
    output_dir = output or create_scratch_folder(spark, "sessions")
    return FlightSessions(
        FleetData(spark, data_dir), output_dir, max_silence_seconds
    ).run(every)
