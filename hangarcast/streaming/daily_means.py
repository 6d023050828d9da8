"""Daily sensor means, updated incrementally as flight files or readings arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hangarcast.functions.dates import truncate_to_day, truncate_to_month
from hangarcast.operators.flight_files import (
    parse_lines,
    extract_readings,
    extract_rejects,
)
from hangarcast.operators.projection import sql_sum_exprs
from hangarcast.operators.sensor import (
    filter_dated_readings,
    mean_value,
    value_total_aggs,
)
from hangarcast.schemas import DAY_KEY, TABLE_SCHEMAS
from hangarcast.sinks.daily_table import DailyTable
from hangarcast.sinks.scratch import cached, create_scratch_folder, temporary_table
from hangarcast.sinks.stored_table import Batch, StoredTable
from hangarcast.sources import FleetData, LandingFolder
from hangarcast.sources.landing import LandingStream
from hangarcast.streaming.job import StreamJob

QUARANTINE_SCHEMA = (
    "file_name string, reason string, raw_line string, landed_at timestamp_ntz"
)
SWEPT_SCHEMA = "file_name string, landed_at timestamp_ntz, file_text string, sweep int"
GRACE_DAYS = 2


class _FileTotals(DailyTable):
    SCHEMA = "aircraftid string, timeid date, n_files bigint, n_values bigint, value_sum double"
    TOTALS = sql_sum_exprs("n_files", "n_values", "value_sum")

    def summarize(self) -> list[Column]:
        return [F.count_distinct("file_name").alias("n_files"), *value_total_aggs()]


class FlightFileWatcher(StreamJob):
    """Updates the daily sensor means as flight files land.

    Unparseable input goes to ``quarantine`` and does not fail the stream. Streams skip empty and
    hidden files, so a separate sweep ingests them: at the end of a one-off run, or after each
    micro-batch of a continuous run. The ``swept`` table tracks those files, and the file lists
    in ``arrivals`` track all others.
    """

    def __init__(self, data: FleetData, folder: str) -> None:
        super().__init__(data, folder)
        self.days = _FileTotals(data.spark, f"{folder}/days")
        self.quarantine = StoredTable(
            data.spark,
            f"{folder}/quarantine",
            QUARANTINE_SCHEMA,
            truncate_to_month("landed_at"),
        )
        self._swept = StoredTable(data.spark, f"{folder}/swept", SWEPT_SCHEMA, F.lit(0))
        self._is_lasting = False
        self._arrivals = None
        if isinstance(source := data.source("sensor_files"), LandingFolder):
            self._arrivals = LandingStream(data.spark, source, f"{folder}/arrivals")

    def source(self) -> DataFrame:
        files_df = (
            self._arrivals.stream()
            if self._arrivals
            else self.data.stream("sensor_files")
        )
        return parse_lines(files_df)

    def start(self, every: str | None = None) -> StreamingQuery:
        self._is_lasting = every is not None
        if self._arrivals:
            self._arrivals.announce()
        return super().start(every)

    def run(self, every: str | None = None) -> DataFrame:
        with self.data.tuned_for("sensor_files"):
            self.start(every).awaitTermination()
        self._sweep()
        return self.result()

    def apply(self, batch: Batch, batch_df: DataFrame) -> None:
        self._take_in(batch, batch_df)
        if self._is_lasting and self._arrivals:
            self._arrivals.announce()
            self._sweep()

    def result(self) -> DataFrame:
        return self.days.read().select(*DAY_KEY, "n_files", "n_values", mean_value())

    def _take_in(self, batch: Batch, lines_df: DataFrame) -> None:
        with cached(lines_df):
            if self._arrivals and not lines_df.count():
                return
            self.quarantine.append(batch, extract_rejects(lines_df).hint("rebalance"))
            self.days.add(batch, filter_dated_readings(extract_readings(lines_df)))

    def _sweep(self) -> None:
        source = self.data.source("sensor_files")
        if not isinstance(source, LandingFolder):
            return
        self._finish_last_sweep()
        sweep_id = self._swept.version() + 1
        ignored_df = source.unstreamed(self.data.spark, known=self._swept.read())
        with temporary_table(
            ignored_df.withColumn("sweep", F.lit(sweep_id)), "swept"
        ) as new_files_df:
            if not new_files_df.isEmpty():
                self._swept.append(Batch("sweep", sweep_id), new_files_df)
        self._finish_last_sweep()

    def _finish_last_sweep(self) -> None:
        batch = Batch("sweep", self._swept.version())
        if batch.position and not self.days.has_applied(batch):
            files_df = self._swept.read().filter(F.col("sweep") == batch.position)
            self._take_in(batch, parse_lines(files_df))


class _OnTimeTotals(DailyTable):
    SCHEMA = """
        aircraftid string, timeid date, n_on_time bigint, n_late bigint, n_values bigint,
        value_sum double
    """
    TOTALS = sql_sum_exprs("n_on_time", "n_late", "n_values", "value_sum")

    def summarize(self) -> list[Column]:
        is_on_time = ~F.col("is_late")
        return [
            F.count_if(is_on_time).alias("n_on_time"),
            F.count_if("is_late").alias("n_late"),
            *value_total_aggs(F.when(is_on_time, F.col("sensor_value"))),
        ]


class ClosedDays(StreamJob):
    """Publishes daily means that become final ``grace_days`` after the day has ended.

    Late readings are counted and stored in ``late``. Lateness is based on each row's landing
    time rather than a watermark, so replaying history gives the same means as the live run.
    """

    def __init__(
        self, data: FleetData, folder: str, grace_days: int = GRACE_DAYS
    ) -> None:
        super().__init__(data, folder)
        self.grace_days = grace_days
        self.days = _OnTimeTotals(data.spark, f"{folder}/days")
        self.late = StoredTable(
            data.spark,
            f"{folder}/late",
            TABLE_SCHEMAS["sensor_readings"],
            truncate_to_month("landed_at"),
        )

    def source(self) -> DataFrame:
        is_late = F.datediff(truncate_to_day("landed_at"), "timeid") > self.grace_days
        return filter_dated_readings(self.data.stream("sensor_readings")).withColumn(
            "is_late", is_late
        )

    def apply(self, batch: Batch, batch_df: DataFrame) -> None:
        self.late.append(batch, batch_df.filter("is_late"))
        self.days.add(batch, batch_df)

    def result(self) -> DataFrame:
        return self.days.read().select(*DAY_KEY, "n_on_time", "n_late", mean_value())


def stream_sensor_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Watch the landing folder and update the daily sensor means as flight files arrive."""
    folder = output or create_scratch_folder(spark, "file-watcher")
    return FlightFileWatcher(FleetData(spark, data_dir), folder).run(every)


def stream_closed_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Publish daily sensor means, final after a grace period, and store late readings separately."""
    folder = output or create_scratch_folder(spark, "closed-days")
    return ClosedDays(FleetData(spark, data_dir), folder, grace_days).run(every)
