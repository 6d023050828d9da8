"""Stored tables that sync incrementally from their sources, without rereading earlier rows.

After each run a table matches a full rebuild, regardless of late-arriving or backdated rows and
replaced source files. With ``absent="keep"`` a source only needs to contain the new files, for
example when old ones are purged.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.functions.dates import day_literal, truncate_to_day
from hangarcast.operators.ledger import (
    LEDGER_SCHEMA,
    LEDGER_AGGREGATIONS,
    fact_aggregations,
    build_ledger_facts,
    ledger_to_matrix,
)
from hangarcast.operators.projection import sql_sum_exprs
from hangarcast.operators.sensor import (
    filter_dated_readings,
    mean_value,
    value_total_aggs,
)
from hangarcast.operators.utilization import LATEST_MEASURE_EXPRS
from hangarcast.schemas import DAY_KEY, DELIVERY_COLUMN, FEATURES, MEASURES
from hangarcast.sinks.daily_table import (
    MONTH_COLUMN,
    SyncedDailyTable,
    partial_aggregate_key,
)
from hangarcast.sinks.scratch import create_scratch_folder
from hangarcast.sources import FleetData

MATRIX_SOURCES = ["aircraft_utilization", "sensor_readings", "operation_interruptions"]


class DailySensorTable(SyncedDailyTable):
    """Daily sensor totals aggregated from dated readings."""

    SCHEMA = """
        aircraftid string, timeid date, n_values bigint, value_sum double,
        last_landed_at timestamp_ntz
    """
    TOTALS = sql_sum_exprs("n_values", "value_sum") | {
        "n_batches": f"count(DISTINCT {MONTH_COLUMN})",
        "last_landed_at": "max(last_landed_at)",
    }

    def summarize(self, readings: DataFrame) -> DataFrame:
        grouped = filter_dated_readings(readings).groupBy(
            *partial_aggregate_key("landed_at")
        )
        return grouped.agg(
            *value_total_aggs(), F.max("landed_at").alias("last_landed_at")
        )

    def means(self) -> DataFrame:
        return self.read().select(
            *DAY_KEY, "n_values", mean_value(), "n_batches", "last_landed_at"
        )


class CurrentUtilization(SyncedDailyTable):
    """The latest warehouse record for each aircraft-day."""

    SCHEMA = """
        aircraftid string, timeid date, flighthours double, flightcycles int,
        delayedminutes double, loaded_at timestamp_ntz
    """
    TOTALS = LATEST_MEASURE_EXPRS | {
        "first_loaded_at": "min(loaded_at)",
        "n_versions": "count(DISTINCT loaded_at)",
    }

    def summarize(self, utilization: DataFrame) -> DataFrame:
        return utilization.select(
            *partial_aggregate_key("loaded_at"), *MEASURES, "loaded_at"
        ).distinct()


class IncrementalMatrix(SyncedDailyTable):
    """The labelled matrix, updated incrementally from the ``MATRIX_SOURCES`` tables.

    It also stores aircraft-days that are still missing utilization or readings, so source data
    can arrive in any order. A day's ``flight_checksum`` changes whenever a reading is added or
    removed, even if its mean is unchanged.
    """

    SCHEMA = f"{LEDGER_SCHEMA}, flight_checksum bigint, arrived_on date"
    TOTALS = LEDGER_AGGREGATIONS | sql_sum_exprs("flight_checksum")

    def summarize(self, *tables: DataFrame) -> DataFrame:
        return (
            build_ledger_facts(*tables, keep=[DELIVERY_COLUMN])
            .withColumn("arrived_on", truncate_to_day("arrived_at"))
            .groupBy(*DAY_KEY, DELIVERY_COLUMN, "arrived_on")
            .agg(
                *fact_aggregations(), F.sum("flight_checksum").alias("flight_checksum")
            )
            .select("*", partial_aggregate_key("arrived_on")[-1])
        )

    def changes_since(self, cutoff_date: date) -> DataFrame:
        """Return the matrix with ``old_label`` and ``change_type`` from this arrival date on."""
        n_rows = F.col("n_loads") + F.col("n_readings")
        old_partials = self.parts().filter(
            F.col("arrived_on") < day_literal(cutoff_date)
        )
        old_matrix = ledger_to_matrix(
            old_partials.groupBy(*DAY_KEY).agg(*fact_aggregations())
        ).select(
            *DAY_KEY, F.col("label").alias("old_label"), n_rows.alias("n_old_rows")
        )
        is_changed = (n_rows > F.col("n_old_rows")) | (
            F.col("label") != F.col("old_label")
        )
        change_type = (
            F.when(F.col("old_label").isNull(), "inserted")
            .when(is_changed, "updated")
            .otherwise("unchanged")
            .alias("change_type")
        )
        joined = ledger_to_matrix(self.read()).join(old_matrix, DAY_KEY, "left")
        return joined.select(*DAY_KEY, *FEATURES, "label", "old_label", change_type)


def sensor_daily_incremental(
    spark: SparkSession, data_dir: str, output: str | None = None, absent: str = "drop"
) -> DataFrame:
    """Incrementally update a stored table of daily sensor means, batched by landing month."""
    table = DailySensorTable(
        spark, output or create_scratch_folder(spark, "daily-means")
    )
    _sync_table(table, FleetData(spark, data_dir), ["sensor_readings"], absent)
    return table.means()


def utilization_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, absent: str = "drop"
) -> DataFrame:
    """Upsert the latest row per aircraft-day from loads that duplicate or restate earlier days."""
    table = CurrentUtilization(
        spark, output or create_scratch_folder(spark, "utilization")
    )
    _sync_table(table, FleetData(spark, data_dir), ["aircraft_utilization"], absent)
    return table.read()


def matrix_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: str = "2024-03-01",
    absent: str = "drop",
) -> DataFrame:
    """Incrementally refresh a stored matrix and report its changes since the ``cutoff`` date.

    Late-arriving utilization and readings update their days, and late interruptions relabel the
    preceding week. The first run backfills the matrix by arrival month. Later runs read only new
    source files.
    """
    cutoff_date = date.fromisoformat(cutoff)
    table = IncrementalMatrix(spark, output or create_scratch_folder(spark, "matrix"))
    _sync_table(table, FleetData(spark, data_dir), MATRIX_SOURCES, absent)
    return table.changes_since(cutoff_date)


def _sync_table(
    table: SyncedDailyTable, data: FleetData, sources: list[str], absent: str
) -> None:
    if absent not in ("drop", "keep"):
        raise ValueError(f"absent must be 'drop' or 'keep', not {absent!r}")
    table.follow(*map(data.deliveries, sources), keep_absent=absent == "keep")
