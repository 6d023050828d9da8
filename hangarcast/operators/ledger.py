"""A ledger of partial aggregates for updating the matrix incrementally.

Source rows become facts keyed by aircraft-day, with associative and commutative aggregations.
Merging the stored ledger with new facts therefore gives the same matrix as a full rebuild.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarcast.functions.classes import bool_to_label
from hangarcast.operators.labels import expand_over_horizon, subsystem_events
from hangarcast.operators.projection import (
    columns_from_sql,
    sql_sum_exprs,
    union_by_name,
)
from hangarcast.operators.sensor import filter_dated_readings, mean_value
from hangarcast.operators.utilization import LATEST_MEASURE_EXPRS
from hangarcast.schemas import DAY_KEY, HORIZON_DAYS, MEASURES, SUBSYSTEM

# A source's columns are null until it has contributed to the aircraft-day.
LEDGER_SCHEMA = """
    aircraftid string, timeid date,
    flighthours double, flightcycles int, delayedminutes double, loaded_at timestamp_ntz,
    n_loads bigint, n_readings bigint, n_values bigint, value_sum double, n_causes bigint
"""
LEDGER_AGGREGATIONS = {
    **LATEST_MEASURE_EXPRS,
    **sql_sum_exprs("n_loads", "n_readings", "n_values", "value_sum", "n_causes"),
}


def build_ledger_facts(
    utilization: DataFrame,
    readings: DataFrame,
    interruptions: DataFrame,
    subsystem: str = SUBSYSTEM,
    horizon_days: int = HORIZON_DAYS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Union three batch or streaming sources into ledger facts, retaining the ``keep`` columns.

    Every fact has an ``arrived_at``. Readings also have a ``flight_checksum``, a hash of the
    file name and landing time.
    """
    one = F.lit(1).cast("long")
    horizon_events = expand_over_horizon(
        subsystem_events(interruptions, subsystem), horizon_days
    )
    return union_by_name(
        utilization.select(
            *DAY_KEY,
            *keep,
            *MEASURES,
            "loaded_at",
            one.alias("n_loads"),
            F.col("loaded_at").alias("arrived_at"),
        ),
        filter_dated_readings(readings).select(
            *DAY_KEY,
            *keep,
            F.hash("file_name", "landed_at").alias("flight_checksum"),
            one.alias("n_readings"),
            F.col("sensor_value").isNotNull().cast("long").alias("n_values"),
            F.col("sensor_value").alias("value_sum"),
            F.col("landed_at").alias("arrived_at"),
        ),
        horizon_events.select(
            *DAY_KEY,
            *keep,
            one.alias("n_causes"),
            F.col("recorded_at").alias("arrived_at"),
        ),
    )


def fact_aggregations() -> list[Column]:
    """Return aggregations that merge facts, ledger rows or both into one ledger row."""
    return columns_from_sql(LEDGER_AGGREGATIONS)


def ledger_to_matrix(ledger: DataFrame) -> DataFrame:
    """Keep ledger rows with both utilization and readings, adding ``avg_value`` and ``label``."""
    return ledger.filter(
        F.col("n_loads").isNotNull() & F.col("n_readings").isNotNull()
    ).select(
        "*", mean_value(), bool_to_label(F.col("n_causes").isNotNull()).alias("label")
    )
