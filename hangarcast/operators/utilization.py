"""Daily utilization facts from the warehouse, which later loads may duplicate or restate."""

from pyspark.sql import Column, DataFrame

from hangarcast.operators.projection import columns_from_sql
from hangarcast.schemas import DAY_KEY, MEASURES

LATEST_MEASURE_EXPRS = {
    **{measure: f"max_by({measure}, loaded_at)" for measure in MEASURES},
    "loaded_at": "max(loaded_at)",
}


def latest_measure_aggs() -> list[Column]:
    """Return aggregations for the latest load's measures and ``loaded_at``, including nulls."""
    return columns_from_sql(LATEST_MEASURE_EXPRS)


def get_latest_utilization(utilization: DataFrame) -> DataFrame:
    """Return the most recently loaded record for each aircraft-day."""
    return utilization.groupBy(*DAY_KEY).agg(*latest_measure_aggs())


def get_fleet_aircraft(utilization: DataFrame) -> DataFrame:
    """Return the distinct aircraft registrations in the warehouse."""
    return utilization.select("aircraftid").distinct()
