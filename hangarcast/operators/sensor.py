"""The sensor feature: the mean of all readings of an aircraft-day.

Means are kept as the partial aggregates ``value_sum`` and ``n_values``. These are additive across
flights, days and batches, which weights every reading equally and avoids averaging averages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarcast.functions.dates import truncate_to_day
from hangarcast.schemas import DAY_KEY


def filter_dated_readings(readings: DataFrame) -> DataFrame:
    """Keep the readings that have a timestamp and add its date as ``timeid``."""
    return readings.filter(F.col("read_at").isNotNull()).withColumn(
        "timeid", truncate_to_day("read_at")
    )


def drop_null_values(readings: DataFrame) -> DataFrame:
    """Drop the readings with a null ``sensor_value``."""
    return readings.filter(F.col("sensor_value").isNotNull())


def value_total_aggs(value: Column | str = "sensor_value") -> list[Column]:
    """Return the ``n_values`` and ``value_sum`` aggregations over readings."""
    return [F.count(value).alias("n_values"), F.sum(value).alias("value_sum")]


def mean_value() -> Column:
    """Compute ``avg_value`` from the totals; null if there are no values."""
    return F.try_divide("value_sum", "n_values").alias("avg_value")


def compute_daily_totals(readings: DataFrame) -> DataFrame:
    """Aggregate readings to ``n_readings``, ``n_values`` and ``value_sum`` per aircraft-day."""
    return (
        filter_dated_readings(readings)
        .groupBy(*DAY_KEY)
        .agg(F.count("*").alias("n_readings"), *value_total_aggs())
    )


def compute_daily_means(readings: DataFrame) -> DataFrame:
    """Aggregate readings to ``avg_value`` per aircraft-day; null if all its values are null."""
    return compute_daily_totals(readings).select(*DAY_KEY, mean_value())
