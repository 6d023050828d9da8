"""Time-series features over each aircraft's history.

The windows run over data already aggregated to one row per aircraft-day, so their size depends
only on the length of the history, not on the number of readings.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from hangarcast.datasets import load_event_days
from hangarcast.operators.sensor import (
    compute_daily_means,
    compute_daily_totals,
    drop_null_values,
)
from hangarcast.operators.sequences import with_ewma
from hangarcast.operators.utilization import get_latest_utilization
from hangarcast.schemas import DAY_KEY, MEASURES, SUBSYSTEM
from hangarcast.sources import FleetData


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-day usage totals and current and prior week sensor means per utilization day.

    Each window spans seven calendar days, however many of them have data. Readings are included
    even on days that are missing from the warehouse.
    """
    data = FleetData(spark, data_dir)
    days = get_latest_utilization(data.utilization()).join(
        compute_daily_totals(data.readings()), DAY_KEY, "full"
    )
    window = Window.partitionBy("aircraftid").orderBy("day_number")
    window_7d = window.rangeBetween(-6, 0)
    window_prev_7d = window.rangeBetween(-13, -7)

    def rolling_sensor_mean(frame: WindowSpec) -> Column:
        return F.try_divide(
            F.sum("value_sum").over(frame), F.sum("n_values").over(frame)
        )

    features = days.withColumn("day_number", F.unix_date("timeid")).select(
        *DAY_KEY,
        "loaded_at",
        F.count("loaded_at").over(window_7d).alias("n_days"),
        *(
            F.sum(measure).over(window_7d).alias(f"{measure}_7d")
            for measure in MEASURES
        ),
        rolling_sensor_mean(window_7d).alias("avg_value_7d"),
        rolling_sensor_mean(window_prev_7d).alias("avg_value_prev_7d"),
    )
    return _filter_utilization_days(features)


def interruption_distance(
    spark: SparkSession, data_dir: str, subsystem: str = SUBSYSTEM
) -> DataFrame:
    """Compute usage since the last interruption and days until the next, per utilization day.

    The day of an interruption belongs to the interval leading up to it: the running totals reset
    on the following day.
    """
    data = FleetData(spark, data_dir)
    events = load_event_days(data, subsystem).select(
        *DAY_KEY, F.col("timeid").alias("event_day")
    )
    aircraft_window = Window.partitionBy("aircraftid")
    preceding_window = aircraft_window.orderBy("timeid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # A running frame in descending order is linear; an unbounded following frame is quadratic.
    lookahead_window = aircraft_window.orderBy(F.desc("timeid"))
    interval_window = Window.partitionBy("aircraftid", "last_event").orderBy("timeid")

    def running_total(measure: str) -> Column:
        return F.coalesce(F.sum(measure).over(interval_window), F.lit(0))

    days_with_events = (
        get_latest_utilization(data.utilization())
        .join(events, DAY_KEY, "full")
        .withColumn("next_event", F.min("event_day").over(lookahead_window))
        .withColumn("last_event", F.max("event_day").over(preceding_window))
    )
    return _filter_utilization_days(
        days_with_events.select(
            *DAY_KEY,
            "loaded_at",
            F.datediff("next_event", "timeid").alias("days_to_next"),
            F.datediff("timeid", "last_event").alias("days_since_last"),
            running_total("flighthours").alias("hours_since"),
            running_total("flightcycles").alias("cycles_since"),
        )
    )


def sensor_smoothed_level(
    spark: SparkSession, data_dir: str, weight: float = 0.25
) -> DataFrame:
    """Smooth each aircraft's daily sensor mean with an exponentially weighted moving average.

    ``weight`` is the smoothing factor applied to the latest day. Days without values are skipped.
    """
    daily_means = compute_daily_means(
        drop_null_values(FleetData(spark, data_dir).readings())
    )
    return with_ewma(
        daily_means, "aircraftid", "timeid", "avg_value", weight, "smoothed_value"
    )


def _filter_utilization_days(days: DataFrame) -> DataFrame:
    return days.filter(F.col("loaded_at").isNotNull()).drop("loaded_at")
