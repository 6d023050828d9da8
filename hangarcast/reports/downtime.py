"""Aircraft downtime caused by unscheduled maintenance."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangarcast.functions.dates import (
    SECONDS_PER_DAY,
    truncate_to_month,
    to_epoch_seconds,
)
from hangarcast.schemas import SUBSYSTEM
from hangarcast.sources import FleetData

MONTH_KEY = ["aircraftid", "month_start"]


def aircraft_downtime(
    spark: SparkSession, data_dir: str, subsystem: str = SUBSYSTEM
) -> DataFrame:
    """Compute monthly downtime per aircraft and the portion caused solely by ``subsystem``.

    Overlapping or adjacent events are merged into one outage to avoid double counting.
    ``avoidable_seconds`` is the downtime that would be saved if the subsystem never failed.
    Events are first split at month boundaries and aggregated by start time, which bounds the
    number of rows to sort in each window partition.
    """
    is_other_subsystem = ~F.col("subsystem").eqNullSafe(subsystem)
    intervals_df = (
        _split_events_by_month(FleetData(spark, data_dir).interruptions())
        .groupBy(*MONTH_KEY, "start")
        .agg(
            F.max("end").alias("end"),
            F.max(F.when(is_other_subsystem, F.col("end"))).alias("other_end"),
        )
    )
    preceding_window = Window.partitionBy(*MONTH_KEY).orderBy("start")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_max_ends = {
        f"{end_col}_before": F.max(end_col).over(preceding_window)
        for end_col in ("end", "other_end")
    }

    def sum_downtime(end_col: str) -> Column:
        return F.sum(
            F.greatest(
                F.col(end_col) - F.greatest("start", f"{end_col}_before"), F.lit(0)
            )
        )

    is_outage_start = F.col("end_before").isNull() | (
        F.col("start") > F.col("end_before")
    )
    monthly_groups = intervals_df.withColumns(prior_max_ends).groupBy(*MONTH_KEY)
    return monthly_groups.agg(
        F.count_if(is_outage_start).alias("n_outages"),
        sum_downtime("end").alias("down_seconds"),
        (sum_downtime("end") - sum_downtime("other_end")).alias("avoidable_seconds"),
        (
            1
            - sum_downtime("end")
            / (_month_boundary_seconds(1) - _month_boundary_seconds(0))
        ).alias("availability"),
    )


def _split_events_by_month(events_df: DataFrame) -> DataFrame:
    """Split events at month boundaries, returning ``start`` and ``end`` in epoch seconds."""
    end = to_epoch_seconds("starttime") + F.col("duration_minutes").cast("long") * 60
    last_day = F.date_from_unix_date(F.floor((end - 1) / SECONDS_PER_DAY).cast("int"))
    first_month = truncate_to_month("starttime")
    max_month_offset = F.months_between(F.trunc(last_day, "month"), first_month).cast(
        "int"
    )
    return (
        events_df.dropna(subset=["aircraftregistration", "starttime"])
        .filter(F.col("duration_minutes") > 0)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), max_month_offset)))
        .withColumn("month_start", F.add_months(first_month, "offset"))
        .select(
            F.col("aircraftregistration").alias("aircraftid"),
            "month_start",
            "subsystem",
            F.greatest(to_epoch_seconds("starttime"), _month_boundary_seconds(0)).alias(
                "start"
            ),
            F.least(end, _month_boundary_seconds(1)).alias("end"),
        )
    )


def _month_boundary_seconds(month_offset: int) -> Column:
    return (
        F.unix_date(F.add_months("month_start", month_offset)).cast("long")
        * SECONDS_PER_DAY
    )
