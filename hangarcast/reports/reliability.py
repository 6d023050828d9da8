"""Reports on fleet utilization, interruption frequency and candidate prediction targets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangarcast.datasets import load_event_days, load_positive_days
from hangarcast.functions.classes import is_maintenance
from hangarcast.functions.dates import truncate_to_day, explode_range, truncate_to_month
from hangarcast.literals import create_literal_df
from hangarcast.operators.labels import dated_events, with_label
from hangarcast.operators.projection import union_by_name, sum_columns
from hangarcast.operators.sensor import (
    compute_daily_means,
    compute_daily_totals,
    drop_null_values,
)
from hangarcast.operators.sequences import sessionize_intervals
from hangarcast.operators.utilization import get_fleet_aircraft, get_latest_utilization
from hangarcast.schemas import DAY_KEY, MEASURES, SUBSYSTEM
from hangarcast.sinks.scratch import materialize
from hangarcast.sources import FleetData

TOTAL_LABEL = "ALL"


def fleet_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum hours, cycles, delay and Maintenance days by aircraft, by month, by both and overall."""
    data = FleetData(spark, data_dir)
    monthly_df = (
        with_label(get_latest_utilization(data.utilization()), load_positive_days(data))
        .groupBy("aircraftid", truncate_to_month("timeid").alias("month"))
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(is_maintenance("label")).alias("n_maintenance_days"),
            *sum_columns(*MEASURES),
        )
    )
    sum_exprs = sum_columns("n_days", "n_maintenance_days", *MEASURES)
    year_month = F.date_format("month", "yyyy-MM").alias("year_month")
    cube_df = monthly_df.cube("aircraftid", year_month).agg(*sum_exprs)
    # cube() produces no grand total row for empty input, so supply one in that case.
    zero_total_df = create_literal_df(
        spark, [(0, 0)], "n_days bigint, n_maintenance_days bigint"
    )
    return union_by_name(
        cube_df, zero_total_df.filter(~data.utilization().exists())
    ).fillna(TOTAL_LABEL)


def interruption_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subsystems each month by the fleet's interruption days per 1,000 flight hours."""
    data = FleetData(spark, data_dir)
    utilization_df = data.utilization()
    month_start = truncate_to_month("timeid").alias("month_start")
    grouped_by_month = get_latest_utilization(utilization_df).groupBy(month_start)
    hours_df = grouped_by_month.agg(F.sum("flighthours").alias("fleet_hours"))
    # Count distinct days with a day-of-month bitmask to avoid an extra shuffle.
    day_bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth("timeid") - 1)
    counts_df = (
        dated_events(data.interruptions())
        .groupBy("subsystem", month_start, "aircraftid")
        .agg(F.bit_count(F.bit_or(day_bit)).alias("n_days"))
        .join(get_fleet_aircraft(utilization_df), "aircraftid")
        .groupBy("subsystem", "month_start")
        .agg(*sum_columns("n_days"), F.count("*").alias("n_aircraft"))
    )
    rank_window = Window.partitionBy("month_start").orderBy(F.desc("n_days"))
    return (
        counts_df.join(hours_df, "month_start", "left")
        .fillna({"fleet_hours": 0.0})
        .select(
            *counts_df.columns,
            "fleet_hours",
            F.try_divide(1000 * F.col("n_days"), "fleet_hours").alias("rate"),
            F.rank().over(rank_window).alias("month_rank"),
        )
    )


def interruption_survival(
    spark: SparkSession, data_dir: str, subsystem: str = SUBSYSTEM
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for the number of days between interruptions.

    Each aircraft's last interval is right-censored at the end of the interruption log.
    """
    data = FleetData(spark, data_dir)
    log_end = data.interruptions().agg(F.max(truncate_to_day("starttime"))).scalar()
    next_day = F.lead("timeid").over(Window.partitionBy("aircraftid").orderBy("timeid"))
    durations_df = (
        load_event_days(data, subsystem)
        .withColumn("next_day", next_day)
        .withColumn("spell_days", F.datediff(F.coalesce("next_day", log_end), "timeid"))
        .groupBy("spell_days")
        .agg(F.count("*").alias("n_spells"), F.count("next_day").alias("n_events"))
    )
    # Unpartitioned windows are safe here: one row per duration, bounded by the log's span in days.
    at_risk_window = Window.orderBy(F.desc("spell_days"))
    survival_window = Window.orderBy("spell_days")
    return durations_df.withColumn(
        "n_at_risk", F.sum("n_spells").over(at_risk_window)
    ).select(
        "spell_days",
        "n_at_risk",
        "n_events",
        (F.col("n_spells") - F.col("n_events")).alias("n_censored"),
        F.product(1 - F.col("n_events") / F.col("n_at_risk"))
        .over(survival_window)
        .alias("survival"),
    )


def recurring_faults(
    spark: SparkSession, data_dir: str, max_gap_days: int = 10, min_days: int = 2
) -> DataFrame:
    """Find series of recurring interruptions per aircraft and subsystem, a sign of failed repairs.

    A series has interruptions on at least ``min_days`` days, each at most ``max_gap_days`` after
    the previous one. Events on the same day may be duplicate log entries, so they count once.
    """
    keys = ["aircraftid", "subsystem"]
    day_number = F.unix_date("timeid")
    events_df = dated_events(FleetData(spark, data_dir).interruptions())
    event_days_df = events_df.select(*keys, "timeid").distinct()
    series_df = sessionize_intervals(
        event_days_df, keys, day_number, day_number, max_gap_days
    ).agg(
        F.min("timeid").alias("first_day"),
        F.max("timeid").alias("last_day"),
        F.count("*").alias("n_days"),
    )
    return series_df.filter(F.col("n_days") >= min_days).drop("span_no")


def sensor_lead_up_profile(
    spark: SparkSession, data_dir: str, days_before: int = 14, days_after: int = 7
) -> DataFrame:
    """Compute the mean daily sensor level around interruptions to validate the horizon length."""
    data = FleetData(spark, data_dir)
    event_levels_df = (
        load_event_days(data)
        .withColumn("day_offset", explode_range(-days_before, days_after))
        .withColumn("timeid", F.date_add("timeid", "day_offset"))
        .join(compute_daily_means(drop_null_values(data.readings())), DAY_KEY)
    )
    offsets_df = create_literal_df(
        spark, zip(range(-days_before, days_after + 1)), "day_offset int"
    )
    return (
        union_by_name(event_levels_df, offsets_df)
        .groupBy("day_offset")
        .agg(
            F.count("avg_value").alias("n_pairs"),
            F.avg("avg_value").alias("mean_level"),
        )
    )


def label_sweep(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = (1, 3, 7, 14, 30)
) -> DataFrame:
    """Count the matrix rows that would be labeled positive for each subsystem and horizon.

    The days until each subsystem's next interruption are computed once and reused for all horizons.
    """
    data = FleetData(spark, data_dir)
    interruptions_df = data.interruptions()
    row_counts_df = data.utilization().groupBy(*DAY_KEY).agg(F.count("*").alias("n"))
    sensor_days_df = compute_daily_totals(data.readings()).select(*DAY_KEY)
    matrix_days_df = materialize(
        row_counts_df.join(sensor_days_df, DAY_KEY), "matrix-days"
    )
    n_rows = matrix_days_df.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()

    lead_time_counts_df = (
        matrix_days_df.join(
            _compute_days_to_next_event(interruptions_df, max(horizons)), DAY_KEY
        )
        .groupBy("subsystem", "days_ahead")
        .agg(*sum_columns("n"))
    )
    n_within_horizon = F.when(
        F.col("days_ahead") < F.col("horizon_days"), F.col("n")
    ).otherwise(0)
    return (
        union_by_name(
            lead_time_counts_df,
            interruptions_df.select("subsystem").dropna().distinct(),
        )
        .withColumn("horizon_days", F.explode(F.lit(sorted(set(horizons)))))
        .groupBy("subsystem", "horizon_days")
        .agg(F.sum(n_within_horizon).alias("n_positive"))
        .select("subsystem", "horizon_days", n_rows.alias("n_rows"), "n_positive")
        .withColumn("positive_share", F.try_divide("n_positive", "n_rows"))
    )


def _compute_days_to_next_event(
    interruptions_df: DataFrame, horizon_days: int
) -> DataFrame:
    """Return ``days_ahead`` to the next event per subsystem and aircraft-day within the horizon.

    Each event's lookback stops at the previous event, so no day is duplicated.
    """
    prev_day = F.lag("timeid").over(
        Window.partitionBy("aircraftid", "subsystem").orderBy("timeid")
    )
    return (
        dated_events(interruptions_df)
        .select("subsystem", *DAY_KEY)
        .distinct()
        .withColumn(
            "reach", F.least(F.datediff("timeid", prev_day), F.lit(horizon_days))
        )
        .withColumn("days_ahead", F.explode(F.sequence(F.lit(0), F.col("reach") - 1)))
        .withColumn("timeid", F.date_sub("timeid", "days_ahead"))
    )
