"""Reports on flight recorder faults that would bias the sensor feature.

A recorder that is left on can write an unbounded number of rows to one file. Order-dependent
calculations are therefore partitioned by day, which limits each partition to 86,400 distinct
seconds, and the results are then merged across day boundaries.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangarcast.functions.dates import truncate_to_day, to_epoch_seconds
from hangarcast.operators.joins import salted_join
from hangarcast.operators.projection import sum_columns
from hangarcast.operators.sensor import (
    filter_dated_readings,
    mean_value,
    drop_null_values,
    value_total_aggs,
)
from hangarcast.schemas import DAY_KEY, FLIGHT_KEY
from hangarcast.sinks.scratch import materialize
from hangarcast.sources import FleetData

CADENCE_SECONDS = 300
BITMAP_WORDS = 4


def flight_summary(
    spark: SparkSession, data_dir: str, cadence_seconds: int = CADENCE_SECONDS
) -> DataFrame:
    """Summarize each flight's time span, sensor value range and recording gaps."""
    flight_days_df = (
        FleetData(spark, data_dir)
        .readings()
        .groupBy(*FLIGHT_KEY, truncate_to_day("read_at").alias("timeid"))
        .agg(
            F.count("*").alias("n_readings"),
            *value_total_aggs(),
            F.min("sensor_value").alias("min_value"),
            F.max("sensor_value").alias("max_value"),
            F.min("read_at").alias("first_at"),
            F.max("read_at").alias("last_at"),
            F.sort_array(F.collect_set(to_epoch_seconds("read_at"))).alias("seconds"),
        )
    )
    timestamps = F.col("seconds")
    intervals = F.transform(
        timestamps, lambda ts, index: ts - F.get(timestamps, index - 1)
    )
    daily_gaps_df = flight_days_df.withColumn("intervals", intervals).withColumns(
        {
            "n_gaps": F.size(
                F.filter("intervals", lambda interval: interval > cadence_seconds)
            ),
            "longest": F.array_max("intervals"),
        }
    )
    flight_window = Window.partitionBy(*FLIGHT_KEY).orderBy("timeid")
    cross_day_interval = to_epoch_seconds("first_at") - F.lag(
        to_epoch_seconds("last_at")
    ).over(flight_window)
    return (
        daily_gaps_df.withColumn("overnight", cross_day_interval)
        .groupBy(*FLIGHT_KEY)
        .agg(
            *sum_columns("n_readings"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.try_divide(F.sum("value_sum"), F.sum("n_values")).alias("avg_value"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            (F.sum("n_gaps") + F.count_if(F.col("overnight") > cadence_seconds)).alias(
                "n_gaps"
            ),
            F.max(F.greatest("longest", "overnight")).alias("max_interval_seconds"),
        )
    )


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_points: int = 6
) -> DataFrame:
    """Find runs of consecutive identical sensor values within each flight.

    A flight's distinct points are ordered by time, then value. Recording gaps do not end a run.
    """
    if min_points < 2:
        raise ValueError(f"a run needs at least two points, not {min_points}")
    readings_df = FleetData(spark, data_dir).readings().drop("landed_at").dropna()
    file_stats_df = materialize(
        _estimate_duplicates_by_file(readings_df), "file-repeats"
    )
    candidate_files_df = materialize(
        file_stats_df.filter(F.col("n_repeats") >= min_points - 1), "suspect-files"
    )
    points_df = _get_min_max_points(
        salted_join(
            readings_df, candidate_files_df, ["file_name"], "left_semi", file_stats_df
        )
    )
    has_min_points = F.col("n_points") >= min_points
    candidate_runs_df = _find_daily_runs(points_df).filter(
        has_min_points | F.col("opens_day") | F.col("closes_day")
    )
    return _merge_runs_across_days(candidate_runs_df).filter(has_min_points)


def _estimate_duplicates_by_file(readings_df: DataFrame) -> DataFrame:
    """Estimate duplicate values per file, so files with too few can be pruned before sorting.

    Each value is hashed to one bit of a small bitmap. The number of set bits is a lower bound on
    the distinct count, so duplicates may be overestimated but never underestimated.
    """
    value_hash = F.hash("sensor_value")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(value_hash, F.lit(64))
    )
    word_index = F.pmod(F.shiftright(value_hash, 6), F.lit(BITMAP_WORDS))
    n_set_bits = sum(
        F.bit_count(F.bit_or(F.when(word_index == word, bit_mask).otherwise(0)))
        for word in range(BITMAP_WORDS)
    )
    counts = F.count("*").alias("n_rows"), (F.count("*") - n_set_bits).alias(
        "n_repeats"
    )
    return readings_df.groupBy("file_name").agg(*counts)


def _get_min_max_points(readings_df: DataFrame) -> DataFrame:
    """Return the min and max per flight and timestamp. Other values only form single-point runs."""
    return (
        readings_df.groupBy(*FLIGHT_KEY, "read_at")
        .agg(
            F.array_distinct(
                F.array(F.min("sensor_value"), F.max("sensor_value"))
            ).alias("ends")
        )
        .select(
            *FLIGHT_KEY,
            truncate_to_day("read_at").alias("timeid"),
            "read_at",
            F.explode("ends").alias("sensor_value"),
        )
    )


def _find_daily_runs(points_df: DataFrame) -> DataFrame:
    value = F.col("sensor_value")
    window = Window.partitionBy(*FLIGHT_KEY, "timeid").orderBy("read_at", value)
    return (
        points_df.withColumns(
            {
                "previous": F.lag(value).over(window),
                "following": F.lead(value).over(window),
            }
        )
        .withColumn("run_no", F.count_if(value != F.col("previous")).over(window))
        .groupBy(*FLIGHT_KEY, "timeid", "run_no", value)
        .agg(
            F.min("read_at").alias("first_at"),
            F.max("read_at").alias("last_at"),
            F.count("*").alias("n_points"),
            F.bool_or(F.col("previous").isNull()).alias("opens_day"),
            F.bool_or(F.col("following").isNull()).alias("closes_day"),
        )
    )


def _merge_runs_across_days(runs_df: DataFrame) -> DataFrame:
    """Merge each day's first run with the preceding run if their values are equal.

    Only runs at day boundaries share a flight-wide window partition; the rest are partitioned
    by day.
    """
    value = F.col("sensor_value")
    inner_day = F.when(~F.col("opens_day") & ~F.col("closes_day"), F.col("timeid"))
    window = Window.partitionBy(*FLIGHT_KEY, "inner_day").orderBy("timeid", "run_no")
    is_continuation = F.col("opens_day") & value.eqNullSafe(F.lag(value).over(window))
    return (
        runs_df.withColumn("inner_day", inner_day)
        .withColumn("is_new", ~is_continuation)
        .withColumn("chain_no", F.count_if("is_new").over(window))
        .groupBy(*FLIGHT_KEY, "inner_day", "chain_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min(value).alias("sensor_value"),
            *sum_columns("n_points"),
        )
        .drop("inner_day", "chain_no")
    )


def sensor_outlier_days(
    spark: SparkSession, data_dir: str, deviations: float = 4.0
) -> DataFrame:
    """Find aircraft-days with sensor outliers and compute the daily mean with and without them.

    Outliers are more than ``deviations`` standard deviations from the aircraft's mean. Daily
    minima and maxima identify the affected days, so the second pass over the archive only
    aggregates readings from those days.
    """
    readings_df = filter_dated_readings(
        drop_null_values(FleetData(spark, data_dir).readings())
    )
    daily_stats_df = materialize(
        _flag_outlier_days(readings_df, deviations), "tolerances"
    )
    outlier_days_df = materialize(daily_stats_df.filter("is_spiky"), "spiky-days")
    value = F.col("sensor_value")
    is_outlier = F.abs(value - F.col("level")) > F.col("tolerance")
    return (
        salted_join(
            readings_df.select(*DAY_KEY, value),
            outlier_days_df,
            DAY_KEY,
            "inner",
            daily_stats_df,
        )
        .groupBy(*DAY_KEY)
        .agg(
            F.count("*").alias("n_values"),
            F.count_if(is_outlier).alias("n_outliers"),
            F.avg(value).alias("avg_value"),
            F.avg(F.when(~is_outlier, value)).alias("avg_without_outliers"),
        )
    )


def _flag_outlier_days(readings_df: DataFrame, deviations: float) -> DataFrame:
    """Set ``is_spiky`` on days with a value beyond ``tolerance`` of the aircraft mean (``level``)."""
    daily_stats_df = readings_df.groupBy(*DAY_KEY).agg(
        *value_total_aggs(),
        F.var_pop("sensor_value").alias("variance"),
        F.min("sensor_value").alias("low"),
        F.max("sensor_value").alias("high"),
    )
    aircraft_window = Window.partitionBy("aircraftid")
    aircraft_mean = F.col("level")
    n_values = F.sum("n_values").over(aircraft_window)
    sum_of_squares = F.col("n_values") * (
        F.col("variance") + F.pow(mean_value() - aircraft_mean, 2)
    )
    stddev = F.sqrt(
        F.try_divide(F.sum(sum_of_squares).over(aircraft_window), n_values - 1)
    )
    # Floating-point error can give a constant sensor a nonzero stddev, so compare min and max.
    has_variation = F.min("low").over(aircraft_window) < F.max("high").over(
        aircraft_window
    )
    return (
        daily_stats_df.withColumn(
            "level", F.sum("value_sum").over(aircraft_window) / n_values
        )
        .withColumn("tolerance", F.when(has_variation, deviations * stddev))
        .withColumn(
            "is_spiky", F.expr("greatest(high - level, level - low) > tolerance")
        )
        .select(
            *DAY_KEY,
            "level",
            "tolerance",
            "is_spiky",
            F.col("n_values").alias("n_rows"),
        )
    )
