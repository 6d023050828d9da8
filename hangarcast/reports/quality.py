"""Data quality and cross-source consistency reports."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.functions.dates import truncate_to_day
from hangarcast.functions.file_names import extract_file_date, extract_date_stamp
from hangarcast.operators.labels import expand_over_horizon, subsystem_events
from hangarcast.operators.sensor import (
    compute_daily_totals,
    filter_dated_readings,
    drop_null_values,
    value_total_aggs,
)
from hangarcast.operators.utilization import get_fleet_aircraft, get_latest_utilization
from hangarcast.schemas import DAY_KEY, HORIZON_DAYS, MEASURES, SUBSYSTEM
from hangarcast.sources import FleetData

HOURS_PER_DAY = 24


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with nulls, duplicate keys, out-of-range values or unknown aircraft per source.

    Rows are aggregated by registration before the join to the known aircraft, which avoids
    joining any raw table.
    """
    data = FleetData(spark, data_dir)
    utilization_df = data.utilization()
    fleet_df = get_fleet_aircraft(utilization_df).withColumn("is_known", F.lit(True))

    def with_unknown_aircraft(counts_df: DataFrame) -> DataFrame:
        is_unknown = F.col("aircraftid").isNotNull() & F.col("is_known").isNull()
        joined_df = counts_df.join(fleet_df, "aircraftid", "left")
        flagged_df = joined_df.withColumn(
            "unknown_aircraft", F.when(is_unknown, F.col("n_rows"))
        )
        return flagged_df.drop("aircraftid", "is_known")

    reading_counts_df = _count_flags(
        data.readings(),
        ["aircraftid"],
        null_time=_any_null("read_at"),
        null_value=_any_null("sensor_value"),
    )
    day_counts_df = _count_flags(
        utilization_df,
        DAY_KEY,
        null_measure=_any_null(*MEASURES),
        out_of_range=(F.least(*MEASURES) < 0) | (F.col("flighthours") > HOURS_PER_DAY),
    )
    event_counts_df = _count_flags(
        data.interruptions().withColumnRenamed("aircraftregistration", "aircraftid"),
        ["aircraftid"],
        null_field=_any_null("aircraftid", "starttime", "subsystem"),
    )
    utilization_counts_df = day_counts_df.withColumn(
        "repeated_key", F.col("n_rows") - 1
    ).drop(*DAY_KEY)
    return (
        _unpivot_check_counts(
            "sensor_readings", with_unknown_aircraft(reading_counts_df)
        )
        .unionByName(
            _unpivot_check_counts("aircraft_utilization", utilization_counts_df)
        )
        .unionByName(
            _unpivot_check_counts(
                "operation_interruptions", with_unknown_aircraft(event_counts_df)
            )
        )
    )


def _any_null(*col_names: str) -> Column:
    return reduce(or_, (F.col(name).isNull() for name in col_names))


def _count_flags(df: DataFrame, keys: list[str], **checks: Column) -> DataFrame:
    flag_counts = (F.count_if(check).alias(name) for name, check in checks.items())
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows"), *flag_counts)


def _unpivot_check_counts(table: str, counts_df: DataFrame) -> DataFrame:
    """Sum ``n_rows`` and the per-check count columns, then unpivot to one row per check."""
    totals_df = counts_df.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts_df.columns)
    )
    checks_df = totals_df.unpivot("n_rows", None, "check_name", "n_flagged")
    return checks_df.select(
        F.lit(table).alias("table_name"), "check_name", "n_rows", "n_flagged"
    )


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days per aircraft dropped from the matrix for missing utilization or sensor data."""
    data = FleetData(spark, data_dir)
    daily_df = get_latest_utilization(data.utilization()).join(
        compute_daily_totals(data.readings()), DAY_KEY, "full"
    )
    has_utilization = F.col("loaded_at").isNotNull()
    has_sensor = F.col("n_readings").isNotNull()
    return daily_df.groupBy("aircraftid").agg(
        F.count_if(has_utilization & has_sensor).alias("n_both"),
        F.count_if(~has_sensor).alias("n_utilization_only"),
        F.count_if(~has_utilization).alias("n_sensor_only"),
        F.count_if(~has_sensor & (F.col("flightcycles") > 0)).alias(
            "n_flown_without_sensor"
        ),
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find aircraft-days whose readings differ between training and serving.

    Training derives a reading's date from its timestamp, while serving uses the file name. The
    dates differ for flights spanning midnight, clock resets and misnamed files.
    """
    partial_totals_df = (
        filter_dated_readings(drop_null_values(FleetData(spark, data_dir).readings()))
        .groupBy(*DAY_KEY, extract_date_stamp(F.col("file_name")).alias("stamp"))
        .agg(*value_total_aggs())
        .withColumns(
            {"reading": F.col("timeid"), "name": extract_file_date(F.col("stamp"))}
        )
        .withColumn("is_shifted", ~F.col("reading").eqNullSafe(F.col("name")))
    )
    id_cols = ["aircraftid", "is_shifted", "n_values", "value_sum"]
    unpivoted_df = partial_totals_df.unpivot(
        id_cols, ["reading", "name"], "dated_by", "timeid"
    )

    def count_and_mean(date_source: str) -> list[Column]:
        n_values, value_sum = (
            F.sum(
                F.when(F.col("dated_by") == date_source, F.col(total_col)).otherwise(0)
            )
            for total_col in ("n_values", "value_sum")
        )
        mean = F.try_divide(value_sum, n_values)
        return [
            n_values.alias(f"n_by_{date_source}"),
            mean.alias(f"avg_by_{date_source}"),
        ]

    return (
        unpivoted_df.filter(F.col("timeid").isNotNull())
        .groupBy(*DAY_KEY)
        .agg(
            *count_and_mean("reading"),
            *count_and_mean("name"),
            F.bool_or("is_shifted").alias("differs"),
        )
        .filter("differs")
        .drop("differs")
    )


def late_label_audit(
    spark: SparkSession,
    data_dir: str,
    subsystem: str = SUBSYSTEM,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Find positive days that were still labelled NonMaintenance when their horizon closed.

    Every interruption that makes such a day positive was recorded late. ``days_late`` indicates
    how long to wait before using a label for training.
    """
    data = FleetData(spark, data_dir)
    horizon_df = expand_over_horizon(
        subsystem_events(data.interruptions(subsystem), subsystem), horizon_days
    )
    return (
        horizon_df.groupBy(*DAY_KEY)
        .agg(F.min("recorded_at").alias("known_at"))
        .withColumn(
            "days_late",
            F.datediff(truncate_to_day("known_at"), "timeid") - horizon_days,
        )
        .filter(F.col("days_late") >= 0)
        .join(data.utilization().select(*DAY_KEY).distinct(), DAY_KEY)
    )
