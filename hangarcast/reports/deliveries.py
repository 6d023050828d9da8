"""Ingestion reports: late-arriving data, unmatched registrations and duplicate files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangarcast.datasets import load_parsed_lines
from hangarcast.functions.dates import truncate_to_day
from hangarcast.operators.flight_files import extract_readings
from hangarcast.operators.joins import salted_join
from hangarcast.operators.projection import union_by_name
from hangarcast.operators.utilization import get_fleet_aircraft
from hangarcast.sinks.scratch import materialize
from hangarcast.sources import FleetData


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's distribution of arrival delays in days, to help set grace periods.

    ``arrived_share`` is the cumulative fraction of a table's rows that arrived within
    ``days_late`` days. Rows with a null event or arrival time are excluded.
    """
    data = FleetData(spark, data_dir)

    def compute_delays(table: str, event_date: Column, arrival_col: str) -> DataFrame:
        days_late = F.datediff(truncate_to_day(arrival_col), event_date).alias(
            "days_late"
        )
        return data.read(table).select(F.lit(table).alias("table_name"), days_late)

    delays_df = union_by_name(
        compute_delays("sensor_readings", truncate_to_day("read_at"), "landed_at"),
        compute_delays("aircraft_utilization", F.col("timeid"), "loaded_at"),
        compute_delays(
            "operation_interruptions", truncate_to_day("starttime"), "recorded_at"
        ),
    )
    window = Window.partitionBy("table_name")
    cumulative_share = F.sum("n_rows").over(window.orderBy("days_late")) / F.sum(
        "n_rows"
    ).over(window)
    counts_df = (
        delays_df.dropna()
        .groupBy("table_name", "days_late")
        .agg(F.count("*").alias("n_rows"))
    )
    return counts_df.withColumn("arrived_share", cumulative_share)


def registration_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List registrations that are missing from the warehouse, with suggested matches.

    Joins use exact string matching, so these rows are dropped from the feature matrix.
    ``likely_aircraftid`` is set if exactly one known registration matches after normalizing
    case and trimming spaces.
    """
    data = FleetData(spark, data_dir)
    fleet_df = get_fleet_aircraft(data.utilization())
    normalized_id = F.upper(F.trim("aircraftid")).alias("tidied")

    def read_registrations(table: str, column: str) -> DataFrame:
        return (
            data.read(table)
            .select(F.lit(table), column)
            .toDF("table_name", "aircraftid")
        )

    registrations_df = union_by_name(
        read_registrations("sensor_readings", "aircraftid"),
        read_registrations("operation_interruptions", "aircraftregistration"),
    )
    suggestions_df = fleet_df.groupBy(normalized_id).agg(
        F.when(F.count("*") == 1, F.min("aircraftid")).alias("likely_aircraftid")
    )
    return (
        registrations_df.dropna()
        .groupBy("table_name", "aircraftid")
        .agg(F.count("*").alias("n_rows"))
        .join(fleet_df.withColumn("is_known", F.lit(True)), "aircraftid", "left")
        .filter(F.col("is_known").isNull())
        .select("*", normalized_id)
        .join(suggestions_df, "tidied", "left")
        .select("table_name", "aircraftid", "n_rows", "likely_aircraftid")
    )


def duplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flight files, whose readings are double-counted in the daily mean.

    Files are duplicates if they have the same aircraft and readings, regardless of row order or
    layout. Matching on a checksum avoids pairwise comparisons. ``original_file`` is the file
    that landed first.
    """
    data = FleetData(spark, data_dir)
    dedup_keys = ["aircraftid", "first_at", "n_readings", "checksum"]
    flights_df = (
        extract_readings(load_parsed_lines(data))
        .groupBy("file_name", "aircraftid", "landed_at")
        .agg(
            F.min("read_at").alias("first_at"),
            F.count("*").alias("n_readings"),
            F.sum(F.xxhash64("read_at", "sensor_value").cast("decimal(20)")).alias(
                "checksum"
            ),
        )
    )
    flights_df = materialize(flights_df, "flight-checksums")
    originals_df = flights_df.groupBy(*dedup_keys).agg(
        F.min(F.struct("landed_at", "file_name"))["file_name"].alias("original_file")
    )
    return (
        salted_join(flights_df, originals_df, dedup_keys, "inner")
        .filter(F.col("file_name") != F.col("original_file"))
        .select("file_name", "aircraftid", "first_at", "n_readings", "original_file")
    )
