"""Ingestion jobs: source system extracts and landing folder processing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.datasets import load_event_days, load_parsed_lines
from hangarcast.functions.classes import encode_label
from hangarcast.functions.file_names import extract_aircraft_id, extract_file_date
from hangarcast.operators.flight_files import extract_readings, extract_rejects
from hangarcast.operators.joins import salted_join
from hangarcast.operators.request_scope import (
    FILE_NAME_KEY,
    with_file_name_key,
    with_date_stamp,
)
from hangarcast.operators.requests import is_valid, parse_requests
from hangarcast.operators.samples import has_all_features, parse_samples
from hangarcast.operators.sensor import filter_dated_readings
from hangarcast.operators.utilization import get_fleet_aircraft
from hangarcast.schemas import DAY_KEY, FEATURES, MEASURES, SUBSYSTEM
from hangarcast.sinks.outputs import write_snapshot
from hangarcast.sources import FleetData


def utilization_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the keys and measures of every warehouse row into a snapshot table.

    Downstream jobs can then read the snapshot instead of putting load on the database.
    """
    rows = FleetData(spark, data_dir).utilization().select(*DAY_KEY, *MEASURES)
    return write_snapshot(rows, output)


def sensor_files_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the many small flight files into one typed table of readings, partitioned by day."""
    data = FleetData(spark, data_dir)
    readings = filter_dated_readings(extract_readings(load_parsed_lines(data)))
    rows = readings.select("file_name", *DAY_KEY, "read_at", "sensor_value")
    return write_snapshot(rows, output, partition_by="timeid")


def sensor_files_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed flight files and lines with a reject reason, for the recorder team."""
    data = FleetData(spark, data_dir)
    rejects = extract_rejects(load_parsed_lines(data)).drop("landed_at")
    return write_snapshot(rejects, output)


def sensor_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files with the metadata parsed from their names and their load status.

    ``in_fleet`` is true if the aircraft exists in the warehouse, and ``already_loaded`` if the
    archive has a file with the same name.
    """
    data = FleetData(spark, data_dir)
    file_name = F.col("file_name")
    files = data.flight_files().select(
        file_name,
        extract_aircraft_id(file_name).alias("aircraftid"),
        extract_file_date(file_name).alias("file_day"),
        F.octet_length("file_text").cast("long").alias("n_bytes"),
    )
    fleet = get_fleet_aircraft(data.utilization()).withColumn("in_fleet", F.lit(True))
    archived = (
        data.readings()
        .select(file_name)
        .distinct()
        .withColumn("already_loaded", F.lit(True))
    )
    return (
        salted_join(files, fleet, ["aircraftid"], "left")
        .join(archived, "file_name", "left")
        .select(*files.columns, "in_fleet", "already_loaded")
        .fillna(False)
    )


def request_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the flight files the requests need by file name, without reading their contents."""
    data = FleetData(spark, data_dir)
    request_counts = (
        with_date_stamp(parse_requests(data.requests()).filter(is_valid()))
        .groupBy(*FILE_NAME_KEY)
        .agg(
            F.count("*").alias("n_requests"),
            F.min("request_id").alias("first_request_id"),
        )
    )
    file_names = with_file_name_key(data.flight_files().select("file_name"))
    matched_files = salted_join(file_names, request_counts, FILE_NAME_KEY, "inner")
    return matched_files.select(
        "file_name", "aircraftid", "n_requests", "first_request_id"
    )


def interruption_days(
    spark: SparkSession, data_dir: str, subsystem: str = SUBSYSTEM
) -> DataFrame:
    """Extract the days on which each aircraft had unscheduled maintenance of a subsystem."""
    return load_event_days(FleetData(spark, data_dir), subsystem)


def stored_matrix_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved matrix into feature arrays and 0/1 labels, flagging invalid training rows."""
    return parse_samples(FleetData(spark, data_dir).saved_matrix()).select(
        "row_id",
        F.when(has_all_features(), F.array(*FEATURES)).alias("features"),
        encode_label(F.col("label")).alias("label"),
        "status",
    )
