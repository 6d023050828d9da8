"""Features and labels from the sensor archive, for training and for answering requests."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.datasets import (
    build_archive_matrix,
    load_positive_days,
    load_saved_samples,
)
from hangarcast.operators.requests import (
    estimate_request_counts,
    build_available_features,
    join_features,
    join_features_as_of,
    parse_requests,
)
from hangarcast.operators.sensor import compute_daily_totals, mean_value
from hangarcast.operators.splits import SEED, split_randomly
from hangarcast.plans.workspace import Workspace
from hangarcast.schemas import DAY_KEY, FEATURES, HORIZON_DAYS, SUBSYSTEM
from hangarcast.sinks.outputs import write_snapshot
from hangarcast.sinks.scratch import create_scratch_folder
from hangarcast.sources import FleetData


def sensor_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean sensor value per aircraft-day, across all its flights."""
    totals = compute_daily_totals(FleetData(spark, data_dir).readings())
    return totals.select(*DAY_KEY, "n_readings", "n_values", mean_value())


def maintenance_horizon(
    spark: SparkSession,
    data_dir: str,
    subsystem: str = SUBSYSTEM,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """List the aircraft-days with an interruption within the horizon, and the days until it."""
    return load_positive_days(FleetData(spark, data_dir), subsystem, horizon_days)


def labelled_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    subsystem: str = SUBSYSTEM,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Write the labelled feature table for the whole archive, keyed by aircraft and day."""
    matrix = build_archive_matrix(FleetData(spark, data_dir), subsystem, horizon_days)
    return write_snapshot(matrix, output)


def archive_matrix_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    subsystem: str = SUBSYSTEM,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Save the matrix of the whole archive as CSV in a workspace, for the analysis stage.

    A run that starts at that stage with ``output`` as its workspace then trains on the full
    history instead of only the files in the landing folder.
    """
    matrix = build_archive_matrix(FleetData(spark, data_dir), subsystem, horizon_days)
    workspace = Workspace(spark, output or create_scratch_folder(spark, "workspace"))
    return workspace.save_matrix(matrix)


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each request's features as defined for training, with a status for missing data."""
    data = FleetData(spark, data_dir)
    features = build_available_features(data.utilization(), data.readings())
    requests = data.requests().drop("requested_at")
    enriched = join_features(
        parse_requests(requests), features, estimate_request_counts(requests)
    )
    return enriched.select("request_id", *DAY_KEY, *FEATURES, "status")


def request_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the point-in-time features of each request, for audits and backtests."""
    data = FleetData(spark, data_dir)
    requests = parse_requests(data.requests())
    enriched = join_features_as_of(requests, data.utilization(), data.readings())
    return enriched.select("request_id", *FEATURES, "n_values", "status")


def train_test_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split the valid rows of the saved matrix into reproducible 70% training and 30% test sets."""
    samples = load_saved_samples(FleetData(spark, data_dir))
    return split_randomly(samples, seed=seed).select("row_id", "label", "split_name")
