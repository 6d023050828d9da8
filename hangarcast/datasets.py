"""Derived datasets used as input by most jobs and reports."""

from pyspark.sql import DataFrame

from hangarcast.models.saved import load_tree_from_table
from hangarcast.models.tree import score
from hangarcast.operators.flight_files import parse_lines
from hangarcast.operators.labels import interrupted_days, positive_days, with_label
from hangarcast.operators.matrix import complete_days, training_matrix
from hangarcast.operators.samples import get_valid_samples
from hangarcast.operators.sensor import compute_daily_means
from hangarcast.schemas import HORIZON_DAYS, SUBSYSTEM
from hangarcast.sources import FleetData


def load_parsed_lines(data: FleetData) -> DataFrame:
    """Load and parse the lines of all delivered flight files."""
    files_df = data.flight_files()
    if data.source("sensor_files").is_single_file(data.spark):
        # A single compressed file is read by few tasks, and parsing costs far more than a shuffle.
        files_df = files_df.repartition(
            data.spark.sparkContext.defaultParallelism, "file_name"
        )
    return parse_lines(files_df)


def load_event_days(data: FleetData, subsystem: str = SUBSYSTEM) -> DataFrame:
    """Load the aircraft-days with an interruption of the given subsystem."""
    return interrupted_days(data.interruptions(subsystem), subsystem)


def load_positive_days(
    data: FleetData, subsystem: str = SUBSYSTEM, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Load the aircraft-days in the positive class (Maintenance)."""
    return positive_days(data.interruptions(subsystem), subsystem, horizon_days)


def build_archive_matrix(
    data: FleetData, subsystem: str = SUBSYSTEM, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build the training matrix from the full sensor archive, one row per utilization row."""
    labels_df = load_positive_days(data, subsystem, horizon_days)
    return training_matrix(
        data.utilization(), compute_daily_means(data.readings()), labels_df
    )


def load_feature_days(data: FleetData) -> DataFrame:
    """Load one row per complete aircraft-day, with its four features."""
    return complete_days(data.utilization(), data.readings())


def load_labelled_days(data: FleetData) -> DataFrame:
    """Load the complete aircraft-days with their ground-truth labels."""
    return with_label(load_feature_days(data), load_positive_days(data))


def load_scored_days(data: FleetData) -> DataFrame:
    """Load the complete aircraft-days with the current tree's ``risk`` and ``prediction``."""
    return score(load_feature_days(data), load_tree_from_table(data.tree_nodes()))


def load_saved_samples(data: FleetData) -> DataFrame:
    """Load the valid rows of the saved matrix with typed columns."""
    return get_valid_samples(data.saved_matrix())
