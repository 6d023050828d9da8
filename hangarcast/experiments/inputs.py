"""Experiment inputs, materialized once because training scans them repeatedly."""

from pyspark.sql import DataFrame, SparkSession

from hangarcast.datasets import load_labelled_days, load_saved_samples
from hangarcast.operators.splits import split_randomly
from hangarcast.sinks.scratch import materialize
from hangarcast.sources import FleetData


def stored_samples(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    """Materialize the saved matrix's valid rows with a seeded random split in ``split_name``."""
    samples_df = load_saved_samples(FleetData(spark, data_dir))
    return materialize(split_randomly(samples_df, seed=seed), "samples")


def stored_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the archive's complete aircraft-days with their labels."""
    return materialize(load_labelled_days(FleetData(spark, data_dir)), "labelled-days")
