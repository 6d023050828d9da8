"""Evaluate the standard tree with alternative label definitions and sensor features.

Each experiment returns one row per variant, with the same counts and metrics as the analysis stage.
All variants are trained on the same 70% of the aircraft and tested on the rest.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangarcast.datasets import (
    load_feature_days,
    load_labelled_days,
    load_positive_days,
)
from hangarcast.functions.classes import bool_to_label
from hangarcast.models.evaluation import holdout_report
from hangarcast.models.training import run_concurrently, train_tree
from hangarcast.operators.projection import union_by_name
from hangarcast.operators.splits import SEED, is_train, split_randomly
from hangarcast.schemas import DAY_KEY
from hangarcast.sinks.scratch import materialize
from hangarcast.sources import FleetData


def horizon_comparison(
    spark: SparkSession,
    data_dir: str,
    horizons: Sequence[int] = (3, 7, 14),
    seed: int = SEED,
) -> DataFrame:
    """Train one tree per horizon to measure how far ahead interruptions can be predicted."""
    data = FleetData(spark, data_dir)
    max_horizon = max(horizons)
    joined_df = load_feature_days(data).join(
        load_positive_days(data, horizon_days=max_horizon), DAY_KEY, "left"
    )
    days_df = materialize(joined_df.fillna({"days_to_next": max_horizon}), "days-ahead")
    variants = {
        horizon: days_df.withColumn(
            "label", bool_to_label(F.col("days_to_next") < horizon)
        )
        for horizon in horizons
    }
    return _compare_variants(spark, "horizon_days", variants, seed)


def sensor_baseline_comparison(
    spark: SparkSession, data_dir: str, baseline_days: int = 42, seed: int = SEED
) -> DataFrame:
    """Compare the absolute sensor feature with one relative to a per-aircraft baseline.

    The ``absolute`` feature is the daily mean. The ``relative`` feature subtracts the rolling
    median of the aircraft's complete days over the last ``baseline_days``, including that day.
    """
    aircraft_window = Window.partitionBy("aircraftid").orderBy(F.unix_date("timeid"))
    baseline = F.percentile("avg_value", 0.5).over(
        aircraft_window.rangeBetween(1 - baseline_days, 0)
    )
    days_df = load_labelled_days(FleetData(spark, data_dir)).withColumn(
        "baseline", baseline
    )
    days_df = materialize(days_df, "baselines")
    relative_df = days_df.withColumn(
        "avg_value", F.col("avg_value") - F.col("baseline")
    )
    return _compare_variants(
        spark, "sensor_feature", {"absolute": days_df, "relative": relative_df}, seed
    )


def _compare_variants(
    spark: SparkSession,
    variant_column: str,
    variants: Mapping[int | str, DataFrame],
    seed: int,
) -> DataFrame:
    def evaluate_variant(variant: int | str) -> DataFrame:
        days_df = split_randomly(variants[variant], "aircraftid", seed)
        tree = train_tree(days_df.filter(is_train()))
        return holdout_report(days_df, tree).select(
            F.lit(variant).alias(variant_column), "*"
        )

    return union_by_name(*run_concurrently(spark, evaluate_variant, variants))
