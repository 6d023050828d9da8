"""Experiments on the archive, where rows are keyed by aircraft and day.

Consecutive days before an interruption are correlated, so a row-level split inflates test metrics.
These experiments split by aircraft or by time to avoid that leakage.
"""

from datetime import date

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.datasets import (
    load_feature_days,
    load_labelled_days,
    load_positive_days,
)
from hangarcast.experiments.inputs import stored_days
from hangarcast.functions.dates import day_literal, truncate_to_month
from hangarcast.models.aircraft_trees import with_per_aircraft_risk
from hangarcast.models.training import (
    MAX_DEPTH,
    run_concurrently,
    condensed,
    train_tree,
)
from hangarcast.models.tree import predict_with_tree
from hangarcast.operators.splits import SEED, is_train, split_by_aircraft, split_by_time
from hangarcast.schemas import DAY_KEY, HORIZON_DAYS
from hangarcast.sinks.scratch import materialize
from hangarcast.sources import FleetData


def tree_aircraft_holdout(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Train the tree on 70% of the aircraft and predict all days, including held-out aircraft."""
    days_df = split_by_aircraft(stored_days(spark, data_dir), seed)
    tree = train_tree(days_df.filter(is_train()))
    return days_df.select(
        *DAY_KEY, "split_name", "label", predict_with_tree(tree).alias("prediction")
    )


def tree_monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining, fitting each tree on days whose label horizon had elapsed.

    A month with no training data has ``n_train`` 0 and no predictions. The data is partitioned
    by month, so each fit scans only the partitions of earlier months.
    """
    days_df = load_labelled_days(FleetData(spark, data_dir)).withColumn(
        "month", truncate_to_month("timeid")
    )
    days_df = materialize(days_df.hint("rebalance", "month"), "labelled-days", "month")
    months = sorted(month for (month,) in days_df.select("month").distinct().collect())

    def backtest_month(month: date) -> Column:
        month_start = day_literal(month)
        history_df = days_df.filter(F.col("month") < month_start)
        tree = train_tree(
            history_df.filter(F.col("timeid") <= F.date_sub(month_start, HORIZON_DAYS))
        )
        prediction = _prediction_struct(
            int(tree.n_rows) if tree else 0, predict_with_tree(tree)
        )
        return F.when(F.col("month") == month_start, prediction)

    prediction_exprs = [
        *run_concurrently(spark, backtest_month, months),
        _prediction_struct(0, predict_with_tree(None)),
    ]
    predictions_df = days_df.withColumn("verdict", F.coalesce(*prediction_exprs))
    return predictions_df.select(*DAY_KEY, "label", "verdict.*")


def _prediction_struct(n_train: int, prediction: Column) -> Column:
    return F.struct(
        F.lit(n_train).cast("long").alias("n_train"), prediction.alias("prediction")
    )


def per_aircraft_trees(
    spark: SparkSession, data_dir: str, max_depth: int = 3
) -> DataFrame:
    """Score each aircraft with its own shallow tree, trained on the first 70% of its days."""
    days_df = split_by_time(load_labelled_days(FleetData(spark, data_dir)))
    return with_per_aircraft_risk(days_df, max_depth).select(
        *DAY_KEY, "split_name", "label", "risk"
    )


def days_to_interruption_model(
    spark: SparkSession, data_dir: str, max_days: int = 14, seed: int = SEED
) -> DataFrame:
    """Predict days until the next interruption, capped at ``max_days``, using bagged trees.

    The model is trained on 70% of the aircraft. Predictions are averages of training targets,
    so they stay within the target range.
    """
    data = FleetData(spark, data_dir)
    targets_df = (
        load_feature_days(data)
        .join(load_positive_days(data, horizon_days=max_days), DAY_KEY, "left")
        .withColumn("target_days", F.coalesce("days_to_next", F.lit(max_days)))
    )
    days_df = split_by_aircraft(materialize(targets_df, "targets"), seed)
    estimator = RandomForestRegressor(
        maxDepth=MAX_DEPTH, featureSubsetStrategy="all", seed=seed
    )
    with condensed(
        days_df.filter(is_train()), numeric_target="target_days"
    ) as binned_data:
        model = binned_data.fit(estimator)
    predictions_df = binned_data.predict(
        days_df, {"predicted_days": model}, F.col("prediction")
    )
    return predictions_df.select(
        *DAY_KEY, "split_name", "target_days", "predicted_days"
    )
