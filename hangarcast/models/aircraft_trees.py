"""Train one shallow decision tree per aircraft, all in a single query.

Fitting an MLlib model per aircraft would run a sequence of Spark jobs for each one. Instead, all
trees are grown level by level with window functions over aircraft-days, after a single shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangarcast.functions.classes import is_maintenance
from hangarcast.operators.splits import is_train
from hangarcast.schemas import FEATURES

NODE_KEY = ["aircraftid", "node_id"]


def with_per_aircraft_risk(aircraft_days: DataFrame, max_depth: int = 3) -> DataFrame:
    """Add ``risk``: the fraction of training rows in each row's leaf labelled Maintenance.

    ``aircraft_days`` has one row per aircraft-day, with features, ``label`` and ``split_name``.
    Test rows are scored by their aircraft's tree but do not influence its splits.
    """
    df = aircraft_days.withColumns(
        {
            "node_id": F.lit(1),
            "learns": is_train().cast("int"),
            "learns_positive": (is_train() & is_maintenance("label")).cast("int"),
        }
    )
    for _ in range(max_depth):
        df = _route_to_child_nodes(df)
    leaf_window = Window.partitionBy(*NODE_KEY)
    risk = F.try_divide(
        F.sum("learns_positive").over(leaf_window), F.sum("learns").over(leaf_window)
    )
    return df.select(*aircraft_days.columns, risk.alias("risk"))


def _route_to_child_nodes(df: DataFrame) -> DataFrame:
    """Route each row to a child node. If no split has a positive gain, all rows go left."""
    window = Window.partitionBy(*NODE_KEY)
    split_cols = [f"cut_{feature}" for feature in FEATURES]
    with_best_split = (
        df.withColumns(
            {
                "n": F.sum("learns").over(window),
                "n_positive": F.sum("learns_positive").over(window),
            }
        )
        .withColumns(
            {name: _candidate_split(index) for index, name in enumerate(split_cols)}
        )
        .withColumn("best", F.max(F.greatest(*split_cols)).over(window))
    )
    goes_right = F.get(F.array(*FEATURES), "best.feature") > F.col("best.threshold")
    child_id = 2 * F.col("node_id") + F.when(goes_right, 1).otherwise(0)
    return with_best_split.withColumn("node_id", child_id).select(*df.columns)


def _candidate_split(feature_index: int) -> Column:
    """Return the split between a training row's value and the next larger one, with its gain.

    For two classes, the Gini impurity decrease is proportional to the squared imbalance of the
    positives divided by the product of the child sizes. The imbalance is an integer, so
    zero-gain splits are detected without floating-point error.
    """
    value = F.when(F.col("learns") == 1, F.col(FEATURES[feature_index]).cast("double"))
    window = Window.partitionBy(*NODE_KEY).orderBy(value)
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_value = F.lead(value).over(window)
    n_left = F.sum("learns").over(cumulative)
    imbalance = (
        F.sum("learns_positive").over(cumulative) * F.col("n")
        - F.col("n_positive") * n_left
    )
    split = F.struct(
        F.try_divide(F.pow(imbalance, 2), n_left * (F.col("n") - n_left)).alias("gain"),
        F.lit(feature_index).alias("feature"),
        (value / 2 + next_value / 2).alias("threshold"),
    )
    return F.when((next_value > value) & (imbalance != 0), split)
