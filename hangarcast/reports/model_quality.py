"""Evaluation reports for the saved decision trees.

All trees are applied in a single pass over the data. A row's leaf fully determines the tree's
output, so most reports only need label counts per leaf.
"""

import math
from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangarcast.datasets import load_labelled_days, load_saved_samples
from hangarcast.functions.classes import is_maintenance
from hangarcast.functions.dates import explode_range, truncate_to_month
from hangarcast.literals import create_literal_df
from hangarcast.models.saved import CURRENT_MODEL, load_trees_from_table
from hangarcast.models.tree import Tree, unpivot_by_model
from hangarcast.operators.metrics import confusion_counts, class_metrics
from hangarcast.operators.projection import union_by_name, sum_columns
from hangarcast.schemas import LABELS
from hangarcast.sources import FleetData

LEAF_KEY = ["model_name", "leaf_id"]
MONTHLY_METRICS = [
    "accuracy",
    "test_error",
    "majority_share",
    "precision_m",
    "recall_m",
    "precision_nm",
    "recall_nm",
]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all four confusion matrix cells for each tree on the saved feature matrix."""
    data = FleetData(spark, data_dir)
    trees = load_trees_from_table(data.tree_nodes())
    cells_df = create_literal_df(
        spark,
        product(trees, LABELS, LABELS),
        "model_name string, label string, prediction string",
    )
    predictions_df = _predict_by_model(load_saved_samples(data), trees)
    return (
        union_by_name(predictions_df, cells_df)
        .groupBy(*cells_df.columns)
        .agg(F.count("row_id").alias("n_rows"))
    )


def saved_tree_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved tree on the saved matrix with the same metrics as the analysis stage."""
    data = FleetData(spark, data_dir)
    predictions_df = _predict_by_model(
        load_saved_samples(data), load_trees_from_table(data.tree_nodes())
    )
    counts_df = predictions_df.groupBy("model_name").agg(
        F.count("*").alias("n_rows"), *confusion_counts()
    )
    return counts_df.withColumns(class_metrics())


def monthly_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tree's monthly accuracy, precision and recall against ground-truth labels."""
    data = FleetData(spark, data_dir)
    metrics = class_metrics()
    return (
        _predict_by_model(
            load_labelled_days(data), load_trees_from_table(data.tree_nodes())
        )
        .groupBy("model_name", truncate_to_month("timeid").alias("month_start"))
        .agg(F.count("*").alias("n_days"), *confusion_counts())
        .withColumns(metrics)
        .select("model_name", "month_start", "n_days", *MONTHLY_METRICS)
    )


def tree_disagreement(
    spark: SparkSession, data_dir: str, champion: str = CURRENT_MODEL
) -> DataFrame:
    """Compare each challenger tree with the champion by month, using McNemar's test.

    ``z_score`` uses only the days on which the two models disagree. The challenger is
    significantly better above about 2 and significantly worse below about -2. Days preceding
    the same interruption are not independent, so treat borderline values with caution.
    """
    data = FleetData(spark, data_dir)
    trees = load_trees_from_table(data.tree_nodes())
    if champion not in trees:
        raise LookupError(f"no tree is saved under the name {champion!r}")
    is_correct = F.col("prediction") == F.col("label")
    is_champion_correct = F.col("champion_is_right")
    labelled_df = load_labelled_days(data).withColumn(
        "champion_is_right", trees[champion].prediction_column() == F.col("label")
    )
    wins, losses = F.col("n_wins"), F.col("n_losses")
    return (
        _predict_by_model(labelled_df, trees)
        .filter(F.col("model_name") != champion)
        .groupBy("model_name", truncate_to_month("timeid").alias("month_start"))
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(is_correct & ~is_champion_correct).alias("n_wins"),
            F.count_if(~is_correct & is_champion_correct).alias("n_losses"),
        )
        .withColumn("z_score", F.try_divide(wins - losses, F.sqrt(wins + losses)))
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and false alarm rate at each risk threshold, plus ROC AUC.

    Risks are ranked and compared with the thresholds as exact fractions.
    """
    data = FleetData(spark, data_dir)
    trees = load_trees_from_table(data.tree_nodes())
    risk_levels_df = (
        _count_labels_by_leaf(load_saved_samples(data), trees)
        .join(F.broadcast(_rank_leaves_by_risk(spark, trees)), LEAF_KEY)
        .groupBy("model_name", "risk_rank", "clears_at_pct")
        .agg(*sum_columns("n_positive", "n_negative"))
    )
    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")
    cumulative_window = Window.partitionBy("model_name").orderBy("risk_rank")
    n_negatives_below = F.sum(n_negative).over(cumulative_window) - n_negative / 2
    is_flagged = (F.col("threshold_pct") < F.col("clears_at_pct")).cast("int")
    true_positives = F.sum(n_positive * is_flagged)
    false_positives = F.sum(n_negative * is_flagged)
    n_pairs = F.sum(n_positive).cast("double") * F.sum(n_negative)
    return (
        risk_levels_df.withColumn("pairs_won", n_positive * n_negatives_below)
        .withColumn("threshold_pct", explode_range(0, 100))
        .groupBy("model_name", "threshold_pct")
        .agg(
            (true_positives + false_positives).alias("n_flagged"),
            true_positives.alias("n_caught"),
            F.try_divide(true_positives, true_positives + false_positives).alias(
                "precision_m"
            ),
            F.try_divide(true_positives, F.sum(n_positive)).alias("recall_m"),
            F.try_divide(false_positives, F.sum(n_negative)).alias("false_alarm_rate"),
            F.try_divide(F.sum("pairs_won"), n_pairs).alias("roc_auc"),
        )
    )


def tree_node_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tree node's stored risk with its observed Maintenance rate."""
    data = FleetData(spark, data_dir)
    trees = load_trees_from_table(data.tree_nodes())
    path_nodes_df = create_literal_df(
        spark,
        [
            (name, path[-1].node_id, node.node_id, float(node.risk))
            for name, tree in trees.items()
            for path in tree.leaf_paths()
            for node in path
        ],
        "model_name string, leaf_id bigint, node_id bigint, stored_risk double",
    )
    n_days = F.sum(F.col("n_positive") + F.col("n_negative"))
    return (
        _count_labels_by_leaf(load_labelled_days(data), trees)
        .join(F.broadcast(path_nodes_df), LEAF_KEY)
        .groupBy("node_id", "model_name")
        .agg(
            n_days.alias("n_days"),
            *sum_columns("n_positive"),
            F.try_divide(F.sum("n_positive"), n_days).alias("observed_risk"),
            F.first("stored_risk").alias("stored_risk"),
        )
    )


def _predict_by_model(df: DataFrame, trees: Mapping[str, Tree]) -> DataFrame:
    prediction_cols = {name: tree.prediction_column() for name, tree in trees.items()}
    return unpivot_by_model(df, prediction_cols, "prediction")


def _count_labels_by_leaf(df: DataFrame, trees: Mapping[str, Tree]) -> DataFrame:
    """Return ``n_positive`` and ``n_negative`` counts per leaf, including empty leaves."""
    leaves_df = create_literal_df(
        df.sparkSession,
        [
            (name, leaf.node_id)
            for name, tree in trees.items()
            for leaf in tree.leaves()
        ],
        "model_name string, leaf_id bigint",
    )
    leaf_assignments_df = unpivot_by_model(
        df, {name: tree.leaf_column() for name, tree in trees.items()}, "leaf_id"
    )
    return (
        union_by_name(leaf_assignments_df, leaves_df)
        .groupBy(*LEAF_KEY)
        .agg(
            F.count_if(is_maintenance("label")).alias("n_positive"),
            F.count_if(~is_maintenance("label")).alias("n_negative"),
        )
    )


def _rank_leaves_by_risk(spark: SparkSession, trees: Mapping[str, Tree]) -> DataFrame:
    """Return each leaf's risk rank in its tree and the lowest threshold that does not flag it."""
    rows = []
    for name, tree in trees.items():
        risks = sorted({leaf.risk for leaf in tree.leaves()})
        for leaf in tree.leaves():
            rows.append(
                (name, leaf.node_id, risks.index(leaf.risk), math.ceil(100 * leaf.risk))
            )
    schema = "model_name string, leaf_id bigint, risk_rank int, clears_at_pct int"
    return create_literal_df(spark, rows, schema)
