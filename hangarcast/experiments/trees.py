"""Decision tree experiments on the saved matrix: error analysis, rule export and tuning."""

from collections.abc import Sequence
from itertools import product, starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.datasets import load_saved_samples
from hangarcast.experiments.inputs import stored_samples
from hangarcast.literals import create_literal_df
from hangarcast.models.training import (
    BinnedTrainingData,
    run_concurrently,
    condensed,
    train_tree,
)
from hangarcast.models.tree import Tree, predict_with_tree, score
from hangarcast.operators.metrics import compute_accuracy, count_correct
from hangarcast.operators.splits import SEED, is_test, is_train, hash_bucket
from hangarcast.plans.workspace import Workspace
from hangarcast.schemas import FEATURES
from hangarcast.sinks.outputs import write_snapshot
from hangarcast.sinks.scratch import create_scratch_folder
from hangarcast.sources import FleetData

NODE_SCHEMA = """
    node_id bigint, feature string, threshold double, n_nonmaintenance bigint,
    n_maintenance bigint, prediction string
"""


def tree_holdout_predictions(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Train, save and reload the tree, then score every row for error analysis.

    The tree is saved to the ``output`` workspace, where the classifier stage can use it.
    """
    samples_df = stored_samples(spark, data_dir, seed)
    tree = train_tree(samples_df.filter(is_train()))
    if tree is not None:
        workspace = Workspace(
            spark, output or create_scratch_folder(spark, "workspace")
        )
        workspace.save_tree(tree)
        tree = workspace.load_tree()
    return score(samples_df, tree).select(
        "row_id", "split_name", "label", "risk", "prediction"
    )


def tree_structure_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the tree on all valid rows and export its decision rules as a table for engineers.

    The root is node 1. Rows at or below node k's threshold go to node 2k, the rest to 2k + 1.
    """
    tree = train_tree(load_saved_samples(FleetData(spark, data_dir)))
    node_rows = [
        (
            node.node_id,
            node.feature,
            node.threshold,
            int(node.n_nonmaintenance),
            int(node.n_maintenance),
            node.prediction,
        )
        for node in (tree.nodes() if tree else [])
    ]
    return write_snapshot(
        create_literal_df(spark, node_rows, NODE_SCHEMA).coalesce(1), output
    )


def tree_tuning(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = (3, 5, 7),
    bin_counts: Sequence[int] = (32, 64),
    n_folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Tune depth and bin count by cross-validation, preferring the simplest model on ties.

    Trees are grown greedily top-down, so a shallower tree is a truncation of the deepest one. One
    fit per fold and bin count therefore covers all depths, and a single pass evaluates them all.
    """
    samples_df = stored_samples(spark, data_dir, seed).withColumn(
        "fold", hash_bucket("row_id", n_folds, seed)
    )
    fold = F.col("fold")
    fit_params = list(product(bin_counts, range(n_folds)))

    def fit_fold(max_bins: int, holdout_fold: int) -> Tree | None:
        return train_tree(
            samples_df.filter(fold != holdout_fold), max(depths), max_bins
        )

    trees = dict(
        zip(
            fit_params,
            run_concurrently(spark, lambda params: fit_fold(*params), fit_params),
            strict=True,
        )
    )

    def evaluate_params(depth: int, max_bins: int) -> Column:
        n_correct = sum(
            count_correct(
                F.when(fold == holdout_fold, tree.cut(depth).prediction_column())
            )
            for holdout_fold in range(n_folds)
            if (tree := trees[max_bins, holdout_fold])
        )
        return F.struct(
            (F.count("*") - n_correct).alias("n_wrong"),
            F.lit(depth).alias("max_depth"),
            F.lit(max_bins).alias("max_bins"),
        )

    ranked_results = F.sort_array(
        F.array(*starmap(evaluate_params, product(depths, bin_counts)))
    )
    n_correct = F.col("n_rows") - F.col("outcome.n_wrong")
    return (
        samples_df.agg(F.count("*").alias("n_rows"), ranked_results.alias("outcomes"))
        .select("n_rows", F.posexplode("outcomes").alias("place", "outcome"))
        .select(
            "outcome.max_depth",
            "outcome.max_bins",
            "n_rows",
            n_correct.alias("n_correct"),
            F.try_divide(n_correct, "n_rows").alias("accuracy"),
            (F.col("place") == 0).alias("is_best"),
        )
    )


def tree_feature_importance(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Report each feature's importance and the tree's test accuracy with and without it."""
    samples_df = stored_samples(spark, data_dir, seed)
    feature_sets = [
        [name for name in FEATURES if name != excluded]
        for excluded in (None, *FEATURES)
    ]
    with condensed(samples_df.filter(is_train())) as binned_data:
        full_tree, *ablated_trees = run_concurrently(
            spark, binned_data.fit_tree, feature_sets
        )
    importances = full_tree.importances() if full_tree else {}
    feature_metrics = [
        F.struct(
            F.lit(feature).alias("feature"),
            F.count("*").alias("n_rows"),
            F.lit(importances.get(feature, 0.0)).alias("importance"),
            compute_accuracy(F.when(is_test(), predict_with_tree(full_tree))).alias(
                "accuracy_all"
            ),
            compute_accuracy(F.when(is_test(), predict_with_tree(ablated_tree))).alias(
                "accuracy_without"
            ),
        )
        for feature, ablated_tree in zip(FEATURES, ablated_trees, strict=True)
    ]
    return samples_df.agg(F.array(*feature_metrics).alias("findings")).select(
        F.inline("findings")
    )


def tree_class_weighted(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compare the unweighted tree with one trained using balanced class weights.

    The weighted tree misses fewer interruptions, at the cost of more false positives.
    """
    samples_df = stored_samples(spark, data_dir, seed)
    with condensed(samples_df.filter(is_train())) as binned_data:
        unweighted_tree, weighted_tree = run_concurrently(
            spark, BinnedTrainingData.fit_tree, [binned_data, binned_data.balanced()]
        )
    return samples_df.select(
        "row_id",
        "split_name",
        "label",
        predict_with_tree(unweighted_tree).alias("plain_prediction"),
        predict_with_tree(weighted_tree).alias("weighted_prediction"),
    )
