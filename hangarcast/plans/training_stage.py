"""The analysis stage: train, evaluate and save a decision tree from the saved matrix."""

import logging
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.models.evaluation import holdout_report
from hangarcast.models.training import condensed
from hangarcast.operators.samples import parse_samples
from hangarcast.operators.splits import SEED, is_train, split_randomly
from hangarcast.plans.workspace import Workspace
from hangarcast.schemas import FEATURES
from hangarcast.sinks.scratch import temporary_table
from hangarcast.sources.matrix_csv import read_matrix_text

logger = logging.getLogger(__name__)


def train_model(workspace: Workspace, seed: int = SEED) -> DataFrame:
    """Train on a random 70% of the saved matrix, save the tree and evaluate it on the rest.

    Returns the workspace's one-row ``metrics`` table: row counts, the confusion matrix and the
    metrics derived from it. Rows with an invalid feature or label are counted and excluded.
    If no training rows remain, the counts are still reported and any previous tree stays in the
    workspace. A release then gets an empty pipeline, so that it never pairs a matrix with a
    stale tree.
    """
    with split_matrix(workspace.spark, workspace.matrix_folder(), seed) as samples:
        with condensed(samples.filter(is_train())) as training_set:
            classifier = training_set.fit_classifier()
        tree = training_set.tree_of(classifier)
        if tree is None:
            logger.warning(
                "the matrix at %s has no rows to train on", workspace.matrix.path
            )
        else:
            workspace.save_tree(tree)
        if workspace.release:
            workspace.release.write_model(training_set.pipeline_around(classifier))
        n_usable = F.count("split_name").alias("n_usable")
        n_rejected = F.count_if(F.col("split_name").isNull()).alias("n_rejected")
        return workspace.metrics.replace(
            holdout_report(samples, tree, n_usable, n_rejected)
        )


def split_matrix(
    spark: SparkSession, folder: str, seed: int = SEED
) -> AbstractContextManager[DataFrame]:
    """Read a CSV matrix and assign each row a ``split_name``, which is null for invalid rows.

    Rows have no key, so they get IDs on read and are materialized for a ``with`` block, giving all
    its steps the same split. A seed reproduces the split only if input partitioning is unchanged.
    """
    lines = read_matrix_text(spark, folder).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    split_name = F.when(F.col("status") == "ok", F.col("split_name")).alias(
        "split_name"
    )
    samples = split_randomly(parse_samples(lines), seed=seed)
    return temporary_table(samples.select(*FEATURES, "label", split_name), "samples")
