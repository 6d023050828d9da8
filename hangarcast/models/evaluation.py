"""Evaluate a decision tree on the holdout set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarcast.models.tree import Tree, predict_with_tree
from hangarcast.operators.metrics import confusion_counts, class_metrics
from hangarcast.operators.splits import is_test, is_train


def holdout_report(
    samples: DataFrame, tree: Tree | None, *extra_aggs: Column
) -> DataFrame:
    """Return one row with the train/test sizes and the test set's confusion matrix and metrics."""
    predictions = samples.withColumn(
        "prediction", F.when(is_test(), predict_with_tree(tree))
    )
    counts = predictions.agg(
        *extra_aggs,
        F.count_if(is_train()).alias("n_train"),
        F.count_if(is_test()).alias("n_test"),
        *confusion_counts(),
    )
    return counts.withColumns(class_metrics())
