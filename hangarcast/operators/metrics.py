"""Classification metrics computed from distributed counts."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarcast.functions.classes import is_maintenance, predicted_label
from hangarcast.operators.running import compute_running_totals
from hangarcast.schemas import LABELS

# The cells of the confusion matrix, each with its (label, prediction): true NonMaintenance,
# false Maintenance, false NonMaintenance and true Maintenance.
CONFUSION_CELLS = dict(
    zip(["tnm", "fm", "fnm", "tm"], product(LABELS, LABELS), strict=True)
)

RISK_BLOCKS = 10_000


def confusion_counts(prediction_column: str = "prediction") -> list[Column]:
    """Return count aggregations for the four confusion matrix cells. Nulls are not counted."""
    return [
        F.count_if(
            (F.col("label") == label) & (F.col(prediction_column) == predicted)
        ).alias(cell)
        for cell, (label, predicted) in CONFUSION_CELLS.items()
    ]


def class_metrics() -> dict[str, Column]:
    """Return metrics over the ``confusion_counts`` columns; null on division by zero.

    ``majority_share`` is the accuracy of always predicting the majority class. As maintenance
    is rare, accuracy is only meaningful relative to this baseline.
    """
    tnm, fm, fnm, tm = map(F.col, CONFUSION_CELLS)
    total = tnm + fm + fnm + tm
    accuracy = F.try_divide(tnm + tm, total)
    return {
        "accuracy": accuracy,
        "test_error": 1 - accuracy,
        "precision_nm": F.try_divide(tnm, tnm + fnm),
        "precision_m": F.try_divide(tm, tm + fm),
        "recall_nm": F.try_divide(tnm, tnm + fm),
        "recall_m": F.try_divide(tm, tm + fnm),
        "majority_share": F.try_divide(F.greatest(tnm + fm, fnm + tm), total),
    }


def count_correct(prediction: Column) -> Column:
    """Return an aggregation that counts the rows where ``prediction`` equals ``label``."""
    return F.count_if(prediction == F.col("label"))


def compute_accuracy(prediction: Column) -> Column:
    """Return an aggregation for the fraction of non-null predictions that are correct."""
    return F.avg((prediction == F.col("label")).cast("int"))


def compute_ranking_metrics(scored: DataFrame, group_column: str) -> DataFrame:
    """Compute ``n_rows``, ``accuracy`` and exact ``roc_auc`` per group from ``risk`` and ``label``.

    ROC AUC is the probability that a Maintenance row has a higher risk than a NonMaintenance
    row, with ties counting half. A cumulative count of negatives by risk gives it without a
    pairwise join.
    """
    is_positive = is_maintenance("label")
    risk = F.col("risk")
    counts_by_risk = scored.groupBy(group_column, "risk").agg(
        F.count_if(is_positive).alias("n_positive"),
        F.count_if(~is_positive).alias("n_negative"),
        F.count_if(~is_positive).alias("n_negative_so_far"),
        count_correct(predicted_label(risk)).alias("n_correct"),
    )
    cumulative_counts = compute_running_totals(
        counts_by_risk,
        [group_column],
        "risk",
        F.floor(risk * RISK_BLOCKS),
        {"n_negative_so_far": F.sum},
    )
    n_positive = F.sum("n_positive")
    n_negative = F.sum("n_negative")
    mann_whitney_u = F.sum(
        F.col("n_positive") * (F.col("n_negative_so_far") - F.col("n_negative") / 2)
    )
    return cumulative_counts.groupBy(group_column).agg(
        (n_positive + n_negative).alias("n_rows"),
        (F.sum("n_correct") / (n_positive + n_negative)).alias("accuracy"),
        F.try_divide(mann_whitney_u, n_positive.cast("double") * n_negative).alias(
            "roc_auc"
        ),
    )
