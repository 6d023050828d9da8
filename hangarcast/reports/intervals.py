"""Bootstrap confidence intervals for model metrics, resampled by aircraft."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.datasets import load_labelled_days
from hangarcast.literals import create_literal_df
from hangarcast.models.saved import load_trees_from_table
from hangarcast.models.tree import unpivot_by_model
from hangarcast.operators.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    class_metrics,
)
from hangarcast.operators.projection import union_by_name, sum_columns
from hangarcast.operators.splits import SEED, hash_bucket
from hangarcast.sinks.scratch import materialize
from hangarcast.sources import FleetData

METRICS = ["accuracy", "precision_m", "recall_m", "precision_nm", "recall_nm"]

# Target number of aircraft per resampling bucket. Buckets grow once MAX_BUCKETS is reached.
AIRCRAFT_PER_LOT = 5000
MAX_BUCKETS = 1000


def metric_intervals(
    spark: SparkSession,
    data_dir: str,
    confidence: float = 0.95,
    n_resamples: int = 2000,
    seed: int = SEED,
) -> DataFrame:
    """Compute bootstrap confidence intervals for each saved tree's accuracy, precision and recall.

    Days from the same aircraft are correlated, so whole aircraft are sampled with replacement
    (cluster bootstrap). Each metric excludes resamples in which its denominator is zero.
    """
    data = FleetData(spark, data_dir)
    trees = load_trees_from_table(data.tree_nodes())
    prediction_cols = {name: tree.prediction_column() for name, tree in trees.items()}
    predictions_df = unpivot_by_model(
        load_labelled_days(data), prediction_cols, "prediction"
    )
    cells = materialize(
        predictions_df.groupBy("model_name", "aircraftid").agg(*confusion_counts()),
        "cells",
    )
    n_aircraft = cells.count() // len(trees)

    # A null ``resample`` marks the original sample. Union in the model names so each has that row.
    models_df = create_literal_df(
        spark, [(name,) for name in trees], "model_name string"
    )
    counts_df = union_by_name(
        models_df,
        cells,
        _bootstrap_confusion_counts(cells, n_aircraft, n_resamples, seed),
    )
    metrics_df = (
        counts_df.groupBy("model_name", "resample")
        .agg(*sum_columns(*CONFUSION_CELLS))
        .withColumns(class_metrics())
        .unpivot(["model_name", "resample"], METRICS, "metric", "value")
    )
    is_resample = F.col("resample").isNotNull()
    value = F.col("value")
    tail_prob = (1 - confidence) / 2
    return metrics_df.groupBy("model_name", "metric").agg(
        F.lit(n_aircraft).cast("long").alias("n_aircraft"),
        F.max(F.when(~is_resample, value)).alias("estimate"),
        F.percentile(F.when(is_resample, value), tail_prob).alias("lower_bound"),
        F.percentile(F.when(is_resample, value), 1 - tail_prob).alias("upper_bound"),
    )


def _bootstrap_confusion_counts(
    cells: DataFrame, n_aircraft: int, n_resamples: int, seed: int
) -> DataFrame:
    """Compute partial confusion counts per model, aircraft bucket and resample.

    Draws are allocated to buckets with a multinomial and then sampled within each bucket, which
    is equivalent to sampling from the whole fleet. All models use the same resamples.
    """
    n_buckets = min(n_aircraft // AIRCRAFT_PER_LOT + 1, MAX_BUCKETS)
    cells = cells.withColumn("lot", hash_bucket("aircraftid", n_buckets))
    bucket_sizes = dict(sorted(cells.groupBy("lot").count().collect()))
    count_cols = list(CONFUSION_CELLS)
    bucket_probs = [
        size / sum(bucket_sizes.values()) for size in bucket_sizes.values()
    ] or [1.0]
    draws = np.random.default_rng(seed).multinomial(
        n_aircraft, bucket_probs, n_resamples
    )
    draws_by_bucket = dict(zip(bucket_sizes, draws.T, strict=False))

    def resample_bucket(table: pa.Table) -> pa.Table:
        table, bucket_id = table.sort_by("aircraftid"), table["lot"][0].as_py()
        counts = np.array([table[name].to_numpy() for name in count_cols])
        rng = np.random.default_rng([seed, bucket_id + 1])
        sample_indices = (
            rng.integers(len(table), size=size) for size in draws_by_bucket[bucket_id]
        )
        totals = [counts[:, indices].sum(axis=1) for indices in sample_indices]
        keys = pa.repeat(table["model_name"][0], n_resamples), np.arange(n_resamples)
        return pa.table(
            [*keys, *np.transpose(totals)],
            names=["model_name", "resample", *count_cols],
        )

    schema = ", ".join(
        ["model_name string", *(f"{name} long" for name in ["resample", *count_cols])]
    )
    return cells.groupBy("model_name", "lot").applyInArrow(resample_bucket, schema)
