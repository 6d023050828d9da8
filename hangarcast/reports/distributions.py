"""Exact feature statistics: distributions, correlations and drift."""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.datasets import (
    build_archive_matrix,
    load_feature_days,
    load_saved_samples,
)
from hangarcast.functions.classes import encode_label
from hangarcast.functions.dates import truncate_to_month
from hangarcast.literals import create_literal_df
from hangarcast.operators.matrix import unpivot_features
from hangarcast.operators.ranks import values_at_ranks
from hangarcast.schemas import FEATURES
from hangarcast.sinks.scratch import materialize
from hangarcast.sources import FleetData

DRIFT_BINS = 10
DRIFT_DECIMALS = 6


def feature_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's range, mean, median and standard deviation by label."""
    matrix_df = build_archive_matrix(FleetData(spark, data_dir)).select(
        "label", *FEATURES
    )
    values_df = unpivot_features(materialize(matrix_df, "matrix"), "label")
    group_cols = ["label", "feature"]
    median_bounds = values_at_ranks(
        values_df, group_cols, lambda n: [(n + 1) // 2, n // 2 + 1]
    )
    medians_df = create_literal_df(
        spark,
        [
            (*key, lower / 2 + upper / 2)
            for key, (lower, upper) in median_bounds.items()
        ],
        "label string, feature string, median_value double",
    )
    profile_df = values_df.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )
    columns = [*profile_df.drop("stddev_value").columns, "median_value", "stddev_value"]
    return profile_df.join(F.broadcast(medians_df), group_cols, "left").select(*columns)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the saved matrix's features and label."""
    samples_df = load_saved_samples(FleetData(spark, data_dir))
    variables = [*FEATURES, "label"]

    def stddev_or_null(name: str) -> Column:
        return F.when(F.min(name) < F.max(name), F.stddev_pop(name))

    pairs = [
        F.struct(
            F.lit(a).alias("variable_a"),
            F.lit(b).alias("variable_b"),
            F.count("*").alias("n_rows"),
            F.try_divide(
                F.covar_pop(a, b), stddev_or_null(a) * stddev_or_null(b)
            ).alias("correlation"),
        )
        for a, b in combinations(variables, 2)
    ]
    encoded_df = samples_df.withColumn("label", encode_label(F.col("label")))
    return encoded_df.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift, using the saved matrix as the baseline.

    ``psi`` is the population stability index over the exact deciles of the saved matrix, with
    add-one smoothing to keep it finite when a bin is empty. Values above about 0.25 typically
    warrant retraining.
    """
    data = FleetData(spark, data_dir)
    baseline_df = unpivot_features(
        materialize(
            _round_for_binning(load_saved_samples(data).select(*FEATURES)), "baseline"
        )
    )
    deciles = values_at_ranks(
        baseline_df,
        ["feature"],
        lambda n: [math.ceil(k * n / DRIFT_BINS) for k in range(1, DRIFT_BINS)],
    )
    edges_df = create_literal_df(
        spark,
        [(feature, deciles.get((feature,), [])) for feature in FEATURES],
        "feature string, edges array<double>",
    )
    daily_df = _round_for_binning(load_feature_days(data)).withColumn(
        "month_start", truncate_to_month("timeid")
    )
    observed_df = _compute_bin_proportions(
        unpivot_features(daily_df, "month_start"), edges_df, "month_start"
    )
    expected_df = _compute_bin_proportions(baseline_df, edges_df).select(
        "feature", F.col("shares").alias("expected")
    )

    psi_terms = F.zip_with("shares", "expected", lambda p, q: (p - q) * F.log(p / q))
    return observed_df.join(F.broadcast(expected_df), "feature", "left").select(
        "feature",
        "month_start",
        F.col("n_rows").alias("n_days"),
        F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term).alias("psi"),
    )


def _round_for_binning(df: DataFrame) -> DataFrame:
    """Round features so that floating-point error from summation order does not affect binning."""
    return df.withColumns({name: F.round(name, DRIFT_DECIMALS) for name in FEATURES})


def _compute_bin_proportions(
    values_df: DataFrame, edges_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Return ``n_rows`` and the smoothed bin proportions (``shares``) per feature and group."""
    bin_index = sum(
        F.when(F.get("edges", index) < F.col("value"), 1).otherwise(0)
        for index in range(DRIFT_BINS - 1)
    )
    proportions = [
        (F.count_if(F.col("bin_no") == index) + 1) / (F.count("*") + DRIFT_BINS)
        for index in range(DRIFT_BINS)
    ]
    return (
        values_df.join(F.broadcast(edges_df), "feature")
        .withColumn("bin_no", bin_index)
        .groupBy("feature", *group_cols)
        .agg(F.count("*").alias("n_rows"), F.array(*proportions).alias("shares"))
    )
