"""Alternative models trained on the saved matrix, for comparison with the decision tree."""

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.experiments.inputs import stored_samples
from hangarcast.functions.classes import is_maintenance, encode_label
from hangarcast.models.clusters import (
    find_centres,
    nearest_centre_index,
    standardize_features,
)
from hangarcast.models.training import (
    MAX_DEPTH,
    run_concurrently,
    condensed,
    with_feature_vector,
)
from hangarcast.operators.metrics import compute_ranking_metrics
from hangarcast.operators.splits import SEED, is_test, is_train
from hangarcast.schemas import FEATURES
from hangarcast.sinks.outputs import write_snapshot
from hangarcast.sinks.scratch import create_scratch_folder


def ensemble_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_trees: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Score every row with a decision tree, a random forest and gradient-boosted trees.

    Risk scores are written to ``<output>/risks``, and each model's test accuracy and ROC AUC
    to ``<output>/quality``.
    """
    samples_df = stored_samples(spark, data_dir, seed)
    params = {"maxDepth": MAX_DEPTH, "seed": seed}
    estimators = {
        "tree_risk": DecisionTreeClassifier(**params),
        "forest_risk": RandomForestClassifier(numTrees=n_trees, **params),
        "boosted_risk": GBTClassifier(maxIter=n_trees, **params),
    }
    with condensed(samples_df.filter(is_train())) as binned_data:
        models = dict(
            zip(
                estimators,
                run_concurrently(spark, binned_data.fit, estimators.values()),
                strict=True,
            )
        )
    scored_df = binned_data.predict(
        samples_df, models, vector_to_array(F.col("probability"))[1]
    )

    output = output or create_scratch_folder(spark, "ensembles")
    risks_df = scored_df.select("row_id", "split_name", "label", *estimators)
    risks_df = write_snapshot(risks_df, f"{output}/risks")
    test_risks_df = risks_df.filter(is_test()).unpivot(
        "label", list(estimators), "model_name", "risk"
    )
    write_snapshot(
        compute_ranking_metrics(test_risks_df, "model_name"), f"{output}/quality"
    )
    return risks_df


def logistic_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable baseline: unregularized logistic regression in original feature units.

    Unless both classes are present, no model is fitted and all columns but ``n_rows`` are null.
    """
    samples_df = stored_samples(spark, data_dir, SEED)
    is_positive = is_maintenance("label")
    intercept, weights = None, [None] * len(FEATURES)
    if all(samples_df.agg(F.bool_or(is_positive), F.bool_or(~is_positive)).first()):
        train_df = with_feature_vector(samples_df).withColumn(
            "label", encode_label(F.col("label"))
        )
        model = LogisticRegression(regParam=0.0, maxIter=500).fit(train_df)
        intercept, weights = model.intercept, model.coefficients.toArray().tolist()

    intercept, *weights = (
        F.lit(value).cast("double") for value in (intercept, *weights)
    )
    feature_weights = dict(zip(FEATURES, weights, strict=True))
    log_odds = intercept + sum(
        weight * F.col(feature) for feature, weight in feature_weights.items()
    )
    neg_margin = F.when(is_positive, -log_odds).otherwise(log_odds)
    # Numerically stable softplus: computes log(1 + exp(x)) without overflow.
    loss = (neg_margin + F.abs(neg_margin)) / 2 + F.log1p(F.exp(-F.abs(neg_margin)))
    return samples_df.agg(
        F.count("*").alias("n_rows"),
        intercept.alias("intercept"),
        *(weight.alias(f"w_{feature}") for feature, weight in feature_weights.items()),
        F.avg(loss).alias("log_loss"),
    )


def operating_regimes(
    spark: SparkSession,
    data_dir: str,
    n_regimes: int = 5,
    n_starts: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Cluster days into operating regimes with k-means on standardized features, ignoring labels.

    K-means can converge to a poor local optimum, so the best of ``n_starts`` runs is kept.
    """
    scaled_df = standardize_features(stored_samples(spark, data_dir, seed))
    centroids = find_centres(scaled_df, n_regimes, n_starts, seed)
    return scaled_df.select(
        "row_id", "label", nearest_centre_index(centroids).alias("regime")
    )
