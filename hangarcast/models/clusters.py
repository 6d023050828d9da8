"""Scalable k-means clustering.

Most iterations run on pre-aggregated data: one weighted point per non-empty cell of a fine grid.
A few passes over the full dataset then refine the centres.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarcast.models.training import WEIGHT, run_concurrently, with_feature_vector
from hangarcast.schemas import FEATURES
from hangarcast.sinks.scratch import cached

# Grid cell width and k-means convergence tolerance, both in standard deviations.
GRID_STEP = 0.125
TOLERANCE = 0.002

# Refinement has converged once at most this fraction of rows is closer to another cluster's mean.
MAX_REASSIGNED_FRACTION = 0.004
MAX_ITERATIONS = 200

Centres = Sequence[Sequence[float]]

logger = logging.getLogger(__name__)


def standardize_features(df: DataFrame) -> DataFrame:
    """Scale each feature to mean 0 and standard deviation 1. Constant features become 0."""
    moments = df.agg(
        *(
            F.when(F.min(name) < F.max(name), F.array(F.avg(name), F.stddev_pop(name)))
            for name in FEATURES
        )
    ).first()
    return df.withColumns(
        {
            name: (F.col(name) - mean_std[0]) / mean_std[1] if mean_std else F.lit(0.0)
            for name, mean_std in zip(FEATURES, moments, strict=True)
        }
    )


def find_centres(points: DataFrame, k: int, n_runs: int, seed: int) -> Centres:
    """Fit up to ``k`` centres to standardized points, using the best of ``n_runs`` runs."""
    grid_keys = (F.floor(F.col(name) / GRID_STEP) for name in FEATURES)
    summary = points.groupBy(*grid_keys).agg(
        *_feature_means(), F.count("*").alias(WEIGHT)
    )
    kmeans = KMeans(k=k, weightCol=WEIGHT, tol=TOLERANCE, maxIter=MAX_ITERATIONS)
    with cached(summary.select(*FEATURES, WEIGHT)) as cells:
        if cells.isEmpty():
            return [[0.0] * len(FEATURES)]
        models = run_concurrently(
            points.sparkSession,
            lambda run: kmeans.fit(
                with_feature_vector(cells), {kmeans.seed: seed + run}
            ),
            range(n_runs),
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return _refine_centres(
        points, sorted(centre.tolist() for centre in best_model.clusterCenters())
    )


def nearest_centre_index(centres: Centres) -> Column:
    """Return the index of the centre nearest to each row's features."""

    def squared_distance_sql(centre: Sequence[float]) -> str:
        diffs = (
            f"({name} - {value!r}D)"
            for name, value in zip(FEATURES, centre, strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    distances = F.array(*(F.expr(squared_distance_sql(centre)) for centre in centres))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _refine_centres(points: DataFrame, centres: Centres) -> Centres:
    """Run Lloyd's algorithm on the full dataset until the cluster assignments converge."""
    previous = None
    for _ in range(MAX_ITERATIONS):
        is_reassigned = (
            F.col("cluster") != nearest_centre_index(previous)
            if previous
            else F.lit(True)
        )
        clusters = (
            points.withColumn("cluster", nearest_centre_index(centres))
            .groupBy("cluster")
            .agg(
                *_feature_means(),
                F.count("*").alias("n_rows"),
                F.count_if(is_reassigned).alias("n_moved"),
            )
            .collect()
        )
        n_reassigned, n_rows = (
            sum(row[col] for row in clusters) for col in ("n_moved", "n_rows")
        )
        if n_reassigned <= MAX_REASSIGNED_FRACTION * n_rows:
            return previous
        previous = centres
        centres = [[row[name] for name in FEATURES] for row in sorted(clusters)]
    logger.warning(
        "the clusters have not settled after %d passes over the rows", MAX_ITERATIONS
    )
    return centres


def _feature_means() -> list[Column]:
    return [F.avg(name).alias(name) for name in FEATURES]
