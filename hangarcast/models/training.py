"""Scalable training of MLlib tree models.

Rows whose features fall in the same bins are indistinguishable to a tree, so it can be trained
equivalently on one weighted row (a *cell*) per combination of bins and target. The number of cells
is bounded regardless of data size. The input is scanned twice, to compute the bins and to
aggregate the cells. MLlib's iterative passes and all subsequent fits read only the cells. Random
forests are the exception, because bootstrap sampling must draw individual rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Model, PipelineModel, Predictor
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.functions.classes import encode_label
from hangarcast.models.bins import N_BINS, Bins, quantile_bins
from hangarcast.models.saved import load_mllib_tree
from hangarcast.models.tree import Tree
from hangarcast.operators.splits import SEED
from hangarcast.schemas import FEATURES, LABELS
from hangarcast.sinks.scratch import cached, temporary_folder

MAX_DEPTH = 5
TARGET = "target"
WEIGHT = "weight"

CONCURRENT_FITS = 6

Task = TypeVar("Task")
Result = TypeVar("Result")


@dataclass(frozen=True)
class BinnedTrainingData:
    """Bin indices and ``target``, with row counts as ``weight``. ``bins`` is None if empty."""

    cells: DataFrame
    rows: DataFrame
    bins: Bins | None
    n_bins: int

    def fit_tree(
        self, features: Sequence[str] = FEATURES, max_depth: int = MAX_DEPTH
    ) -> Tree | None:
        """Fit a Gini tree with thresholds in raw feature units. Return None for empty data."""
        return self.tree_of(self.fit_classifier(features, max_depth), features)

    def fit_classifier(
        self, features: Sequence[str] = FEATURES, max_depth: int = MAX_DEPTH
    ) -> Model | None:
        """Fit an MLlib Gini tree on the bin indices. Return None for empty data."""
        estimator = DecisionTreeClassifier(
            impurity="gini", maxDepth=max_depth, seed=SEED
        )
        return self.fit(estimator, features)

    def pipeline_around(self, model: Model | None) -> PipelineModel:
        """Wrap a model in a pipeline that accepts raw features. None gives an empty pipeline."""
        if model is None:
            return PipelineModel([])
        bucketizer = self.bins.bucketizer()
        assembler = VectorAssembler(
            inputCols=bucketizer.getOutputCols(), outputCol="features"
        )
        return PipelineModel([bucketizer, assembler, model])

    def tree_of(
        self, model: Model | None, features: Sequence[str] = FEATURES
    ) -> Tree | None:
        """Convert a fitted classifier to a ``Tree`` with thresholds in raw feature units."""
        if model is None:
            return None
        # MLlib exposes a tree's nodes to Python only through the saved model.
        spark = self.cells.sparkSession
        with temporary_folder(spark, "fitted") as folder:
            model.save(f"{folder}/tree")
            tree = load_mllib_tree(spark, f"{folder}/tree", features)
        return tree.with_thresholds(self.bins.threshold)

    def fit(
        self, estimator: Predictor, features: Sequence[str] = FEATURES
    ) -> Model | None:
        """Fit any MLlib tree estimator for use with ``predict``. Return None for empty data."""
        if self.bins is None:
            return None
        estimator = estimator.copy().setParams(
            labelCol=TARGET, weightCol=WEIGHT, maxBins=self.n_bins
        )
        examples = self.rows if estimator.hasParam("bootstrap") else self.cells
        return estimator.fit(with_feature_vector(examples, features))

    def predict(
        self, rows: DataFrame, models: Mapping[str, Model | None], output_expr: Column
    ) -> DataFrame:
        """Replace the features with one column per model: ``output_expr`` applied to its output."""
        if self.bins is None:
            null_predictions = dict.fromkeys(models, F.lit(None).cast("double"))
            return rows.drop(*FEATURES).withColumns(null_predictions)
        scored = with_feature_vector(self.bins.number(rows)).drop(*FEATURES)
        for name, model in models.items():
            scored = model.transform(scored).select(
                *scored.columns, output_expr.alias(name)
            )
        return scored.drop("features")

    def balanced(self) -> BinnedTrainingData:
        """Return the data reweighted so that both classes have the same total weight."""
        totals = dict(self.cells.groupBy(TARGET).sum(WEIGHT).collect())
        if len(totals) < len(LABELS):
            return self
        class_weight = F.when(F.col(TARGET) == 1, totals[0] / totals[1]).otherwise(1.0)
        weight = {WEIGHT: F.col(WEIGHT) * class_weight}
        cells = self.cells.withColumns(weight)
        rows = self.rows.withColumns(weight)
        return replace(self, cells=cells, rows=rows)


@contextmanager
def condensed(
    rows: DataFrame, n_bins: int = N_BINS, numeric_target: str | None = None
) -> Iterator[BinnedTrainingData]:
    """Bin and aggregate training rows into cells that stay cached within the ``with`` block.

    The target is ``label``, or ``numeric_target`` if given, which should have low cardinality.
    """
    # Declaring both classes keeps the model binary even if the training data contains only one.
    label_metadata = {"ml_attr": {"type": "nominal", "vals": LABELS}}
    target = F.col(numeric_target) if numeric_target else encode_label(F.col("label"))
    examples = rows.select(
        *FEATURES,
        target.cast("double").alias(
            TARGET, metadata=None if numeric_target else label_metadata
        ),
    )
    bins = quantile_bins(examples, n_bins)
    binned = bins.number(examples) if bins else examples
    counts = binned.groupBy(*FEATURES, TARGET).agg(F.count("*").alias(WEIGHT))
    # Adaptive query execution sets the cache's partition count from its actual size and core count.
    with cached(counts) as cells:
        yield BinnedTrainingData(
            cells, binned.withColumn(WEIGHT, F.lit(1)), bins, n_bins
        )


def train_tree(
    rows: DataFrame, max_depth: int = MAX_DEPTH, n_bins: int = N_BINS
) -> Tree | None:
    """Train the maintenance decision tree on labelled rows. Return None for empty input."""
    with condensed(rows, n_bins) as training_data:
        return training_data.fit_tree(max_depth=max_depth)


def with_feature_vector(
    rows: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add the vector column ``features``."""
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows
    )


def run_concurrently(
    spark: SparkSession, fit: Callable[[Task], Result], tasks: Iterable[Task]
) -> list[Result]:
    """Run fits in a thread pool. A single fit is a series of short jobs that leaves cores idle."""
    with ThreadPoolExecutor(CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), task) for task in tasks
        ]
        return [future.result() for future in futures]
