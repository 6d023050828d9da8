"""Quantile binning of features for tree training."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.literals import double_array_literal
from hangarcast.schemas import FEATURES

N_BINS = 32

# Edges are selected from many more quantiles than bins, so that a dominant value, such as a
# delay of zero, takes up only one bin.
N_QUANTILES = 512
QUANTILE_ACCURACY = 2000


@dataclass(frozen=True)
class Bins:
    """Ascending bin edges per feature. A value's bin index is the number of edges below it."""

    edges: Mapping[str, Sequence[float]]

    def number(self, df: DataFrame) -> DataFrame:
        """Replace each feature value with its bin index."""
        bucketizer = self.bucketizer()
        buckets = zip(self.edges, bucketizer.getOutputCols(), strict=True)
        # The cast drops the metadata that would make MLlib treat bins as unordered categories.
        bin_indices = {
            feature: F.col(bucket).cast("int") for feature, bucket in buckets
        }
        return bucketizer.transform(df).withColumns(bin_indices).select(*df.columns)

    def bucketizer(self) -> Bucketizer:
        """Build the MLlib stage that adds a bin index column for each feature."""
        # Bucketizer includes the lower bound, but a value on an edge belongs to the bin below.
        splits = [
            [-math.inf, *(math.nextafter(edge, math.inf) for edge in edges), math.inf]
            for edges in self.edges.values()
        ]
        output_cols = [f"{feature}_bin" for feature in self.edges]
        return Bucketizer(
            splitsArray=splits, inputCols=list(self.edges), outputCols=output_cols
        )

    def threshold(self, feature: str, bin_threshold: float) -> float:
        """Convert a threshold on bin indices to the equivalent threshold on raw feature values."""
        return self.edges[feature][math.floor(bin_threshold)]


def quantile_bins(df: DataFrame, n_bins: int = N_BINS) -> Bins | None:
    """Compute up to ``n_bins`` bins per feature in one pass. Return None for empty input."""
    if n_bins < 2:
        raise ValueError(f"a feature needs at least two bins, not {n_bins}")
    probabilities = double_array_literal(
        step / N_QUANTILES for step in range(N_QUANTILES + 1)
    )
    quantile_exprs = (
        F.percentile_approx(feature, probabilities, QUANTILE_ACCURACY).alias(feature)
        for feature in FEATURES
    )
    quantiles = df.agg(*quantile_exprs).first()
    if not all(quantiles):
        return None
    return Bins(
        {feature: _select_bin_edges(quantiles[feature], n_bins) for feature in FEATURES}
    )


def _select_bin_edges(quantiles: Sequence[float], n_bins: int) -> list[float]:
    """Select evenly among midpoints of distinct quantiles. Constant features get a dummy edge."""
    midpoints = sorted(
        {low / 2 + high / 2 for low, high in pairwise(sorted(set(quantiles)))}
    )
    if len(midpoints) < n_bins:
        return midpoints or [0.0]
    return [midpoints[len(midpoints) * step // n_bins] for step in range(1, n_bins)]
