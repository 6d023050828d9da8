"""Exact medians and quantiles at any scale, without sorting or collecting the rows."""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hangarcast.literals import collect_if_small, create_literal_df

SLICES = 1024
MAX_SERIES = 64


class _ValueRange(NamedTuple):
    """The values of one series from ``low`` to ``high``, inclusive."""

    series: tuple
    low: float
    high: float


class _Slice(NamedTuple):
    low: float
    high: float
    n_values: int


@dataclass
class _RankSearch:
    """Search state for the ``rank``-th smallest value in a range."""

    span: _ValueRange
    rank: int

    def is_open(self) -> bool:
        return self.span.low < self.span.high

    def narrow(self, slices: list[_Slice]) -> None:
        cumulative_counts = list(
            accumulate(value_slice.n_values for value_slice in slices)
        )
        index = bisect_left(cumulative_counts, self.rank)
        self.rank -= cumulative_counts[index] - slices[index].n_values
        self.span = _ValueRange(self.span.series, slices[index].low, slices[index].high)


def values_at_ranks(
    df: DataFrame, keys: list[str], get_ranks: Callable[[int], Sequence[int]]
) -> dict[tuple, list[float]]:
    """Return the values at the given ascending ranks of each series' finite ``value`` column.

    The ``keys`` columns identify the series, of which there may be up to ``MAX_SERIES``.
    ``get_ranks`` maps a series' non-null count to the 1-based ranks to look up.

    Each pass builds a histogram of ``SLICES`` equal-width slices and keeps the one containing
    the target rank, so a few scans suffice for billions of rows. Only the counts are shuffled.
    ``df`` should be cached or materialized.
    """
    df = df.select(*keys, "value").dropna()
    series_stats = collect_if_small(_summarize(df, *keys), MAX_SERIES)
    if series_stats is None:
        raise ValueError(f"exact ranks are meant for at most {MAX_SERIES} series")
    searches = {
        tuple(series): [
            _RankSearch(_ValueRange(tuple(series), low, high), rank)
            for rank in get_ranks(n_values)
        ]
        for *series, low, high, n_values in series_stats
    }
    while pending := [
        search for group in searches.values() for search in group if search.is_open()
    ]:
        slices = _slice_value_ranges(
            df, keys, list({search.span for search in pending})
        )
        for search in pending:
            search.narrow(slices[search.span])
    return {
        series: [search.span.low for search in group]
        for series, group in searches.items()
    }


def _summarize(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.min("value"), F.max("value"), F.count("*"))


def _slice_value_ranges(
    df: DataFrame, keys: list[str], ranges: list[_ValueRange]
) -> dict[_ValueRange, list[_Slice]]:
    """Return the non-empty histogram slices of each value range, in ascending order."""
    range_schema = StructType.fromDDL("span int, low double, high double, scale double")
    ranges_df = create_literal_df(
        df.sparkSession,
        # Scale a range by half if its width would overflow a double.
        [
            (*series, range_index, low, high, 0.5 if math.isinf(high - low) else 1.0)
            for range_index, (series, low, high) in enumerate(ranges)
        ],
        StructType([*df.select(*keys).schema, *range_schema]),
    )
    value, low, high = (
        F.col(name) * F.col("scale") for name in ("value", "low", "high")
    )
    candidates = (
        df.join(F.broadcast(ranges_df), keys)
        .filter(F.col("value").between(F.col("low"), F.col("high")))
        .withColumn("slice", F.floor((value - low) / (high - low) * SLICES))
    )
    slices = defaultdict(list)
    for range_index, _, *summary in sorted(
        _summarize(candidates, "span", "slice").collect()
    ):
        slices[ranges[range_index]].append(_Slice(*summary))
    return slices
