"""Test joining rows to per-key aggregates and estimating key frequencies."""

import pytest
from pyspark.sql import functions as F

from hangarcast.operators.joins import estimate_key_counts, join_with_totals


def create_skewed_df(spark, n_rows):
    """Create rows where a third share a hot key, a third have null keys, and other keys occur at most twice."""
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id div 5 END AS key"
    return spark.range(n_rows).selectExpr("id", key_expr)


@pytest.mark.parametrize("n_rows", [0, 50, 30_000])
def test_join_with_totals_matches_regular_join(spark, n_rows):
    def aggregate_duplicate_keys(df):
        return (
            df.groupBy("key").agg(F.count("*").alias("n"), F.min("id")).filter("n > 1")
        )

    df = create_skewed_df(spark, n_rows)
    joined_df = join_with_totals(df, ["key"], aggregate_duplicate_keys)
    assert sorted(joined_df.collect()) == sorted(
        df.join(aggregate_duplicate_keys(df), "key").collect()
    )


def test_estimates_hot_key_counts_within_tolerance(spark):
    counts = dict(
        estimate_key_counts(create_skewed_df(spark, 300_000), ["key"]).collect()
    )
    assert [counts.pop(-1), counts.pop(None)] == pytest.approx([100_000] * 2, rel=0.15)
    assert max(counts.values()) <= 200
