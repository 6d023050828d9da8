"""Test the general-purpose operators against plain Python reference implementations."""

import math
import random
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from hangarcast.literals import create_literal_df
from hangarcast.operators import joins
from hangarcast.operators.joins import prefilter_by_keys, salted_join
from hangarcast.operators.metrics import (
    confusion_counts,
    class_metrics,
    compute_ranking_metrics,
)
from hangarcast.operators.ranks import MAX_SERIES, values_at_ranks
from hangarcast.operators.running import compute_running_totals
from hangarcast.operators.sequences import sessionize_intervals, with_ewma
from hangarcast.operators.splits import (
    is_train,
    split_randomly,
    split_by_aircraft,
    split_by_time,
)
from hangarcast.schemas import LABELS, MAINTENANCE, NON_MAINTENANCE
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture
def rng():
    return random.Random(5)


@pytest.fixture
def skewed_rows(spark, rng):
    keys = rng.choices(["hot", "a", "b", "missing", None], [30, 1, 1, 10, 10], k=30_000)
    return create_literal_df(
        spark, [(key, rng.randrange(3)) for key in keys], "key string, x int"
    )


@pytest.fixture
def lookup_table(spark):
    rows = [("hot", 1), ("a", 2), ("b", None), ("unasked", 3), (None, 4)]
    return create_literal_df(spark, rows, "key string, found int")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(skewed_rows, lookup_table, how):
    joined_df = salted_join(skewed_rows, lookup_table, ["key"], how)
    assert joins.SALT in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed_rows.join(lookup_table, "key", how))


def test_prefilter_is_skipped_above_broadcast_key_limit(
    skewed_rows, lookup_table, monkeypatch
):
    filtered_df = prefilter_by_keys(skewed_rows, lookup_table, ["key"])
    assert_same_rows(filtered_df, skewed_rows.filter("key IS DISTINCT FROM 'missing'"))
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 4)
    assert prefilter_by_keys(skewed_rows, lookup_table, ["key"]) is skewed_rows


def test_running_totals_accumulate_across_blocks_and_include_ties(spark, rng):
    rows = [
        (rng.choice("ab"), rng.randrange(60), rng.choice([1, 5, None]))
        for _ in range(200)
    ]
    df = create_literal_df(spark, rows, "key string, moment int, amount bigint")
    totals_df = compute_running_totals(
        df, ["key"], "moment", F.floor(df.moment / 7), {"amount": F.sum}
    )

    def expected_total(key, time):
        return (
            sum(amount or 0 for k, t, amount in rows if k == key and t <= time) or None
        )

    assert_same_rows(
        totals_df, [(key, time, expected_total(key, time)) for key, time, _ in rows]
    )


def test_values_at_ranks_are_exact(spark, rng):
    series = {
        "smooth": [rng.gauss(60, 5) for _ in range(3000)],
        "mostly zero": [0.0] * 900 + [rng.expovariate(0.1) for _ in range(100)],
        "extreme": [-1.7e308, 1.7e308, 1.0, math.nextafter(1.0, 2), -0.0, 0.0, 5e-324],
        "single": [4.0],
    }
    rows = [
        (name, value) for name, values in series.items() for value in (*values, None)
    ]

    def get_ranks(n):
        return [1, (n + 1) // 2, math.ceil(0.7 * n), math.ceil(0.95 * n), n]

    df = create_literal_df(spark, rows, "name string, value double")
    assert values_at_ranks(df, ["name"], get_ranks) == {
        (name,): [sorted(values)[rank - 1] for rank in get_ranks(len(values))]
        for name, values in series.items()
    }


def test_values_at_ranks_rejects_too_many_series(spark):
    df = spark.range(MAX_SERIES + 1).withColumn("value", F.lit(1.0))
    with pytest.raises(ValueError, match="at most"):
        values_at_ranks(df, ["id"], lambda n: [1])


def test_sessionize_merges_short_intervals_within_a_long_interval(spark):
    rows = [
        ("a", 0, 20),
        ("a", 1, 2),
        ("a", 15, 16),
        ("a", 23, 24),
        ("a", 28, 30),
        ("b", 25, 27),
    ]
    intervals_df = create_literal_df(spark, rows, "key string, start int, end int")
    sessions = sessionize_intervals(
        intervals_df, ["key"], intervals_df.start, intervals_df.end, max_gap=3
    )
    bounds_df = sessions.agg(F.min("start"), F.max("end")).drop("span_no")
    assert_same_rows(bounds_df, [("a", 0, 24), ("a", 28, 30), ("b", 25, 27)])


@pytest.mark.parametrize("weight", [0.01, 0.25, 0.99])
def test_ewma_matches_recurrence_on_long_series(spark, rng, weight):
    values = [1e12, *(rng.gauss(60, 5) for _ in range(8000))]
    df = create_literal_df(spark, enumerate(values), "n int, value double")
    df = df.withColumn("key", F.lit(1))
    smoothed_df = with_ewma(df, "key", "n", "value", weight, "level")
    expected = accumulate(
        values, lambda acc, value: weight * value + (1 - weight) * acc
    )
    assert_same_rows(smoothed_df.select("n", "level"), enumerate(expected))


def test_roc_auc_matches_pairwise_definition_with_ties(spark, rng):
    risks = [rng.choice([0.0, 0.5, 1.0, rng.random()]) for _ in range(300)]
    rows = [("tree", LABELS[rng.random() < 0.1 + risk / 2], risk) for risk in risks]
    scored_df = create_literal_df(
        spark, rows, "model string, label string, risk double"
    )
    (metrics,) = compute_ranking_metrics(scored_df, "model").collect()

    negative_risks, positive_risks = (
        [risk for _, label, risk in rows if label == name] for name in LABELS
    )
    pair_scores = [
        (pos > neg) + (pos == neg) / 2
        for pos, neg in product(positive_risks, negative_risks)
    ]
    n_correct = sum(label == LABELS[risk > 0.5] for _, label, risk in rows)
    assert metrics.roc_auc == pytest.approx(sum(pair_scores) / len(pair_scores))
    assert (metrics.n_rows, metrics.accuracy) == (300, n_correct / 300)


def test_precision_is_null_when_class_is_never_predicted(spark):
    rows = [(NON_MAINTENANCE, NON_MAINTENANCE)] * 3 + [(MAINTENANCE, NON_MAINTENANCE)]
    confusion_df = create_literal_df(
        spark, rows, "label string, prediction string"
    ).agg(*confusion_counts())
    metrics = confusion_df.withColumns(class_metrics()).first()
    assert (metrics.tnm, metrics.fm, metrics.fnm, metrics.tm) == (3, 0, 1, 0)
    assert (metrics.precision_m, metrics.recall_m) == (None, 0.0)
    assert metrics.accuracy == metrics.majority_share == metrics.precision_nm == 0.75


class TestSplits:
    def test_random_split_depends_on_the_seed_but_not_on_partitions(self, spark):
        df = spark.range(4000).toDF("row_id")
        assignments = dict(split_randomly(df).collect())
        assert dict(split_randomly(df.repartition(5)).collect()) == assignments
        assert dict(split_randomly(df, seed=1).collect()) != assignments

    @pytest.mark.parametrize(
        ("n_aircraft", "n_train"), [(1, 1), (10, 7), (11, 8), (20_001, 14_001)]
    )
    def test_aircraft_split_has_exact_train_size(self, spark, n_aircraft, n_train):
        aircraft_id = (F.col("id") % n_aircraft).cast("string").alias("aircraftid")
        split_df = split_by_aircraft(spark.range(3 * n_aircraft).select(aircraft_id))
        split_counts = split_df.groupBy("aircraftid", "split_name").count().collect()
        assert [row["count"] for row in split_counts] == [3] * n_aircraft
        assert sum(row.split_name == "train" for row in split_counts) == n_train

    def test_time_split_trains_on_the_earliest_days(self, spark):
        rows = [
            (str(n_days), day_index)
            for n_days in (1, 10, 11)
            for day_index in range(n_days)
        ]
        split_df = split_by_time(
            create_literal_df(spark, rows, "aircraftid string, timeid int")
        )
        train_stats_df = (
            split_df.filter(is_train())
            .groupBy("aircraftid")
            .agg(F.count("*"), F.max("timeid"))
        )
        assert_same_rows(train_stats_df, [("1", 1, 0), ("10", 7, 6), ("11", 8, 7)])
