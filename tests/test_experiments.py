"""Test the modelling experiments against pandas on typical, edge-case and empty datasets.

Invariants are checked on all three datasets. Accuracy on held-out rows is checked only when the
sample is large enough to be meaningful.
"""

import math
from datetime import timedelta

import numpy as np
import pytest

from hangarcast import experiments
from hangarcast.schemas import DAY_KEY, FEATURES, LABELS, MAINTENANCE, NON_MAINTENANCE
from hangarcast.sinks import read_published
from tests.support import (
    assert_same_rows,
    day,
    make_interruption,
    make_reading,
    select,
    usage,
    write_tables,
)

MIN_ROWS_FOR_ACCURACY_CHECK = 2000


@pytest.fixture(scope="module", params=["large_fleet", "odd_fleet", "empty_fleet"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def samples(data_dir):
    return with_positive_flag(select(data_dir, "FROM usable_rows"))


@pytest.fixture(scope="module")
def days(data_dir):
    return with_positive_flag(select(data_dir, "FROM complete_days"))


def with_positive_flag(pdf):
    return pdf.assign(positive=pdf.label == MAINTENANCE)


def join_with_expected(result_df, expected):
    """Join the result to its input rows, asserting a one-to-one match with identical labels."""
    actual = result_df.toPandas()
    join_keys = [
        name for name in actual.columns if name in ("row_id", *DAY_KEY, "label")
    ]
    joined = actual.merge(
        expected.astype(actual.dtypes[join_keys]), on=join_keys, validate="one_to_one"
    )
    assert len(joined) == len(actual) == len(expected)
    return joined


def get_train_test_split(pdf):
    train, test = (pdf[pdf.split_name == name] for name in ("train", "test"))
    assert len(train) + len(test) == len(pdf)
    return train, test


def get_random_split(pdf):
    train, test = get_train_test_split(pdf)
    assert abs(len(train) - 0.7 * len(pdf)) <= 2.5 * math.sqrt(len(pdf))
    return train, test


def get_aircraft_split(pdf):
    train, test = get_train_test_split(pdf)
    assert train.aircraftid.nunique() == math.ceil(7 * pdf.aircraftid.nunique() / 10)
    assert set(train.aircraftid).isdisjoint(test.aircraftid)
    return train, test


def majority_share(pdf):
    return max(pdf.positive.mean(), 1 - pdf.positive.mean())


def assert_beats_majority_baseline(pdf, predicted_positive, margin):
    if len(pdf) >= MIN_ROWS_FOR_ACCURACY_CHECK:
        assert (predicted_positive == pdf.positive).mean() >= majority_share(
            pdf
        ) + margin


def assert_determined_by_features(pdf, *output_cols):
    assert (pdf.groupby(FEATURES)[list(output_cols)].nunique() == 1).all(axis=None)


def test_holdout_risks_match_leaf_training_positive_rates(spark, data_dir, samples):
    pdf = join_with_expected(
        experiments.tree_holdout_predictions(spark, data_dir), samples
    )
    train, test = get_random_split(pdf)
    positive_rates = train.groupby("risk").positive.mean()
    assert list(positive_rates) == pytest.approx(list(positive_rates.index))
    assert set(pdf.risk) == set(positive_rates.index) and len(positive_rates) <= 32
    assert list(pdf.prediction) == [LABELS[risk > 0.5] for risk in pdf.risk]
    assert_determined_by_features(pdf, "risk")
    assert_beats_majority_baseline(test, test.risk > 0.5, 0.05)


def test_exported_node_counts_match_training_rows(spark, data_dir, samples, tmp_path):
    exported_df = experiments.tree_structure_export(spark, data_dir, str(tmp_path))
    assert_same_rows(read_published(spark, str(tmp_path)), exported_df)
    nodes = {node.node_id: node for node in exported_df.collect()}

    def weighted_impurity(pdf):
        return pdf.positive.sum() * (~pdf.positive).mean()

    def count_correct(node_id, pdf):
        node = nodes.pop(node_id)
        counts = [int((pdf.label == name).sum()) for name in LABELS]
        assert [node.n_nonmaintenance, node.n_maintenance] == counts and len(pdf) > 0
        assert node.prediction == LABELS[counts[1] > counts[0]] and node_id < 2**6
        if node.feature is None:
            return max(counts)
        left_mask = pdf[node.feature] <= node.threshold
        left, right = pdf[left_mask], pdf[~left_mask]
        assert weighted_impurity(left) + weighted_impurity(right) < weighted_impurity(
            pdf
        )
        return count_correct(2 * node_id, left) + count_correct(2 * node_id + 1, right)

    n_correct = count_correct(1, samples) if len(samples) else 0
    assert not nodes
    if len(samples) >= MIN_ROWS_FOR_ACCURACY_CHECK:
        assert n_correct / len(samples) >= majority_share(samples) + 0.05


def test_tuning_selects_best_params_and_breaks_ties_by_simplicity(
    spark, data_dir, samples
):
    rows = experiments.tree_tuning(spark, data_dir).collect()
    ranked = sorted(rows, key=lambda row: (-row.n_correct, row.max_depth, row.max_bins))
    assert sorted(row[:3] for row in rows) == [
        (depth, bins, len(samples)) for depth in (3, 5, 7) for bins in (32, 64)
    ]
    assert [row.is_best for row in ranked] == [True] + [False] * 5
    if len(samples) >= MIN_ROWS_FOR_ACCURACY_CHECK:
        assert ranked[-1].accuracy == ranked[-1].n_correct / len(samples)
        assert ranked[-1].accuracy >= majority_share(samples) + 0.05


def test_sensor_mean_is_the_most_important_feature(spark, data_dir, samples):
    pdf = (
        experiments.tree_feature_importance(spark, data_dir)
        .toPandas()
        .set_index("feature")
    )
    assert list(pdf.index) == FEATURES and (pdf.n_rows == len(samples)).all()
    assert pdf.importance.min() >= 0
    assert pdf.importance.sum() == pytest.approx(1 if len(samples) else 0)
    if len(samples) >= MIN_ROWS_FOR_ACCURACY_CHECK:
        assert (
            pdf.importance.idxmax() == "avg_value" and pdf.accuracy_all.nunique() == 1
        )
        assert (pdf.accuracy_all - pdf.accuracy_without)["avg_value"] >= 0.03


def test_class_weighting_improves_maintenance_recall(spark, data_dir, samples):
    pdf = join_with_expected(experiments.tree_class_weighted(spark, data_dir), samples)
    _, test = get_random_split(pdf)
    assert_determined_by_features(pdf, "plain_prediction", "weighted_prediction")
    if len(test) >= MIN_ROWS_FOR_ACCURACY_CHECK:
        unweighted_recall = (
            (test.plain_prediction == test.label).groupby(test.label).mean()
        )
        weighted_recall = (
            (test.weighted_prediction == test.label).groupby(test.label).mean()
        )
        assert (
            weighted_recall[MAINTENANCE] > unweighted_recall[MAINTENANCE]
            and weighted_recall.mean() >= 0.8
        )
        assert weighted_recall[NON_MAINTENANCE] < unweighted_recall[NON_MAINTENANCE]


def test_ensembles_are_compared_on_the_same_test_rows(
    spark, data_dir, samples, tmp_path
):
    pdf = join_with_expected(
        experiments.ensemble_comparison(spark, data_dir, str(tmp_path)), samples
    )
    _, test = get_random_split(pdf)
    metrics = read_published(spark, str(tmp_path / "quality")).collect()
    assert len(metrics) == (3 if len(test) else 0)
    for model, n_rows, accuracy, roc_auc in metrics:
        assert pdf[model].between(0, 1).all()
        assert_determined_by_features(pdf, model)
        assert_beats_majority_baseline(test, test[model] > 0.5, 0.05)

        ranks = test[model].rank()[test.positive]
        u_statistic = ranks.sum() - len(ranks) * (len(ranks) + 1) / 2
        assert roc_auc == pytest.approx(
            u_statistic / len(ranks) / (n_rows - len(ranks))
        )
        assert accuracy == pytest.approx(((test[model] > 0.5) == test.positive).mean())


def test_logistic_loss_matches_newton_method_optimum(spark, data_dir, samples):
    ((n_rows, *weights, log_loss),) = experiments.logistic_risk_model(
        spark, data_dir
    ).collect()
    assert n_rows == len(samples)
    if samples.label.nunique() < 2:
        assert {*weights, log_loss} == {None}
        return
    design_matrix = np.column_stack([np.ones(n_rows), samples[FEATURES]])
    y_true = samples.positive.to_numpy(float)

    def compute_loss(weights):
        return np.logaddexp(0, (1 - 2 * y_true) * (design_matrix @ weights)).mean()

    best_weights = np.zeros(len(weights))
    for _ in range(30):
        y_prob = np.exp(-np.logaddexp(0, -design_matrix @ best_weights))
        hessian = design_matrix.T * (y_prob * (1 - y_prob)) @ design_matrix
        step = np.linalg.pinv(hessian) @ design_matrix.T @ (y_true - y_prob)
        best_weights = min(
            (best_weights + step / 2**halvings for halvings in range(8)),
            key=compute_loss,
        )
    assert log_loss == pytest.approx(compute_loss(np.array(weights)))
    assert log_loss == pytest.approx(compute_loss(best_weights), abs=1e-6)


def test_regimes_are_converged_kmeans_clusters(spark, data_dir, samples):
    pdf = join_with_expected(experiments.operating_regimes(spark, data_dir), samples)
    if pdf.empty:
        return
    assert_determined_by_features(pdf, "regime")
    points = ((pdf[FEATURES] - pdf[FEATURES].mean()) / pdf[FEATURES].std()).fillna(0)
    centroids = points.groupby(pdf.regime).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]

    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.regime]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.99
    assert assigned_sq_distances.sum() <= (points.to_numpy() ** 2).sum() / 2


def test_tree_generalizes_to_held_out_aircraft(spark, data_dir, days):
    pdf = join_with_expected(experiments.tree_aircraft_holdout(spark, data_dir), days)
    _, test = get_aircraft_split(pdf)
    assert_determined_by_features(pdf, "prediction")
    assert_beats_majority_baseline(test, test.prediction == MAINTENANCE, 0.03)


def test_backtest_trains_only_on_elapsed_label_horizons(spark, data_dir, days):
    pdf = join_with_expected(experiments.tree_monthly_backtest(spark, data_dir), days)
    for month_start, month_pdf in pdf.groupby(
        pdf.timeid.map(lambda date: date.replace(day=1))
    ):
        n_train = sum((month_start - date).days >= 7 for date in days.timeid)
        assert set(month_pdf.n_train) == {n_train}
        assert set(month_pdf.prediction.isna()) == {n_train == 0}
    scored_pdf = pdf[pdf.n_train > 0]
    assert_beats_majority_baseline(
        scored_pdf, scored_pdf.prediction == MAINTENANCE, 0.03
    )


def test_per_aircraft_trees_train_on_earliest_days(spark, data_dir, days):
    pdf = join_with_expected(experiments.per_aircraft_trees(spark, data_dir), days)
    for _, group in pdf.sort_values("timeid").groupby("aircraftid"):
        n_train = math.ceil(7 * len(group) / 10)
        assert list(group.split_name) == ["train"] * n_train + ["test"] * (
            len(group) - n_train
        )
        positive_rates = group[:n_train].groupby("risk").positive.mean()
        assert list(positive_rates) == pytest.approx(list(positive_rates.index))
        assert set(group.risk) == set(positive_rates.index) and len(positive_rates) <= 8
    train, _ = get_train_test_split(pdf)
    if len(train) >= MIN_ROWS_FOR_ACCURACY_CHECK:
        assert ((train.risk > 0.5) == train.positive).mean() >= 0.93


def test_days_to_interruption_model_beats_mean_baseline(spark, data_dir):
    targets_sql = """
        SELECT d.aircraftid, d.timeid, least(min(e.timeid - d.timeid), 14) AS distance
        FROM complete_days d
        LEFT JOIN event_days e ON e.aircraftid = d.aircraftid AND e.timeid >= d.timeid
        GROUP BY ALL
    """
    result_df = experiments.days_to_interruption_model(spark, data_dir)
    pdf = join_with_expected(result_df, select(data_dir, targets_sql))
    train, test = get_aircraft_split(pdf)
    assert (pdf.target_days == pdf.distance).all() and pdf.predicted_days.between(
        0, 14
    ).all()
    if len(test) >= MIN_ROWS_FOR_ACCURACY_CHECK:
        error = np.linalg.norm(test.distance - test.predicted_days)
        assert error <= 0.85 * np.linalg.norm(test.distance - train.distance.mean())


@pytest.mark.parametrize(
    "study", [experiments.horizon_comparison, experiments.sensor_baseline_comparison]
)
def test_variants_are_tested_on_the_same_days(spark, data_dir, days, study):
    rows = study(spark, data_dir).collect()
    ((n_train, n_test),) = {(row.n_train, row.n_test) for row in rows}
    assert n_train + n_test == len(days) and len(rows) > 1
    assert all(row.tnm + row.fm + row.fnm + row.tm == n_test for row in rows)
    if n_test >= MIN_ROWS_FOR_ACCURACY_CHECK:
        assert max(row.accuracy - row.majority_share for row in rows) >= 0.03


class TestPlantedSignal:
    """Tests on a synthetic fleet whose readings rise by 5 in the days up to an interruption."""

    def fleet(self, data_dir, n_signal_days, get_baseline):
        readings, utilization, events = [], [], []
        for index in range(20):
            aircraft = f"ZZ-{index:03d}"
            events.append(make_interruption("2024-03-20", aircraft=aircraft))
            for days_before in range(20):
                date = str(day("2024-03-20") - timedelta(days=days_before))
                value = get_baseline(index) + (5 if days_before < n_signal_days else 0)
                readings.append(make_reading(date, value, aircraft=aircraft))
                utilization.append(usage(date, aircraft=aircraft))
        tables = {
            "aircraft_utilization": utilization,
            "operation_interruptions": events,
        }
        return write_tables(data_dir, sensor_readings=readings, **tables)

    def test_only_matching_horizon_has_perfect_accuracy(self, spark, tmp_path):
        result_df = experiments.horizon_comparison(
            spark, self.fleet(tmp_path, 3, lambda _: 60.0)
        )
        assert [
            row.horizon_days for row in result_df.collect() if row.accuracy == 1
        ] == [3]

    def test_only_relative_feature_handles_per_aircraft_baselines(
        self, spark, tmp_path
    ):
        data_dir = self.fleet(tmp_path, 7, lambda index: 20.0 * index)
        result_df = experiments.sensor_baseline_comparison(spark, data_dir)
        assert [
            row.sensor_feature for row in result_df.collect() if row.accuracy == 1
        ] == ["relative"]
