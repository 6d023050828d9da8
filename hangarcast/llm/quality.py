"""Semi-supervised document quality classifier based on co-training (Blum and Mitchell, 1998).

One logistic regression model uses content features and another uses page metadata. In each round,
both score all unlabelled documents, and each model's most confident predictions become
pseudo-labels for the other. Both models are calibrated on held-out labels and combined by
multiplying their odds.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hangarcast.llm.arrays import flatten_bytes, get_row_lengths, to_binary_array
from hangarcast.llm.frames import with_batch_columns
from hangarcast.llm.quality_views import (
    select_informative_words,
    view_inputs,
    extract_views,
)
from hangarcast.sinks.scratch import cached, temporary_table

VIEWS = ("content", "page")

# Labelled documents are hashed into this many folds; one fold is held out for calibration.
CALIBRATION_FOLDS = 4

RIDGE = 1.0
CALIBRATION_RIDGE = 0.1
MAX_NEWTON_STEPS = 25
NEWTON_TOLERANCE = 0.01


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training targets and limits on the training data collected to the driver.

    ``wanted`` maps each binary label column to its value for a good document. Training uses at
    most ``max_labels`` labelled documents, sampled by id hash, and at most ``max_words`` words per
    target. In each of the ``n_exchanges`` rounds, a view's pseudo-label quota increases by
    ``growth``. Only predictions with a probability of at least ``confidence`` qualify.
    """

    wanted: Mapping[str, int] = field(
        default_factory=lambda: {"quality": 1, "toxic": 0}
    )
    max_labels: int = 20_000
    max_words: int = 400
    n_exchanges: int = 3
    growth: int = 300
    confidence: float = 0.97


class LinearModel(NamedTuple):
    """Linear model that maps each feature vector to log odds."""

    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        # Round so that identical rows get identical scores regardless of batch position.
        return np.round(features[:, : len(self.weights)] @ self.weights + self.bias, 9)


class TargetClassifier(NamedTuple):
    """Calibrated per-view models for one target, with the pseudo-label count of each."""

    views: list[LinearModel]
    prior_log_odds: float
    n_pseudo_labels: list[int]


class QualityModel(NamedTuple):
    """Content view vocabulary, plus the classifier and desired label for each target."""

    vocabulary: list[str]
    verdicts: dict[str, TargetClassifier]
    wanted: dict[str, int]


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig | None = None
) -> QualityModel:
    """Co-train a quality model on ``docs``, given ``labels`` for a subset keyed by ``doc_id``.

    The texts are scanned twice: once to select the vocabulary from the labelled sample, and once
    to encode each document as about 150 bytes of features. Co-training runs on those features.

    Null labels and labels for unknown documents are ignored. Conflicting labels are resolved by
    majority vote, with ties counting as 1. Rows that share a labelled id are deduplicated for
    training, and rows with a null id are excluded.
    """
    config = config or CoTrainingConfig()
    targets = [f"label_{target_idx}" for target_idx in range(len(config.wanted))]
    majority_votes = [
        (F.avg(F.col(name).cast("int")) >= 0.5).cast("int") for name in config.wanted
    ]
    docs = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", *view_inputs(docs))
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(*majority_votes)
        .toDF("doc_id", *targets)
        .dropna(how="all", subset=targets)
    )
    id_hash = F.xxhash64("doc_id")
    sample = (
        doc_labels.join(docs, "doc_id", "left_semi")
        .orderBy(id_hash)
        .limit(config.max_labels)
    )
    sample = sample.withColumn(
        "kept_back", F.pmod(id_hash, F.lit(CALIBRATION_FOLDS)) == 0
    )

    with temporary_table(sample, "labels") as sample:
        train_docs = docs.join(F.broadcast(sample.filter("NOT kept_back")), "doc_id")
        words_by_target = select_informative_words(
            train_docs, targets, config.max_words
        )
        vocabulary = sorted(set().union(*words_by_target))
        with temporary_table(_features(docs, vocabulary), "features") as features:
            examples = (
                features.join(F.broadcast(sample), "doc_id")
                .groupBy(*sample.columns)
                .agg(F.min(F.struct(*VIEWS)).alias("views"))
                .select(*sample.columns, "views.*")
            ).toArrow()
            learners = [
                _TargetLearner(
                    examples.sort_by("doc_id"),
                    target,
                    np.isin(vocabulary, words, invert=True),
                )
                for target, words in zip(targets, words_by_target, strict=True)
            ]
            with cached(features.join(doc_labels, "doc_id", "left_anti")) as unlabelled:
                classifiers = _co_train(learners, unlabelled, config)
    return QualityModel(
        vocabulary,
        dict(zip(config.wanted, classifiers, strict=True)),
        dict(config.wanted),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add each target's positive-class probability as ``<column>_score``, plus a ``keep`` flag.

    ``keep`` is true if the text is not blank and every target has its desired label with a
    probability of at least ``threshold``. A target trained without both classes assigns every
    document its smoothed positive rate, which is 0.5 if it had no labels. Null metadata is treated
    as its own category. All rows are preserved, including duplicates, and existing columns with
    the output names are overwritten. Does not shuffle.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        views = extract_views(batch, pa.array(model.vocabulary, pa.string()))
        views = [np.pad(bits, [(0, 0), (0, -bits.shape[1] % 8)]) for bits in views]
        columns = {"keep": get_row_lengths(pc.ascii_trim_whitespace(batch["text"])) > 0}
        for name, classifier in model.verdicts.items():
            log_odds = [
                view(bits) for view, bits in zip(classifier.views, views, strict=True)
            ]
            probs = columns[f"{name}_score"] = _sigmoid(
                sum(log_odds) - classifier.prior_log_odds
            )
            columns["keep"] &= (probs if model.wanted[name] else 1 - probs) >= threshold
        return columns

    output_schema = (
        "".join(f"`{name}_score` double, " for name in model.verdicts) + "keep boolean"
    )
    return with_batch_columns(docs, score_batch, output_schema, *view_inputs(docs))


class _TargetLearner:
    """Holds the labelled examples for one target and fits a model for each view."""

    def __init__(
        self, examples: pa.Table, target: str, excluded_word_mask: np.ndarray
    ) -> None:
        examples = examples.filter(examples[target].is_valid())
        self._taught = examples.filter(pc.invert(examples["kept_back"]))
        self._kept_back = examples.filter(examples["kept_back"])
        self._target = target
        self._ignored = {"content": np.flatnonzero(excluded_word_mask), "page": []}
        self._last: dict[str, LinearModel] = {}
        self.share_of_ones = (examples[target].to_numpy().sum() + 1) / (
            len(examples) + 2
        )

    def fit(self, pseudo_labels: Mapping[str, pa.Table]) -> TargetClassifier:
        """Fit each view's model on the labelled examples plus that view's pseudo-labels."""
        prior = float(np.log(self.share_of_ones / (1 - self.share_of_ones)))
        if len(self._taught[self._target].unique()) < 2:
            return TargetClassifier(
                [LinearModel(np.zeros(0), prior)] * len(VIEWS), prior, [0] * len(VIEWS)
            )
        models = [
            self._calibrated(view, self._fit(view, pseudo_labels.get(view)))
            for view in VIEWS
        ]
        return TargetClassifier(
            models, prior, [len(pseudo_labels.get(view, ())) for view in VIEWS]
        )

    def _fit(self, view: str, pseudo_labels: pa.Table | None) -> LinearModel:
        features = _unpack_bits(self._taught[view])
        labels = self._taught[self._target].to_numpy()
        if pseudo_labels:
            features = np.vstack([features, _unpack_bits(pseudo_labels[view])])
            labels = np.concatenate([labels, pseudo_labels["label"].to_numpy()])
        features[:, self._ignored[view]] = 0
        self._last[view] = _logistic_regression(
            features, labels, RIDGE, self._last.get(view)
        )
        return self._last[view]

    def _calibrated(self, view: str, model: LinearModel) -> LinearModel:
        """Apply Platt scaling with smoothed targets, if the held-out set has both classes."""
        labels = self._kept_back[self._target].to_numpy()
        n_negative, n_positive = np.bincount(labels, minlength=2)
        if not n_negative or not n_positive:
            return model
        smoothed = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        margins = model(_unpack_bits(self._kept_back[view]))[:, None]
        (slope,), intercept = _logistic_regression(margins, smoothed, CALIBRATION_RIDGE)
        if slope < 0:
            slope = 0.0
            intercept = np.log(self.share_of_ones / (1 - self.share_of_ones))
        return LinearModel(model.weights * slope, model.bias * slope + intercept)


def _co_train(
    learners: list[_TargetLearner], unlabelled: DataFrame, config: CoTrainingConfig
) -> list[TargetClassifier]:
    """Run co-training, reselecting pseudo-labels each round so early errors can be corrected."""
    classifiers = [learner.fit({}) for learner in learners]
    priors = np.array(
        [[1 - learner.share_of_ones, learner.share_of_ones] for learner in learners]
    )
    for round_num in range(1, config.n_exchanges + 1):
        quotas = np.ceil(priors * config.growth * round_num).astype(int)
        pseudo_labels = _select_most_confident(
            unlabelled, classifiers, quotas, config.confidence
        )
        for target_idx, learner in enumerate(learners):
            target_labels = pseudo_labels.filter(pc.field("target") == target_idx)
            classifiers[target_idx] = learner.fit(
                {
                    view: target_labels.filter(pc.field("teacher") != view)
                    for view in VIEWS
                }
            )
    return classifiers


def _select_most_confident(
    unlabelled: DataFrame,
    classifiers: list[TargetClassifier],
    quotas: np.ndarray,
    confidence: float,
) -> pa.Table:
    """Select the highest-confidence documents for each target, view and label."""
    min_log_odds = np.log(confidence / (1 - confidence))

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for view_idx, teacher in enumerate(VIEWS):
                bits = _unpack_bits(batch[teacher])
                for (target, label), quota in np.ndenumerate(quotas):
                    log_odds = classifiers[target].views[view_idx](bits) * (
                        1 if label else -1
                    )
                    top_idx = np.lexsort([batch["lot"].to_numpy(), -log_odds])[:quota]
                    top_idx = top_idx[log_odds[top_idx] >= min_log_odds]
                    candidates = batch.take(top_idx).append_column(
                        "odds", pa.array(log_odds[top_idx])
                    )
                    metadata = {
                        "target": target,
                        "teacher": teacher,
                        "label": label,
                        "quota": quota,
                    }
                    for name, value in metadata.items():
                        candidates = candidates.append_column(
                            name, pa.repeat(value, len(top_idx))
                        )
                    yield candidates

    candidates = unlabelled.select(
        F.xxhash64("doc_id").alias("lot"), *VIEWS
    ).mapInArrow(
        select_candidates,
        "lot long, content binary, page binary, odds double, "
        "target long, teacher string, label long, quota long",
    )
    window = Window.partitionBy("target", "teacher", "label").orderBy(
        F.desc("odds"), "lot"
    )
    ranked = candidates.withColumn("rank", F.row_number().over(window))
    # The literal rank limit lets each task prune its candidates before the shuffle.
    selected = ranked.filter(f"rank <= {quotas.max()} AND rank <= quota").toArrow()
    return selected.sort_by([("label", "ascending"), ("rank", "ascending")])


def _features(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> dict:
        views = extract_views(batch, pa.array(vocabulary, pa.string()))
        packed_views = [np.packbits(bits, axis=1) for bits in views]
        arrays = [
            to_binary_array(view.ravel(), np.full(len(view), view.shape[1]))
            for view in packed_views
        ]
        return dict(zip(VIEWS, arrays, strict=True))

    output_schema = ", ".join(f"{view} binary" for view in VIEWS)
    return with_batch_columns(
        docs, encode_batch, output_schema, *view_inputs(docs)
    ).select("doc_id", *VIEWS)


def _unpack_bits(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    return np.unpackbits(flatten_bytes(packed).reshape(len(packed), -1), axis=1)


def _logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    ridge: float,
    warm_start: LinearModel | None = None,
) -> LinearModel:
    """Fit a logistic regression with Newton's method. The L2 penalty excludes the bias."""
    active_cols = np.flatnonzero(features.any(axis=0))
    design = np.ones((len(labels), len(active_cols) + 1), np.float32)
    design[:, :-1] = features[:, active_cols]
    penalty = np.append(np.full(len(active_cols), ridge), 1e-6)
    coefs = (
        np.append(warm_start.weights[active_cols], warm_start.bias)
        if warm_start
        else np.zeros(len(penalty))
    )
    for _ in range(MAX_NEWTON_STEPS):
        probs = _sigmoid(design @ coefs.astype(np.float32))
        weighted = design * np.sqrt(probs * (1 - probs))[:, None]
        gradient = design.T @ (probs - labels.astype(np.float32)) + penalty * coefs
        step = np.linalg.solve(weighted.T @ weighted + np.diag(penalty), gradient)
        # Damp the update, since a full Newton step can overshoot far from the optimum.
        coefs -= step / max(1, np.abs(step).max() / 2)
        if np.abs(step).max() < NEWTON_TOLERANCE:
            break
    weights = np.zeros(features.shape[1])
    weights[active_cols] = coefs[:-1]
    return LinearModel(weights, float(coefs[-1]))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
