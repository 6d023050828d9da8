"""Model registry that tracks every evaluated tree and the current champion."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.literals import create_literal_df
from hangarcast.models.saved import load_tree, save_tree
from hangarcast.models.tree import Tree, predict_with_tree
from hangarcast.operators.metrics import compute_accuracy
from hangarcast.sinks.outputs import AtomicOutput
from hangarcast.sinks.stored_table import Batch, StoredTable

TRIAL_SCHEMA = """
    model_version int, trained_through date, model_folder string, n_train bigint, n_test bigint,
    accuracy double, champion_accuracy double, promoted boolean
"""


@dataclass(frozen=True)
class RegistryState:
    """Snapshot of the registry after the latest trial. There is no champion before the first."""

    n_trials: int = 0
    trained_through: date | None = None
    champion_version: int | None = None
    champion: Tree | None = None


class ModelRegistry:
    """Saved trees and their ``trials`` table. Supports a single writer and multiple readers."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.trials = StoredTable(
            spark, f"{folder}/trials", TRIAL_SCHEMA, F.year("trained_through")
        )
        self._spark = spark
        self._trees = AtomicOutput(spark, f"{folder}/trees")
        self._standing = RegistryState()

    def standing(self) -> RegistryState:
        """Return the current state. It is cached, so Spark jobs run only after a new trial."""
        n_trials = self.trials.version()
        if n_trials != self._standing.n_trials:
            promoted_model = F.when(
                F.col("promoted"), F.struct("model_version", "model_folder")
            )
            trials = self.trials.read(version=n_trials)
            cutoff, (version, folder) = trials.agg(
                F.max("trained_through"), F.max(promoted_model)
            ).first()
            self._standing = RegistryState(
                n_trials, cutoff, version, load_tree(self._spark, folder)
            )
        return self._standing

    def put_on_trial(
        self, batch: Batch, challenger: Tree, trained_through: date, test_df: DataFrame
    ) -> None:
        """Register a tree; promote it if it is the first or beats the champion's test accuracy."""
        state = self.standing()
        n_test, accuracy, champion_accuracy = test_df.agg(
            F.count("*"),
            compute_accuracy(predict_with_tree(challenger)),
            compute_accuracy(predict_with_tree(state.champion)),
        ).first()
        promoted = state.champion is None or (
            n_test > 0 and accuracy > champion_accuracy
        )

        folder = self._trees.publish(partial(save_tree, self._spark, challenger))
        model_metadata = (
            state.n_trials + 1,
            trained_through,
            folder,
            int(challenger.n_rows),
        )
        trial = *model_metadata, n_test, accuracy, champion_accuracy, promoted
        self.trials.append(batch, create_literal_df(self._spark, [trial], TRIAL_SCHEMA))
