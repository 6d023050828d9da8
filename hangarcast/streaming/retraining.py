"""Continuous training: one stream retrains as labels mature, while another scores requests.

The two share only the stored matrix and the model registry in their folder, so training never
blocks scoring, and the streams can also run as separate applications.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.functions.dates import day_literal, truncate_to_day
from hangarcast.models.registry import ModelRegistry
from hangarcast.models.training import train_tree
from hangarcast.models.tree import score
from hangarcast.operators.ledger import fact_aggregations, build_ledger_facts
from hangarcast.operators.projection import union_by_name
from hangarcast.operators.requests import is_scorable, is_valid, join_features
from hangarcast.operators.samples import has_all_features
from hangarcast.operators.sensor import mean_value
from hangarcast.operators.splits import is_test, is_train, split_randomly
from hangarcast.schemas import DAY_KEY, HORIZON_DAYS
from hangarcast.sinks.scratch import cached, create_scratch_folder
from hangarcast.sinks.stored_table import Batch
from hangarcast.sources import FleetData
from hangarcast.streaming.answers import ANSWER_SCHEMA, AnswerLog
from hangarcast.streaming.job import StreamJob, run_together
from hangarcast.streaming.matrix import StoredMatrix


@dataclass(frozen=True)
class RetrainingPolicy:
    """Defines when labels are mature and how often to retrain.

    A day's label is mature once the maintenance log has advanced ``logging_grace_days`` past the
    end of its horizon. A tree is trained whenever ``interval_days`` more days have matured.
    """

    logging_grace_days: int = 3
    interval_days: int = 14

    def mature_through(self, latest_log_date: date) -> date:
        return latest_log_date - timedelta(days=HORIZON_DAYS + self.logging_grace_days)

    def is_due(self, mature_through: date, last_trained_through: date | None) -> bool:
        if last_trained_through is None:
            return True
        return (mature_through - last_trained_through).days >= self.interval_days


class Retrainer(StreamJob):
    """Updates the matrix and periodically trains a challenger on days with mature labels.

    A fixed 30% of the aircraft are held out from all training, so champion and challenger can
    be compared on them. The result is the table of champion/challenger trials.
    """

    def __init__(
        self,
        data: FleetData,
        folder: str,
        policy: RetrainingPolicy = RetrainingPolicy(),
    ) -> None:
        super().__init__(data, f"{folder}/retrainer")
        self.policy = policy
        self.matrix, self.registry = _open_shared_tables(data.spark, folder)

    def source(self) -> DataFrame:
        interruptions_df = self.data.stream("operation_interruptions")
        facts_df = build_ledger_facts(
            self.data.stream("aircraft_utilization"),
            self.data.stream("sensor_readings"),
            interruptions_df,
        ).select(*self.matrix.schema.names)
        return union_by_name(
            facts_df,
            interruptions_df.select(truncate_to_day("recorded_at").alias("logged_on")),
        )

    def apply(self, batch: Batch, batch_df: DataFrame) -> None:
        max_logged_on = F.max("logged_on").alias("logged_on")
        with cached(
            batch_df.groupBy(*DAY_KEY).agg(*fact_aggregations(), max_logged_on)
        ) as daily_df:
            self.matrix.add(batch, daily_df.filter(F.col("timeid").isNotNull()))
            (latest_log_date,) = daily_df.agg(max_logged_on).first()
        if latest_log_date is not None:
            self._retrain_if_due(batch, latest_log_date)

    def result(self) -> DataFrame:
        return self.registry.trials.read()

    def _retrain_if_due(self, batch: Batch, latest_log_date: date) -> None:
        trained_through = self.registry.standing().trained_through
        if not self.policy.is_due(
            self.policy.mature_through(latest_log_date), trained_through
        ):
            return
        # Cap the log date at the latest warehouse load, so a mistyped year cannot advance the cutoff.
        loads_df = self.matrix.parts().filter(F.col("n_loads").isNotNull())
        (latest_load_date,) = loads_df.agg(
            F.max(F.greatest(truncate_to_day("loaded_at"), "timeid"))
        ).first()
        if latest_load_date is None:
            return
        mature_through = self.policy.mature_through(
            min(latest_log_date, latest_load_date)
        )
        if not self.policy.is_due(mature_through, trained_through):
            return
        is_eligible = (
            F.col("timeid") <= day_literal(mature_through)
        ) & has_all_features()
        split_df = split_randomly(
            self.matrix.matrix().filter(is_eligible), "aircraftid"
        )
        if challenger := train_tree(split_df.filter(is_train())):
            self.registry.put_on_trial(
                batch, challenger, mature_through, split_df.filter(is_test())
            )


class ChampionScorer(StreamJob):
    """Scores each micro-batch using the latest matrix and the current champion model.

    Each prediction records its ``model_version``. Until a model exists, the status is ``no_model``.
    """

    def __init__(self, data: FleetData, folder: str) -> None:
        super().__init__(data, f"{folder}/scorer")
        self.matrix, self.registry = _open_shared_tables(data.spark, folder)
        schema = f"{ANSWER_SCHEMA}, model_version int"
        self.answers = AnswerLog(data.spark, f"{folder}/answers", schema)

    def source(self) -> DataFrame:
        return self.data.stream("prediction_requests")

    def apply(self, batch: Batch, batch_df: DataFrame) -> None:
        self.answers.answer_new(batch, batch_df, self._answer)

    def result(self) -> DataFrame:
        return self.answers.read().select(
            "request_id",
            "requested_at",
            "status",
            "model_version",
            "risk",
            "prediction",
        )

    def _answer(self, requests_df: DataFrame) -> DataFrame:
        registry_state = self.registry.standing()
        ledger_df = self.matrix.around(requests_df.filter(is_valid()))
        enriched_df = join_features(requests_df, ledger_df.select("*", mean_value()))
        if registry_state.champion is None:
            enriched_df = enriched_df.replace("ok", "no_model", "status")
        version = F.when(
            is_scorable(), F.lit(registry_state.champion_version).cast("int")
        )
        return score(enriched_df, registry_state.champion).withColumn(
            "model_version", version
        )


def _open_shared_tables(
    spark: SparkSession, folder: str
) -> tuple[StoredMatrix, ModelRegistry]:
    return StoredMatrix(spark, f"{folder}/matrix"), ModelRegistry(
        spark, f"{folder}/models"
    )


def stream_retraining(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score a stream of requests while retraining the tree, promoting each better model."""
    data = FleetData(spark, data_dir)
    folder = output or create_scratch_folder(spark, "retraining")
    retrainer = Retrainer(data, folder)
    scorer = ChampionScorer(data, folder)
    # Train on the backlog first, so pending requests have a populated matrix and a model.
    retrainer.run()
    if every is None:
        return scorer.run()
    run_together([retrainer, scorer], every)
    return scorer.result()
