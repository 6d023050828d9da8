"""Exactly-once scoring of a stream of prediction requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.functions.dates import truncate_to_month
from hangarcast.models.saved import load_tree_from_table
from hangarcast.models.tree import score
from hangarcast.operators.requests import (
    build_available_features,
    join_features,
    parse_requests,
)
from hangarcast.sinks.scratch import cached, create_scratch_folder
from hangarcast.sinks.stored_table import Batch, StoredTable
from hangarcast.sources import FleetData
from hangarcast.streaming.job import StreamJob
from hangarcast.streaming.static_days import StaticDailyTable

ANSWER_SCHEMA = """
    request_id bigint, requested_at timestamp_ntz, status string, risk double, prediction string
"""


class AnswerLog(StoredTable):
    """Scoring results, partitioned by request month.

    A redelivered request keeps its original timestamp, so however late it arrives, deduplication
    only has to scan that month's partition, and can skip files that hold only older requests.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str = ANSWER_SCHEMA
    ) -> None:
        super().__init__(spark, path, schema, truncate_to_month("requested_at"))

    def answer_new(
        self,
        batch: Batch,
        requests_df: DataFrame,
        score_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``score_fn`` to parsed requests that are not yet logged, and append the results."""
        if self.has_applied(batch):
            return
        min_requested_at = requests_df.agg(F.min("requested_at")).scalar()
        existing_df = self.around(requests_df).filter(
            F.col("requested_at") >= min_requested_at
        )
        with cached(
            parse_requests(requests_df).join(existing_df, "request_id", "left_anti")
        ) as pending_df:
            self.append(batch, score_fn(pending_df))


class RequestScorer(StreamJob):
    """Scores requests with the current saved tree, using the features as of the first batch."""

    def __init__(self, data: FleetData, folder: str) -> None:
        super().__init__(data, folder)
        self.answers = AnswerLog(data.spark, f"{folder}/answers")
        self._tree = load_tree_from_table(data.tree_nodes())
        self._features = StaticDailyTable(
            build_available_features(data.utilization(), data.readings())
        )

    def source(self) -> DataFrame:
        return self.data.stream("prediction_requests")

    def apply(self, batch: Batch, batch_df: DataFrame) -> None:
        self.answers.answer_new(batch, batch_df, self._answer)

    def result(self) -> DataFrame:
        return self.answers.read().drop("requested_at")

    def _answer(self, requests_df: DataFrame) -> DataFrame:
        return score(
            join_features(requests_df, self._features.around(requests_df)), self._tree
        )


def stream_request_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score a stream of requests with the saved tree, deduplicating redelivered requests."""
    folder = output or create_scratch_folder(spark, "live-answers")
    return RequestScorer(FleetData(spark, data_dir), folder).run(every)
