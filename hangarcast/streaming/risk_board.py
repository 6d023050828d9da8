"""Streaming job that maintains the latest risk score for each aircraft."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hangarcast.models.saved import load_tree_from_table
from hangarcast.models.tree import score
from hangarcast.operators.projection import union_by_name, sum_columns
from hangarcast.operators.sensor import (
    compute_daily_totals,
    mean_value,
    drop_null_values,
)
from hangarcast.operators.splits import hash_bucket
from hangarcast.operators.utilization import get_latest_utilization
from hangarcast.schemas import DAY_KEY, MEASURES
from hangarcast.sinks.scratch import cached, create_scratch_folder
from hangarcast.sinks.stored_table import Batch, StoredTable
from hangarcast.sinks.versions import MergeSpec
from hangarcast.sources import FleetData
from hangarcast.streaming.job import StreamJob
from hangarcast.streaming.static_days import StaticDailyTable

BOARD_SCHEMA = """
    aircraftid string, timeid date, flighthours double, flightcycles int, delayedminutes double,
    n_values bigint, value_sum double, avg_value double, risk double, prediction string,
    revision bigint
"""
BOARD_PARTITIONS = 8

TOTALS = [*DAY_KEY, *MEASURES, "n_values", "value_sum"]
BOARD_VALUE_COLUMNS = [*TOTALS[1:], "avg_value", "risk", "prediction", "revision"]
LATEST_REVISION_MERGE = MergeSpec(
    ["aircraftid"], {name: f"max_by({name}, revision)" for name in BOARD_VALUE_COLUMNS}
)


class RiskBoard(StreamJob):
    """Rescores an aircraft whenever readings arrive for its latest complete day.

    A day is complete once it has both sensor values and utilization measures, and it then
    supersedes all earlier days. State is therefore one row per aircraft: the latest day and its
    running sensor totals. Each micro-batch appends a new revision only for the aircraft it updates.
    """

    def __init__(self, data: FleetData, output_dir: str) -> None:
        super().__init__(data, output_dir)
        bucket = hash_bucket("aircraftid", BOARD_PARTITIONS)
        self.board = StoredTable(
            data.spark,
            f"{output_dir}/board",
            BOARD_SCHEMA,
            bucket,
            LATEST_REVISION_MERGE,
        )
        self._tree = load_tree_from_table(data.tree_nodes())
        self._measures = StaticDailyTable(
            get_latest_utilization(data.utilization()).dropna(subset=MEASURES)
        )

    def source(self) -> DataFrame:
        readings_df = drop_null_values(self.data.stream("sensor_readings"))
        return readings_df.select("aircraftid", "read_at", "sensor_value")

    def apply(self, batch: Batch, batch_df: DataFrame) -> None:
        with cached(compute_daily_totals(batch_df)) as totals_df:
            candidates_df = totals_df.join(self._measures.around(totals_df), DAY_KEY)
            updates_df = candidates_df.withColumn(
                "revision", F.lit(batch.position).cast("long")
            )
            daily_df = union_by_name(self.board.read().select(*TOTALS), updates_df)
            self.board.append(
                batch, self._newest_scored(daily_df).dropna(subset=["revision"])
            )

    def result(self) -> DataFrame:
        return self.board.read().select(*DAY_KEY, "avg_value", "risk", "prediction")

    def _newest_scored(self, daily_df: DataFrame) -> DataFrame:
        recency_window = Window.partitionBy("aircraftid").orderBy(F.desc("timeid"))
        latest_df = (
            daily_df.withColumn("age", F.rank().over(recency_window))
            .filter(F.col("age") == 1)
            .groupBy(*DAY_KEY, *MEASURES)
            .agg(
                *sum_columns("n_values", "value_sum"),
                F.max("revision").alias("revision"),
            )
        )
        return score(latest_df.select("*", mean_value()), self._tree)


def stream_aircraft_risk(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest risk score for each aircraft, rescoring as readings arrive."""
    output_dir = output or create_scratch_folder(spark, "risk-board")
    return RiskBoard(FleetData(spark, data_dir), output_dir).run(every)
