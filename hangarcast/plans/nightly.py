"""The nightly run: ingest newly landed flight files and update the predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.datasets import load_parsed_lines
from hangarcast.functions.dates import truncate_to_month
from hangarcast.models.saved import load_tree_from_table
from hangarcast.models.tree import Tree, score
from hangarcast.operators.flight_files import extract_readings, extract_rejects
from hangarcast.operators.ledger import ledger_to_matrix
from hangarcast.plans.archive import SensorArchive
from hangarcast.plans.incremental import IncrementalMatrix
from hangarcast.schemas import DAY_KEY, MEASURES
from hangarcast.sinks.outputs import write_snapshot
from hangarcast.sinks.scratch import create_scratch_folder, temporary_table
from hangarcast.sinks.stored_table import Batch, StoredTable
from hangarcast.sinks.versions import MergeSpec
from hangarcast.sources import FleetData
from hangarcast.sources.deliveries import deliveries_by_file

OUTCOME_COLUMNS = ["avg_value", "label", "prediction"]


class StoredPredictions(StoredTable):
    """Predictions for each aircraft-day in the matrix. Each ``night`` appends only changed rows.

    ``basis`` is a checksum of all inputs to a prediction. A null ``basis`` marks a tombstone that
    deletes its aircraft-day. Night 0 is the initial load.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = """aircraftid string, timeid date, avg_value double, label string,
            prediction string, basis bigint, night int"""
        latest_exprs = {
            name: f"max_by({name}, night)"
            for name in [*OUTCOME_COLUMNS, "basis", "night"]
        }
        merge_spec = MergeSpec(DAY_KEY, latest_exprs, "basis IS NOT NULL")
        super().__init__(spark, path, schema, truncate_to_month("timeid"), merge_spec)

    def rescore(self, ledger: DataFrame, tree: Tree) -> None:
        """Score days with a new or changed checksum, and delete those no longer in the ledger."""
        checksum_input = F.to_json(
            F.struct(*MEASURES, "label", "n_readings", "flight_checksum")
        )
        matrix = ledger_to_matrix(ledger).withColumn(
            "basis", F.xxhash64(checksum_input, tree.leaf_column())
        )
        stored = self.read().select(*DAY_KEY, F.col("basis").alias("old_basis"))
        changed = matrix.join(stored, DAY_KEY, "full").filter("NOT basis <=> old_basis")
        version = self.version()
        with temporary_table(score(changed, tree), "rescored") as rescored:
            if version == 0 or not rescored.isEmpty():
                self.append(
                    Batch("night", version),
                    rescored.withColumn("night", F.lit(version)),
                )

    def last_changes(self) -> DataFrame:
        """Compare all aircraft-days stored before or after the last run that made changes."""
        is_old = F.col("night") < max(self.version() - 1, 1)
        state = F.when(F.col("basis").isNotNull(), F.struct(*OUTCOME_COLUMNS))
        days = (
            self.parts()
            .groupBy(*DAY_KEY)
            .agg(
                F.max_by(state, F.when(is_old, F.col("night"))).alias("old"),
                F.max_by(state, "night").alias("new"),
                F.bool_and(is_old).alias("is_untouched"),
            )
        )
        change_type = (
            F.when(F.col("old").isNull(), "inserted")
            .when(F.col("new").isNull(), "deleted")
            .when(F.col("is_untouched"), "unchanged")
            .otherwise("updated")
        )
        return days.filter("old IS NOT NULL OR new IS NOT NULL").select(
            *DAY_KEY,
            change_type.alias("change_type"),
            F.col("old.avg_value").alias("old_avg_value"),
            F.col("old.prediction").alias("old_prediction"),
            "new.*",
        )


def nightly_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the archive, daily means, matrix and predictions from the landed flight files.

    ``output`` holds the tables ``archive``, ``matrix`` (with the daily sensor totals),
    ``predictions`` and ``quarantine``. The first run bootstraps them from the existing archive.
    Each step then syncs with its upstream step, so an interrupted run can safely be restarted.
    Only changed archive files are re-aggregated, and only changed days are written.

    Returns every aircraft-day with its mean and prediction before and after the last change.
    """
    data = FleetData(spark, data_dir)
    folder = output or create_scratch_folder(spark, "nightly")
    tree = load_tree_from_table(data.tree_nodes())
    archive = SensorArchive(spark, f"{folder}/archive", data.readings())
    matrix = IncrementalMatrix(spark, f"{folder}/matrix")
    predictions = StoredPredictions(spark, f"{folder}/predictions")
    utilization = data.deliveries("aircraft_utilization")
    interruptions = data.deliveries("operation_interruptions")

    def sync_downstream_tables() -> None:
        matrix.follow(
            utilization,
            deliveries_by_file(archive.read(), "sensor_readings"),
            interruptions,
        )
        predictions.rescore(matrix.read(), tree)

    if predictions.version() == 0:
        archive.take_over()
        sync_downstream_tables()
    with temporary_table(load_parsed_lines(data), "lines") as lines:
        write_snapshot(extract_rejects(lines), f"{folder}/quarantine")
        archive.merge(extract_readings(lines))
    sync_downstream_tables()
    return predictions.last_changes()
