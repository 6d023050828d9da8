"""Publish the matrix and its tree in formats that can be read without this library."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.functions.classes import predicted_label
from hangarcast.functions.dates import timestamp_literal
from hangarcast.models.training import condensed
from hangarcast.operators.labels import positive_days
from hangarcast.operators.matrix import training_matrix
from hangarcast.operators.projection import union_by_name
from hangarcast.operators.samples import has_all_features
from hangarcast.operators.sensor import compute_daily_means
from hangarcast.operators.splits import is_train
from hangarcast.plans.training_stage import split_matrix
from hangarcast.plans.workspace import Release
from hangarcast.schemas import HORIZON_DAYS, SUBSYSTEM
from hangarcast.sinks.scratch import create_scratch_folder
from hangarcast.sources import FleetData
from hangarcast.sources.matrix_csv import read_matrix_csv


def publish_release(
    data: FleetData, release: Release, cutoff: str | None = None
) -> None:
    """Publish the archive's matrix and a tree trained on 70% of the published rows.

    If ``cutoff`` is set, only source rows that arrived before that time are included.
    """

    def filter_by_arrival(df: DataFrame, arrival_column: str) -> DataFrame:
        return (
            df.filter(F.col(arrival_column) < timestamp_literal(cutoff))
            if cutoff
            else df
        )

    interruptions = filter_by_arrival(data.interruptions(SUBSYSTEM), "recorded_at")
    release.write_matrix(
        training_matrix(
            filter_by_arrival(data.utilization(), "loaded_at"),
            compute_daily_means(filter_by_arrival(data.readings(), "landed_at")),
            positive_days(interruptions, SUBSYSTEM, HORIZON_DAYS),
        )
    )
    with split_matrix(data.spark, release.matrix_path) as samples:
        with condensed(samples.filter(is_train())) as training_set:
            release.write_model(
                training_set.pipeline_around(training_set.fit_classifier())
            )


def read_release(spark: SparkSession, release: Release) -> DataFrame:
    """Load a release as a consumer would, returning each row with its risk and prediction."""
    matrix = read_matrix_csv(spark, release.matrix_path)
    model = PipelineModel.load(release.model_path)
    risk = (
        vector_to_array(F.col("probability"))[1]
        if model.stages
        else F.lit(None).cast("double")
    )
    scored = model.transform(matrix.filter(has_all_features()))
    scored = scored.select(*matrix.columns, risk.alias("risk"))
    all_rows = union_by_name(scored, matrix.filter(~has_all_features()))
    return all_rows.withColumn("prediction", predicted_label(F.col("risk")))


def release_handover(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_before: str = "2024-03-01",
    save_mode: str = "errorifexists",
) -> DataFrame:
    """Publish the matrix as plain CSV and its tree as an MLlib pipeline, and read both back.

    They are written to ``<output>/matrix`` and ``<output>/model``. Unless ``first_before`` is
    empty, a release of the rows that arrived before it is published first, then overwritten by the
    full release. A previous run's output is replaced only if ``save_mode`` is ``overwrite``.
    """
    data = FleetData(spark, data_dir)
    folder = output or create_scratch_folder(spark, "release")
    release = Release(folder, save_mode)
    if first_before:
        publish_release(data, release, first_before)
        release = Release(folder, "overwrite")
    publish_release(data, release)
    return read_release(spark, release)
