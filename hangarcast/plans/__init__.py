"""Batch jobs: the three pipeline stages, and the jobs that load, derive and maintain tables."""

from hangarcast.plans.answer_stage import answer_requests
from hangarcast.plans.archive import sensor_archive_compaction, sensor_archive_merge
from hangarcast.plans.chain import run_stages
from hangarcast.plans.features import (
    archive_matrix_export,
    labelled_matrix,
    maintenance_horizon,
    request_features,
    request_features_as_of,
    sensor_daily_mean,
    train_test_split,
)
from hangarcast.plans.history_features import (
    interruption_distance,
    rolling_features,
    sensor_smoothed_level,
)
from hangarcast.plans.incremental import (
    matrix_refresh,
    sensor_daily_incremental,
    utilization_upsert,
)
from hangarcast.plans.ingest import (
    interruption_days,
    request_file_selection,
    sensor_file_catalog,
    sensor_files_load,
    sensor_files_quarantine,
    stored_matrix_load,
    utilization_extract,
)
from hangarcast.plans.matrix_stage import build_matrix
from hangarcast.plans.nightly import nightly_run
from hangarcast.plans.release import publish_release, release_handover
from hangarcast.plans.scoring import (
    fleet_daily_scoring,
    incomplete_day_scoring,
    revised_answers,
)
from hangarcast.plans.training_stage import train_model
from hangarcast.plans.workspace import MissingStageInput, Release, Workspace

__all__ = [
    "MissingStageInput",
    "Release",
    "Workspace",
    "answer_requests",
    "archive_matrix_export",
    "build_matrix",
    "fleet_daily_scoring",
    "incomplete_day_scoring",
    "interruption_days",
    "interruption_distance",
    "labelled_matrix",
    "maintenance_horizon",
    "matrix_refresh",
    "nightly_run",
    "publish_release",
    "release_handover",
    "request_features",
    "request_features_as_of",
    "request_file_selection",
    "revised_answers",
    "rolling_features",
    "run_stages",
    "sensor_archive_compaction",
    "sensor_archive_merge",
    "sensor_daily_incremental",
    "sensor_daily_mean",
    "sensor_file_catalog",
    "sensor_files_load",
    "sensor_files_quarantine",
    "sensor_smoothed_level",
    "stored_matrix_load",
    "train_model",
    "train_test_split",
    "utilization_extract",
    "utilization_upsert",
]
