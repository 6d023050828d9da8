"""Check jobs with exact results against their SQL specs on typical, edge-case and empty data."""

import pytest

from hangarcast import plans
from hangarcast.cli import discover_jobs
from hangarcast.sources import FleetData
from hangarcast.specs import has_sql, get_job_sql
from tests.support import assert_matches_sql

EXACT_JOBS = [job for job in discover_jobs() if has_sql(job)]


@pytest.fixture(params=["medium_fleet", "odd_fleet", "empty_fleet"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job", EXACT_JOBS, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), get_job_sql(job), data_dir)


def test_management_stage_matches_sql(spark, data_dir, tmp_path):
    matrix_df = plans.build_matrix(
        FleetData(spark, data_dir), plans.Workspace(spark, str(tmp_path))
    )
    assert_matches_sql(matrix_df, get_job_sql(plans.build_matrix), data_dir)


def test_classifier_stage_matches_sql(spark, data_dir, tmp_path):
    data = FleetData(spark, data_dir)
    workspace = plans.Workspace(spark, str(tmp_path))
    predictions_df = plans.answer_requests(data, workspace, model_name="current")
    assert_matches_sql(predictions_df, get_job_sql(plans.answer_requests), data_dir)
