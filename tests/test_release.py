"""Test that release artifacts can be loaded using only a CSV reader and MLlib."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from hangarcast import plans
from hangarcast.models.tree import score
from hangarcast.plans import Release, Workspace
from hangarcast.schemas import FEATURES
from hangarcast.sources import FleetData
from hangarcast.specs import with_shared_ctes
from tests.support import assert_matches_sql, assert_same_rows, read_folder_contents

MATRIX_SQL = with_shared_ctes("SELECT * EXCLUDE (aircraftid, timeid) FROM matrix_rows")


def test_second_release_overwrites_first_and_beats_majority_baseline(
    spark, medium_fleet, tmp_path
):
    result = plans.release_handover(spark, medium_fleet, str(tmp_path))
    assert_matches_sql(result.drop("risk", "prediction"), MATRIX_SQL, medium_fleet)
    result = result.toPandas()
    csv_pdf = pd.concat(map(pd.read_csv, tmp_path.glob("matrix/**/*.csv")))
    assert (
        ",".join(csv_pdf) == "flighthours,flightcycles,delayedminutes,avg(Value),Label"
    )
    assert len(csv_pdf) == len(result)
    assert len(list(tmp_path.glob("model/stages/*"))) == 3

    assert result.risk.isna().equals(result[FEATURES].isna().any(axis=1))
    scored_pdf = result.dropna()
    majority_share = scored_pdf.label.value_counts(normalize=True).max()
    assert (scored_pdf.prediction == scored_pdf.label).mean() >= majority_share + 0.03
    assert scored_pdf.risk.nunique() <= 32

    snapshot = read_folder_contents(tmp_path)
    with pytest.raises(AnalysisException, match="already exists"):
        plans.release_handover(spark, medium_fleet, str(tmp_path))
    assert read_folder_contents(tmp_path) == snapshot


def test_empty_archive_produces_empty_release(spark, empty_fleet):
    assert plans.release_handover(spark, empty_fleet).collect() == []


def test_released_matrix_and_model_match_workspace(spark, medium_fleet, tmp_path):
    data = FleetData(spark, medium_fleet)
    release = Release(str(tmp_path / "release"), "overwrite")
    workspace = Workspace(spark, str(tmp_path), release=release)
    plans.build_matrix(data, workspace, horizon_days=1)
    plans.run_stages(data, workspace, stop="analysis")

    matrix_df = spark.read.csv(release.matrix_path, header=True, inferSchema=True)
    assert_same_rows(
        matrix_df,
        spark.read.csv(workspace.matrix_folder(), matrix_df.schema, header=True),
    )
    assert all(path.is_file() for path in Path(release.matrix_path).iterdir())

    scored_df = score(
        matrix_df.toDF(*FEATURES, "label").dropna(), workspace.load_tree()
    )
    comparison_df = PipelineModel.load(release.model_path).transform(
        scored_df.drop("prediction")
    )
    risks = comparison_df.select(
        "risk", vector_to_array(comparison_df.probability)[1]
    ).collect()
    assert [tree_risk for tree_risk, _ in risks] == pytest.approx(
        [mllib_risk for _, mllib_risk in risks]
    )
