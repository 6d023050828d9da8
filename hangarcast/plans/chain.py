"""Run the three pipeline stages in order, starting from any stage."""

import logging

from pyspark.sql import DataFrame

from hangarcast.operators.splits import SEED
from hangarcast.plans.answer_stage import Requests, answer_requests
from hangarcast.plans.matrix_stage import build_matrix
from hangarcast.plans.training_stage import train_model
from hangarcast.plans.workspace import MissingStageInput, Workspace
from hangarcast.schemas import HORIZON_DAYS, SUBSYSTEM
from hangarcast.sources import FleetData

STAGES = ["management", "analysis", "classifier"]

logger = logging.getLogger(__name__)


def run_stages(
    data: FleetData,
    workspace: Workspace,
    start: str = STAGES[0],
    stop: str = STAGES[-1],
    *,
    requests: Requests = None,
    model_name: str | None = None,
    subsystem: str = SUBSYSTEM,
    horizon_days: int = HORIZON_DAYS,
    seed: int = SEED,
) -> dict[str, DataFrame]:
    """Build the matrix, train the tree and answer the requests.

    Each stage reads the previous stage's output from the workspace, so a run can start at a later
    stage to resume after a failure or to score again with the same tree. Returns the matrix,
    metrics and answers, keyed by the names of the stages that ran. If the analysis stage has no
    usable training rows, the run fails instead of scoring with a stale tree.
    """
    stages = {
        "management": lambda: build_matrix(data, workspace, subsystem, horizon_days),
        "analysis": lambda: train_model(workspace, seed),
        "classifier": lambda: answer_requests(data, workspace, requests, model_name),
    }
    results = {}
    for stage in _get_stages_between(start, stop):
        if stage == "classifier" and "analysis" in results and model_name is None:
            _require_new_tree(results["analysis"], workspace)
        logger.info("starting the %s stage", stage)
        results[stage] = stages[stage]()
    return results


def _require_new_tree(metrics: DataFrame, workspace: Workspace) -> None:
    if not metrics.first().n_train:
        raise MissingStageInput(
            f"no tree was trained: {workspace.matrix.path} has no usable rows"
        )


def _get_stages_between(start: str, stop: str) -> list[str]:
    for stage in (start, stop):
        if stage not in STAGES:
            raise ValueError(
                f"unknown stage {stage!r}: choose one of {', '.join(STAGES)}"
            )
    if STAGES.index(start) > STAGES.index(stop):
        raise ValueError(f"the {start} stage comes after the {stop} stage")
    return STAGES[STAGES.index(start) : STAGES.index(stop) + 1]
