"""Command-line interface: ``run`` for the three-stage pipeline, plus one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hangarcast import experiments, plans, reports, streaming
from hangarcast.operators.splits import SEED
from hangarcast.plans.chain import STAGES
from hangarcast.plans.workspace import SAVE_MODES
from hangarcast.schemas import HORIZON_DAYS, SUBSYSTEM
from hangarcast.session import session_settings
from hangarcast.sinks.outputs import write_snapshot
from hangarcast.sources import FleetData, SchemaMismatch
from hangarcast.sources.settings import build_source_settings

JOB_ARGUMENTS = ["spark", "data_dir"]


def discover_jobs() -> list[Callable[..., DataFrame]]:
    """Return the exported functions whose first two parameters are ``spark`` and ``data_dir``."""
    packages = plans, reports, experiments, streaming
    exported = (
        getattr(package, name) for package in packages for name in package.__all__
    )
    return [
        job
        for job in exported
        if inspect.isfunction(job)
        and list(inspect.signature(job).parameters)[:2] == JOB_ARGUMENTS
    ]


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    options = vars(parser.parse_args(argv))
    if (options.get("aircraft") is None) != (options.get("date") is None):
        parser.error("--aircraft and --date go together")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hangarcast").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(
        f"hangarcast {options.pop('command')}"
    ).getOrCreate()
    landing_dir = options.pop("flight_files")
    job = options.pop("job", None)
    settings = (
        build_source_settings("sensor_files", format="landing", path=landing_dir)
        if landing_dir
        else {}
    )
    with session_settings(spark, settings):
        try:
            results = (
                _run_job(job, spark, **options)
                if job
                else _run_stages(spark, **options)
            )
        except (plans.MissingStageInput, SchemaMismatch) as error:
            raise SystemExit(f"{parser.prog}: {error}") from error
        for title, result_df in results.items():
            print(title)
            result_df.show(truncate=False)


def _run_stages(
    spark: SparkSession,
    data_dir: str | None,
    root: str,
    matrix: str | None,
    model: str | None,
    release: str | None,
    save_mode: str,
    aircraft: str | None,
    date: str | None,
    **stage_options: object,
) -> dict[str, DataFrame]:
    data = FleetData(spark, data_dir)
    request = None if aircraft is None else (aircraft, date)
    release_config = plans.Release(release, save_mode) if release else None
    workspace = plans.Workspace(spark, root, matrix, model, release_config)
    return plans.run_stages(data, workspace, requests=request, **stage_options)


def _run_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    output: str | None,
    **job_options: object,
) -> dict[str, DataFrame]:
    if "output" in inspect.signature(job).parameters:
        return {job.__name__: job(spark, output=output, **job_options)}
    result_df = job(spark, **job_options)
    return {job.__name__: write_snapshot(result_df, output) if output else result_df}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hangarcast", description="Predict unscheduled aircraft maintenance."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, function: Callable) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.add_argument(
            "--data", dest="data_dir", help="folder with the input tables"
        )
        subparser.add_argument(
            "--flight-files", help="landing folder with the recorders' files"
        )
        return subparser

    run_parser = add_command("run", plans.run_stages)
    run_parser.add_argument(
        "--workspace", dest="root", required=True, help="folder for all results"
    )
    run_parser.add_argument(
        "--matrix", help="folder of the matrix, if it is not in the workspace"
    )
    run_parser.add_argument(
        "--model", help="folder of the tree, if it is not in the workspace"
    )
    run_parser.add_argument(
        "--release", help="folder for a plain CSV matrix and an MLlib model as well"
    )
    run_parser.add_argument(
        "--save-mode",
        choices=SAVE_MODES,
        default=SAVE_MODES[0],
        help="Spark's, for the release",
    )
    run_parser.add_argument(
        "--start", choices=STAGES, default=STAGES[0], help="first stage to run"
    )
    run_parser.add_argument(
        "--stop", choices=STAGES, default=STAGES[-1], help="last stage to run"
    )
    run_parser.add_argument(
        "--aircraft", help="answer for this aircraft instead of the request table"
    )
    run_parser.add_argument("--date", help="the day asked about, as yyyy-MM-dd")
    run_parser.add_argument(
        "--model-name", help="answer with this tree of the table stored_tree"
    )
    _add_setting_option(run_parser, "subsystem", SUBSYSTEM)
    _add_setting_option(run_parser, "horizon_days", HORIZON_DAYS)
    _add_setting_option(run_parser, "seed", SEED)

    for job in discover_jobs():
        job_parser = add_command(job.__name__, job)
        job_parser.set_defaults(job=job)
        job_parser.add_argument("--output", help="folder in which to keep the result")
        for name, parameter in inspect.signature(job).parameters.items():
            if name not in (*JOB_ARGUMENTS, "output"):
                _add_setting_option(job_parser, name, parameter.default)
    return parser


def _add_setting_option(
    parser: argparse.ArgumentParser, name: str, default: object
) -> None:
    """Add an option whose type is inferred from its default value."""
    is_list = isinstance(default, tuple)
    sample_value = default[0] if is_list else default
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=str if sample_value is None else type(sample_value),
        nargs="+" if is_list else None,
        default=default,
        help="default: %(default)s",
    )
