"""The shared folder that holds the outputs passed between the three stages."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from hangarcast.models.saved import load_tree, save_tree
from hangarcast.models.tree import Tree
from hangarcast.schemas import TABLE_SCHEMAS
from hangarcast.sinks.outputs import AtomicOutput, Snapshot
from hangarcast.sources.matrix_csv import read_matrix_csv, write_matrix_csv

SAVE_MODES = ["errorifexists", "overwrite"]


class MissingStageInput(FileNotFoundError):
    """Raised when a run starts at a stage whose input has not been saved yet."""


@dataclass(frozen=True)
class Release:
    """Fixed paths for a plain CSV matrix and an MLlib pipeline, readable without this library.

    ``save_mode`` is passed to Spark's writers, which fail on an existing path unless the mode is
    ``overwrite``. Unlike workspace outputs, a release is not written atomically.
    """

    folder: str
    save_mode: str = SAVE_MODES[0]

    def __post_init__(self) -> None:
        if self.save_mode not in SAVE_MODES:
            raise ValueError(f"the save mode must be {' or '.join(SAVE_MODES)}")

    @property
    def matrix_path(self) -> str:
        return f"{self.folder}/matrix"

    @property
    def model_path(self) -> str:
        return f"{self.folder}/model"

    def write_matrix(self, matrix: DataFrame) -> None:
        write_matrix_csv(matrix, self.matrix_path, self.save_mode)

    def write_model(self, model: PipelineModel) -> None:
        writer = model.write()
        (writer.overwrite() if self.save_mode == "overwrite" else writer).save(
            self.model_path
        )


class Workspace:
    """Stage outputs. Each is replaced atomically, so an interrupted run leaves it usable.

    ``matrix`` and ``model`` may point to paths outside ``root``, such as a CSV folder or an MLlib
    decision tree saved by another tool. If ``release`` is set, the stages also publish each
    new matrix and tree there.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        matrix: str | None = None,
        model: str | None = None,
        release: Release | None = None,
    ) -> None:
        self.spark = spark
        self.release = release
        self.matrix = AtomicOutput(spark, matrix or f"{root}/matrix")
        self.intake = Snapshot(spark, f"{root}/intake")
        self.model = AtomicOutput(spark, model or f"{root}/model")
        self.metrics = Snapshot(spark, f"{root}/metrics")
        self.answers = Snapshot(spark, f"{root}/answers")

    def matrix_folder(self) -> str:
        """Return the CSV folder of the current matrix."""
        return _require_output_folder(self.matrix, "matrix", made_by="management")

    def save_matrix(self, matrix: DataFrame) -> DataFrame:
        """Replace the current matrix and return the saved data."""
        saved_matrix = read_matrix_csv(
            self.spark, self.matrix.publish(partial(write_matrix_csv, matrix))
        )
        if self.release is None:
            return saved_matrix
        self.release.write_matrix(saved_matrix)
        return read_matrix_csv(self.spark, self.release.matrix_path)

    def save_tree(self, tree: Tree) -> None:
        """Save a tree, replacing the current one."""
        self.model.publish(
            partial(save_tree, self.spark, tree), TABLE_SCHEMAS["stored_tree"]
        )

    def load_tree(self) -> Tree:
        """Load the current tree."""
        return load_tree(
            self.spark, _require_output_folder(self.model, "tree", made_by="analysis")
        )


def _require_output_folder(output: AtomicOutput, artifact: str, made_by: str) -> str:
    folder = output.folder()
    if folder is None:
        raise MissingStageInput(
            f"no {artifact} is saved at {output.path}: run the {made_by} stage"
        )
    return folder
