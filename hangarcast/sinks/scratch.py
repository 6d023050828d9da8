"""Scratch storage for intermediate results, under the shared ``spark.checkpoint.dir`` folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hangarcast.paths import HadoopPath
from hangarcast.session import session_defaults

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this, adaptive execution neither coalesces nor splits the partitions of a cached result.
ADAPTIVE_CACHE = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder accessible to all executors that is deleted when the application exits."""
    folder = _create_unique_folder(spark, purpose)
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return str(folder)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[HadoopPath]:
    """Create a scratch folder and delete it at the end of the ``with`` block."""
    folder = _create_unique_folder(spark, purpose)
    try:
        yield folder
    finally:
        folder.file_system.delete(folder.hadoop_path, True)


def materialize(rows: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write rows to scratch space and read them back, for use in lazily evaluated results.

    Unlike a cache, the copy survives executor loss, so an expensive upstream scan runs only
    once. It also gives Spark accurate size statistics for join planning.
    """
    return _write_and_read_back(
        create_scratch_folder(rows.sparkSession, purpose), rows, partition_by
    )


@contextmanager
def temporary_table(
    rows: DataFrame, purpose: str, *partition_by: str
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files at the end of the ``with`` block."""
    with temporary_folder(rows.sparkSession, purpose) as folder:
        yield _write_and_read_back(str(folder), rows, partition_by)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    with session_defaults(rows.sparkSession, ADAPTIVE_CACHE):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read_back(
    folder: str, rows: DataFrame, partition_by: tuple[str, ...]
) -> DataFrame:
    path = f"{folder}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def _create_unique_folder(spark: SparkSession, purpose: str) -> HadoopPath:
    folder = (
        HadoopPath(spark, _get_scratch_root(spark))
        / f"hangarcast-{purpose}-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hangarcast-"))
    return sc.getCheckpointDir()
