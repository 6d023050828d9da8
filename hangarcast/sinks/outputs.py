"""Outputs that each run fully overwrites: tables, CSV folders and models."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hangarcast.sinks.scratch import create_scratch_folder
from hangarcast.sinks.versions import (
    DATA_FOLDER_NAME,
    Version,
    VersionLog,
    new_folder_name,
    read_published,
)

SINGLE_PARTITION = "all"


class AtomicOutput:
    """An output location whose contents are replaced atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._log = VersionLog(spark, path)

    def publish(
        self, write_fn: Callable[[str], None], schema: StructType | None = None
    ) -> str:
        """Call ``write_fn`` on a new folder, commit it as the next version and return its path."""
        version_number = self._log.newest().number + 1
        name = new_folder_name(version_number)
        folder = f"{self._log.root}/{name}"
        write_fn(folder)
        self._log.commit(
            Version(
                version_number,
                {SINGLE_PARTITION: [name]},
                schema and schema.jsonValue(),
            )
        )
        return folder

    def folder(self) -> str | None:
        """Return the current version's folder, or None if there is no output.

        Until the first commit, falls back to files that another tool wrote directly to the path.
        """
        if published := self._log.newest().folders_of():
            return f"{self._log.root}/{published[0]}"
        visible_names = [
            name for name in self._log.root.names() if not name.startswith(("_", "."))
        ]
        return (
            self.path
            if any(not DATA_FOLDER_NAME.fullmatch(n) for n in visible_names)
            else None
        )


class Snapshot(AtomicOutput):
    """A Parquet table that is fully replaced on each write."""

    def replace(
        self, rows: DataFrame, partition_by: str | None = None, rebalance: bool = True
    ) -> DataFrame:
        """Publish ``rows`` as a new version and return the stored table.

        A partitioned table is rebalanced first: small partitions become one file each, and
        large ones are split across tasks. Pass ``rebalance=False`` to skip that shuffle when the
        rows are already evenly clustered by the partition column.
        """
        writer = rows.write
        if partition_by:
            output_df = rows.hint("rebalance", partition_by) if rebalance else rows
            writer = output_df.write.partitionBy(partition_by)
        self.publish(writer.parquet, rows.schema)
        return self.read()

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return read_published(self.spark, self.path)


def write_snapshot(
    rows: DataFrame, output: str | None, partition_by: str | None = None
) -> DataFrame:
    """Write a snapshot to ``output``, or to scratch space if unset, and return the stored table."""
    spark = rows.sparkSession
    return Snapshot(spark, output or create_scratch_folder(spark, "result")).replace(
        rows, partition_by
    )
