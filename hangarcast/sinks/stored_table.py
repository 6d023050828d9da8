"""Incrementally updated Parquet tables that apply each batch exactly once."""

from collections.abc import Collection
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hangarcast.sinks.versions import MergeSpec, Version, VersionLog, new_folder_name

PARTITION_COLUMN = "part"

# Compact a partition's small files once it has been appended to this many times.
MAX_APPENDS = 16

# Number of recent versions to retain, since readers may still be using them.
RETAINED_VERSIONS = 4


@dataclass(frozen=True)
class Batch:
    """Identifies a batch by its feed and a monotonically increasing position."""

    feed: str
    position: int = 0

    def is_in(self, version: Version) -> bool:
        return (
            self.feed in version.applied and version.applied[self.feed] >= self.position
        )


class StoredTable:
    """A versioned table to which each batch appends only its own rows.

    New rows are committed atomically with the marker that their batch was applied. Appends are
    therefore idempotent: a failed batch can be retried, and a replayed batch is a no-op.

    ``partition`` derives a row's partition from its key. It must produce low-cardinality, non-null
    dates or integers, such as months or hash buckets. With a ``merge``, appending
    is an upsert: readers get one row per key.

    Files written by this instance are deleted once no retained version references them. Files from
    earlier runs are never deleted; ``obsolete_folders`` lists them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition: Column,
        merge: MergeSpec | None = None,
    ) -> None:
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition = partition.alias(PARTITION_COLUMN)
        self._merge = merge
        self._log = VersionLog(spark, path)
        self._own_folders: dict[str, int] = {}

    def version(self) -> int:
        """Return the current version number, which equals the number of applied batches."""
        return self._log.newest().number

    def applied_batches(self) -> list[Batch]:
        """Return the latest applied batch of each feed."""
        return [Batch(*entry) for entry in self._log.newest().applied.items()]

    def has_applied(self, batch: Batch) -> bool:
        return batch.is_in(self._log.newest())

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the existing partitions that ``rows`` map to. An empty table skips the scan."""
        stored_partitions = self._log.newest().folders
        if not stored_partitions:
            return []
        partitions_df = (
            rows.select(self.partition)
            .distinct()
            .select(F.col(PARTITION_COLUMN).cast("string"))
        )
        return [
            name for (name,) in partitions_df.collect() if name in stored_partitions
        ]

    def read(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read all or selected partitions, at the current version or a retained earlier one."""
        df = self.parts(partitions, version)
        return self._merge(df) if self._merge else df

    def parts(
        self, partitions: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Like ``read``, but without merging rows that share a key."""
        table_version = (
            self._log.newest() if version is None else self._log.version(version)
        )
        return self._log.read(table_version.folders_of(partitions), self.schema)

    def around(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` map to."""
        return self.read(self.partitions_of(rows))

    def append(
        self, batch: Batch, rows: DataFrame, replacing: Collection[str] = ()
    ) -> None:
        """Append rows without shuffling them, overwriting the partitions in ``replacing``."""
        base_version = self._log.newest()
        if batch.is_in(base_version):
            return
        rows = rows.select(*self.schema.names)
        fragmented_partitions = {
            part
            for part, names in base_version.folders.items()
            if len(names) >= MAX_APPENDS
        }
        if folders := base_version.folders_of(
            fragmented_partitions.difference(replacing)
        ):
            compacted_df = self.compacted(self._log.read(folders, self.schema))
            rows = rows.union(compacted_df.select(*self.schema.names))
        self._publish(
            base_version, batch, rows, replacing=fragmented_partitions.union(replacing)
        )
        self._remove_own_obsolete_folders()

    def compacted(self, df: DataFrame) -> DataFrame:
        """Return the rows to write back when compacting the partitions read into ``df``."""
        return self._merge(df) if self._merge else df

    def _publish(
        self,
        base_version: Version,
        batch: Batch,
        rows: DataFrame,
        replacing: Collection[str],
    ) -> None:
        version_number = base_version.number + 1
        name = new_folder_name(version_number)
        target = self._log.root / name
        rows.select("*", self.partition).write.partitionBy(PARTITION_COLUMN).parquet(
            str(target)
        )

        folders = {
            part: names
            for part, names in base_version.folders.items()
            if part not in replacing
        }
        for subfolder in target.names():
            column, _, part = subfolder.partition("=")
            if column == PARTITION_COLUMN:
                folders[part] = [*folders.get(part, []), f"{name}/{subfolder}"]
                self._own_folders[f"{name}/{subfolder}"] = version_number
        applied = {**base_version.applied, batch.feed: batch.position}
        merge = self._merge and asdict(self._merge)
        self._log.commit(
            Version(version_number, folders, self.schema.jsonValue(), applied, merge)
        )

    def _remove_own_obsolete_folders(self) -> None:
        """Delete folders written by this instance that no retained version references.

        ``_own_folders`` maps each folder to the last version that referenced it.
        """
        latest = self._log.newest()
        for folder in self._own_folders.keys() & set(latest.folders_of()):
            self._own_folders[folder] = latest.number
        for folder, last_referenced in list(self._own_folders.items()):
            if last_referenced <= latest.number - RETAINED_VERSIONS:
                del self._own_folders[folder]
                parent = folder.partition("/")[0]
                has_sibling = any(
                    other.startswith(parent) for other in self._own_folders
                )
                obsolete_path = self._log.root / (folder if has_sibling else parent)
                obsolete_path.file_system.delete(obsolete_path.hadoop_path, True)
