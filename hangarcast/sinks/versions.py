"""Atomic, versioned commits for Spark output.

Overwriting a folder in place destroys the old result before the new one is complete. Instead, each
write goes to a new folder and becomes visible only once a numbered commit record references it::

    matrix/_versions/00000002.json
    matrix/data-00000001-3fa2c1d0/part-...
    matrix/data-00000002-9b1e77aa/part-...

If a job fails midway, the previous version stays current. In-flight readers are unaffected by
new commits. Each path supports only one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hangarcast.literals import create_literal_df
from hangarcast.paths import HadoopPath, listing_settings

LOG_FOLDER = "_versions"
RECORD_NAME = re.compile(r"(\d{8})\.json")
DATA_FOLDER_NAME = re.compile(r"data-(\d{8})-[0-9a-f]{8}")


@dataclass(frozen=True)
class MergeSpec:
    """Merge-on-read SQL expressions that combine rows from several batches into one per key."""

    keys: Sequence[str]
    aggregates: Mapping[str, str]
    condition: str = "true"

    def __call__(self, rows: DataFrame) -> DataFrame:
        agg_exprs = [F.expr(sql).alias(name) for name, sql in self.aggregates.items()]
        return rows.groupBy(*self.keys).agg(*agg_exprs).filter(self.condition)


@dataclass(frozen=True)
class Version:
    """Metadata for one version of an output. Version 0 is the state before the first write.

    ``folders`` maps each partition to its data folders, ``schema`` is the serialized table schema,
    ``applied`` maps each feed to its last applied batch position, and ``merge`` is a serialized
    ``MergeSpec``.
    """

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    schema: dict | None = None
    applied: dict[str, int] = field(default_factory=dict)
    merge: dict | None = None

    def folders_of(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the data folders of the given partitions, or of all partitions by default."""
        selected = self.folders if partitions is None else partitions
        return [
            folder
            for partition in selected
            for folder in self.folders.get(partition, [])
        ]


class VersionLog:
    """The commit log of one output, with a numbered record per version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, path)
        matches = map(RECORD_NAME.fullmatch, (self.root / LOG_FOLDER).names())
        self._newest = self.version(
            max((int(match[1]) for match in matches if match), default=0)
        )

    def newest(self) -> Version:
        """Return the latest committed version."""
        while self._record(self._newest.number + 1).exists():
            self._newest = self.version(self._newest.number + 1)
        return self._newest

    def version(self, number: int) -> Version:
        return (
            Version(**json.loads(self._record(number).read_text()))
            if number > 0
            else Version()
        )

    def commit(self, version: Version) -> None:
        """Commit a version. Fails if another writer has already committed the same number."""
        self._record(version.number).create_text(json.dumps(asdict(version), indent=1))
        self._newest = version

    def read(self, folders: Collection[str], schema: StructType) -> DataFrame:
        """Read Parquet folders, or return an empty DataFrame with ``schema`` if there are none."""
        if not folders:
            return create_literal_df(self.spark, [], schema)
        paths = (f"{self.root}/{folder}" for folder in folders)
        with listing_settings(self.spark):
            return self.spark.read.schema(schema).parquet(*paths).select(*schema.names)

    def _record(self, number: int) -> HadoopPath:
        return self.root / f"{LOG_FOLDER}/{number:08d}.json"


def new_folder_name(version_number: int) -> str:
    """Return a unique folder name per write attempt, so retries never collide with failed writes."""
    return f"data-{version_number:08d}-{uuid.uuid4().hex[:8]}"


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of the table at ``path``."""
    log = VersionLog(spark, path)
    version = log.newest()
    if version.schema is None:
        raise FileNotFoundError(f"no table has been written at {path}")
    df = log.read(version.folders_of(), StructType.fromJson(version.schema))
    return MergeSpec(**version.merge)(df) if version.merge else df


def obsolete_folders(spark: SparkSession, path: str) -> list[str]:
    """List folders unreferenced by the last two versions, which a retention policy may delete."""
    log = VersionLog(spark, path)
    latest = log.newest()
    referenced = {
        folder.partition("/")[0]
        for version in (latest, log.version(latest.number - 1))
        for folder in version.folders_of()
    }
    matches = map(DATA_FOLDER_NAME.fullmatch, log.root.names())
    candidates = [
        match[0] for match in matches if match and int(match[1]) <= latest.number
    ]
    return [f"{log.root}/{name}" for name in candidates if name not in referenced]
