"""Change detection that separates new source rows from those already ingested."""

import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarcast.literals import isin_integers
from hangarcast.paths import listing_settings
from hangarcast.schemas import DELIVERY_COLUMN, TABLE_SCHEMAS
from hangarcast.sources.columns import conform_to_schema


@dataclass(frozen=True)
class Deliveries:
    """A table's rows, each tagged with its ``delivery`` ID, and the set of all delivery IDs.

    Deliveries are immutable: changed content gets a new ID.
    """

    rows: DataFrame
    ids: set[int]

    def without(self, known_ids: set[int]) -> DataFrame:
        """Return the rows of deliveries not in ``known_ids``, without opening known files."""
        return (
            self.rows.filter(isin_integers(DELIVERY_COLUMN, self.ids - known_ids))
            if known_ids
            else self.rows
        )


def deliveries_by_file(scan: DataFrame, table: str) -> Deliveries:
    """Treat each file of a plain scan as a delivery, keyed by path, size and modification time."""
    spark = scan.sparkSession
    paths = scan.inputFiles()
    if not paths:
        return single_delivery(scan, table)
    metadata_columns = (
        f"_metadata.file_{name}" for name in ("path", "size", "modification_time")
    )
    delivery_id = F.xxhash64(F.lit(table), *metadata_columns).alias(DELIVERY_COLUMN)
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path)) for path in paths
    ]
    with listing_settings(spark):
        files_df = spark.read.load(
            escaped_paths, "binaryFile", recursiveFileLookup=True
        )
    ids = {row[DELIVERY_COLUMN] for row in files_df.select(delivery_id).collect()}
    return Deliveries(
        conform_to_schema(scan, TABLE_SCHEMAS[table], table, delivery_id), ids
    )


def single_delivery(rows: DataFrame, table: str) -> Deliveries:
    """Treat a non-file table as one delivery, keyed by a checksum so any change replaces it."""
    rows = conform_to_schema(rows, TABLE_SCHEMAS[table], table)
    checksum = F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38)"))
    (delivery_id,) = rows.agg(F.xxhash64(F.lit(table), checksum)).first()
    return Deliveries(
        rows.withColumn(DELIVERY_COLUMN, F.lit(delivery_id).cast("long")), {delivery_id}
    )
