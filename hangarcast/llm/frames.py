"""Helpers for passing input columns through an operator without name collisions."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hangarcast.llm.arrays import split_batch

ROW_STRUCT_COLUMN = "row"

# Tasks process texts in slices of this many bytes to bound memory usage.
SLICE_BYTES = 1 << 20


def text_column() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def pack_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack all columns into one struct to avoid name collisions with the given working columns."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    return rows.select(F.struct("*").alias(ROW_STRUCT_COLUMN), *aliased_columns)


def unpack_columns(rows: DataFrame, *output_columns: str) -> DataFrame:
    """Undo ``pack_columns`` and keep ``output_columns``, which replace columns of the same name."""
    names = [
        name
        for name in rows.schema[ROW_STRUCT_COLUMN].dataType.names
        if name.lower() not in output_columns
    ]
    return rows.select(
        *(F.col(ROW_STRUCT_COLUMN)[name].alias(name) for name in names), *output_columns
    )


def hashable_fields(rows: DataFrame) -> list[Column]:
    """Return the ``pack_columns`` struct fields that Spark can hash: all but maps and variants."""
    names = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return [F.col(ROW_STRUCT_COLUMN)[name] for name in names]


def with_batch_columns(
    rows: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Mapping],
    output_ddl: str,
    *input_columns: Column,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns computed by ``batch_fn`` from Arrow batches of ``input_columns``.

    ``batch_fn`` must return one row per input row, matching the ``output_ddl`` schema. Each batch
    holds about ``limit`` bytes or list elements of the first input. Other columns stay in the JVM.
    """
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for struct_array in batches:
            batch = pa.RecordBatch.from_struct_array(struct_array)
            for chunk in split_batch(batch, batch.schema.names[0], limit):
                result = pa.record_batch(batch_fn(chunk)).select(arrow_schema.names)
                yield result.cast(arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    batch_udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    packed_df = pack_columns(rows, computed=batch_udf(F.struct(*input_columns)))
    return unpack_columns(
        packed_df.select(ROW_STRUCT_COLUMN, "computed.*"), *schema.names
    )
