"""Schema validation and type casting for source columns."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    CharType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from hangarcast.functions.dates import epoch
from hangarcast.schemas import ARRIVAL_COLUMNS, OPTIONAL_COLUMNS

TEXT_TYPES = (StringType, CharType, VarcharType)
TIME_TYPES = (DateType, TimestampType, TimestampNTZType)

# String columns that some source systems store as another type.
TEXT_COMPATIBLE_TYPES = {"subsystem": IntegralType, "request_day": DateType}


class SchemaMismatch(ValueError):
    """Raised when a source column is missing or its type is incompatible with the declared one."""


def conform_to_schema(
    df: DataFrame, schema: StructType, table_name: str, *extra_columns: Column
) -> DataFrame:
    """Select and cast the declared columns, matched case-insensitively, plus ``extra_columns``.

    All schema errors are reported together before any data is read. Missing arrival time
    columns default to the epoch, so their rows are treated as always available.
    """
    source_fields = _get_fields_by_name(df)
    columns, errors = [], []
    for expected in schema:
        actual = source_fields.get(expected.name)
        if actual is None and expected.name in ARRIVAL_COLUMNS:
            columns.append(epoch().alias(expected.name))
        elif actual is None and expected.name in OPTIONAL_COLUMNS:
            columns.append(F.lit(None).cast(expected.dataType).alias(expected.name))
        elif actual is None:
            errors.append(f"{expected.name} is missing")
        elif _is_compatible_type(actual.dataType, expected):
            columns.append(df[actual.name].cast(expected.dataType).alias(expected.name))
        else:
            type_names = (
                actual.dataType.simpleString(),
                expected.dataType.simpleString(),
            )
            errors.append(f"{expected.name} is {type_names[0]}, not {type_names[1]}")
    if errors:
        raise SchemaMismatch(f"{table_name}: {'; '.join(errors)}")
    return df.select(*columns, *extra_columns)


def has_code(df: DataFrame, column_name: str, code: str) -> Column:
    """Build an exact match on ``code`` in the column's native type, to allow predicate pushdown."""
    field = _get_fields_by_name(df).get(column_name)
    if field is None:
        raise SchemaMismatch(f"{column_name} is missing")
    if not isinstance(field.dataType, IntegralType):
        return df[field.name] == code
    is_canonical_integer = re.fullmatch(r"0|-?[1-9][0-9]{0,17}", code)
    return df[field.name] == int(code) if is_canonical_integer else F.lit(False)


def _get_fields_by_name(df: DataFrame) -> dict[str, StructField]:
    return {field.name.lower(): field for field in df.schema}


def _is_compatible_type(actual: DataType, expected: StructField) -> bool:
    match expected.dataType:
        case StringType():
            return isinstance(
                actual, (*TEXT_TYPES, TEXT_COMPATIBLE_TYPES.get(expected.name, ()))
            )
        case DoubleType():
            return isinstance(actual, NumericType)
        case IntegralType():
            is_integral_decimal = isinstance(actual, DecimalType) and actual.scale == 0
            return isinstance(actual, IntegralType) or is_integral_decimal
        case DateType() | TimestampNTZType():
            return isinstance(actual, TIME_TYPES)
    return actual == expected.dataType
