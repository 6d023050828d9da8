"""Parse training samples from a saved matrix, whose fields are strings and may be malformed."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarcast.functions.classes import encode_label
from hangarcast.functions.parsing import parse_count, parse_number
from hangarcast.operators.projection import compute_once
from hangarcast.schemas import FEATURES

INTEGER_FEATURES = {"flightcycles"}


def has_all_features() -> Column:
    """Whether all four features are non-null."""
    return reduce(and_, (F.col(feature).isNotNull() for feature in FEATURES))


def parse_samples(raw_matrix: DataFrame) -> DataFrame:
    """Parse the features and add a ``status``: ``bad_label``, ``bad_feature`` or ``ok``."""
    parsed_features = {
        name: (parse_count if name in INTEGER_FEATURES else parse_number)(F.col(name))
        for name in FEATURES
    }
    other_columns = [name for name in raw_matrix.columns if name not in parsed_features]
    status = (
        F.when(encode_label(F.col("label")).isNull(), "bad_label")
        .when(~has_all_features(), "bad_feature")
        .otherwise("ok")
    )
    return compute_once(raw_matrix, other_columns, **parsed_features).withColumn(
        "status", status
    )


def get_valid_samples(raw_matrix: DataFrame) -> DataFrame:
    """Return the rows with four valid features and a known label."""
    return parse_samples(raw_matrix).filter(F.col("status") == "ok").drop("status")
