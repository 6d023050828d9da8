"""Test that random forests bootstrap individual rows, so grouping duplicates does not bias risk."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from hangarcast.functions.classes import bool_to_label
from hangarcast.models.training import condensed
from hangarcast.schemas import FEATURES


def test_random_forest_recovers_known_positive_rate(spark):
    features = dict.fromkeys(FEATURES, (F.col("id") % 4).cast("double"))
    label = bool_to_label(F.expr("id div 4 % 10 = 0"))
    df = spark.range(40_000).withColumns(features | {"label": label})
    with condensed(df) as training_set:
        forest = training_set.fit(RandomForestClassifier(numTrees=20, seed=1))
    risk = vector_to_array(F.col("probability"))[1]
    scored_df = training_set.predict(df.limit(4), {"risk": forest}, risk)
    assert [row.risk for row in scored_df.collect()] == pytest.approx(
        [0.1] * 4, abs=0.01
    )
