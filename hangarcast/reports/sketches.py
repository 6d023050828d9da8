"""Approximate reports using fixed-size sketches, built before the shuffle and merged after it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarcast.datasets import load_saved_samples
from hangarcast.functions.dates import explode_range
from hangarcast.operators.sensor import filter_dated_readings, drop_null_values
from hangarcast.schemas import FEATURES
from hangarcast.sources import FleetData

# A quantile's rank error is at most n_values / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000

# HyperLogLog distinct counts use 2 ** 14 registers, for a standard error of 0.8%.
REGISTER_BITS = 14

SENSOR_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each aircraft's sensor value quantiles over the whole archive."""
    estimates = F.percentile_approx(
        "sensor_value", [*SENSOR_QUANTILES.values()], QUANTILE_ACCURACY
    )
    columns = (
        F.col("estimates")[index].alias(name)
        for index, name in enumerate(SENSOR_QUANTILES)
    )
    return (
        drop_null_values(FleetData(spark, data_dir).readings())
        .groupBy("aircraftid")
        .agg(F.count("*").alias("n_values"), estimates.alias("estimates"))
        .select("aircraftid", "n_values", *columns)
    )


def approx_feature_bins(
    spark: SparkSession, data_dir: str, n_bins: int = 32
) -> DataFrame:
    """Estimate equal-frequency bin edges for each feature of the saved matrix, one row per edge."""
    probabilities = [edge / n_bins for edge in range(1, n_bins)]
    edge_exprs = (
        F.percentile_approx(
            F.col(name).cast("double"), probabilities, QUANTILE_ACCURACY
        ).alias(name)
        for name in FEATURES
    )
    return (
        load_saved_samples(FleetData(spark, data_dir))
        .agg(F.count("*").alias("n_rows"), *edge_exprs)
        .unpivot("n_rows", FEATURES, "feature", "edges")
        .select("feature", "n_rows", F.posexplode("edges").alias("index", "edge_value"))
        .select(
            "feature", (F.col("index") + 1).alias("edge_no"), "n_rows", "edge_value"
        )
    )


def approx_fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reporting aircraft and flights per day and over a trailing 7-day window.

    The 7-day counts merge the daily sketches, so the archive is scanned only once.
    """
    distinct_columns = {"aircraft": "aircraftid", "flights": "file_name"}
    sketch_exprs = (
        F.hll_sketch_agg(F.xxhash64(column), REGISTER_BITS).alias(name)
        for name, column in distinct_columns.items()
    )
    daily_df = (
        filter_dated_readings(FleetData(spark, data_dir).readings())
        .groupBy("timeid")
        .agg(F.count("*").alias("n_readings"), *sketch_exprs)
        .withColumns(
            {f"n_{name}": F.hll_sketch_estimate(name) for name in distinct_columns}
        )
    )
    daily_exprs = (
        F.max(F.when(F.col("age") == 0, F.col(metric))).alias(metric)
        for metric in ("n_readings", "n_aircraft", "n_flights")
    )
    weekly_exprs = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"n_{name}_7d")
        for name in distinct_columns
    )
    return (
        daily_df.withColumn("age", explode_range(0, 6))
        .groupBy(F.date_add("timeid", "age").alias("timeid"))
        .agg(*daily_exprs, *weekly_exprs)
        .filter(F.col("n_readings").isNotNull())
    )
