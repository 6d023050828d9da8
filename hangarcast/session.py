"""Context managers for temporarily overriding Spark SQL settings."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Apply settings within a ``with`` block and restore the previous values on exit."""
    return _override_settings(
        spark, settings, {key: spark.conf.get(key, None) for key in settings}
    )


def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Like ``session_settings``, but only apply settings that are not already configured."""
    unset = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    return _override_settings(spark, unset, dict.fromkeys(unset))


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str], previous: Mapping[str, str | None]
) -> Iterator[None]:
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
