"""Temporary config overrides for a Spark session that is shared with other threads and streams."""

from collections import Counter
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_lock = Lock()
_ref_counts: Counter[tuple[str, str]] = Counter()
_original_values: dict[tuple[str, str], str | None] = {}


@contextmanager
def temporarily(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config for the duration of the ``with`` block.

    Overrides are reference-counted, so threads may overlap if they request the same value: the first to enter
    sets it, and the last to exit restores the original.
    """
    key = (spark._jsparkSession.sessionUUID(), name)
    with _lock:
        if not _ref_counts[key]:
            _original_values[key] = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _ref_counts[key] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[key] -= 1
            if not _ref_counts[key]:
                del _ref_counts[key]
                if (original := _original_values.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original)


def override_conf_if_unset(
    spark: SparkSession, name: str, value: object
) -> AbstractContextManager[None]:
    """Like :func:`temporarily`, but keep the session's value if the config is already set."""
    return temporarily(spark, name, spark.conf.get(name, None) or str(value))
