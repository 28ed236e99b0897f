"""Spark session creation and accessors for the session settings that the library uses."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.wardlight.hotKeyRows"
TASK_ROWS = "spark.wardlight.taskRows"


def build_session(
    app_name: str = "wardlight", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from `settings` or from spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        # Iterative jobs and streams repeat more distinct stages than fit in the default codegen cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str | None) -> Iterator[None]:
    """Override a session setting for the duration of the block. A `value` of None leaves it unchanged."""
    if value is None:
        yield
        return
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where every task runs in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, using the session's value if set. Negative means disabled.

    The default is higher than Spark's because it is compared with measured sizes rather than estimates.
    """
    threshold = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "64MB").strip().lower()
    )
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS, "100000"))


def task_rows(spark: SparkSession) -> int:
    """Return the approximate maximum rows per task when sorting and aggregating whole groups."""
    return int(spark.conf.get(TASK_ROWS, "150000"))
