"""SparkSession configuration and parallelism helpers."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# None of these settings is required for correctness; every job also runs in an externally created session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Each Arrow batch sent to Python has several off-heap copies, and that memory is rarely released.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_MAX_TASKS = 200_000

# Maps (session, config key) to the original value followed by the active overrides.
_conf_override_stacks: dict[tuple[SparkSession, str], list[str | None]] = {}
_conf_lock = threading.Lock()


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("staylens").config(
        map=DEFAULT_SPARK_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings. Each is restored when the last context overriding it exits."""
    with ExitStack() as exit_stack:
        for name, value in settings.items():
            exit_stack.enter_context(_override_conf_value(spark, name, value))
        yield


@contextmanager
def _override_conf_value(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _conf_lock:
        values = _conf_override_stacks.get((spark, name)) or [
            spark.conf.get(name, None)
        ]
        if values[-1] != value:
            spark.conf.set(name, value)
        _conf_override_stacks[spark, name] = [*values, value]
    try:
        yield
    finally:
        with _conf_lock:
            values = _conf_override_stacks.pop((spark, name))
            active_value = values[-1]
            del values[-1 - values[::-1].index(value)]
            if len(values) > 1:
                _conf_override_stacks[spark, name] = values
            if values[-1] is None:
                spark.conf.unset(name)
            elif values[-1] != active_value:
                spark.conf.set(name, values[-1])


def task_count(spark: SparkSession, num_rows: int = 0, rows_per_task: int = 1) -> int:
    """Return a task count that is a multiple of the core count, capped at ``_MAX_TASKS``.

    Intended for compute-heavy stages that Spark would coalesce into too few partitions based on data size.
    """
    cores = spark.sparkContext.defaultParallelism
    return min(cores * (1 + num_rows // (cores * rows_per_task)), _MAX_TASKS)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core before expensive per-row work, repartitioning only if needed."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def map_concurrently[T, R](
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 8,
) -> list[R]:
    """Run independent Spark actions concurrently so that stages with few tasks do not leave cores idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
