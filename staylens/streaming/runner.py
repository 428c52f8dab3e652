"""Helpers for reading file streams and starting streaming queries."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from staylens.session import with_settings

# State grows with every distinct key, so use RocksDB to avoid being limited by executor heap size.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The row count is only used for a metric, and tracking it adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and state partitioning options for a streaming query.

    With an ``interval``, such as "10 seconds", the query runs until stopped; otherwise it processes the available
    data and exits. State ``partitions`` are fixed on the first run and default to ``spark.sql.shuffle.partitions``.
    """

    interval: str | None = None
    files_per_batch: int = 1000
    partitions: int | None = None


def read_stream(
    spark: SparkSession, folder: str, schema: StructType, pace: Pace
) -> DataFrame:
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", pace.files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def start(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    pace: Pace,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` for each micro-batch. The last batch may be replayed after a restart."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode("update").foreachBatch(write_batch).trigger(**trigger)
    )
    with _stream_settings(df.sparkSession, pace):
        return writer.start(checkpointLocation=checkpoint_dir)


@contextmanager
def _stream_settings(spark: SparkSession, pace: Pace) -> Iterator[None]:
    """Temporarily apply streaming settings. A query copies the session config on start, so it is safe to restore."""
    with _query_start_lock:
        overrides = {
            name: spark.conf.get(name, default)
            for name, default in _ROCKSDB_STATE_CONF.items()
        }
        if pace.partitions:
            overrides["spark.sql.shuffle.partitions"] = str(pace.partitions)
        with with_settings(spark, overrides):
            yield
