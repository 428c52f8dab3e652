"""A Parquet table that supports streaming upserts."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staylens.operators.joins import latest_per_key
from staylens.storage import find_version, size_in_bytes, list_versions, write_version

# Compact only once the deltas reach this fraction of the snapshot size, to limit write amplification.
_COMPACTION_THRESHOLD = 0.25


@dataclass(frozen=True)
class KeyedTable:
    """Merge-on-read table: a snapshot plus per-batch deltas, so write cost scales with batch size, not table size."""

    folder: str
    keys: Sequence[str]
    batches_per_snapshot: int = 20

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Idempotently upsert a batch with one row per changed key. Batch IDs must be consecutive from 0."""
        spark = updates_df.sparkSession
        if find_version(spark, f"{self.folder}/changes", batch_id):
            # Consume the replayed batch anyway: Spark only commits its state once the rows are consumed.
            updates_df.write.format("noop").mode("append").save()
        else:
            delta_df = updates_df.withColumn("_batch", lit(batch_id).cast("long"))
            write_version(
                spark, f"{self.folder}/changes", batch_id, delta_df.write.parquet
            )
        if (batch_id + 1) % self.batches_per_snapshot == 0:
            snapshot_size, delta_size = (
                sum(size_in_bytes(spark, path) for path in paths)
                for paths in self._paths(spark)
            )
            if delta_size >= _COMPACTION_THRESHOLD * snapshot_size:
                write_version(
                    spark,
                    f"{self.folder}/snapshots",
                    batch_id,
                    self.read(spark).write.parquet,
                )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        snapshot_paths, delta_paths = self._paths(spark)
        if not (snapshot_paths or delta_paths):
            raise FileNotFoundError(f"No batch has been stored in {self.folder}.")
        if not delta_paths:
            return spark.read.parquet(*snapshot_paths)
        updates_df = latest_per_key(
            spark.read.parquet(*delta_paths), self.keys, ["_batch"]
        ).drop("_batch")
        if not snapshot_paths:
            return updates_df
        snapshot_df = spark.read.parquet(*snapshot_paths)
        join_condition = [
            snapshot_df[key].eqNullSafe(updates_df[key]) for key in self.keys
        ]
        return snapshot_df.join(updates_df, join_condition, "left_anti").unionByName(
            updates_df
        )

    def _paths(self, spark: SparkSession) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and of the deltas written after it."""
        snapshots = list_versions(spark, f"{self.folder}/snapshots")
        batch_ids = itertools.count(max(snapshots, default=-1) + 1)
        delta_paths = (
            find_version(spark, f"{self.folder}/changes", batch_id)
            for batch_id in batch_ids
        )
        return list(snapshots.values())[-1:], list(
            itertools.takewhile(bool, delta_paths)
        )
