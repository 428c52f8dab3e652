"""Joins and cogroups that handle skewed keys."""

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from staylens.functions.sql import quoted
from staylens.session import task_count
from staylens.storage import materialise

BROADCAST_ROWS = 50_000
BROADCAST_BYTES = 16 << 20

ROWS_PER_TASK = 250_000
# Any key outside the top 1,000 holds under 0.1% of the rows, which adaptive query execution can split.
_MAX_HOT_KEYS = 1_000
# Expected number of sampled rows per full task when estimating key frequencies.
_SAMPLES_PER_TASK = 200

_BUCKETS_PER_TASK = 16
# Salt buckets are hash partitioned. Extra tasks are cheap and make it unlikely that two large buckets share one.
_TASKS_PER_LARGE_BUCKET = 4
_MAX_COLLECTED_KEYS = 2_000


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join potentially skewed ``rows`` to ``lookup_df``, which has at most a few rows per key.

    Keys with more than ``rows_per_task`` rows, including null, are salted, and their lookup rows are replicated
    to each salt bucket. Hot keys are detected by sampling, which affects partition balance but never the result.
    """
    if how not in ("left", "inner"):
        raise ValueError(
            "Only left and inner joins keep their result when lookup rows are repeated."
        )
    on = list(on)
    key_hash_expr = f"xxhash64({', '.join(map(quoted, on))})"
    fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
    hot_keys = (
        rows.selectExpr(f"{key_hash_expr} AS _key")
        .sample(fraction, seed=0)
        .groupBy("_key")
        .agg(expr(f"int(ceil(count(*) / {fraction * rows_per_task})) AS _lanes"))
        .filter("_lanes > 1")
        .orderBy(desc("_lanes"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    )
    if not hot_keys:
        return rows.join(lookup_df, on, how)
    values_sql = ", ".join(
        f"({key_hash}L, {num_buckets})" for key_hash, num_buckets in hot_keys
    )
    bucket_counts_df = broadcast(
        rows.sparkSession.sql(f"VALUES {values_sql} AS lanes(_key, _lanes)")
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(
            bucket_counts_df, expr(f"{key_hash_expr} = _key"), "left"
        ).fillna({"_lanes": 1})
        return joined_df.withColumn("_lane", expr(salt_expr)).drop("_key", "_lanes")

    typed_df = lookup_df.withColumns(
        {name: col(quoted(name)).cast(rows.schema[name].dataType) for name in on}
    )
    # The partition ID spreads out even identical rows and, unlike a random salt, is stable across task retries.
    row_hash_expr = (
        f"xxhash64(spark_partition_id(), {', '.join(map(quoted, rows.columns))})"
    )
    salted_df = with_salt(rows, f"int(pmod({row_hash_expr}, _lanes))")
    replicated_df = with_salt(typed_df, "explode(sequence(0, _lanes - 1))")
    return salted_df.join(replicated_df, [*on, "_lane"], how).drop("_lane")


def size_aware_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a materialised ``lookup_df`` if it fits the size limit; otherwise use ``skew_aware_join``."""
    size_bytes = (
        lookup_df.agg(F.sum(octet_length(struct("*").cast("string")))).first()[0] or 0
    )
    if size_bytes <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), list(on), how)
    return skew_aware_join(rows, lookup_df, on, how)


class GroupSummary:
    """A precomputed table with one row per group, whose size determines how it is joined back to the rows.

    If it fits the broadcast limits, it is broadcast to avoid shuffling the rows. Otherwise it is
    checkpointed and joined with ``skew_aware_join``.
    """

    def __init__(self, summary_df: DataFrame):
        head = self._head = summary_df.limit(BROADCAST_ROWS + 1).toArrow()
        self.is_empty = not head.num_rows
        self.is_small = (
            head.num_rows <= BROADCAST_ROWS and head.nbytes <= BROADCAST_BYTES
        )
        self.frame = (
            summary_df.sparkSession.createDataFrame(head, summary_df.schema)
            if self.is_small
            else materialise(summary_df)
        )

    def total(self, column: str) -> int:
        col_sum = (
            pc.sum(self._head[column]).as_py()
            if self.is_small
            else self.frame.agg(F.sum(column)).first()[0]
        )
        return col_sum or 0

    def narrow(self, rows: DataFrame, key: str) -> DataFrame:
        """Filter ``rows`` to the summary's keys if there are few, enabling data skipping on tables clustered by key."""
        if not self.is_small or self._head.num_rows > _MAX_COLLECTED_KEYS:
            return rows
        return rows.filter(col(key).isin(self._head[key].unique().to_pylist()))

    def attach(
        self, rows: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join the summary to ``rows``. With no join keys, add its single row as literal columns."""
        if not on:
            row = self.frame.first()
            literals = {
                field.name: lit(row and row[field.name]).cast(field.dataType)
                for field in self.frame.schema
            }
            return rows.withColumns(literals).filter(
                lit(how == "left" or not self.is_empty)
            )
        if self.is_small:
            return rows.join(broadcast(self.frame), list(on), how)
        return skew_aware_join(rows, self.frame, on, how)


def cogroup_in_lanes(
    visitors: DataFrame,
    hosts: DataFrame,
    on: Sequence[str],
    visitor_id: str,
    meet: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    lane_rows: int,
    weight: str = "1",
    is_stored: bool = False,
    task_per_lane: bool = False,
) -> DataFrame:
    """Cogroup two DataFrames on a salted key and apply ``meet(left, right)`` to each group.

    The left side (``visitors``) may be skewed; the right side (``hosts``) has few rows per key. Hot keys are
    split into salt buckets of about ``lane_rows`` left rows, with the right rows replicated to each bucket.
    ``weight`` is a SQL expression for how many rows each left row represents. Unmatched right rows are not shuffled.

    The left side is read twice, so it is checkpointed unless ``is_stored``. Set ``task_per_lane`` for large buckets.
    """
    visitors = visitors if is_stored else materialise(visitors)
    (result_df,) = cogroup_in_batches(
        visitors, hosts, on, visitor_id, meet, schema, lane_rows, weight, task_per_lane
    )
    return result_df


def cogroup_in_batches(
    visitors: DataFrame,
    hosts: DataFrame,
    on: Sequence[str],
    visitor_id: str,
    meet: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    lane_rows: int,
    weight: str = "1",
    task_per_lane: bool = False,
    wave_rows: float = math.inf,
) -> Iterator[DataFrame]:
    """Yield the result of ``cogroup_in_lanes`` in batches that each shuffle about ``wave_rows`` left rows.

    Writing the batches sequentially needs only one batch's shuffle files at a time. Each batch rescans the
    left side (``visitors``).
    """
    key_sizes_df = visitors.groupBy(*on).agg(F.sum(expr(weight)).alias("_visitors"))
    buckets = GroupSummary(
        key_sizes_df.selectExpr("*", f"int(ceil(_visitors / {lane_rows})) AS _lanes")
    )
    total_rows = buckets.total("_visitors")
    num_batches = max(1, math.ceil(total_rows / wave_rows))
    if task_per_lane:
        target_tasks = max(
            buckets.total("_lanes"), _TASKS_PER_LARGE_BUCKET * total_rows // lane_rows
        )
    else:
        target_tasks = total_rows // (_BUCKETS_PER_TASK * lane_rows)
    num_partitions = task_count(visitors.sparkSession, target_tasks // num_batches)

    def salt_and_group(df: DataFrame, salt_expr: str, batch: int) -> GroupedData:
        salted_df = buckets.attach(df, on).selectExpr(
            *map(quoted, df.columns), f"{salt_expr} AS _lane"
        )
        if num_batches > 1:
            salted_df = salted_df.filter(
                pmod(pmod(xxhash64(*on), num_batches) + col("_lane"), num_batches)
                == batch
            )
        return salted_df.repartition(num_partitions, *on, "_lane").groupBy(*on, "_lane")

    def process_bucket(left: pa.Table, right: pa.Table) -> pa.Table:
        result = meet(left.drop("_lane"), right.drop("_lane"))
        # An idle worker would otherwise retain the memory allocated for its largest bucket.
        pa.default_memory_pool().release_unused()
        return result

    for batch in range(num_batches):
        left_groups = salt_and_group(
            visitors, f"int(pmod(xxhash64({quoted(visitor_id)}), _lanes))", batch
        )
        cogrouped = left_groups.cogroup(
            salt_and_group(
                buckets.narrow(hosts, on[0]), "explode(sequence(0, _lanes - 1))", batch
            )
        )
        yield cogrouped.applyInArrow(process_bucket, schema)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key, using partial aggregation before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_expr = f"max_by(struct({', '.join(map(quoted, value_cols))}), struct({', '.join(map(quoted, order))}))"
    return (
        rows.groupBy(*keys)
        .agg(expr(f"{latest_expr} AS _newest"))
        .select(*keys, "_newest.*")
    )
