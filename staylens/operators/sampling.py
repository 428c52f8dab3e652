"""Deterministic holdout splits, folds and class weights. Assignments depend on keys, never on partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from staylens.functions.sql import quoted
from staylens.operators.columns import drop_missing
from staylens.operators.joins import GroupSummary
from staylens.operators.ranking import with_position
from staylens.schema import SEED

NUM_FOLDS = 5


def _key_hash_expr(key: str, seed: int) -> str:
    return f"md5(concat({quoted(key)}, ':{seed:d}'))"


def in_holdout(key: str, percent: int = 20, seed: int = SEED) -> Column:
    """Return a predicate that holds out about ``percent``% of keys. Assignments are stable as the table grows."""
    return expr(
        f"bigint(conv(left({_key_hash_expr(key, seed)}, 8), 16, 10)) % 100 < {percent:d}"
    )


def with_exact_holdout(
    rows: DataFrame, key: str, fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``is_holdout``, true for exactly ``fraction`` of the rows, rounded up."""
    ranked_df = with_position(
        rows.withColumn("_lot", expr(_key_hash_expr(key, seed))), ["_lot", key]
    )
    return ranked_df.selectExpr(
        *map(quoted, rows.columns),
        f"position <= ceil(group_size * {fraction}BD) AS is_holdout",
    )


def with_folds(
    rows: DataFrame, key: str, label: str, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Add a stratified ``fold`` column, assigned round-robin in key order within each class."""
    ranked_df = with_position(rows, [key], by=[label])
    return ranked_df.selectExpr(
        *map(quoted, rows.columns), f"int((position - 1) % {num_folds:d}) AS fold"
    )


def with_class_weights(rows: DataFrame, label: str) -> DataFrame:
    """Return the labelled rows with two weight columns, each giving both classes the same total weight.

    ``balanced_weight`` averages 1 over all rows; ``ratio_weight`` is 1 for the negative class.
    """
    rows = drop_missing(rows, [label])
    is_positive = quoted(label)
    class_counts = GroupSummary(
        rows.selectExpr(
            f"count_if({is_positive}) AS _leavers",
            f"count_if(NOT {is_positive}) AS _stayers",
        )
    )
    return class_counts.attach(rows, []).selectExpr(
        *map(quoted, rows.columns),
        f"try_divide(_leavers + _stayers, 2 * IF({is_positive}, _leavers, _stayers)) AS balanced_weight",
        f"IF({is_positive}, try_divide(_stayers, _leavers), 1D) AS ratio_weight",
    )
