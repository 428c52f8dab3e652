"""Parse, validate and clean raw billing lines into typed customer records."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from staylens.functions import parsing
from staylens.functions.sql import quoted, text
from staylens.operators.columns import CATEGORICAL, columns_with_role, require_columns
from staylens.operators.counts import distinct_counts, aggregate_per_column
from staylens.operators.joins import latest_per_key
from staylens.schema import (
    ATTRIBUTES,
    CATEGORICAL_COLUMNS,
    CUSTOMER_COLUMNS,
    FLAG_COLUMNS,
    KEY,
    LABEL,
)

EXPORT_ORDER = ("exported_at", "line_id")


class ParsedLines:
    """Raw customer lines, split into valid and invalid records.

    A line is invalid if its key is null or a non-null value fails to parse. ``tenure`` and ``monthly_charges``
    may be typed, as in the billing export, or strings, as in an uploaded file. ``charge`` is the parser used
    when ``monthly_charges`` is a string.
    """

    def __init__(
        self,
        lines: DataFrame,
        charge: Callable[[str], parsing.ParseResult] = parsing.decimal,
    ):
        self.lines = require_columns(lines, CUSTOMER_COLUMNS)
        string_cols = columns_with_role(lines, CATEGORICAL)
        parsers = dict.fromkeys(CATEGORICAL_COLUMNS, parsing.category) | dict.fromkeys(
            [*FLAG_COLUMNS, LABEL], parsing.yes_no
        )
        parsers |= {"senior_citizen": parsing.one_zero, "total_charges": parsing.amount}
        numeric_parsers = {"tenure": parsing.integer, "monthly_charges": charge}
        parsers |= {
            name: parser
            for name, parser in numeric_parsers.items()
            if name in string_cols
        }

        self._values = {name: parser(name).value for name, parser in parsers.items()}
        self._checks = {KEY: f"{KEY} IS NOT NULL"}
        self._checks |= {
            name: f"({name} IS NULL OR {parser(name).is_valid})"
            for name, parser in parsers.items()
        }

    def is_sound(self) -> Column:
        return expr(" AND ".join(self._checks.values()))

    def sound(self) -> DataFrame:
        """Return the raw lines that pass validation."""
        return self.lines.filter(self.is_sound())

    def accepted(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return the valid lines as typed customer records, with the ``keep`` columns appended."""
        typed_exprs = (
            f"{self._values.get(name, name)} AS {name}" for name in CUSTOMER_COLUMNS
        )
        return self.sound().selectExpr(*typed_exprs, *keep)

    def rejected(self) -> DataFrame:
        """Return the raw invalid lines with their validation errors (``faults``) and a readable ``reason``."""
        errors_sql = ", ".join(
            f"IF({check}, NULL, struct({text(name)} AS column_name, string({name}) AS raw_value))"
            for name, check in self._checks.items()
        )
        return (
            self.lines.filter(~self.is_sound())
            .selectExpr("*", f"array_compact(array({errors_sql})) AS faults")
            .selectExpr(
                "*",
                "concat('invalid ', array_join(faults.column_name, ', ')) AS reason",
            )
        )

    def latest(self, columns: Sequence[str] = (*ATTRIBUTES, LABEL)) -> DataFrame:
        """Return the key and ``columns`` from the latest valid export line for each customer."""
        projected_df = self.accepted(keep=EXPORT_ORDER).selectExpr(
            KEY, *columns, *EXPORT_ORDER
        )
        return latest_per_key(projected_df, [KEY], EXPORT_ORDER).drop(*EXPORT_ORDER)


def normalise_placeholders(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Replace placeholders such as ``No internet service`` with ``No`` in string columns."""
    string_cols = columns_with_role(df, CATEGORICAL, exclude=exclude)
    return df.withColumns(
        {name: expr(parsing.category(name).value) for name in string_cols}
    )


def detect_flags(
    df: DataFrame, columns: Sequence[str], never: Sequence[str] = ()
) -> DataFrame:
    """Count each column's placeholders and mark it as a flag if it has two distinct values after normalisation.

    Columns listed in ``never`` are not marked as flags.
    """
    string_cols = columns_with_role(df, CATEGORICAL)
    placeholder_checks = {
        name: parsing.is_placeholder(name) if name in string_cols else "false"
        for name in columns
    }
    counts_df = aggregate_per_column(
        df,
        {
            name: {"collapsed_count": f"count_if({sql})"}
            for name, sql in placeholder_checks.items()
        },
    )
    is_flag = (col("distinct_count") == 2) & ~col("column_name").isin(*never)
    return counts_df.join(
        distinct_counts(normalise_placeholders(df), columns), "column_name"
    ).select(
        "column_name", "collapsed_count", "distinct_count", is_flag.alias("is_flag")
    )


def upsert_rows(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Upsert whole rows by key, recording the outcome in ``action``. Both inputs must have one row per key."""
    value_cols = [quoted(name) for name in target_df.columns if name != key]
    old_df = target_df.selectExpr(
        quoted(key), f"struct({', '.join(value_cols)}) AS _old"
    )
    new_df = updates_df.selectExpr(
        quoted(key), f"struct({', '.join(value_cols)}) AS _new"
    )
    action_sql = "CASE WHEN _new IS NULL THEN 'kept' WHEN _old IS NULL THEN 'inserted' ELSE 'updated' END"
    merged_df = old_df.join(new_df, key, "full").selectExpr(
        quoted(key), "coalesce(_new, _old) AS _row", f"{action_sql} AS action"
    )
    return merged_df.select(key, "_row.*", "action")
