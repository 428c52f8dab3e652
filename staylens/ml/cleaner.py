"""Cleaning stages for a raw table whose flag columns are not known in advance."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from staylens.functions import parsing
from staylens.functions.sql import quoted, text
from staylens.ml.base import StageParam, Stage
from staylens.operators.cleaning import normalise_placeholders
from staylens.operators.columns import (
    CATEGORICAL,
    NUMERIC,
    columns_with_role,
    melt,
    require_columns,
)
from staylens.schema import KEY

_PARSERS = {
    "yes_no": parsing.yes_no,
    "one_zero": parsing.one_zero,
    "amount": parsing.amount,
}
_FLAG_PAIRS = {frozenset({"Yes", "No"}): "yes_no", frozenset({"1", "0"}): "one_zero"}


class TableCleanerModel(Stage, Model):
    """Casts every batch to the same types regardless of its values, and moves the flag columns to the end.

    An unparseable value fails the job. For customer tables, ``ParsedLines`` quarantines such records.
    """

    key_col = StageParam(KEY, "column that is passed through untouched")
    flags = StageParam({}, "the parser of each flag")
    amounts = StageParam([], "text columns that hold amounts")

    def _transform(self, df: DataFrame) -> DataFrame:
        parsers = dict.fromkeys(self["amounts"], "amount") | self["flags"]
        categorical_cols = columns_with_role(
            require_columns(df, parsers), CATEGORICAL, exclude=[self["key_col"]]
        )

        def clean_column(name: str) -> str:
            if name not in parsers:
                return (
                    parsing.category(name).value
                    if name in categorical_cols
                    else quoted(name)
                )
            error_expr = (
                f"raise_error(concat('Invalid ', {text(name)}, ': ', {quoted(name)}))"
            )
            parsed = _PARSERS[parsers[name]](name)
            return f"IF({quoted(name)} IS NULL OR {parsed.is_valid}, {parsed.value}, {error_expr})"

        ordered_cols = sorted(
            df.columns,
            key=lambda name: (name != self["key_col"], name in self["flags"]),
        )
        return df.selectExpr(
            *(f"{clean_column(name)} AS {quoted(name)}" for name in ordered_cols)
        )


class TableCleaner(Stage, Estimator):
    """Infers flag columns in a single scan: those whose distinct values are exactly Yes and No, or 1 and 0."""

    key_col = StageParam(KEY, "column that is passed through untouched")
    keep_text = StageParam(
        ["gender"], "columns that stay categories even with two values"
    )
    amounts = StageParam(
        ["total_charges"], "text columns that hold amounts, a single space meaning 0"
    )

    def _fit(self, df: DataFrame) -> TableCleanerModel:
        excluded_cols = [self["key_col"], *self["keep_text"], *self["amounts"]]
        candidate_cols = columns_with_role(
            df, CATEGORICAL, NUMERIC, exclude=excluded_cols
        )
        flags = {}
        if candidate_cols:
            values_df = normalise_placeholders(
                melt(df, candidate_cols, "STRING").dropna(), exclude=["column_name"]
            )
            # Map all other values to one token, so at most five rows per column are collected.
            token_expr = "IF(value IN ('Yes', 'No', '1', '0'), value, 'other') AS token"
            rows = values_df.selectExpr("column_name", token_expr).distinct().collect()
            tokens = {
                name: frozenset(row.token for row in rows if row.column_name == name)
                for name in candidate_cols
            }
            flags = {
                name: _FLAG_PAIRS[token_set]
                for name, token_set in tokens.items()
                if token_set in _FLAG_PAIRS
            }
        return TableCleanerModel(
            key_col=self["key_col"], flags=flags, amounts=self["amounts"]
        )
