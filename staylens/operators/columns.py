"""Column selection, metadata and reshaping."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from staylens.functions.sql import all_not_null, quoted, text

NUMERIC = "numeric"
BINARY = "binary"
CATEGORICAL = "categorical"
_TYPE_ROLES = ((NumericType, NUMERIC), (BooleanType, BINARY), (StringType, CATEGORICAL))


def infer_role(data_type: DataType) -> str | None:
    """Return the feature role for a data type, or ``None`` if it cannot be used as a feature."""
    return next(
        (role for type_class, role in _TYPE_ROLES if isinstance(data_type, type_class)),
        None,
    )


def columns_with_role(
    df: DataFrame, *roles: str, exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names of the columns with the given roles, in schema order."""
    return [
        field.name
        for field in df.schema
        if infer_role(field.dataType) in roles and field.name not in exclude
    ]


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df`` unchanged, or raise a ``ValueError`` listing all missing columns."""
    existing_cols = set(df.columns)
    if missing_cols := [name for name in columns if name not in existing_cols]:
        raise ValueError(f"The input lacks the columns {', '.join(missing_cols)}.")
    return df


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in schema order, ignoring any that do not exist."""
    requested_cols = set(columns)
    return df.selectExpr(
        *(quoted(name) for name in df.columns if name in requested_cols)
    )


def select_by_role(
    df: DataFrame, role: str, key: str, label_col: str | None = None
) -> DataFrame:
    """Select the key and the feature columns with the given role."""
    return select_columns(
        df, [key, *columns_with_role(df, role, exclude=[key, label_col])]
    )


def split_label(df: DataFrame, key: str, label_col: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into features and labels, keeping the key in both."""
    return require_columns(df, [key, label_col]).drop(label_col), df.select(
        key, label_col
    )


def filter_class(df: DataFrame, label_col: str, value: bool) -> DataFrame:
    return df.filter(col(label_col) == value)


def drop_missing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.filter(all_not_null(columns))


def with_descriptions(df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Set column comments from a data dictionary of ``column_name`` and ``description``."""
    entries_df = dictionary_df.filter(
        f"column_name IN ({', '.join(map(text, df.columns))})"
    )
    descriptions = dict(
        drop_missing(entries_df, ["description"])
        .groupBy("column_name")
        .agg(F.min("description"))
        .collect()
    )
    return df.withColumns(
        {
            name: col(quoted(name)).alias(
                name, metadata=df.schema[name].metadata | {"comment": description}
            )
            for name, description in descriptions.items()
        }
    )


def find_columns_by_description(
    df: DataFrame, phrase: str, exclude: Sequence[str] = ()
) -> list[str]:
    """Return the names of the columns whose comment contains ``phrase``."""
    matching_cols = (
        field.name for field in df.schema if phrase in field.metadata.get("comment", "")
    )
    return [name for name in matching_cols if name not in exclude]


def melt(
    df: DataFrame,
    columns: Sequence[str],
    as_type: str,
    keep: Sequence[str] = (),
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` to long format, casting the values to a common type. Nulls are kept."""
    typed_df = df.selectExpr(
        *map(quoted, keep),
        *(f"CAST({quoted(c)} AS {as_type}) AS {quoted(c)}" for c in columns),
    )
    return typed_df.unpivot([quoted(column) for column in keep], None, name, value)


def unpivot_matching(
    df: DataFrame, keep: Sequence[str], pattern: str, name: str, value: str
) -> DataFrame:
    """Unpivot the numeric columns whose names fully match ``pattern``; ``name`` holds the first capture group."""
    matches = [
        match for column in df.columns if (match := re.fullmatch(pattern, column))
    ]
    if not matches:
        raise ValueError(f"No column matches {pattern}.")
    stack_args = ", ".join(
        f"{text(match[1])}, CAST({quoted(match[0])} AS DOUBLE)" for match in matches
    )
    return df.selectExpr(
        *map(quoted, keep),
        f"stack({len(matches)}, {stack_args}) AS ({quoted(name)}, {quoted(value)})",
    )
