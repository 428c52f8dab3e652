"""A pipeline stage that wraps a custom row-level transformation so it is saved and loaded with the model."""

import base64
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any, Self

from pyspark import cloudpickle
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from staylens.functions.customer import count_true_flags
from staylens.functions.sql import quoted
from staylens.ml.base import StageParam, Stage
from staylens.operators.columns import BINARY, columns_with_role

RowFunction = Callable[..., dict[str, Column]]


class FunctionStage(Stage, Transformer):
    """Adds or replaces columns using the name-to-column mapping returned by ``function(rows, **arguments)``.

    The columns may be any row-level expressions, including pandas and Arrow UDFs. A function from an importable
    module is saved by name. One defined in a notebook or script is pickled, so only load models you trust.
    """

    function_name = StageParam(None, "module:name of an importable function")
    function_code = StageParam(None, "any other function, pickled")
    arguments = StageParam({}, "JSON-like keyword arguments")

    @classmethod
    def of(cls, function: RowFunction, **arguments: Any) -> Self:
        name = getattr(function, "__qualname__", "<unnamed>")
        if function.__module__ != "__main__" and name.isidentifier():
            return cls(
                function_name=f"{function.__module__}:{name}", arguments=arguments
            )
        return cls(
            function_code=base64.b64encode(cloudpickle.dumps(function)).decode(),
            arguments=arguments,
        )

    def _transform(self, rows: DataFrame) -> DataFrame:
        if self["function_name"]:
            function = pkgutil.resolve_name(self["function_name"])
        else:
            function = cloudpickle.loads(base64.b64decode(self["function_code"]))
        return rows.withColumns(function(rows, **self["arguments"]))


def flags_as_integers(
    rows: DataFrame, exclude: Sequence[str] = ()
) -> dict[str, Column]:
    """Cast flag columns to 1 or 0, preserving nulls."""
    return {
        name: expr(f"int({quoted(name)})")
        for name in columns_with_role(rows, BINARY, exclude=exclude)
    }


def true_count(rows: DataFrame, names: Sequence[str], output: str) -> dict[str, Column]:
    """Count how many of the named flag columns are true in each row. Missing columns are ignored."""
    return {output: count_true_flags(name for name in rows.columns if name in names)}
