"""Feature vectors: ``array<double>`` columns that tasks see as one NumPy matrix per Arrow batch."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, lit, when


def with_feature_names(vector: Column, column: str, names: list[str]) -> Column:
    """``vector`` as ``column``, carrying the names of its entries in MLlib's attribute metadata."""
    attributes = [{"idx": index, "name": name} for index, name in enumerate(names)]
    return vector.alias(
        column,
        metadata={
            "ml_attr": {"attrs": {"numeric": attributes}, "num_attrs": len(names)}
        },
    )


def feature_names(rows: DataFrame, column: str = "features") -> list[str]:
    """The names that travel with a vector column; empty if it has none."""
    described = rows.schema[column].metadata.get("ml_attr")
    return (
        [attribute["name"] for attribute in described["attrs"]["numeric"]]
        if described
        else []
    )


def as_mllib_vector(rows: DataFrame, column: str = "features") -> DataFrame:
    """Convert a vector column for MLlib's own estimators, keeping its names."""
    return rows.withColumn(
        column,
        array_to_vector(column).alias(column, metadata=rows.schema[column].metadata),
    )


def drop_null_vectors(rows: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is not null. A plain filter would be pushed down and compute every vector twice."""
    return rows.withColumn(
        "_once", explode(when(col(column).isNotNull(), array(lit(0))))
    ).drop("_once")


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def make_vector_udf(
    compute: Callable[..., np.ndarray], returns_vector: bool
) -> Callable[..., Column]:
    """Make a column function of ``compute(matrix, *other_columns)``. A null vector gives null."""
    result_type = pa.list_(pa.float64()) if returns_vector else pa.float64()

    def apply(*columns: pa.Array) -> pa.Array:
        filled = columns[0].is_valid()
        if not filled.true_count:
            return pa.nulls(len(filled), result_type)
        vectors, *others = (
            [column.filter(filled) for column in columns]
            if filled.false_count
            else columns
        )
        values = compute(
            to_matrix(vectors),
            *(other.to_numpy(zero_copy_only=False) for other in others)
        )
        result = to_vectors(values) if returns_vector else pa.array(values)
        if not filled.false_count:
            return result
        kept = filled.to_numpy(zero_copy_only=False)
        return result.take(pa.array(np.cumsum(kept) - 1, mask=~kept))

    apply.__name__ = compute.__name__
    return arrow_udf(apply, "array<double>" if returns_vector else "double")


def centre_distances(vectors: Column | str, centres: np.ndarray) -> Column:
    """The Euclidean distance to each centre.

    Spelt out in SQL this is hundreds of terms, which overflows the method size that the JVM compiles and
    runs several times slower than one Arrow batch through NumPy.
    """

    def distances(points: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            found = np.sqrt(
                np.column_stack(
                    [np.square(points - centre).sum(axis=1) for centre in centres]
                )
            )
        # The squares of huge numbers overflow although their distances do not.
        point, centre = np.isinf(found).nonzero()
        found[point, centre] = np.hypot.reduce(
            points[point] - centres[centre], axis=1, initial=0
        )
        return found

    return make_vector_udf(distances, returns_vector=True)(vectors)
