"""Synthetic document generators and shared brute-force reference implementations."""

import random
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staylens.sources.tables import create_small_table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "fingerprint component_id features score strength spans start content offset place words term position "
    "size draw bin copies weight level document count part"
).split()
_SYLLABLES = "an ber ch de éa fo gi hu ix jo ku ló ma ñe or pü qua ri so 語".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if i in positions else original
        for i, original in enumerate(text.split(" "))
    )


def edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows with null, empty, blank, very short and very long texts, plus a duplicate row and a null ID."""
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "😀 \x00 É",
        generate_text(first_id, 25_000),
        generate_text(first_id + 1, 60),
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[-1], (None, generate_text(first_id + 2, 60))]


def documents(
    spark: SparkSession,
    rows: Sequence[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    return (
        create_small_table(spark, rows, schema)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))
        .repartition(3)
    )


def reference_connected_components[T](
    nodes: Sequence[T], has_edge: Callable[[T, T], bool]
) -> dict[T, T]:
    """Map each node to the smallest node in its connected component, using pairwise comparison."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow"))
