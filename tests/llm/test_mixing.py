import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from staylens.llm.mixing import allocate_mix, mix_sources
from staylens.llm.queries import source_mix
from tests.llm.corpus import documents, edge_case_rows, uses_python_workers
from tests.support import assert_same_rows, collect_tuples

SCHEMA = "doc_id bigint, text string, source string"


def reference_capped_allocation(
    total: float, caps: pd.Series, weights: pd.Series
) -> pd.Series:
    """Allocate the total by weight, redistributing any excess until no share exceeds its cap."""
    shares = total * weights / weights.sum()
    while (excess := (shares - caps).clip(lower=0).sum()) > 1e-9:
        shares = shares.clip(upper=caps)
        uncapped_weights = weights.where(shares < caps, 0)
        shares += excess * uncapped_weights / (uncapped_weights.sum() or 1)
    return shares


def weight():
    return expr(
        "CASE source WHEN 'hot' THEN 3 WHEN 'tiny' THEN 5 WHEN 'unwanted' THEN NULL ELSE 2 END"
    )


@pytest.fixture(scope="module")
def given(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 3_000
        + ["warm"] * 700
        + [None] * 400
        + ["tiny"] * 9
        + ["unwanted"] * 30
    )
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources)
    ]
    return documents(
        spark,
        [
            *rows,
            *((*row, "warm") for row in edge_case_rows(9_000)),
            (9_999, "", "wordless"),
        ],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def allocated(given):
    return allocate_mix(given, weight(), budget=0.9, size_bias=1.0)


def test_allocates_full_epochs_then_pareto_samples_remainder_per_source(
    given, allocated
):
    assert not uses_python_workers(allocated)
    hash_by_id = dict(
        collect_tuples(
            given.selectExpr("coalesce(doc_id, -1)", "xxhash64(0, doc_id, text)")
        )
    )
    mix_pdf = allocated.fillna({"doc_id": -1, "source": "null"}).toPandas()
    assert len(mix_pdf) == given.count()
    sizes = mix_pdf.groupby("source")["size"].sum()
    weights = pd.Series({"hot": 3, "tiny": 5, "unwanted": 0}).reindex(
        sizes.index, fill_value=2
    )
    targets = reference_capped_allocation(0.9 * sizes.sum(), 2.0 * sizes, weights)
    np.testing.assert_allclose(mix_pdf.target, targets[mix_pdf.source])
    assert not mix_pdf.copies[mix_pdf["size"] == 0].any()
    assert (mix_pdf.inclusion == 1).any() and mix_pdf.inclusion.nunique() > 50

    for source, group in mix_pdf[mix_pdf["size"] > 0].groupby("source"):
        full_epochs, remainder = divmod(group.target.iloc[0], sizes[source])
        inclusion_probs = (
            reference_capped_allocation(
                remainder, group["size"].astype(float), group["size"] ** 2
            )
            / group["size"]
        )
        np.testing.assert_allclose(group.inclusion, inclusion_probs, atol=1e-9)
        uniform_draws = np.array(
            [hash_by_id[doc_id] % 2**64 / 2**64 for doc_id in group.doc_id]
        )
        odds_ratio = (
            uniform_draws
            / (1 - uniform_draws)
            * (1 - group.inclusion)
            / group.inclusion
        )
        word_counts = group["size"].groupby(odds_ratio).sum()
        is_sampled = word_counts.cumsum() - word_counts / 2 <= remainder
        assert (
            group.copies.tolist() == (full_epochs + odds_ratio.map(is_sampled)).tolist()
        )


def test_mix_replicates_documents_as_allocated_regardless_of_partitioning(
    given, allocated
):
    copies_by_id = dict(collect_tuples(allocated.select("doc_id", "copies")))
    expected = [
        (*row, epoch + 1)
        for row in collect_tuples(given)
        for epoch in range(copies_by_id[row[0]])
    ]
    assert_same_rows(
        mix_sources(given.repartition(5), weight(), budget=0.9, size_bias=1.0), expected
    )


def test_source_mix_query_meets_targets_within_half_a_document(spark, data):
    mix_pdf = source_mix(spark, data).toPandas()
    texts = pd.read_parquet(f"{data}/documents.parquet").set_index("doc_id").text
    assert mix_pdf["size"].tolist() == [
        len(texts[doc_id].encode().split()) for doc_id in mix_pdf.doc_id
    ]
    by_source = mix_pdf.groupby("source")
    sizes = by_source["size"].sum()
    targets = reference_capped_allocation(
        1.5 * sizes.sum(),
        2.0 * sizes,
        pd.Series(np.resize([5, 2, 1], len(sizes)), sizes.index),
    )
    np.testing.assert_allclose(
        mix_pdf[["source_size", "target"]].T,
        [sizes[mix_pdf.source], targets[mix_pdf.source]],
    )
    assert (
        (by_source.taken.sum() - targets).abs() <= by_source["size"].max() / 2
    ).all()
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
