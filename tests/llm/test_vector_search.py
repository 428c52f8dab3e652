import numpy as np
import pytest

from staylens.llm import vector_search
from staylens.llm.vector_search import Tile, nearest_by_inner_product
from tests.llm.corpus import documents
from tests.support import assert_same_rows

SCHEMA = "vec_id bigint, embedding array<float>"


def reference_nearest_neighbours(vectors: dict[int, np.ndarray], k: int) -> list[tuple]:
    neighbours = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 5 == 0):
        query = vectors[query_id].astype(float)
        candidate_ids = [
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(query)
        ]
        ranked = sorted(
            (-sum((query * vectors[vec_id]).tolist()), vec_id)
            for vec_id in candidate_ids
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbours


def test_nearest_neighbours_match_reference(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_CANDIDATE_TILE", 16)
    monkeypatch.setattr(vector_search, "_QUERY_TILE", 16)
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(600, 12)) * rng.lognormal(0, 1, (600, 1))).astype(
        np.float32
    )
    # One third of the vectors are identical; another cluster differs by far less than one quantisation step.
    matrix[:200] = 9 * matrix[0]
    matrix[200:260] = 30 * matrix[200] + rng.normal(0, 1e-3, (60, 12))
    vectors = dict(enumerate(matrix)) | {
        700 + i: np.float32([1e30, i * 1e-30]) for i in range(3)
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 12,
        [None] * 12,
        [1.0] * 11 + [np.nan],
        [1.0] * 11 + [-np.inf],
    ]
    rows = [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()]
    rows += [
        *rows[195:205],
        (None, rows[0][1]),
        *zip(range(800, 900, 5), invalid_vectors),
    ]
    embeddings_df = documents(spark, rows, SCHEMA)
    result_df = nearest_by_inner_product(
        embeddings_df.filter("vec_id % 5 = 0"), embeddings_df, k=7, block_values=1_000
    )
    assert_same_rows(result_df, reference_nearest_neighbours(vectors, 7))


@pytest.mark.parametrize("length", [3, 64, 2_000])
def test_quantised_score_bounds_are_valid_and_tight(length):
    vectors = np.random.default_rng(0).normal(size=(50, length))
    tile = Tile.quantised(np.arange(50), vectors)
    lower, upper = tile.score_bounds(tile)
    assert tile.codes.dtype == np.int8
    assert ((lower <= vectors @ vectors.T) & (vectors @ vectors.T <= upper)).all()
    assert (upper - lower < 0.05 * np.outer(tile.norms, tile.norms)).all()


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    embeddings_df = documents(spark, rows, SCHEMA)
    assert nearest_by_inner_product(embeddings_df, embeddings_df, k=3).isEmpty()
