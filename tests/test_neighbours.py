from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from staylens.ml.neighbours.index import (
    NeighbourIndex,
    _drop_excess_duplicates,
    to_index_points,
    knn_join,
)
from staylens.ml.neighbours import NeighboursClassifier
from staylens.ml.neighbours.points import pack_points, unpack_points
from staylens.queries.models import approx_nearest_neighbours
from staylens.schema import KEY, LABEL
from staylens.storage import get_shared_folder, stage
from tests.support import (
    collect_column_by_key,
    distances,
    folder_size_bytes,
    make_synthetic_points,
    apply_saved_features,
    load_train_holdout,
    make_training_df,
    collect_tuples,
)


def test_multilevel_index_finds_exact_out_of_fold_neighbours(spark):
    points, labels = make_synthetic_points(1_500)
    points[:500] = points[0]
    points[-1] = 1e4
    points[-2] = points[-3] + 1e-8
    points_df = to_index_points(
        make_training_df(spark, points, labels), KEY, "features", col("fold"), LABEL
    )
    index = NeighbourIndex.build(points_df, k=6, cell_rows=8, most_children=5)
    assert index.tiers > 1
    assert index.members.groupBy("cell").count().agg(F.max("count")).first()[0] <= 64

    row_ids = np.arange(1_500)
    neighbours_by_id = dict(collect_tuples(index.search(points_df)))
    dist_matrix = np.where(
        row_ids[:, None] % 3 == row_ids % 3, np.inf, distances(points, points).round(6)
    )
    for query_id, dists in enumerate(dist_matrix):
        nearest = dists.argsort(kind="stable")[:6]
        assert [
            tuple(neighbour.values()) for neighbour in neighbours_by_id[query_id]
        ] == list(zip(dists[nearest], nearest, labels[nearest]))


@pytest.fixture(scope="module")
def line(spark):
    train_df = make_training_df(
        spark,
        np.array([[0.0], [1.0], [3.0], [7.0]]),
        np.array([True, False, True, False]),
    )
    query_df = make_training_df(
        spark, np.array([[0.25], [1.0], [0.0]]), np.zeros(3, bool)
    )
    return train_df, query_df.withColumn(
        "features", expr(f"IF({KEY} = 2, NULL, features)")
    )


def test_knn_join_returns_all_points_when_fewer_than_k(line):
    train_df, query_df = line
    neighbours_df = knn_join(query_df.where(f"{KEY} != 0"), train_df, 10, KEY, LABEL)
    assert sorted(collect_tuples(neighbours_df)) == [
        (1, 1, 1, False, 0),
        (1, 2, 0, True, 1),
        (1, 3, 2, True, 2),
        (1, 4, 3, False, 6),
    ]


def test_uniform_and_distance_weighted_votes_including_exact_match(line):
    train_df, query_df = line
    votes_df = (
        NeighboursClassifier(neighbours=3)
        .fit(train_df)
        .with_votes(query_df, plain="uniform", near="distance")
    )
    expected = [
        (0, 2 / 3, pytest.approx(0.765957, abs=1e-6)),
        (1, 2 / 3, 0.0),
        (2, None, None),
    ]
    assert sorted(collect_tuples(votes_df.select(KEY, "plain", "near"))) == expected


def test_extreme_values_are_scored_without_failing_the_batch(spark, line):
    query_df = make_training_df(
        spark,
        np.array([[6.0], [1e12], [1e200], [np.inf]]),
        np.zeros(4, bool),
        partitions=1,
    )
    scored_df = NeighboursClassifier(neighbours=2).fit(line[0]).transform(query_df)
    assert sorted(collect_tuples(scored_df.select(KEY, "probability"))) == [
        (0, 0.5),
        (1, 0.5),
        (2, 0.5),
        (3, 0.5),
    ]


def test_small_search_pushes_down_cell_filter(spark):
    points = np.column_stack(
        [np.arange(400) // 100 * 1_000, np.arange(400) % 100]
    ).astype(float)
    points_df = to_index_points(
        make_training_df(spark, points, points[:, 1] > 50),
        KEY,
        "features",
        col("fold"),
        LABEL,
    )
    index = NeighbourIndex.build(points_df, k=2, cell_rows=100).stored_by_cell()
    neighbours_df = index.search(points_df.where("id = 150"))
    assert index.cells.count() == 4
    assert (
        "EqualTo(cell," in neighbours_df._jdf.queryExecution().executedPlan().toString()
    )
    assert [neighbour.id for neighbour in neighbours_df.first().neighbours] == [
        149,
        151,
    ]


def test_approximate_neighbours_have_high_recall(spark, data):
    train, holdout = (
        apply_saved_features(split, data) for split in load_train_holdout(data)
    )
    dist_matrix = distances(holdout, train).round(6)
    neighbours_pdf = approx_nearest_neighbours(spark, data).toPandas()
    query_indices = holdout.index.get_indexer(neighbours_pdf[KEY])
    train_indices = train.index.get_indexer(neighbours_pdf.neighbour_id)
    assert (
        len(set(zip(query_indices, train_indices)))
        == len(neighbours_pdf)
        == 10 * len(holdout)
    )
    np.testing.assert_allclose(
        neighbours_pdf.distance, dist_matrix[query_indices, train_indices], atol=1e-9
    )
    assert (
        neighbours_pdf.distance <= np.sort(dist_matrix)[query_indices, 9]
    ).mean() > 0.95


def test_search_does_not_retain_query_copy_per_probed_cell(spark):
    points, labels = make_synthetic_points(20_000)
    points_df = to_index_points(
        make_training_df(spark, points, labels), KEY, "features", col("fold"), LABEL
    )
    index = NeighbourIndex.build(points_df, k=20, cell_rows=2_000)
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.iterdir())
    neighbours_df = index.search(points_df)
    assert (
        sum(
            folder_size_bytes(str(folder))
            for folder in set(shared_dir.iterdir()) - existing_paths
        )
        < 2 * points.nbytes
    )

    row_ids = np.arange(len(points))
    for query_id, neighbours in collect_tuples(neighbours_df.where("id % 500 = 0")):
        dists = np.where(
            row_ids % 3 == query_id % 3,
            np.inf,
            distances(points[[query_id]], points)[0].round(6),
        )
        assert [neighbour["id"] for neighbour in neighbours] == dists.argsort(
            kind="stable"
        )[:20].tolist()


def test_point_packing_is_lossless_and_compact_for_binary_features():
    points = np.zeros((3, 36))
    points[0, :30] = 1
    points[1, :6] = np.nan, np.inf, -1, 5e-324, 1 + 2**-52, 1
    points[2] = np.arange(36) / 7
    packed = pack_points(points)
    np.testing.assert_array_equal(unpack_points(packed), points)
    np.testing.assert_array_equal(unpack_points(packed[1:]), points[1:])
    assert len(packed[0].as_py()) == 16


def test_batched_and_salted_search_finds_exact_neighbours(spark, monkeypatch):
    limits = {
        "index._WAVE_ROWS_PER_CORE": 1,
        "index._AWAY_LANE_ROWS": 200,
        "steps._QUERIES_AT_ONCE": 32,
    }
    for name, limit in limits.items():
        monkeypatch.setattr(f"staylens.ml.neighbours.{name}", limit)
    points, labels = make_synthetic_points(600)
    points = points.round()
    points_df = to_index_points(
        make_training_df(spark, points, labels), KEY, "features", col("fold"), LABEL
    )
    staged_columns = []

    def store_spy(df):
        staged_columns.append(df.columns)
        return stage(df)

    neighbours_by_id = dict(
        collect_tuples(
            NeighbourIndex.build(points_df, k=20, cell_rows=150).search(
                points_df, store=store_spy
            )
        )
    )
    assert staged_columns.count(["cell", "id", "neighbours"]) > 1
    row_ids = np.arange(len(points))
    dist_matrix = np.where(
        row_ids[:, None] % 3 == row_ids % 3, np.inf, distances(points, points).round(6)
    )
    assert [
        [neighbour["id"] for neighbour in neighbours_by_id[query_id]]
        for query_id in row_ids
    ] == dist_matrix.argsort(kind="stable")[:, :20].tolist()


def test_out_of_fold_scoring_leaves_only_scores_on_disk(spark):
    train_df = make_training_df(spark, *make_synthetic_points(300))
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_paths = set(shared_dir.iterdir())
    scored_df = NeighboursClassifier(neighbours=5).score_out_of_fold(train_df, [{}], 3)
    assert len(set(shared_dir.iterdir()) - existing_paths) == 1
    assert collect_column_by_key(scored_df, "scores").shape == (300, 1)


def test_drop_excess_duplicates_ranks_only_frequent_points(spark):
    points_df = spark.range(100).selectExpr(
        "id", "array(double(greatest(id, 9))) AS point", "0 AS fold"
    )
    staged_counts = []

    def store_spy(df):
        staged_counts.append(df.count())
        return df

    retained_df = _drop_excess_duplicates(points_df, 3, store_spy)
    assert sorted(row.id for row in retained_df.collect()) == [0, 1, 2, *range(10, 100)]
    assert staged_counts == [3]
