import numpy as np
import pytest
from pyspark.ml import clustering

from staylens.functions.vectors import as_mllib_vector
from staylens.ml import blocks
from staylens.ml.kmeans import KMeans, fit_clusterings, refine_centres
from staylens.ml.outline import summarise_training_data
from staylens.queries.segments import (
    kmeans_segments,
    refine_saved_centres,
    segment_count_sweep,
    segment_subscribers_job,
)
from staylens.schema import KEY
from staylens.sources.tables import read_table
from tests import support
from tests.support import (
    collect_column_by_key,
    load_complete_subscribers,
    best_kmeans_loss,
    distances,
    reference_encode_features,
    make_training_df,
    collect_tuples,
)


def test_partition_summaries_are_merged_by_tree_reduce(spark, monkeypatch):
    monkeypatch.setattr(blocks, "_FAN_IN", 2)
    df = (
        spark.range(100, numPartitions=7)
        .filter("id >= 20")
        .selectExpr("-id AS lot", "array(double(id)) AS points")
    )
    with blocks.Blocks.of(df) as cached_blocks:
        assert cached_blocks.reduce(lambda block: block["points"].sum()) == sum(
            range(20, 100)
        )
        assert summarise_training_data(cached_blocks, 3).sample.tolist() == [
            [99],
            [98],
            [97],
        ]
    assert not cached_blocks.frame.is_cached


def test_kmeans_loss_is_correct_and_comparable_to_mllib(spark):
    points, labels = support.make_synthetic_points(5_000)
    df = make_training_df(spark, points, labels)
    for k, fitted in zip((3, 9), fit_clusterings(df, (3, 9))):
        assert fitted.loss == pytest.approx(
            np.square(distances(fitted.centres, points).min(axis=0)).sum()
        )
        assert (
            fitted.loss
            < 1.02
            * clustering.KMeans(k=k, seed=1)
            .fit(as_mllib_vector(df))
            .summary.trainingCost
        )


def test_extreme_outliers_form_singleton_clusters(spark):
    points = np.random.default_rng(0).normal(size=(60_000, 2))
    points[:3] = [[900, 0], [1_800, 0], [2_700, 0]]
    (fitted,) = fit_clusterings(
        make_training_df(spark, points, np.ones(60_000, bool)), [5]
    )
    assert sorted(fitted.members)[:3] == [1, 1, 1]


def test_more_centres_than_distinct_points(spark):
    df = make_training_df(
        spark, np.array([[0.0, 1.0], [3.0, 5.0]] * 5), np.ones(10, bool)
    )
    assert (
        collect_column_by_key(KMeans(k=4).fit(df).transform(df), "distance").tolist()
        == [0] * 10
    )


def test_empty_cluster_keeps_its_centre_and_ties_go_to_lowest_index(spark):
    df = make_training_df(spark, np.array([[1.0], [1.0]]), np.ones(2, bool))
    initial_centres = np.array([[0.0], [2.0], [9.0]])
    refined = refine_centres(df, initial_centres, passes=5)
    assert (refined.means.tolist(), refined.members.tolist()) == (
        [[1], [2], [9]],
        [2, 0, 0],
    )
    assert (
        refine_centres(df.limit(0), initial_centres, passes=5).means.tolist()
        == initial_centres.tolist()
    )


def test_refined_centres_match_reference_lloyd_iterations(spark, awkward_data):
    initial_centres = support.load_saved_centroids(awkward_data)
    points = support.apply_saved_features(
        load_complete_subscribers(awkward_data), awkward_data
    )[initial_centres.columns].to_numpy()
    centres, assignments = support.run_lloyd(points, initial_centres.to_numpy(), 20)
    expected = [
        (segment, name, float(coordinate), int((assignments == segment).sum()))
        for segment, centre in enumerate(centres)
        for name, coordinate in zip(initial_centres, centre)
    ]
    support.assert_same_rows(refine_saved_centres(spark, awkward_data), expected)


@pytest.fixture(scope="module")
def points(small_data):
    customers = load_complete_subscribers(small_data)
    return reference_encode_features(customers, customers).to_numpy()


def assert_converged(points: np.ndarray, segments: np.ndarray, k: int) -> None:
    dist_matrix = distances(
        [points[segments == segment].mean(axis=0) for segment in range(k)], points
    )
    assert (dist_matrix.argmin(axis=0) == segments).mean() > 0.98
    assert np.square(dist_matrix.min(axis=0)).sum() < 1.05 * best_kmeans_loss(points, k)


def test_kmeans_segments_converge_with_eight_clusters(spark, small_data, points):
    assert_converged(
        points, collect_column_by_key(kmeans_segments(spark, small_data), "segment"), 8
    )


def test_segmentation_job_selects_k_by_elbow_method(
    spark, small_data, points, job_folder
):
    curve = sorted(collect_tuples(segment_count_sweep(spark, small_data)))
    ks, customers, losses, _, is_elbow = zip(*curve)
    assert (ks, set(customers)) == (tuple(range(4, 27)), {len(points)})
    assert losses[-1] < 1.05 * best_kmeans_loss(points, 26)
    elbow_k = 5 + np.diff(losses, 2).argmax()
    assert [k for k, flagged in zip(ks, is_elbow) if flagged] == [elbow_k]

    segments_df = segment_subscribers_job(spark, small_data)
    assert segments_df.columns == [KEY, "churn", "k", "segment"]
    assert set(collect_column_by_key(segments_df, "k")) == {elbow_k}
    assert_converged(points, collect_column_by_key(segments_df, "segment"), elbow_k)
    for name in ("churn_counts", "value_counts"):
        assert (
            read_table(spark, f"{job_folder}/{name}")
            .select("segment")
            .distinct()
            .count()
            == elbow_k
        )
    customers = load_complete_subscribers(small_data).assign(
        segment=collect_column_by_key(segments_df, "segment")
    )
    distinct_tenures = customers.groupby(["segment", "churn"]).tenure.nunique()
    violins_df = read_table(spark, f"{job_folder}/violins").filter(
        "column_name = 'tenure' AND point_no = 0"
    )
    assert set(collect_tuples(violins_df.select("segment", "churn"))) == set(
        distinct_tenures[distinct_tenures > 1].index
    )
