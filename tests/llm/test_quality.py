import numpy as np
import pandas as pd
import pytest

from staylens.llm.quality import (
    classify_quality,
    extract_text_statistics,
    fit_preferences,
    text_features,
)
from staylens.llm.queries import quality_scores
from staylens.sources.tables import create_small_table
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import auc

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def texts():
    """Return 80 synthetic prose texts followed by 20 deliberately low-quality texts."""
    low_quality_texts = [
        (
            f"{generate_text(seed, 1)} " * 70
            if seed % 2
            else generate_text(seed, 70).replace(" ", "$$$ ")
        )
        for seed in range(20)
    ]
    return [*(generate_text(seed, 40 + seed) for seed in range(80)), *low_quality_texts]


def test_predicts_held_out_labels(spark, data):
    scored_pdf = quality_scores(spark, data).toPandas()
    assert len(scored_pdf) == len(
        pd.read_parquet(f"{data}/documents.parquet", columns=["doc_id"])
    )
    assert (
        scored_pdf.score.between(0, 1).all()
        and scored_pdf.predicted.eq(scored_pdf.score >= 0.3).all()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        pd.read_parquet(f"{data}/labels.parquet")
    )
    assert len(held_out_pdf) > 50
    assert auc(held_out_pdf.score, held_out_pdf.quality) > 0.98
    assert held_out_pdf.predicted.eq(held_out_pdf.quality).mean() > 0.97


def test_threshold_is_robust_to_edge_case_rows_and_labels(spark, texts):
    labels = [(doc_id, int(doc_id < 80)) for doc_id in range(100)]
    edge_case_labels = [(0, 1), (1, 0), (2, None), (None, 0), (777, 0)]
    rows = [*enumerate(texts), *edge_case_rows(1000)]
    scored_pdf = classify_quality(
        documents(spark, rows),
        create_small_table(spark, labels + edge_case_labels, LABEL_SCHEMA),
    ).toPandas()
    assert len(scored_pdf) == len(rows) and scored_pdf.score.between(0, 1).all()
    by_id = scored_pdf.drop_duplicates().set_index("doc_id")
    assert by_id.passes[range(100)].tolist() == [doc_id < 80 for doc_id in range(100)]
    assert by_id.score[1000] == by_id.score[1001]


def test_rejects_requested_fraction_of_lowest_scoring_documents(spark, texts):
    labels_df = create_small_table(
        spark, [(doc_id, int(doc_id < 80)) for doc_id in range(0, 100, 3)], LABEL_SCHEMA
    )
    scored_pdf = classify_quality(
        documents(spark, list(enumerate(texts))), labels_df, 0.35, pass_mark=0.3
    ).toPandas()
    sorted_pdf = scored_pdf.sort_values("strength")
    assert sorted_pdf.passes.tolist() == [False] * 35 + [True] * 65
    assert sorted_pdf.score.iloc[35] == 0.3
    assert set(sorted_pdf.doc_id[:20]) == set(range(80, 100))


def test_all_documents_pass_without_negative_labels(spark, texts):
    scored_df = classify_quality(
        documents(spark, list(enumerate(texts))),
        create_small_table(spark, [(0, 1)], LABEL_SCHEMA),
    )
    assert scored_df.where("passes").count() == 100


def test_fitted_weights_minimise_pairwise_logistic_loss(spark, texts):
    pairs = [(winner, (7 * winner + 3) % 100) for winner in range(100)]
    features_df = text_features(documents(spark, list(enumerate(texts))))
    weights = fit_preferences(
        features_df, create_small_table(spark, pairs, "winner bigint, loser bigint")
    )
    features = np.array([extract_text_statistics(text.encode()) for text in texts])
    feature_diffs = np.array(
        [features[winner] - features[loser] for winner, loser in pairs], float
    )

    def compute_loss(coefs: np.ndarray) -> float:
        return np.log1p(np.exp(-feature_diffs @ coefs)).mean() + 5e-4 * coefs @ coefs

    perturbations = 1e-2 * np.vstack([np.eye(len(weights)), -np.eye(len(weights))])
    assert compute_loss(weights) < min(
        compute_loss(weights + delta) for delta in perturbations
    )
