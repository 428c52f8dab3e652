"""Document quality scoring with a Bradley-Terry ranking model.

A document's strength is a weighted sum of features of its full text, and the probability that one document is
preferred to another is the logistic function of the difference in their strengths. The weights are learned from
preference pairs. The model ranks documents but has no absolute zero point, so the filter threshold is a quantile of
the strengths across the corpus.
"""

import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    col,
    exp,
    explode,
    expr,
    percentile_approx,
    row_number,
    xxhash64,
    zip_with,
)

from staylens.functions.sql import double
from staylens.operators.ranking import running_totals
from staylens.storage import stage, temporary_tables

# Byte classes whose relative frequencies are used as features. Each punctuation mark also gets its own class.
_BYTE_CLASSES = (
    string.ascii_uppercase.encode(),
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    bytes([*range(9), *range(14, 32), 127]),
    b"!#$%&*<>[\\]^_`{|}~",
    *(char.encode() for char in string.punctuation),
)
_CLASS_MEMBERS = np.array(
    [np.isin(np.arange(256), list(members)) for members in _BYTE_CLASSES], float
)
_SHORT_WORD_BYTES = 3
_RIDGE = 1e-3
_NEWTON_STEPS = 100
_TOLERANCE = 1e-10


def classify_quality(
    documents: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    pass_mark: float = 0.5,
    labels_per_class: int = 10_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength``, ``score`` (0 to 1) and ``passes`` flag.

    ``labels`` assigns a ``quality`` of 1 (good) or 0 (bad) to some documents by ``doc_id``. The model is fitted on at
    most ``labels_per_class`` of each. The lowest-scoring ``reject_fraction`` of all documents fail; by default this is
    the quantile with the fewest misclassified labels. Ties at the threshold pass, with a score of ``pass_mark``.

    Null text is scored as empty, and identical texts get identical scores. Null labels, labels for missing documents
    and conflicting labels are ignored. If either class has no examples, every document passes.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    valid_labels = valid_labels.filter(col("quality").isin(0, 1))
    with temporary_tables(documents.sparkSession) as materialise:
        features = materialise(text_features(documents))
        pairs = materialise(
            preference_pairs(
                valid_labels.join(features, "doc_id", "left_semi"), labels_per_class
            )
        )
        weights = fit_preferences(features, pairs)
        scored = stage(features.select("doc_id", strength(weights).alias("strength")))
        thresholds = materialise(
            _build_threshold_table(scored.join(valid_labels, "doc_id", "left"))
        )
        cutoff = _quantile(
            thresholds,
            (
                _best_reject_share(thresholds)
                if reject_fraction is None
                else reject_fraction
            ),
        )
    score = pass_mark / (pass_mark + (1 - pass_mark) * exp(cutoff - col("strength")))
    return scored.withColumn("score", score).withColumn(
        "passes", col("score") >= pass_mark
    )


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, reject_fraction: float | None = None
) -> DataFrame:
    """Return the documents that pass ``classify_quality``, plus any rows with a null id."""
    rejected = classify_quality(documents, labels, reject_fraction).filter("NOT passes")
    return documents.join(stage(rejected.select("doc_id")), "doc_id", "left_anti")


def text_features(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``features`` vector of its text."""

    @arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text_statistics(text.as_py() or b"") for text in texts],
            pa.list_(pa.float32()),
        )

    return documents.select(
        "doc_id", extract_features(col("text").cast("binary")).alias("features")
    )


def extract_text_statistics(text: bytes) -> np.ndarray:
    """Compute features that distinguish prose from spam, lists and boilerplate in any space-delimited language."""
    byte_ratios = (
        _CLASS_MEMBERS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1)
    )
    word_counts = Counter(text.lower().split())
    counts = np.fromiter(word_counts.values(), np.int64)
    lengths = np.fromiter(map(len, word_counts), np.int64)
    lines = text.splitlines()
    # Ratios are noisy for very short texts, so pseudocounts smooth them towards values typical of prose.
    smoothed_total = counts.sum() + 6
    word_statistics = [
        math.log(smoothed_total),
        smoothed_total**-0.5,
        math.log((lengths @ counts + 30) / smoothed_total),
        math.sqrt((counts[lengths <= _SHORT_WORD_BYTES].sum() + 2) / smoothed_total),
        counts.max(initial=1) / smoothed_total,
        (len(word_counts) + 6) / smoothed_total,
        ((counts == 1).sum() + 6) / smoothed_total,
        1 - len(set(lines)) / len(lines) if lines else 0.0,
    ]
    return np.concatenate([np.sqrt(byte_ratios), word_statistics], dtype=np.float32)


def preference_pairs(
    labels: DataFrame, labels_per_class: int, pairs_per_doc: int = 5
) -> DataFrame:
    """Pair good (``winner``) and bad (``loser``) documents, up to ``pairs_per_doc`` per majority-class document."""
    hash_order = [xxhash64("doc_id"), col("doc_id")]

    def sample_class(quality: int, id_col: str) -> DataFrame:
        sample = (
            labels.filter(col("quality") == quality)
            .orderBy(*hash_order)
            .limit(labels_per_class)
        )
        return stage(
            sample.select(
                "doc_id", row_number().over(Window.orderBy(*hash_order))
            ).toDF(id_col, "seat")
        )

    sized_samples = [
        (df.count(), df) for df in (sample_class(1, "winner"), sample_class(0, "loser"))
    ]
    (minority_count, minority), (_, majority) = sorted(
        sized_samples, key=lambda entry: entry[0]
    )
    join_keys = array(
        *(
            (col("seat") + offset) % max(minority_count, 1) + 1
            for offset in range(pairs_per_doc)
        )
    )
    return (
        majority.withColumn("seat", explode(array_distinct(join_keys)))
        .join(minority, "seat")
        .select("winner", "loser")
    )


def fit_preferences(
    features: DataFrame, pairs: DataFrame, max_pairs: int = 50_000
) -> np.ndarray:
    """Fit the Bradley-Terry weights to (``winner``, ``loser``) preference pairs.

    ``features`` is the output of ``text_features``. Training uses at most ``max_pairs`` pairs, sampled by hash.
    """
    hash_order = [xxhash64("winner", "loser"), col("winner"), col("loser")]
    diff_table = (
        pairs.join(features.toDF("winner", "won"), "winner")
        .join(features.toDF("loser", "lost"), "loser")
        .select(
            "winner", "loser", zip_with("won", "lost", lambda x, y: x - y).alias("lead")
        )
        .orderBy(*hash_order)
        .limit(max_pairs)
        .toArrow()
    )
    feature_diffs = (
        diff_table["lead"].combine_chunks().flatten().to_numpy().astype(float)
    )
    return _minimise_logistic_loss(
        feature_diffs.reshape(-1, len(extract_text_statistics(b"")))
    )


def strength(weights: np.ndarray) -> Column:
    """Return the Bradley-Terry strength expression for a row of ``text_features``."""
    return expr(
        " + ".join(
            f"features[{idx}] * {double(weight)}" for idx, weight in enumerate(weights)
        )
    )


def _minimise_logistic_loss(diffs: np.ndarray) -> np.ndarray:
    """Minimise the mean of ``log(1 + exp(-diffs @ weights))`` plus a ridge penalty using Newton's method."""
    weights = np.zeros(diffs.shape[1])
    if not len(diffs):
        return weights

    def compute_loss(trial_weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -diffs @ trial_weights).mean()
            + _RIDGE / 2 * trial_weights @ trial_weights
        )

    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, diffs @ weights))
        gradient = _RIDGE * weights - error_prob @ diffs / len(diffs)
        hessian = (diffs.T * (error_prob * (1 - error_prob))) @ diffs / len(
            diffs
        ) + _RIDGE * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < _TOLERANCE:
            return weights
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    raise ArithmeticError("The preference weights did not converge.")


def _build_threshold_table(scored: DataFrame) -> DataFrame:
    """Compute the rejected ``share`` and the label ``errors`` for a threshold just below each distinct strength."""
    counts = {
        "documents": "count(*)",
        "good": "count_if(quality = 1)",
        "bad": "count_if(quality = 0)",
    }
    return running_totals(scored, "strength", counts).selectExpr(
        "strength",
        "(running_documents - documents) / total_documents AS share",
        "(running_good - good) + (total_bad - running_bad + bad) AS errors",
    )


def _best_reject_share(thresholds: DataFrame) -> float:
    """Return the median rejected fraction among the thresholds with the fewest errors."""
    min_errors = thresholds.agg(F.min("errors")).first()[0]
    return (
        thresholds.filter(col("errors") == min_errors)
        .agg(percentile_approx("share", 0.5))
        .first()[0]
        or 0.0
    )


def _quantile(thresholds: DataFrame, fraction: float) -> float:
    """Return the highest strength with at most ``fraction`` of all documents below it."""
    return (
        thresholds.filter(col("share") <= fraction).agg(F.max("strength")).first()[0]
        or 0.0
    )
