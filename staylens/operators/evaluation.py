"""Binary classification metrics for churn scores.

Every function takes a DataFrame, not a model, and evaluates each ``by`` group independently. Rows with a
missing score or label are dropped; a null in ``by`` forms its own group. The ``leavers`` and ``stayers``
columns count positives (churned) and negatives (retained).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, count_if, desc, explode, expr, lit, struct

from staylens.functions.probability import DECISION_THRESHOLD, two_sided_p_value
from staylens.functions.sql import double, quoted
from staylens.operators.columns import drop_missing
from staylens.operators.joins import GroupSummary
from staylens.operators.ranking import running_totals
from staylens.storage import materialise

DECILES = 10

# Count positive-negative pairs where the positive scores higher; ties count as half. Uses doubles to avoid overflow.
_CONCORDANT_PAIRS_SQL = "sum(leavers * (total_stayers - running_stayers + stayers / 2))"


def _decile_expr(rows_above: str, total: str) -> str:
    """Build the SQL for the decile of a score exceeded by ``rows_above`` of ``total`` rows.

    Integer arithmetic avoids rounding errors at decile boundaries.
    """
    return f"int(greatest(1, {DECILES} - {DECILES} * ({total} - ({rows_above}) - 1) div nullif({total} - 1, 0)))"


class RankedScores:
    """Class counts at and above each distinct score, used to compute all exact rank-based metrics."""

    def __init__(self, rows: DataFrame, score: str, label: str, by: Sequence[str] = ()):
        agg_exprs = {
            "leavers": f"count_if({quoted(label)})",
            "stayers": f"count_if(NOT {quoted(label)})",
            "points": "1L",
        }
        self.by = [quoted(name) for name in by]
        scored_df = drop_missing(rows, [label]).withColumn(
            "threshold", col(score).cast("double")
        )
        self.steps = running_totals(
            scored_df, "threshold", agg_exprs, by, descending=True
        )

    def materialised(self) -> "RankedScores":
        """Materialise the ranking so that multiple metrics can reuse it."""
        self.steps = materialise(self.steps)
        return self

    def roc_curve(self) -> DataFrame:
        """Return the false and true positive rates at each threshold, plus a starting point at (0, 0)."""
        point_expr = "struct(running_points AS point_no, threshold, running_stayers AS fp, running_leavers AS tp)"
        origin_expr = (
            "struct(0L AS point_no, double(NULL) AS threshold, 0L AS fp, 0L AS tp)"
        )
        points_expr = f"inline(IF(running_points = 1, array({origin_expr}, {point_expr}), array({point_expr})))"
        return self.steps.selectExpr(
            *self.by, "total_stayers", "total_leavers", points_expr
        ).selectExpr(
            *self.by,
            "point_no",
            "threshold",
            "try_divide(fp, total_stayers) AS fpr",
            "try_divide(tp, total_leavers) AS tpr",
        )

    def summary(self, threshold: float = DECISION_THRESHOLD) -> DataFrame:
        """Return row counts, AUC, average precision, confusion counts, precision, recall and F1 for each group."""
        predicted_positive = f"threshold > {double(threshold)}"
        agg_exprs = [
            "sum(leavers + stayers) AS scored",
            f"try_divide({_CONCORDANT_PAIRS_SQL}, double(sum(leavers)) * sum(stayers)) AS auc",
            "try_divide(sum(leavers * (running_leavers / (running_leavers + running_stayers))), sum(leavers))"
            " AS average_precision",
            f"sum(IF({predicted_positive}, leavers, 0)) AS tp",
            f"sum(IF({predicted_positive}, stayers, 0)) AS fp",
            f"sum(IF({predicted_positive}, 0, leavers)) AS fn",
            f"sum(IF({predicted_positive}, 0, stayers)) AS tn",
        ]
        return (
            self.steps.groupBy(*self.by)
            .agg(*map(expr, agg_exprs))
            .selectExpr(
                "*",
                "tp + fn AS leavers",
                "try_divide(tp, tp + fp) AS precision_score",
                "try_divide(tp, tp + fn) AS recall_score",
                "try_divide(2 * tp, 2 * tp + fp + fn) AS f1_score",
            )
        )

    def auc(self) -> DataFrame:
        return self.summary().select(*self.by, "scored", "leavers", "auc")

    def gain_and_lift(self) -> DataFrame:
        """Return the cumulative gain and lift for each risk decile.

        Tied scores share a decile, so deciles may differ in size. Empty deciles are omitted.
        """
        rows_above = "running_leavers + running_stayers - leavers - stayers"
        return (
            self.steps.withColumn(
                "decile",
                expr(_decile_expr(rows_above, "total_leavers + total_stayers")),
            )
            .groupBy(*self.by, "decile")
            .agg(
                expr("sum(leavers + stayers) AS customers"),
                expr("sum(leavers) AS leavers"),
                expr("try_divide(max(running_leavers), max(total_leavers)) AS gain"),
            )
            .withColumn("lift", expr(f"gain * {DECILES} / decile"))
        )

    def mann_whitney(self) -> DataFrame:
        """Run a two-sided Mann-Whitney U test using the normal approximation with tie and continuity corrections."""
        agg_exprs = [
            "coalesce(sum(leavers), 0) AS a",
            "coalesce(sum(stayers), 0) AS b",
            f"coalesce({_CONCORDANT_PAIRS_SQL}, 0D) AS u",
            "sum(pow(leavers + stayers, 3) - (leavers + stayers)) AS ties",
            "count(*) AS distinct_values",
        ]
        return (
            self.steps.groupBy(*self.by)
            .agg(*map(expr, agg_exprs))
            .selectExpr(
                "*",
                "double(a + b) AS n",
                "double(a) * b AS pairs",
                "sqrt(pairs / 12 * (n + 1 - try_divide(ties, n * (n - 1)))) AS deviation",
                "IF(distinct_values > 1, try_divide(abs(u - pairs / 2) - 0.5D, deviation), NULL) AS z",
            )
            .selectExpr(*self.by, "a AS leavers", "b AS stayers", "u", "z")
            .withColumn("p_value", two_sided_p_value(col("z")))
        )


def with_decile(rows: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the scored rows with a risk ``decile`` (1 for the highest scores). Tied scores share a decile.

    Only each decile's minimum score is joined back, which avoids shuffling the input rows.
    """
    rows = drop_missing(rows, [score])
    ranked_df = running_totals(rows, score, {"n": "count(*)"}, by, descending=True)
    min_scores_sql = ", ".join(
        f"min(IF(decile = {d}, {quoted(score)}, NULL))" for d in range(1, DECILES + 1)
    )
    cutoffs_df = (
        ranked_df.withColumn("decile", expr(_decile_expr("running_n - n", "total_n")))
        .groupBy(_group(by))
        .agg(expr(f"array({min_scores_sql}) AS _cutoffs"))
    )
    joined_df = GroupSummary(cutoffs_df).attach(
        rows.select("*", _group(by)), ["_group"]
    )
    return joined_df.selectExpr(
        *map(quoted, rows.columns), f"{_decile_from_cutoffs_expr(score)} AS decile"
    )


def confusion_counts(
    score: str, label: str, threshold: float = DECISION_THRESHOLD
) -> list[Column]:
    """Build the ``tp``, ``fp``, ``fn`` and ``tn`` aggregate expressions for batch or streaming queries."""
    predicted_positive = f"({quoted(score)} > {double(threshold)})"
    is_positive = quoted(label)
    return [
        expr(f"count_if({predicted_positive} AND {is_positive}) AS tp"),
        expr(f"count_if({predicted_positive} AND NOT {is_positive}) AS fp"),
        expr(f"count_if(NOT {predicted_positive} AND {is_positive}) AS fn"),
        expr(f"count_if(NOT {predicted_positive} AND NOT {is_positive}) AS tn"),
    ]


def confusion_matrices(
    rows: DataFrame,
    score: str,
    label: str,
    thresholds: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the confusion counts at each ``threshold``.

    Rows are pre-aggregated by the number of thresholds they exceed, so each is counted only once.
    """
    threshold_literals = [double(threshold) for threshold in sorted(set(thresholds))]
    exceeded_expr = " + ".join(
        f"int({quoted(score)} > {literal})" for literal in threshold_literals
    )
    return (
        drop_missing(rows, [score, label])
        .groupBy(*by, expr(f"{exceeded_expr} AS exceeded"))
        .agg(
            expr(f"count_if({quoted(label)}) AS leavers"),
            expr(f"count_if(NOT {quoted(label)}) AS stayers"),
        )
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(threshold_literals)})) AS (place, threshold)",
        )
        .groupBy(*by, "threshold")
        .agg(
            expr("sum(IF(exceeded > place, leavers, 0)) AS tp"),
            expr("sum(IF(exceeded > place, stayers, 0)) AS fp"),
            expr("sum(IF(exceeded > place, 0, leavers)) AS fn"),
            expr("sum(IF(exceeded > place, 0, stayers)) AS tn"),
        )
    )


def approx_auc(
    rows: DataFrame,
    score: str,
    label: str,
    by: Sequence[str] = (),
    error: float = 0.001,
) -> DataFrame:
    """Compute an ``auc_estimate`` accurate to within ``error`` in a single scan, without ranking the rows.

    Each class is approximated by evenly spaced quantiles from a sketch. Its CDF error is at most ``error / 4``
    from the spacing plus ``error / 10`` from the sketch. The AUC error is bounded by the sum over both classes.
    """
    num_quantiles = round(2 / error)
    probs_sql = (
        "array("
        + ", ".join(
            double((index + 0.5) / num_quantiles) for index in range(num_quantiles)
        )
        + ")"
    )
    sketch_expr = (
        f"percentile_approx(double({quoted(score)}), {probs_sql}, {round(10 / error)})"
    )
    is_positive = quoted(label)
    quantiles_df = (
        drop_missing(rows, [score, label])
        .groupBy(*by, label)
        .agg(count("*").alias("size"), expr(f"{sketch_expr} AS points"))
        .select(*by, label, "size", explode("points").alias("point"))
    )
    negative_count = expr(f"count_if(NOT {is_positive})")
    at_or_below = negative_count.over(Window.partitionBy(*by).orderBy("point"))
    at_or_above = negative_count.over(Window.partitionBy(*by).orderBy(desc("point")))
    return (
        quantiles_df.withColumn(
            "beaten", (at_or_below + num_quantiles - at_or_above) / (2 * num_quantiles)
        )
        .groupBy(*by)
        .agg(
            expr(f"max(IF({is_positive}, size, 0)) AS leavers"),
            expr(f"max(IF({is_positive}, 0, size)) AS stayers"),
            expr(
                f"IF(bool_and({is_positive}), NULL, avg(IF({is_positive}, beaten, NULL))) AS auc_estimate"
            ),
        )
    )


def approx_gain(
    rows: DataFrame,
    score: str,
    label: str,
    by: Sequence[str] = (),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Return approximate decile cutoffs with the exact cumulative row count (``reached``) and ``gain`` at each."""
    rows = drop_missing(rows, [score, label]).select(_group(by), score, label)
    probs_sql = ", ".join(double(1 - decile / DECILES) for decile in range(1, DECILES))
    sketch_expr = f"percentile_approx({quoted(score)}, array({probs_sql}), {round(1 / rank_error)})"
    cutoffs = GroupSummary(
        rows.groupBy("_group").agg(
            expr(f"array_append({sketch_expr}, min({quoted(score)})) AS _cutoffs")
        )
    )
    decile_counts_df = (
        cutoffs.attach(rows, ["_group"])
        .groupBy("_group", expr(f"{_decile_from_cutoffs_expr(score)} AS band"))
        .agg(count("*").alias("n"), count_if(label).alias("leavers"))
    )
    return (
        cutoffs.attach(decile_counts_df, ["_group"])
        .selectExpr("*", f"explode(sequence(1, {DECILES})) AS decile")
        .groupBy(*(col("_group")[name].alias(name) for name in by), "decile")
        .agg(
            expr("sum(n) AS scored"),
            expr("min(_cutoffs[decile - 1]) AS cutoff"),
            expr("sum(IF(band <= decile, n, 0)) AS reached"),
            expr(
                "try_divide(sum(IF(band <= decile, leavers, 0)), sum(leavers)) AS gain"
            ),
        )
    )


def _group(by: Sequence[str]) -> Column:
    """Pack the grouping columns into a null-safe struct join key, which is constant if ``by`` is empty."""
    return struct(*by or [lit(0)]).alias("_group")


def _decile_from_cutoffs_expr(score: str) -> str:
    cases = " ".join(
        f"WHEN {quoted(score)} >= _cutoffs[{index}] THEN {index + 1}"
        for index in range(DECILES)
    )
    return f"CASE {cases} END"
