"""Column expressions for probabilities and threshold-based predictions."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, exp, isnan, lit, reflect, when

DECISION_THRESHOLD = 0.5


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))


def predict_churn(
    probability_col: str, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Predict churn above ``threshold``. Return null for null or NaN, since Spark orders NaN above every number."""
    return when(~isnan(probability_col), col(probability_col) > threshold)


def two_sided_p_value(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability of ``z``, capped at 1.

    Spark SQL has no error function, so this calls the one in Commons Math, which ships with Spark.
    """
    p_value = reflect(
        lit("org.apache.commons.math3.special.Erf"), lit("erfc"), z / math.sqrt(2)
    )
    return when(z <= 0, 1.0).when(z > 0, p_value.cast("double"))
