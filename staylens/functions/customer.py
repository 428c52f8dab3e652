"""Row-level features derived from customer columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, try_divide

from staylens.functions.sql import all_not_null, double, quoted
from staylens.schema import ADDON_COLUMNS, ATTRIBUTES

# Both distributions dip at 40, which separates budget from premium plans and new from long-tenure customers.
PREMIUM_THRESHOLDS = {"monthly_charges": 40, "tenure": 40}


def count_true_flags(columns: Iterable[str]) -> Column:
    """Count the boolean columns that are true, treating null as false."""
    return expr(" + ".join(f"IF({quoted(name)}, 1, 0)" for name in columns) or "0")


def exceeds_all_thresholds(thresholds: dict[str, float]) -> Column:
    """Return true if every column is strictly above its threshold; false if any is null."""
    condition = " AND ".join(
        f"{quoted(name)} > {double(threshold)}"
        for name, threshold in thresholds.items()
    )
    return expr(f"coalesce({condition}, false)")


def addon_count() -> Column:
    return count_true_flags(ADDON_COLUMNS)


def is_premium() -> Column:
    return exceeds_all_thresholds(PREMIUM_THRESHOLDS)


def is_complete() -> Column:
    return expr(all_not_null(ATTRIBUTES))


def lifetime_average(
    total_col: str = "total_charges", periods_col: str = "tenure"
) -> Column:
    """Return the mean charge per period to date, or null if no period has been completed."""
    return try_divide(total_col, periods_col)


def charge_drift(
    current_col: str = "monthly_charges",
    total_col: str = "total_charges",
    periods_col: str = "tenure",
) -> Column:
    """Return the current charge minus the lifetime average."""
    return col(current_col) - lifetime_average(total_col, periods_col)
