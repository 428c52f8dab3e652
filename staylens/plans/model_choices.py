"""Default hyperparameters and search grids for the five classifiers in the churn stacking ensemble."""

from collections.abc import Mapping

from staylens.ml.base import Classifier
from staylens.ml.boosting import BoostedTreesClassifier, LeafwiseTreesClassifier
from staylens.ml.forest import ForestClassifier
from staylens.ml.logistic import LogisticClassifier
from staylens.ml.neighbours import NeighboursClassifier
from staylens.ml.tuning import parameter_grid

# Regularised and distance-based models need scaled features. Tree models do not, and are tuned on raw features.
MODELS_REQUIRING_SCALING = ("logistic", "neighbours")

PARAM_GRIDS = {
    "logistic": parameter_grid(c=[1.0, 10.0], l1_ratio=[0.0, 0.2, 0.4, 0.6, 0.8, 1.0]),
    "neighbours": parameter_grid(
        neighbours=range(10, 100, 5), weights=["uniform", "distance"]
    ),
    "forest": parameter_grid(trees=[80, 90, 100, 110], min_split=[6, 7, 8, 9]),
    "boosted": parameter_grid(
        level_columns=[0.9, 1.0],
        tree_columns=[0.9, 1.0],
        learning_rate=[0.1, 0.3],
        max_depth=[3, 4, 5, 6],
        min_child_weight=[1, 2, 3],
        rounds=[10, 15, 20],
        weighted=[False, True],
        row_share=[0.9, 1.0],
    ),
    "leafwise": parameter_grid(
        learning_rate=[0.1, 0.3],
        min_leaf_rows=[15, 20, 25],
        rounds=[15, 20, 25, 30, 35, 40, 45],
        leaves=[5, 8, 10, 15, 20, 25],
        row_share=[0.9, 1.0],
    ),
}

# The two hyperparameters used to summarise each model's grid search results.
BAND_SETTINGS = {
    "logistic": ("l1_ratio", "c"),
    "neighbours": ("neighbours", "weights"),
    "forest": ("trees", "min_split"),
    "boosted": ("rounds", "max_depth"),
    "leafwise": ("rounds", "leaves"),
}


def build_classifiers(
    overrides: Mapping[str, Mapping] | None = None,
) -> dict[str, Classifier]:
    """Return the classifiers by name, applying hyperparameter ``overrides`` such as ``{"forest": {"trees": 80}}``."""
    defaults = {
        "logistic": LogisticClassifier(c=1.0, l1_ratio=0.4),
        "neighbours": NeighboursClassifier(neighbours=60, weights="uniform"),
        "forest": ForestClassifier(trees=100, min_split=9),
        "boosted": BoostedTreesClassifier(
            rounds=20,
            learning_rate=0.3,
            max_depth=3,
            row_share=0.9,
            tree_columns=0.9,
            weighted=True,
        ),
        "leafwise": LeafwiseTreesClassifier(
            rounds=30, learning_rate=0.1, leaves=8, min_leaf_rows=20
        ),
    }
    return defaults | {
        name: defaults[name].using(**params)
        for name, params in (overrides or {}).items()
    }
