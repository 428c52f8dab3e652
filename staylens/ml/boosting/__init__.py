"""Gradient-boosted trees."""

from staylens.ml.boosting.classifier import (
    BoostedTreesClassifier,
    BoostedTreesModel,
    LeafwiseTreesClassifier,
)

__all__ = ["BoostedTreesClassifier", "BoostedTreesModel", "LeafwiseTreesClassifier"]
