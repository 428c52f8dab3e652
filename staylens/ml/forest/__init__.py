"""Random forests."""

from staylens.ml.forest.classifier import ForestClassifier
from staylens.ml.forest.model import ForestModel

__all__ = ["ForestClassifier", "ForestModel"]
