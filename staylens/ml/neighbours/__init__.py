"""Nearest-neighbour joins and classification."""

from staylens.ml.neighbours.classifier import NeighboursClassifier, NeighboursModel
from staylens.ml.neighbours.index import APPROXIMATE_REACH, knn_join

__all__ = ["APPROXIMATE_REACH", "NeighboursClassifier", "NeighboursModel", "knn_join"]
