"""Decision tree traversal shared by forests and boosted trees."""

import numpy as np

# One array per field, indexed by node. Node 0 is the root. ``left`` is 0 for a leaf, and the right child
# is at ``left + 1``. A row goes left when its ``feature`` is at or below the ``threshold``.
Tree = dict[str, np.ndarray]


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at indices known to be valid. NumPy is faster when it need not raise on out-of-bounds ones."""
    return values.take(indices, mode="wrap")


def traverse_tree(
    tree: Tree, rows: np.ndarray, start: np.ndarray | int = 0
) -> np.ndarray:
    """Return the leaf that each matrix row reaches from ``start``.

    ``start`` may be a single node, one node per row, or a column vector of nodes.
    """
    feature = tree["feature"]
    threshold = tree["threshold"]
    left = tree["left"]
    values = rows.ravel()
    is_internal = left > 0
    nodes = np.zeros(len(rows), np.intp) + start
    flat_nodes = nodes.ravel()
    offsets = np.broadcast_to(np.arange(len(rows)) * rows.shape[1], nodes.shape).ravel()
    active = is_internal.take(flat_nodes).nonzero()[0]
    while active.size:
        node = flat_nodes.take(active)
        goes_right = values.take(
            offsets.take(active) + feature.take(node)
        ) > threshold.take(node)
        flat_nodes[active] = node = np.add(left.take(node), goes_right, dtype=np.intp)
        active = active.compress(is_internal.take(node))
    return nodes
