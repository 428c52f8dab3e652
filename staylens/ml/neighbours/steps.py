"""Per-task steps of the k-nearest-neighbour join: route rows to child cells, or search within one cell."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staylens.functions.vectors import to_matrix, to_vectors
from staylens.ml.blocks import run_starts
from staylens.ml.neighbours.boxes import (
    squared_distances_to_box,
    find_boxes_within_radii,
    assign_partitions,
    parted,
)
from staylens.ml.neighbours.points import unpack_points

_DECIMALS = 6
_ROUNDING_TOLERANCE = 2 * 10.0**-_DECIMALS
# Error bound for squared distances computed by matrix product, relative to the squared norms involved.
_DOT_PRODUCT_TOLERANCE = 1e-12
_CHUNK_ROWS = 256
_QUERIES_AT_ONCE = 8_192
_MAX_PAIRS_PER_BATCH = 1_500_000
_LEAF_ROWS = 384
# A distance below this limit (in units of the last decimal) can be packed with its query index into one sort key.
_MAX_DISTANCE_STEPS = 2**48
# Search the closer leaves first to shrink the radius before checking the rest.
_RADIUS_FRACTIONS = (0.65, 1.0)

# Parallel arrays of query index, member index and distance.
NeighbourPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def assign(members: pa.Table, children: pa.Table) -> pa.Table:
    """Assign each member to the child cell that contains it."""
    return _with_columns(
        members,
        cell=children["child"].take(
            _assign_child_cells(unpack_points(members["point"]), children)
        ),
    )


def enclose(boxes: pa.Table) -> pa.Table:
    """Aggregate boxes by ``child`` into a total ``size`` and a bounding box with corners ``low`` and ``high``."""
    boxes = boxes.sort_by("child")
    starts = run_starts(
        boxes["child"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    return pa.table(
        {
            "child": boxes["child"].take(starts),
            "size": np.add.reduceat(boxes["size"].to_numpy(), starts),
            "low": to_vectors(np.minimum.reduceat(to_matrix(boxes["low"]), starts)),
            "high": to_vectors(np.maximum.reduceat(to_matrix(boxes["high"]), starts)),
        }
    )


def go_home(queries: pa.Table, children: pa.Table, k: int) -> pa.Table:
    """Route each query to the nearest child cell large enough to have k members outside any one fold."""
    points = unpack_points(queries["point"])
    sizes = children["size"].to_numpy()
    home_cells = _assign_child_cells(points, children)
    eligible = np.flatnonzero(sizes >= min(2 * k, sizes.max()))
    if (needs_reroute := ~np.isin(home_cells, eligible)).any():
        boxes = zip(
            to_matrix(children["low"])[eligible], to_matrix(children["high"])[eligible]
        )
        home_cells[needs_reroute] = eligible[
            np.argmin(
                [
                    squared_distances_to_box(points[needs_reroute], *box)
                    for box in boxes
                ],
                axis=0,
            )
        ]
    return _with_columns(queries, cell=children["child"].take(home_cells))


def go_within_scope(queries: pa.Table, children: pa.Table) -> pa.Table:
    """Replicate each query to every child cell whose bounding box is within the query's ``scope`` radius."""
    paths = [child.rpartition("/")[2] for child in children["child"].to_pylist()]
    boxes = paths, to_matrix(children["low"]), to_matrix(children["high"])
    rows_by_child = dict(
        find_boxes_within_radii(
            unpack_points(queries["point"]), queries["scope"].to_numpy(), *boxes
        )
    )
    if not rows_by_child:
        return queries.slice(0, 0)
    child = np.repeat(list(rows_by_child), list(map(len, rows_by_child.values())))
    return _with_columns(
        queries.take(np.concatenate(list(rows_by_child.values()))),
        cell=children["child"].take(child),
    )


def measure(queries: pa.Table, members: pa.Table, k: int, reach: float) -> pa.Table:
    """Add search radii to each query: ``radius`` covers k members and ``scope`` the fraction ``reach`` of those."""
    cell_index = _CellIndex(members, k)
    ranks = k, min(max(math.ceil(reach * k), 1), k)
    radius, scope = np.empty((2, len(queries)))
    for rows, points, folds in cell_index.in_lots(queries):
        sq_dists = cell_index.least_squares(points, folds)
        radius[rows], scope[rows] = (_kth_radius(sq_dists, rank) for rank in ranks)
    return _with_columns(queries, radius=radius, scope=scope)


def find_away(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Find up to k nearest members within each query's radius, keyed by the query's ``home`` cell.

    Queries with no match in this cell are omitted.
    """
    cell_index = _CellIndex(members, k)
    radii = queries["radius"].to_numpy()
    results = []
    home_cells, ids = (queries[name].combine_chunks() for name in ("home", "id"))
    empty_pairs = (np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))
    for rows, points, folds in cell_index.in_lots(queries):
        matched, neighbours = _build_neighbour_lists(
            cell_index.pairs_within(points, folds, radii[rows]),
            empty_pairs,
            cell_index.members,
            k,
        )
        results.append(
            pa.table(
                {
                    "cell": home_cells.take(rows[matched]),
                    "id": ids.take(rows[matched]),
                    "neighbours": neighbours,
                }
            )
        )
    return pa.concat_tables(results)


def find_at_home(
    visitors: pa.Table,
    members: pa.Table,
    k: int,
    score: Callable[[pa.Array], pa.Array] | None = None,
) -> pa.Table:
    """Find each query's k nearest among this cell's members and the ``neighbours`` other cells found for its id.

    If ``score`` is given, apply it to the neighbour lists and return the ``scores`` instead.
    """
    cell_index, results = _CellIndex(members, k), []
    ids = visitors["id"].combine_chunks().dictionary_encode(null_encoding="encode")
    id_codes = ids.indices.to_numpy()
    is_query = visitors["point"].is_valid().to_numpy()
    queries = (
        visitors.select(["point", "fold", "radius"]).filter(is_query).combine_chunks()
    )
    query_codes = id_codes[is_query]
    radii = queries["radius"].to_numpy()
    for rows, points, folds in cell_index.in_lots(queries, query_codes):
        batch_codes, inverse = np.unique(query_codes[rows], return_inverse=True)
        is_remote = np.isin(id_codes, batch_codes) & ~is_query
        neighbours = visitors["neighbours"].filter(is_remote).combine_chunks()
        remote_members = pa.table(
            pa.RecordBatch.from_struct_array(neighbours.flatten())
        )
        candidates = pa.concat_tables(
            [cell_index.members, remote_members.select(["id", "label"])],
            promote_options="default",
        )
        remote_query_idx = batch_codes.searchsorted(id_codes[is_remote]).repeat(
            neighbours.value_lengths().to_numpy()
        )
        remote_pairs = (
            remote_query_idx,
            len(members) + np.arange(len(remote_members)),
            remote_members["distance"].to_numpy(),
        )
        local_pairs = (
            (inverse[query_idx], *rest)
            for query_idx, *rest in cell_index.pairs_within(points, folds, radii[rows])
        )
        matched, neighbours = _build_neighbour_lists(
            local_pairs, remote_pairs, candidates, k
        )
        output_cols = (
            {"scores": score(neighbours)} if score else {"neighbours": neighbours}
        )
        results.append(
            pa.table({"id": ids.dictionary.take(batch_codes[matched])} | output_cols)
        )
    return pa.concat_tables(results)


class _CellIndex:
    """Spatial index that partitions a cell's members into small leaves to limit comparisons per query."""

    def __init__(self, members: pa.Table, k: int):
        self.k = k
        self.members = members.select(["id", "label"]).combine_chunks()
        points = unpack_points(members["point"])
        folds = members["fold"].to_numpy()
        paths, self._rows, *self._borders = zip(
            *parted(points, len(points), max(_LEAF_ROWS, 6 * k))
        )
        # Allocate one large array: its memory returns to the OS when freed, whereas the worker retains small ones.
        self._points = np.split(
            points[np.concatenate(self._rows)],
            np.cumsum(list(map(len, self._rows)))[:-1],
        )
        self._folds = [folds[rows] for rows in self._rows]
        self._boxes = paths, *(
            np.array([bound_fn(leaf, axis=0) for leaf in self._points])
            for bound_fn in (np.min, np.max)
        )

    def in_lots(
        self, queries: pa.Table, id_codes: np.ndarray | None = None
    ) -> Iterator[tuple]:
        """Yield row indices, points and folds for batches of nearby queries, which search the same leaves.

        Queries with equal ``id_codes`` stay in the same batch.
        """
        points = queries["point"].combine_chunks()
        folds = queries["fold"].to_numpy()
        starts = np.arange(0, len(points), _QUERIES_AT_ONCE)
        chunks = (
            unpack_points(points.slice(start, _QUERIES_AT_ONCE)) for start in starts
        )
        leaf_ids = np.concatenate(
            [assign_partitions(chunk, *self._borders) for chunk in chunks]
        )
        first_rows = np.arange(len(points))
        if id_codes is not None:
            _, unique_idx, inverse = np.unique(
                id_codes, return_index=True, return_inverse=True
            )
            first_rows = unique_idx[inverse]
        keys = leaf_ids[first_rows] * len(points) + first_rows
        order = keys.argsort()
        for rows in np.split(
            order, np.unique(keys[order].searchsorted(keys[order[starts]]))[1:]
        ):
            yield rows, unpack_points(points.take(rows)), folds[rows]

    def least_squares(self, points: np.ndarray, folds: np.ndarray) -> np.ndarray:
        """Return unsorted upper bounds on the squared distances from each query to its k nearest members."""
        top_k = np.full((len(points), self.k), np.inf)
        radii = np.full(len(points), np.inf)
        is_visited = np.arange(len(self._rows))[:, None] == assign_partitions(
            points, *self._borders
        )

        def search_leaf(leaf: int, visitors: np.ndarray) -> None:
            for rows, sq_dists, error in self._chunked_squares(leaf, points, visitors):
                sq_dists += error[:, None]
                np.putmask(sq_dists, folds[rows, None] == self._folds[leaf], np.inf)
                merged = np.hstack([top_k[rows], sq_dists])
                merged.partition(self.k - 1, axis=1)
                top_k[rows] = merged[:, : self.k]
                radii[rows] = np.fmin(radii[rows], np.sqrt(merged[:, self.k - 1]))

        for leaf, in_leaf in enumerate(is_visited):
            search_leaf(leaf, np.flatnonzero(in_leaf))
        for fraction in _RADIUS_FRACTIONS:
            radii[:] = fraction * np.sqrt(top_k[:, -1])
            for leaf, query_rows in find_boxes_within_radii(
                points, radii, *self._boxes
            ):
                search_leaf(leaf, query_rows[~is_visited[leaf, query_rows]])
                is_visited[leaf, query_rows] = True
        return top_k

    def pairs_within(
        self, points: np.ndarray, folds: np.ndarray, radii: np.ndarray
    ) -> Iterator[NeighbourPairs]:
        """Yield candidate pairs that include each query's k nearest out-of-fold members within its radius."""
        radii = radii.copy()
        for leaf, query_rows in find_boxes_within_radii(points, radii, *self._boxes):
            for rows, sq_dists, error in self._chunked_squares(
                leaf, points, query_rows
            ):
                is_candidate = ~(sq_dists > (np.square(radii[rows]) + error)[:, None])
                is_candidate &= folds[rows, None] != self._folds[leaf]
                if (
                    to_prune := np.flatnonzero(
                        is_candidate.sum(axis=1, dtype=np.int32) > 2 * self.k
                    )
                ).size:
                    radius = _kth_radius(
                        np.where(
                            is_candidate[to_prune],
                            sq_dists[to_prune] + error[to_prune, None],
                            np.inf,
                        ),
                        self.k,
                    )
                    radii[rows[to_prune]] = np.minimum(radii[rows[to_prune]], radius)
                    is_candidate[to_prune] &= ~(
                        sq_dists[to_prune]
                        > (np.square(radius) + error[to_prune])[:, None]
                    )
                query_idx, member_idx = np.divmod(
                    np.flatnonzero(is_candidate), is_candidate.shape[1]
                )
                # Compute the few remaining distances directly so they never depend on the cell or batch.
                diffs = points.take(rows[query_idx], axis=0)
                diffs -= self._points[leaf].take(member_idx, axis=0)
                distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1)).round(
                    _DECIMALS
                )
                yield rows[query_idx], self._rows[leaf][member_idx], distances

    def _chunked_squares(
        self, leaf: int, points: np.ndarray, visitors: np.ndarray
    ) -> Iterator[tuple]:
        """Yield chunks of query indices with their squared distances to the leaf's members and error bounds."""
        if not visitors.size:
            return
        origin = self._points[leaf][0]
        member_points = self._points[leaf] - origin
        member_sq_norms = np.einsum("ij,ij->i", member_points, member_points)
        right = np.column_stack(
            [-2 * member_points, np.ones(len(member_points)), member_sq_norms]
        ).T
        for start in range(0, len(visitors), _CHUNK_ROWS):
            rows = visitors[start : start + _CHUNK_ROWS]
            query_points = points.take(rows, axis=0) - origin
            query_sq_norms = np.einsum("ij,ij->i", query_points, query_points)
            sq_dists = (
                np.column_stack([query_points, query_sq_norms, np.ones(len(rows))])
                @ right
            )
            yield rows, sq_dists, _DOT_PRODUCT_TOLERANCE * (
                query_sq_norms + member_sq_norms.max()
            )


def _build_neighbour_lists(
    local_pairs: Iterator[NeighbourPairs],
    remote_pairs: NeighbourPairs,
    candidates: pa.Table,
    k: int,
) -> tuple[np.ndarray, pa.Array]:
    """Return the indices of the queries in a batch that have neighbours, along with their neighbour lists.

    ``candidates`` holds the id and label of the cell's members, followed by those of the members in ``remote_pairs``.
    """
    pairs, buffered_count = [remote_pairs], 0
    for chunk in local_pairs:
        pairs.append(chunk)
        if (buffered_count := buffered_count + len(chunk[0])) > _MAX_PAIRS_PER_BATCH:
            pairs = [_top_k_pairs(pairs, candidates, k)]
            buffered_count = 0
    query_idx, member_idx, distances = _top_k_pairs(pairs, candidates, k)
    fields = [
        distances,
        *(column.combine_chunks().take(member_idx) for column in candidates.columns),
    ]
    neighbours = pa.StructArray.from_arrays(fields, ["distance", "id", "label"])
    starts = run_starts(query_idx)
    return query_idx[starts], pa.ListArray.from_arrays(
        np.append(starts, len(query_idx)).astype(np.int32), neighbours
    )


def _top_k_pairs(
    pairs: list[NeighbourPairs], candidates: pa.Table, k: int
) -> NeighbourPairs:
    """Return the k closest pairs per query, breaking ties by member id and label."""
    query_idx, member_idx, distances = map(np.concatenate, zip(*pairs))
    quantised = np.rint(distances * 10**_DECIMALS)
    distance_keys = (
        quantised.astype(np.int64)
        if (quantised < _MAX_DISTANCE_STEPS).all()
        else np.unique(distances, return_inverse=True)[1]
    )
    keys = query_idx * _MAX_DISTANCE_STEPS + distance_keys
    order = keys.argsort()
    is_duplicate = np.diff(keys[order], prepend=-1, append=-1) == 0
    if (tied := np.flatnonzero(is_duplicate[:-1] | is_duplicate[1:])).size:
        tied_members = candidates.take(member_idx[order[tied]]).add_column(
            0, "key", pa.array(keys[order[tied]])
        )
        sort_spec = [(name, "ascending") for name in tied_members.column_names]
        order[tied] = order[
            tied[
                pc.sort_indices(
                    tied_members, sort_spec, null_placement="at_start"
                ).to_numpy()
            ]
        ]
    counts = np.bincount(query_idx)
    top_k = order[np.arange(len(order)) - (counts.cumsum() - counts).repeat(counts) < k]
    return query_idx[top_k], member_idx[top_k], distances[top_k]


def _with_columns(table: pa.Table, **columns: object) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)


def _assign_child_cells(points: np.ndarray, children: pa.Table) -> np.ndarray:
    return assign_partitions(
        points, to_matrix(children["floor"]), to_matrix(children["ceiling"])
    )


def _kth_radius(sq_dists: np.ndarray, k: int) -> np.ndarray:
    """Return a radius covering k members and any ties after rounding, or infinity if there are fewer than k."""
    return np.fmin(
        np.sqrt(np.partition(sq_dists, k - 1, axis=1)[:, k - 1]) + _ROUNDING_TOLERANCE,
        np.inf,
    )
