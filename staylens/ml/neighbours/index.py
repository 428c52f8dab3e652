"""An exact k-nearest-neighbour join that avoids a cross join (based on Lu et al., VLDB 2012).

The indexed points (members) are partitioned into cells by axis-aligned splits. Oversized cells are split again,
one tree level (tier) at a time, until each fits in a task. A query first searches its home cell. The k-th distance
found there bounds the distance to its true neighbours, so it then searches only the cells whose bounding box is
within that radius. Matches from those cells are shuffled to the home cell, which holds most of the neighbours;
matches from the home cell are never shuffled.

Cells are large to limit query replication, and the task that searches a cell partitions it further. Replicated
queries are packed and shuffled in batches, so only a few copies of each row are on disk at any time.

Distances are Euclidean and rounded to six decimals; ties go to the smaller member id.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, expr, lit, row_number, xxhash64

from staylens.functions.vectors import drop_null_vectors, to_vectors
from staylens.ml.base import NO_FOLD
from staylens.ml.neighbours.boxes import parted
from staylens.ml.neighbours.points import packed, unpack_points
from staylens.ml.neighbours.steps import (
    assign,
    enclose,
    find_at_home,
    find_away,
    go_home,
    go_within_scope,
    measure,
)
from staylens.operators.joins import GroupSummary, cogroup_in_lanes, cogroup_in_batches
from staylens.session import task_count
from staylens.storage import Materialiser, stage, temporary_tables

# Guaranteeing only this nearest fraction of the neighbours searches fewer cells and still finds nearly all the rest.
APPROXIMATE_REACH = 0.4

# Within these bounds, the cell size is chosen to give two cells per core.
FEWEST_CELL_ROWS, MOST_CELL_ROWS = 1_536, 65_536
MAX_CHILDREN = 512
# A cell larger than this multiple of the target size is split again.
_CELL_SPLIT_FACTOR = 3
_SAMPLES_PER_CHILD = 32
_MAX_COLLECTED_CHILDREN = 2_048
_ROWS_PER_BUCKET = 114_688
# Queries have few matches outside their home cell, so a task can process more of them.
_AWAY_LANE_ROWS = 196_608
# Tasks that return full neighbour lists limit their query count to produce about this many neighbours.
_NEIGHBOURS_PER_BUCKET = 4_000_000
# A batch has as many (query, cell) pairs as there are members or queries, and at least this many per core.
_WAVE_ROWS_PER_CORE = 524_288
_ROUTING_BATCH_ROWS = 8_192
_BOX_SCHEMA = "child string, size bigint, low array<double>, high array<double>"
# At this magnitude all members are equidistant within float precision, and larger values risk overflow when squared.
_MAX_COORDINATE = 1e100


class NeighbourIndex(NamedTuple):
    """Spatial index of ``members`` by ``cell``. ``cells`` holds each child's bounds, size and bounding box by tier."""

    members: DataFrame
    cells: DataFrame
    tiers: int
    k: int

    @classmethod
    def build(
        cls,
        members: DataFrame,
        k: int,
        cell_rows: int = 0,
        most_children: int = MAX_CHILDREN,
    ) -> Self:
        """Index rows of ``id``, ``point``, ``label`` and ``fold`` for searches of up to ``k`` neighbours."""
        tiers = []
        with temporary_tables(members.sparkSession) as store:
            members = store(members.withColumn("point", packed("point")))
            members = _drop_excess_duplicates(members, k, store).selectExpr(
                "'' AS cell", "*"
            )
            to_split = GroupSummary(
                members.groupBy("cell").agg(count("*").alias("size"))
            )
            if to_split.is_empty:
                raise ValueError("There are no rows to find neighbours among.")
            balanced_size = to_split.total("size") // (
                2 * task_count(members.sparkSession)
            )
            cell_rows = cell_rows or max(
                FEWEST_CELL_ROWS, 10 * k, min(balanced_size, MOST_CELL_ROWS)
            )
            while not to_split.is_empty:
                tier = len(tiers)
                bounds = GroupSummary(
                    _compute_split_bounds(
                        to_split.attach(members, ["cell"]),
                        cell_rows,
                        most_children,
                        tier,
                    )
                )
                members = stage(
                    _route_to_child_cells(members, bounds.frame, tier, assign)
                )
                tiers.append(
                    GroupSummary(
                        bounds.attach(_boxes(members), ["child"]).withColumn(
                            "tier", lit(tier)
                        )
                    ).frame
                )
                oversized = tiers[-1].filter(
                    f"size > {_CELL_SPLIT_FACTOR * cell_rows} AND has_siblings"
                )
                to_split = GroupSummary(oversized.selectExpr("child AS cell", "size"))
        return cls(members, reduce(DataFrame.union, tiers), len(tiers), k)

    def stored_by_cell(self, store: Materialiser = stage) -> Self:
        """Return the index with members clustered by cell, so that small searches read only the cells they need."""
        return self._replace(
            members=store(
                self.members.repartitionByRange("cell").sortWithinPartitions("cell")
            )
        )

    def search(
        self,
        queries: DataFrame,
        reach: float = 1.0,
        store: Materialiser = stage,
        score: Callable | None = None,
    ) -> DataFrame:
        """Find the out-of-fold ``neighbours`` of each query (``id``, ``point``, ``fold``), nearest first.

        Each neighbour is a struct of ``distance``, ``id`` and ``label``. A ``reach`` below 1 searches only the cells
        that could hold that nearest fraction of the neighbours; the rest are approximate, but distances stay exact.
        The result depends on tables materialised by ``store``. ``score`` maps an Arrow array of neighbour lists to
        vectors, which are returned as ``scores`` instead, so that the lists never leave their task.
        """
        point = packed("point", _MAX_COORDINATE).alias("point")
        queries = queries.select("id", point, "fold").selectExpr(
            "'' AS cell", "*", "0D AS radius", "0D AS scope"
        )
        query_id_type, member_id_type = (
            df.schema["id"].dataType.simpleString() for df in (queries, self.members)
        )
        schema = f"id {query_id_type}, neighbours array<struct<distance: double, id: {member_id_type}, label: boolean>>"
        with temporary_tables(queries.sparkSession) as store_temp:
            home_df = store_temp(self._route(queries, partial(go_home, k=self.k)))
            bounded_df = store(
                self._visit(
                    home_df,
                    partial(measure, reach=reach),
                    queries.schema.simpleString(),
                )
            )

        unrouted_df = bounded_df.withColumnRenamed("cell", "home").withColumn(
            "cell", lit("")
        )
        replicas_df = (
            self._route(unrouted_df, go_within_scope)
            .filter("cell != home")
            .drop("scope")
        )
        batch_rows = max(
            bounded_df.count(),
            self.members.count(),
            task_count(queries.sparkSession) * _WAVE_ROWS_PER_CORE,
        )
        cogroup_fn = partial(find_away, k=self.k)
        match_schema = f"cell string, {schema}"
        batches = cogroup_in_batches(
            replicas_df,
            self.members,
            ["cell"],
            "id",
            cogroup_fn,
            match_schema,
            _AWAY_LANE_ROWS,
            task_per_lane=True,
            wave_rows=batch_rows,
        )
        merged_df = bounded_df.unionByName(
            reduce(DataFrame.union, map(store, batches)), allowMissingColumns=True
        )
        if score:
            return self._visit(
                merged_df,
                partial(find_at_home, score=score),
                f"id {query_id_type}, scores array<double>",
            )
        return self._visit(
            merged_df,
            find_at_home,
            schema,
            min(_ROWS_PER_BUCKET, 1 + _NEIGHBOURS_PER_BUCKET // self.k),
        )

    def _route(self, df: DataFrame, router: Callable) -> DataFrame:
        for tier in range(self.tiers):
            df = _route_to_child_cells(
                df, self.cells.filter(f"tier = {tier}"), tier, router
            )
        return df

    def _visit(
        self,
        queries: DataFrame,
        step: Callable,
        schema: str,
        bucket_rows: int = _ROWS_PER_BUCKET,
    ) -> DataFrame:
        """Apply ``step`` per cell. ``queries`` derive from a stored table, so replicas are recomputed, not stored."""
        cogroup_fn = partial(step, k=self.k)
        return cogroup_in_lanes(
            queries,
            self.members,
            ["cell"],
            "id",
            cogroup_fn,
            schema,
            bucket_rows,
            is_stored=True,
            task_per_lane=True,
        )


def to_index_points(
    df: DataFrame,
    key_col: str,
    features_col: str,
    fold: Column,
    label_col: str | None = None,
) -> DataFrame:
    """Project rows to the index's input schema and drop those with a null vector."""
    label_cols = [col(label_col).cast("boolean").alias("label")] if label_col else []
    points_df = df.select(
        col(key_col).alias("id"),
        col(features_col).alias("point"),
        fold.alias("fold"),
        *label_cols,
    )
    return drop_null_vectors(points_df, "point")


def knn_join(
    queries: DataFrame,
    members: DataFrame,
    k: int,
    key_col: str,
    label_col: str,
    features_col: str = "features",
    reach: float = 1.0,
) -> DataFrame:
    """Join each query to its ``k`` nearest members, returning the rank, member key, member label and distance."""
    index = NeighbourIndex.build(
        to_index_points(members, key_col, features_col, lit(0), label_col), k
    )
    return (
        index.search(
            to_index_points(queries, key_col, features_col, lit(NO_FOLD)), reach
        )
        .selectExpr("id", "posexplode(neighbours) AS (place, found)")
        .select(
            col("id").alias(key_col),
            (col("place") + 1).alias("rank_no"),
            col("found.id").alias("neighbour_id"),
            col("found.label").alias(f"neighbour_{label_col}"),
            "found.distance",
        )
    )


def _drop_excess_duplicates(
    members: DataFrame, k: int, store: Materialiser
) -> DataFrame:
    """Keep the first k duplicates of a point per fold. The rest can never be neighbours or be split apart.

    Hashes are counted first, so that only the frequent points are shuffled.
    """
    hashed_df = members.withColumn("_hash", xxhash64("point", "fold"))
    frequent_hashes = GroupSummary(
        hashed_df.groupBy("_hash").count().filter(f"count > {k}")
    )
    if frequent_hashes.is_empty:
        return members
    counted_df = frequent_hashes.attach(hashed_df, ["_hash"], "left")
    counted_df = counted_df if frequent_hashes.is_small else store(counted_df)
    duplicate_rank = row_number().over(
        Window.partitionBy("point", "fold").orderBy("id")
    )
    first_k_df = (
        counted_df.filter("count IS NOT NULL")
        .withColumn("_copy", duplicate_rank)
        .filter(f"_copy <= {k}")
    )
    return (
        counted_df.filter("count IS NULL")
        .select(*members.columns)
        .union(store(first_k_df.select(*members.columns)))
    )


def _boxes(members: DataFrame) -> DataFrame:
    """Compute each cell's size and bounding box, keyed by ``child``."""

    def compute_partial_boxes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = []
        for batch in batches:
            cells = batch["cell"]
            points = to_vectors(unpack_points(batch["point"]))
            table = pa.table(
                {
                    "child": cells,
                    "size": np.ones(len(cells), np.int64),
                    "low": points,
                    "high": points,
                }
            )
            acc = [enclose(pa.concat_tables([*acc, enclose(table)]))]
        for boxes in acc:
            yield from boxes.to_batches()

    partial_boxes_df = members.select("cell", "point").mapInArrow(
        compute_partial_boxes, _BOX_SCHEMA
    )
    return partial_boxes_df.groupBy("child").applyInArrow(enclose, _BOX_SCHEMA)


def _compute_split_bounds(
    members: DataFrame, cell_rows: int, most_children: int, tier: int
) -> DataFrame:
    """Compute child bounds from a bounded sample of each oversized cell. They affect only speed, not results."""

    def split_cell(sample: pa.Table) -> pa.Table:
        cell = sample["cell"][0].as_py()
        points = unpack_points(sample.sort_by("id")["point"])
        paths, _, lower_bounds, upper_bounds = zip(
            *parted(points, sample["children"][0].as_py())
        )
        return pa.table(
            {
                "cell": [cell] * len(paths),
                "child": [f"{cell}/{path}" for path in paths],
                "floor": to_vectors(np.array(lower_bounds)),
                "ceiling": to_vectors(np.array(upper_bounds)),
                "has_siblings": [len(paths) > 1] * len(paths),
            }
        )

    schema = "cell string, child string, floor array<double>, ceiling array<double>, has_siblings boolean"
    return (
        members.withColumn(
            "children", expr(f"least(ceil(size / {cell_rows}), {most_children})")
        )
        .filter(f"pmod(xxhash64(id, {tier}), size) < children * {_SAMPLES_PER_CHILD}")
        .groupBy("cell")
        .applyInArrow(split_cell, schema)
    )


def _route_to_child_cells(
    df: DataFrame, children: DataFrame, tier: int, router: Callable
) -> DataFrame:
    """Route rows from the cells split at this tier to their child cells. Other rows pass through unchanged."""

    def route(rows: pa.Table, targets: pa.Table) -> pa.Table:
        # Rebuild pass-through tables like the routed ones, since all batches in a task must agree on nullability.
        return (
            router(rows, targets.sort_by("child"))
            if len(targets)
            else pa.table(rows.columns, rows.column_names)
        )

    # Ship the child cells in the task closure at the root tier, or when there are few enough of them.
    collected = (
        children.limit(_MAX_COLLECTED_CHILDREN + 1) if tier else children
    ).toArrow()
    if tier and len(collected) > _MAX_COLLECTED_CHILDREN:
        return cogroup_in_lanes(
            df,
            children,
            ["cell"],
            "id",
            route,
            df.schema.simpleString(),
            _ROUTING_BATCH_ROWS,
        )

    def route_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.table, batches):
            for cell in batch["cell"].unique():
                cell_batch, targets = (
                    table.filter(pc.equal(table["cell"], cell))
                    for table in (batch, collected)
                )
                yield from route(cell_batch, targets).to_batches(_ROUTING_BATCH_ROWS)

    return df.mapInArrow(route_map_side, df.schema)
