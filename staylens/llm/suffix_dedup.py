"""Exact substring deduplication that keeps the first occurrence of each long byte string (after Lee et al. 2022).

The suffix index identifies candidate runs of windows, which are a small fraction of most corpora. Only their bytes
are fetched and compared. A window in such a run is a duplicate unless it is the first occurrence of its content.
First occurrences use a min aggregation, which Spark combines map-side no matter how often a passage occurs.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from staylens.llm.arrays import let
from staylens.llm.batches import concat_binary_values, concat_ranges
from staylens.llm.suffix_index import SEGMENT_BYTES, SuffixIndex, segments
from staylens.operators.joins import size_aware_join
from staylens.storage import stage, temporary_tables

_TEXT_BYTES_PER_SHARD = 4 << 20
_RUNS_PER_GROUP = 4_000
_GROUPS_PER_PARTITION = 6


def remove_repeated_strings(
    documents: DataFrame, min_bytes: int = 100, batches: int = 8
) -> DataFrame:
    """Index ``documents`` in the given number of ``batches`` and remove duplicate substrings. See ``cut_repeats``."""
    if min_bytes < 1 or batches < 1:
        raise ValueError(
            "Both the length of a repeat and the number of batches must be at least 1."
        )
    total_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = _group_count(
        documents.sparkSession, total_bytes // _TEXT_BYTES_PER_SHARD
    )
    return cut_repeats(
        documents, SuffixIndex(num_shards, min_bytes).add(documents, batches, last=True)
    )


def cut_repeats(
    documents: DataFrame, index: SuffixIndex, runs_per_group: int = _RUNS_PER_GROUP
) -> DataFrame:
    """Remove every byte covered by a substring of ``index.min_bytes`` bytes that has an earlier occurrence.

    ``documents`` must be all the documents added to the index. Occurrences are ordered by document id, then by byte
    offset. Substrings are taken from the original input, may overlap and never cross documents. Each output row has
    ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (byte offsets ``start`` and exclusive ``end``) and the
    remaining bytes in ``kept``. That column is binary because a span boundary may split a multi-byte character.

    Null text is treated as empty. Duplicate rows are not matched against each other, and all get the same result.
    Rows with a null id are excluded from matching and keep their full text.
    """
    with temporary_tables(documents.sparkSession) as store:
        grouped = store(_fetch_matched_runs(documents, index)).groupBy(
            "family", "content"
        )
        runs = store(
            grouped.agg(F.min(struct("doc_id", "start")).alias("at")).select(
                "family", "content", "at.*"
            )
        )
        first_windows = _first_occurrences(runs, index.min_bytes, runs_per_group)
        spans = stage(_removed_spans(index.matches, first_windows, index.min_bytes))
    encoded = documents.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("content")
    )
    return (
        encoded.join(spans, "doc_id", "left")
        .withColumn("spans", coalesce("spans", array()))
        .select(
            "doc_id",
            length("content").cast("bigint").alias("n_bytes"),
            "spans",
            _bytes_outside_spans(col("content"), col("spans")).alias("kept"),
        )
    )


def _group_count(spark: SparkSession, min_groups: int) -> int:
    """Return at least ``min_groups``, with several groups per shuffle partition so hash partitioning is balanced."""
    return max(
        min_groups,
        _GROUPS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _fetch_matched_runs(documents: DataFrame, index: SuffixIndex) -> DataFrame:
    """Fetch the ``content`` of each matched run, with the hash of its suffix key as ``family``."""
    offset = col("start") - col("start") % SEGMENT_BYTES
    runs_by_segment = index.matches.groupBy("doc_id", offset.alias("offset")).agg(
        collect_set(struct(xxhash64("key").alias("family"), "start", "windows")).alias(
            "runs"
        )
    )
    content = (
        f"substring(content, int(start - offset) + 1, windows + {index.min_bytes - 1})"
    )
    return (
        segments(documents, index.min_bytes)
        .join(runs_by_segment, ["doc_id", "offset"])
        .select("doc_id", "offset", "content", inline("runs"))
        .selectExpr("family", f"{content} AS content", "doc_id", "start")
    )


def _first_occurrences(
    runs: DataFrame, min_bytes: int, runs_per_group: int
) -> DataFrame:
    """Return the first occurrence of each distinct window, as runs of ``windows`` from ``start`` in ``doc_id``.

    Identical windows always share a ``family``. Small families are bucketed and sorted together. A skewed family
    that is too large for one task is exploded into individual windows, which are distributed across all tasks.
    """
    skewed_families = stage(
        runs.groupBy("family").count().filter(col("count") > runs_per_group)
    )
    flagged_runs = size_aware_join(runs, skewed_families, ["family"], "left")
    num_groups = _group_count(runs.sparkSession, runs.count() // runs_per_group)
    unskewed_first_windows = (
        flagged_runs.filter("count IS NULL")
        .select(*runs.columns, pmod("family", lit(num_groups)).alias("group"))
        .groupBy("group")
        .applyInArrow(
            lambda group: _first_in_group(group, min_bytes),
            "doc_id bigint, start bigint, windows int",
        )
    )
    skewed_first_windows = (
        flagged_runs.filter("count IS NOT NULL")
        .withColumn("skip", explode(sequence(lit(0), length("content") - min_bytes)))
        .groupBy(substring("content", col("skip") + 1, min_bytes))
        .agg(expr("min(struct(doc_id, start + skip AS start)) AS first"))
        .select("first.*", lit(1).alias("windows"))
    )
    return unskewed_first_windows.unionByName(skewed_first_windows)


def _first_in_group(runs: pa.Table, min_bytes: int) -> pa.Table:
    runs = runs.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    data, offsets = concat_binary_values(runs["content"])
    starts = offsets[:-1]
    counts = np.diff(offsets) - min_bytes + 1
    _, family_indices, family_sizes = np.unique(
        runs["family"].to_numpy(), return_inverse=True, return_counts=True
    )
    is_singleton = family_sizes[family_indices] == 1

    candidate_positions = concat_ranges(starts[~is_singleton], counts[~is_singleton])
    windows = sliding_window_view(data, min_bytes)[candidate_positions].view(
        f"S{min_bytes}"
    )[:, 0]
    earliest = candidate_positions[np.unique(windows, return_index=True)[1]]
    first_positions = np.sort(
        np.concatenate(
            [concat_ranges(starts[is_singleton], counts[is_singleton]), earliest]
        )
    )

    rows = np.searchsorted(offsets, first_positions, "right") - 1
    run_starts = np.flatnonzero(
        (np.diff(first_positions, prepend=-2) != 1) | (np.diff(rows, prepend=-1) != 0)
    )
    rows = rows[run_starts]
    return pa.table(
        {
            "doc_id": runs["doc_id"].to_numpy()[rows],
            "start": runs["start"].to_numpy()[rows]
            + first_positions[run_starts]
            - offsets[rows],
            "windows": np.diff(run_starts, append=len(first_positions)).astype(
                np.int32
            ),
        }
    )


def _removed_spans(
    matches: DataFrame, first_windows: DataFrame, min_bytes: int
) -> DataFrame:
    """Return each document's ``spans`` to remove: the byte ranges of matched windows that are not first occurrences.

    Matched runs do not overlap, and they contain all first occurrences. Ranges of duplicate windows therefore
    alternately start and end at the offsets shared by an odd number of run endpoints from the two inputs.
    """
    matched = matches.select("doc_id", "start", "windows", lit(False).alias("is_first"))
    boundaries = (
        matched.unionByName(first_windows.withColumn("is_first", lit(True)))
        .repartition("doc_id")
        .distinct()
        .selectExpr("doc_id", "explode(array(start, start + windows)) AS point")
        .groupBy("doc_id", "point")
        .count()
        .filter("count % 2 = 1")
        .groupBy("doc_id")
        .agg(sort_array(collect_list("point")).alias("points"))
    )
    # The last window of a range covers another min_bytes - 1 bytes, so merge ranges that then touch or overlap.
    tail = min_bytes - 1
    starts = f"filter(points, (point, at) -> at % 2 = 0 AND coalesce(point > get(points, at - 1) + {tail}, true))"
    ends = f"filter(points, (point, at) -> at % 2 = 1 AND coalesce(get(points, at + 1) > point + {tail}, true))"
    spans = f"zip_with({starts}, {ends}, (first, last) -> struct(first AS start, last + {tail} AS `end`))"
    return boundaries.selectExpr("doc_id", f"{spans} AS spans")


def _bytes_outside_spans(content: Column, spans: Column) -> Column:
    """Return ``content`` with the byte ranges in ``spans`` removed."""
    starts = array_prepend(spans["end"].cast("array<int>"), 0)
    ends = array_append(spans["start"].cast("array<int>"), length(content))

    def extract_slices(encoded: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(encoded, start + 1, end - start).cast(
                "string"
            ),
        )

    return array_join(let(content, extract_slices), "").cast("binary")
