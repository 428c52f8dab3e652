"""Exact and near-duplicate paragraph removal using MinHash LSH banding.

Exact duplicates are reduced to their first occurrence before any join. Each distinct paragraph is assigned to one
bucket per band, and paragraphs that share a bucket are linked if their exact Jaccard similarity meets the threshold.
Only the earliest paragraph of each connected component is kept.

Buckets are never expanded into all pairs. Each member is first compared with the bucket's leader, which resolves a
bucket of true duplicates in linear time. Members that do not match the leader (outliers) are then compared with all
others in tiles of bounded size, which emit only spanning edges. This preserves connectivity for buckets of any size.

Long duplicate passages within and across the remaining lines are detected by the ``passages`` module.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from staylens.llm.batches import pieces
from staylens.llm.components import connected_components, merge_roots
from staylens.llm.minhash import (
    Banding,
    Shingles,
    jaccard,
    jaccard_matrix,
    extract_shingles,
    words_of,
)
from staylens.llm.passages import (
    Materialiser,
    extract_passages,
    find_repeated_passages,
    find_shared_spans,
    merge_spans,
    window_words,
    split_runs_by_line,
    remove_word_runs,
)
from staylens.operators.joins import skew_aware_join
from staylens.session import task_count
from staylens.storage import stage, temporary_tables

_LOCATION_TYPE = "struct<doc_id: bigint, line: int>"
_ARROW_LOCATION = pa.struct({"doc_id": pa.int64(), "line": pa.int32()})
_ARROW_PARAGRAPHS = pa.list_(
    pa.struct({"place": _ARROW_LOCATION, "paragraph": pa.binary()})
)
_ARROW_PASSAGE = pa.struct(dict.fromkeys(("line", "start", "end"), pa.int32()))
_ARROW_EDIT = pa.struct({"text": pa.binary(), "passages": pa.list_(_ARROW_PASSAGE)})
_CHUNK_BYTES = 1 << 19
_LINK_BATCH_SIZE = 10_000
# Minimum word count assumed per paragraph when sizing tiles, which also bounds the number of rows per tile.
_MIN_LOAD = 256
_LOAD_PER_TASK = 20_000_000


@dataclass(frozen=True)
class ParagraphRules:
    """Configuration for paragraph and passage deduplication.

    A paragraph is a line of at least ``min_words`` words, or a run of shorter lines, including blank ones, that reaches
    that total. Shorter text repeats by chance, so it only counts if it is an entire document and has an exact match.

    Two paragraphs are linked if the Jaccard similarity of their shingles is at least ``threshold``. The LSH bands use
    at most ``hashes`` hashes in total and are tuned so that a pair at the threshold is compared with probability
    ``recall``, which rises with similarity. A passage of ``passage_words`` words that occurs in an earlier document is
    removed in full, regardless of the surrounding text or the line breaks in either document.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    min_words: int = 8
    recall: float = 0.9999
    hashes: int = 48
    passage_words: int = 50
    tile_words: int = 131_072

    def __post_init__(self):
        if (
            not 1
            <= self.shingle_words
            <= min(self.min_words, window_words(self.passage_words))
        ):
            raise ValueError(
                "Paragraphs and the windows of passages must hold a shingle of at least one word."
            )


def remove_repeated_paragraphs(
    documents: DataFrame, rules: ParagraphRules = ParagraphRules()
) -> DataFrame:
    """Return each row's ``doc_id``, its deduplicated ``text``, and the ``removed`` and ``passages`` arrays.

    In each connected component, the paragraph with the smallest id and line number is kept. ``removed`` lists each
    non-blank ``line`` (zero-based) of the others, with the ``kept_doc_id`` and ``kept_line`` where the kept one starts.
    ``passages`` lists the ``line`` and word range [``start``, ``end``) removed from the remaining lines, with one
    entry for each line that a passage overlaps. A line that loses all its words is dropped.

    Texts with nothing to remove, null texts and rows with a null id are returned unchanged. Identical input rows are
    not treated as duplicates of each other, and all get the same result.
    """
    texts = documents.select(col("doc_id").cast("bigint"), "text").dropna()
    with temporary_tables(documents.sparkSession) as materialise:
        signatures = materialise(
            texts.withColumn("text", col("text").cast("binary")).mapInArrow(
                lambda batches: _compute_signatures(batches, rules),
                f"place {_LOCATION_TYPE}, lines array<int>, digest binary, words int, buckets array<bigint>",
            )
        )
        distinct = materialise(
            signatures.groupBy("digest")
            .agg(
                F.min(struct("place", "words", "buckets")).alias("first"),
                count("*").alias("copies"),
            )
            .select("digest", "copies", "first.*")
        )
        members = materialise(_find_bucket_collisions(distinct, materialise))
        duplicate_spans, candidate_spans = find_shared_spans(
            texts, rules.shingle_words, rules.passage_words, materialise
        )
        excerpts = materialise(
            _extract_excerpts(texts, members, candidate_spans, rules)
        )
        links = _verified_links(
            excerpts.select(inline("paragraphs")), members, rules, materialise
        )
        paragraphs = _repeated_paragraphs(signatures, distinct, links).selectExpr(
            "doc_id",
            "struct(line, kept.doc_id AS kept_doc_id, kept.line AS kept_line) AS removed",
        )
        spans = duplicate_spans.unionByName(
            find_repeated_passages(
                excerpts.select("doc_id", inline("passages")), materialise
            )
        )
        removals = paragraphs.unionByName(
            spans.selectExpr("doc_id", "struct(start, words) AS spans"), True
        )
        agg_exprs = (
            sort_array(collect_set(name)).alias(name) for name in ("removed", "spans")
        )
        removals_by_doc = stage(removals.groupBy("doc_id").agg(*agg_exprs))
    return _apply_edits(
        _hash_join_texts(documents.select("doc_id", "text"), removals_by_doc, "left")
    )


def _hash_join_texts(texts: DataFrame, arrays_by_doc: DataFrame, how: str) -> DataFrame:
    """Use a shuffle hash join to avoid sorting the texts or broadcasting arrays that grow with the corpus."""
    return texts.join(arrays_by_doc.hint("shuffle_hash"), "doc_id", how)


def _apply_edits(documents: DataFrame) -> DataFrame:
    def edit_text(
        text: bytes | None, removed_lines: list[int], spans: list[dict]
    ) -> tuple | None:
        if text is None:
            return None
        original_lines = text.split(b"\n")
        lines = dict(enumerate(original_lines))
        for line in removed_lines:
            lines.pop(line, None)
        runs = merge_spans(map(itemgetter("start", "words"), spans))
        passages = [
            segment
            for segment in split_runs_by_line(original_lines, runs)
            if segment[0] in lines
        ]
        for line, segments in groupby(passages, itemgetter(0)):
            lines[line] = remove_word_runs(lines[line], map(itemgetter(1, 2), segments))
            if not lines[line].strip():
                del lines[line]
        return b"\n".join(lines.values()), passages

    @arrow_udf(
        "struct<text: binary, passages: array<struct<line: int, start: int, end: int>>>"
    )
    def edit_texts(
        texts: pa.Array, removed_lines: pa.Array, spans: pa.Array
    ) -> pa.Array:
        return pa.array(
            [
                edit_text(*(value.as_py() for value in row))
                for row in zip(texts, removed_lines, spans)
            ],
            _ARROW_EDIT,
        )

    affected_text = when(col("removed").isNotNull(), col("text").cast("binary"))
    return documents.withColumn(
        "edit", edit_texts(affected_text, "removed.line", "spans")
    ).select(
        "doc_id",
        coalesce(col("edit.text").cast("string"), "text").alias("text"),
        coalesce("removed", array()).alias("removed"),
        coalesce("edit.passages", array()).alias("passages"),
    )


def _split_paragraphs(
    text: bytes, min_words: int
) -> Iterator[tuple[list[int], list[bytes]]]:
    """Yield the non-blank line numbers and the words of each paragraph."""
    lines = {
        line: words
        for line, words in enumerate(map(words_of, text.split(b"\n")))
        if words
    }
    for is_long, (*run,) in groupby(lines, lambda line: len(lines[line]) >= min_words):
        if is_long:
            yield from (([line], lines[line]) for line in run)
        elif len(
            words := [word for line in run for word in lines[line]]
        ) >= min_words or len(run) == len(lines):
            yield run, words


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], rules: ParagraphRules
) -> Iterator[pa.RecordBatch]:
    banding = Banding.tuned(rules.threshold, rules.recall, rules.hashes)
    for chunk in pieces(batches, "text", _CHUNK_BYTES):
        records = [
            ((doc_id, lines[0]), lines, words)
            for doc_id, text in zip(
                chunk["doc_id"].to_pylist(), chunk["text"].to_pylist()
            )
            for lines, words in _split_paragraphs(text, rules.min_words)
        ]
        if records:
            locations, lines, paragraphs = zip(*records)
            is_banded = [len(words) >= rules.min_words for words in paragraphs]
            banded = list(compress(paragraphs, is_banded))
            keys = (
                banding.keys(Shingles.of(banded, rules.shingle_words)).ravel()
                if banded
                else np.empty(0, np.int64)
            )
            offsets = np.cumsum([0, *is_banded], dtype=np.int32) * banding.bands
            yield pa.record_batch(
                {
                    "place": pa.array(locations, _ARROW_LOCATION),
                    "lines": pa.array(lines, pa.list_(pa.int32())),
                    "digest": [
                        xxhash.xxh3_128_digest(b" ".join(words)) for words in paragraphs
                    ],
                    "words": pa.array(map(len, paragraphs), pa.int32()),
                    "buckets": pa.ListArray.from_arrays(offsets, keys),
                }
            )


def _repeated_paragraphs(
    signatures: DataFrame, distinct: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each ``line`` of each duplicate paragraph, with its component's earliest location as ``kept``."""
    clusters = (
        distinct.join(connected_components(links), col("place") == col("node"), "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("digest", "coalesce(component, place) AS kept")
    )
    return (
        skew_aware_join(
            signatures.select("digest", "place", "lines"), clusters, ["digest"], "inner"
        )
        .filter("place != kept")
        .select("place.doc_id", explode("lines").alias("line"), "kept")
    )


def _find_bucket_collisions(
    distinct: DataFrame, materialise: Materialiser
) -> DataFrame:
    """Return the members of LSH buckets that contain more than one paragraph."""
    members = distinct.select(
        explode("buckets").alias("bucket"), "place", "words", "copies"
    )
    shared_buckets = materialise(
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return skew_aware_join(members, shared_buckets, ["bucket"], "inner")


def _verified_links(
    paragraphs: DataFrame,
    members: DataFrame,
    rules: ParagraphRules,
    materialise: Materialiser,
) -> DataFrame:
    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        shingle_sets = (
            (extract_shingles(text.as_py(), rules.shingle_words) for text in side)
            for side in (left, right)
        )
        return pa.array(
            [
                similarity >= rules.threshold
                for similarity in map(jaccard, *shingle_sets)
            ],
            pa.bool_(),
        )

    # Use the most frequent paragraph as the bucket leader, since the others are most likely derived from it.
    leaders = members.groupBy("bucket").agg(
        F.max(struct("copies", "place")).place.alias("leader"), count("*").alias("size")
    )
    candidates = materialise(
        skew_aware_join(members, materialise(leaders), ["bucket"], "inner").filter(
            "place != leader"
        )
    )
    pairs = materialise(candidates.select("place", "leader").distinct()).join(
        paragraphs, "place"
    )
    comparisons = materialise(
        skew_aware_join(
            pairs, paragraphs.toDF("leader", "leading"), ["leader"], "inner"
        )
        .repartition(
            task_count(
                members.sparkSession, candidates.count() * _MIN_LOAD, _LOAD_PER_TASK
            ),
            "place",
        )
        .select("place", "leader", is_similar("paragraph", "leading").alias("follows"))
    )
    unresolved = materialise(
        candidates.filter("size > 2").join(comparisons, ["place", "leader"])
    )
    outlier_links = _assign_tile_pairs(
        unresolved, paragraphs, rules.tile_words, materialise
    ).mapInArrow(
        lambda batches: _link_within_tiles(batches, rules),
        f"one {_LOCATION_TYPE}, other {_LOCATION_TYPE}",
    )
    return (
        comparisons.filter("follows")
        .selectExpr("place AS one", "leader AS other")
        .unionByName(outlier_links)
    )


def _extract_excerpts(
    texts: DataFrame, members: DataFrame, spans: DataFrame, rules: ParagraphRules
) -> DataFrame:
    """Extract bucket members' ``paragraphs`` and spans' ``passages`` per document, shuffling the texts only once."""
    targets_by_doc = (
        members.select("place.doc_id", "place")
        .unionByName(spans.selectExpr("doc_id", "struct(start, words) AS span"), True)
        .groupBy("doc_id")
        .agg(collect_set("place").alias("places"), collect_set("span").alias("spans"))
    )

    def get_paragraphs_at(text: bytes, locations: list[dict]) -> list[dict]:
        by_line = (
            {
                lines[0]: words
                for lines, words in _split_paragraphs(text, rules.min_words)
            }
            if locations
            else {}
        )
        return [
            {"place": loc, "paragraph": b" ".join(by_line[loc["line"]])}
            for loc in locations
            if loc["line"] in by_line
        ]

    @arrow_udf(f"array<struct<place: {_LOCATION_TYPE}, paragraph: binary>>")
    def extract_paragraphs(texts: pa.Array, locations: pa.Array) -> pa.Array:
        return pa.array(
            [
                get_paragraphs_at(text.as_py(), locs.as_py())
                for text, locs in zip(texts, locations)
            ],
            _ARROW_PARAGRAPHS,
        )

    return _hash_join_texts(texts, targets_by_doc, "inner").select(
        "doc_id",
        extract_paragraphs(col("text").cast("binary"), "places").alias("paragraphs"),
        extract_passages(col("text"), col("spans"), rules.passage_words).alias(
            "passages"
        ),
    )


def _assign_tile_pairs(
    members: DataFrame,
    paragraphs: DataFrame,
    tile_words: int,
    materialise: Materialiser,
) -> DataFrame:
    """Replicate each member to its tile's pairs that include an outlier tile, then partition and sort by pair."""
    load = greatest("words", lit(_MIN_LOAD))

    def count_tiles(condition: Column) -> Column:
        return ceil(F.sum(when(condition, load).otherwise(0)) / tile_words)

    tile_counts = members.groupBy("bucket").agg(
        count_tiles(~col("follows")).alias("stray_tiles"),
        count_tiles(col("follows")).alias("other_tiles"),
        F.sum(load).alias("load"),
    )
    tile_counts = materialise(tile_counts.filter("stray_tiles > 0"))
    total_load = (
        tile_counts.selectExpr("sum(double(load) * stray_tiles)").first()[0] or 0
    )
    tile_expr = "if(follows, stray_tiles + pmod(xxhash64(place), other_tiles), pmod(xxhash64(place), stray_tiles))"
    partners_expr = "sequence(0, stray_tiles + if(follows, 0, other_tiles) - 1)"
    return (
        skew_aware_join(members, tile_counts, ["bucket"], "inner")
        .join(paragraphs, "place")
        .selectExpr(
            "bucket",
            "place",
            "paragraph",
            f"{tile_expr} AS tile",
            f"explode({partners_expr}) AS partner",
        )
        .selectExpr(
            "xxhash64(bucket, least(tile, partner), greatest(tile, partner)) AS pair",
            "place",
            "paragraph",
        )
        .repartition(
            task_count(members.sparkSession, int(total_load), _LOAD_PER_TASK), "pair"
        )
        .sortWithinPartitions("pair")
    )


def _link_within_tiles(
    batches: Iterable[pa.RecordBatch], rules: ParagraphRules
) -> Iterator[pa.RecordBatch]:
    def generate_links() -> Iterator[tuple[dict, dict]]:
        rows = (
            row
            for chunk in pieces(batches, "paragraph", _CHUNK_BYTES)
            for row in zip(*chunk.to_pydict().values())
        )
        for _, pair_rows in groupby(rows, itemgetter(0)):
            _, locations, texts = zip(*pair_rows)
            adjacency = np.triu(
                jaccard_matrix(texts, rules.shingle_words) >= rules.threshold, 1
            )
            roots = merge_roots(np.arange(len(locations)), *np.nonzero(adjacency))
            yield from (
                (locations[member], locations[root])
                for member, root in enumerate(roots)
                if member != root
            )

    for link_batch in batched(generate_links(), _LINK_BATCH_SIZE):
        yield pa.record_batch(
            [pa.array(nodes, _ARROW_LOCATION) for nodes in zip(*link_batch)],
            names=["one", "other"],
        )
