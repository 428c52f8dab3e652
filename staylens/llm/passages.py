"""Detection of long passages duplicated across documents, regardless of line breaks or surrounding text.

A passage is any ``passage_words`` consecutive words of a document. Shuffling a digest of each would move several times
the corpus size. Instead, each passage selects a *window* of two thirds of its words, starting at the minimum-hash
shingle among the offsets where a window fits (winnowing; Schleimer, Wilkerson and Aiken 2003). Adjacent passages that
select the same window are shuffled as a single *span*. Identical passages select identical windows, so only spans that
share a window can contain a duplicate.

A span that occurs in an earlier document is a full duplicate. Other spans are compared passage by passage, but only if
their window occurs in differing spans, as at the ends of a shared region. This is equivalent to comparing all passages.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, size, when

from staylens.llm.batches import sliding_argmin, pieces, concat_ranges
from staylens.llm.minhash import Shingles, words_of
from staylens.operators.joins import skew_aware_join

Materialiser = Callable[[DataFrame], DataFrame]

_ARROW_PASSAGES = pa.list_(
    pa.struct({"start": pa.int32(), "words": pa.int32(), "digest": pa.binary()})
)
_CHUNK_BYTES = 1 << 19
_WORD_AND_SPACE = re.compile(rb"(\S+\s*)")


def window_words(passage_words: int) -> int:
    return passage_words * 2 // 3


def find_shared_spans(
    texts: DataFrame, shingle_words: int, passage_words: int, materialise: Materialiser
) -> tuple[DataFrame, DataFrame]:
    """Return the spans that occur in full in an earlier document, and candidates that need passage-level comparison.

    Each span has a ``doc_id``, a ``start`` word offset within the document and a length in ``words``.
    """
    spans = materialise(
        texts.withColumn("text", col("text").cast("binary")).mapInArrow(
            lambda batches: _extract_spans(batches, shingle_words, passage_words),
            "doc_id bigint, start int, words int, window bigint, digest bigint",
        )
    )
    shared_windows = materialise(
        spans.groupBy("window")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("shared"))
        .filter("shared")
    )
    matched_spans = materialise(
        skew_aware_join(spans, shared_windows.select("window"), ["window"], "inner")
    )
    variants = materialise(
        matched_spans.groupBy("window", "digest").agg(F.min("doc_id").alias("first"))
    )
    ambiguous_windows = materialise(
        variants.groupBy("window").count().filter("count > 1").select("window")
    )
    with_first_doc = materialise(
        skew_aware_join(matched_spans, variants, ["window", "digest"], "inner").drop(
            "digest"
        )
    )
    candidates = skew_aware_join(
        with_first_doc.filter("doc_id = first"), ambiguous_windows, ["window"], "inner"
    )
    return with_first_doc.filter("doc_id > first").drop(
        "window", "first"
    ), candidates.drop("window", "first")


def extract_passages(text: Column, spans: Column, passage_words: int) -> Column:
    """Return the ``start``, ``words`` and ``digest`` of every passage within the given spans of a text."""

    def hash_passages(text: bytes | None, spans: list[dict]) -> list[tuple]:
        words = words_of(text or b"")
        return [
            (
                start,
                passage_words,
                xxhash.xxh3_128_digest(b" ".join(words[start : start + passage_words])),
            )
            for span in spans
            for start in range(
                span["start"],
                min(span["start"] + span["words"], len(words)) - passage_words + 1,
            )
        ]

    @arrow_udf("array<struct<start: int, words: int, digest: binary>>")
    def hash_passages_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                hash_passages(text.as_py(), doc_spans.as_py())
                for text, doc_spans in zip(texts, spans)
            ],
            _ARROW_PASSAGES,
        )

    return hash_passages_udf(when(size(spans) > 0, text.cast("binary")), spans)


def find_repeated_passages(passages: DataFrame, materialise: Materialiser) -> DataFrame:
    """Return the passages that also occur in a document with a smaller ``doc_id``."""
    doc_id_ranges = passages.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared = materialise(doc_id_ranges.filter("first < last").drop("last"))
    return (
        skew_aware_join(passages, shared, ["digest"], "inner")
        .filter("doc_id > first")
        .drop("digest", "first")
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent ``(start, length)`` spans into ``[start, end]`` runs. Input must be sorted."""
    runs = []
    for start, length in spans:
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], start + length)
        else:
            runs.append([start, start + length])
    return runs


def split_runs_by_line(
    lines: Sequence[bytes], runs: Iterable[list[int]]
) -> Iterator[tuple[int, int, int]]:
    """Split word runs at line breaks, yielding ``(line, start, end)`` with word offsets relative to the line."""
    line_offsets = list(accumulate((len(line.split()) for line in lines), initial=0))
    for start, end in runs:
        for line in range(
            bisect_right(line_offsets, start) - 1,
            min(bisect_left(line_offsets, end), len(lines)),
        ):
            line_start, line_end = line_offsets[line : line + 2]
            if line_start < line_end:
                yield line, max(start, line_start) - line_start, min(
                    end, line_end
                ) - line_start


def remove_word_runs(paragraph: bytes, runs: Iterable[Sequence[int]]) -> bytes:
    """Remove the words in ``runs`` and their trailing whitespace. Runs must be in ascending order."""
    parts = _WORD_AND_SPACE.split(paragraph)
    bounds = [0, *(2 * word_idx + 1 for run in runs for word_idx in run), len(parts)]
    return b"".join(
        part
        for start, end in zip(bounds[::2], bounds[1::2])
        for part in parts[start:end]
    )


def _extract_spans(
    batches: Iterable[pa.RecordBatch], shingle_words: int, passage_words: int
) -> Iterator[pa.RecordBatch]:
    window_size = window_words(passage_words)
    for chunk in pieces(batches, "text", _CHUNK_BYTES):
        documents = zip(
            chunk["doc_id"].to_pylist(), map(words_of, chunk["text"].to_pylist())
        )
        if eligible_docs := [
            (doc_id, words)
            for doc_id, words in documents
            if len(words) >= passage_words
        ]:
            doc_ids, texts = zip(*eligible_docs)
            shingles = Shingles.of(texts, shingle_words)
            passage_starts = concat_ranges(
                shingles.firsts,
                np.fromiter(map(len, texts), np.int64) - passage_words + 1,
            )
            selected_windows = sliding_argmin(
                shingles.hashes, passage_words - window_size + 1
            )[passage_starts]
            windows, first_indices, counts = np.unique(
                selected_windows, return_index=True, return_counts=True
            )
            doc_indices = np.searchsorted(shingles.firsts, windows, "right") - 1
            windows = windows - shingles.firsts[doc_indices]
            starts = passage_starts[first_indices] - shingles.firsts[doc_indices]
            span_lengths = counts + passage_words - 1
            yield pa.record_batch(
                {
                    "doc_id": np.array(doc_ids, np.int64)[doc_indices],
                    "start": starts.astype(np.int32),
                    "words": span_lengths.astype(np.int32),
                    "window": _hash_spans(
                        texts, doc_indices, windows, windows + window_size
                    ),
                    "digest": _hash_spans(
                        texts, doc_indices, starts, starts + span_lengths
                    ),
                }
            )


def _hash_spans(
    texts: Sequence[list[bytes]],
    doc_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    spans = (
        texts[idx][start:end]
        for idx, start, end in zip(doc_indices.tolist(), starts.tolist(), ends.tolist())
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(b" ".join, spans)), np.uint64
    ).view(np.int64)
