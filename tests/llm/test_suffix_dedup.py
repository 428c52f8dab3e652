import hashlib
import random
import re

import pandas as pd
import pytest

from staylens.llm.queries import repeated_strings
from staylens.llm.suffix_dedup import cut_repeats, remove_repeated_strings
from staylens.llm.suffix_index import SEGMENT_BYTES, SuffixIndex
from tests.llm.corpus import documents, edge_case_rows, generate_text, replace_words
from tests.support import assert_same_rows, collect_tuples


def reference_dedup_substrings(rows: list[tuple], min_bytes: int) -> list[tuple]:
    """Remove duplicate substrings by tracking every `min_bytes` sliding window seen across all texts."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - min_bytes + 1 if doc_id is not None else 0):
            window = content[start : start + min_bytes]
            if window in seen:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(window)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", duplicate_mask)
        ]
        results[doc_id] = (
            doc_id,
            len(content),
            spans,
            bytes(
                byte
                for byte, is_duplicate in zip(content, duplicate_mask)
                if not is_duplicate
            ),
        )
    return [results[doc_id] for doc_id, _ in rows]


@pytest.fixture(scope="module")
def rows():
    passage = generate_text(0, 60)
    digits = "".join(random.Random(0).choices("0123456789", k=300))
    long_text = generate_text(1, 24_000)
    segment_boundary_text = long_text.encode()[
        SEGMENT_BYTES - 150 : SEGMENT_BYTES + 150
    ].decode(errors="ignore")
    texts = [
        digits,
        f"<{digits[:99]}>",
        f"<{digits[150:250]}>",
        digits[:100] + digits[200:],
        digits[20:70],
        digits[70:130],
        "a" * 100,
        "b" * 101,
        "\0" * 450,
        "é語" * 200,
        f"{long_text} {generate_text(1, 300)}",
        segment_boundary_text,
        *(
            f"{generate_text(seed, seed)} {replace_words(passage, seed)} {generate_text(-seed - 1, 9)}"
            for seed in range(2, 70)
        ),
        *[passage] * 20,
    ]
    return [*enumerate(texts, -3), *edge_case_rows(1000)]


def test_substring_dedup_matches_reference(spark, rows):
    assert_same_rows(
        remove_repeated_strings(documents(spark, rows)),
        reference_dedup_substrings(rows, 100),
    )


@pytest.mark.parametrize("min_bytes", [1, 14])
def test_short_substring_dedup_matches_reference_on_small_alphabet(spark, min_bytes):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices("a\0", k=rng.randrange(200))))
        for doc_id in range(60)
    ]
    assert_same_rows(
        remove_repeated_strings(documents(spark, rows), min_bytes, 5),
        reference_dedup_substrings(rows, min_bytes),
    )


def test_incremental_index_merges_equal_levels_and_matches_reference(spark, rows):
    index_v1 = SuffixIndex(shards=3).add(documents(spark, rows[2::3]), batches=4)
    index_v2 = index_v1.add(documents(spark, rows[::3]))
    index_v3 = index_v2.add(documents(spark, rows[1::3]))
    assert [sorted(index.levels) for index in (index_v1, index_v2, index_v3)] == [
        [2],
        [0, 2],
        [1, 2],
    ]
    assert index_v3.levels[2] is index_v1.levels[2]
    keys = [
        key
        for level_df in index_v3.levels.values()
        for (key,) in collect_tuples(level_df.select("key"))
    ]
    assert len(keys) == len(set(keys)) < sum(len(text or "") for _, text in rows) / 20
    assert_same_rows(
        cut_repeats(documents(spark, rows), index_v3, runs_per_group=5),
        reference_dedup_substrings(rows, 100),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, [])).isEmpty()


def test_repeated_strings_query_returns_digest_of_deduplicated_content(
    spark, small_data
):
    docs_pdf = pd.read_parquet(f"{small_data}/documents.parquet")
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in reference_dedup_substrings(
            list(zip(docs_pdf.doc_id, docs_pdf.text)), 100
        )
    ]
    assert_same_rows(repeated_strings(spark, small_data), expected)
