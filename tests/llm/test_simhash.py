import re

import pandas as pd
import pytest
import xxhash

from staylens.llm.queries import simhash_groups
from staylens.llm.simhash import drop_near_duplicates, near_duplicate_groups, simhash
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    replace_words,
    reference_connected_components,
)
from tests.support import assert_same_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    bit_strings = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def reference_duplicate_groups(
    fingerprints: dict[int, int], radius: int
) -> dict[int, int]:
    return reference_connected_components(
        list(fingerprints),
        lambda left, right: (fingerprints[left] ^ fingerprints[right]).bit_count()
        <= radius,
    )


@pytest.fixture(scope="module")
def rows():
    """Return a near-duplicate chain whose ends are only transitively connected, exact duplicates and unrelated texts."""
    chain_texts = [
        replace_words(generate_text(0, 400), *range(0, 5 * step, 5))
        for step in range(40)
    ]
    texts = [
        *chain_texts,
        *[generate_text(1, 50).upper()] * 60,
        *(generate_text(seed, seed % 9) for seed in range(2, 80)),
    ]
    return [*enumerate(texts), *edge_case_rows(1000)]


@pytest.mark.parametrize(("radius", "tile_size"), [(4, 3), (20, 1000)])
def test_near_duplicate_groups_match_pairwise_reference(spark, rows, radius, tile_size):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    groups = reference_duplicate_groups(
        {doc_id: bits for doc_id, bits in fingerprints.items() if doc_id is not None},
        radius,
    )
    assert len(set(groups.values())) < len(set(fingerprints.values())) - 10
    signed_fingerprints = {
        doc_id: bits - (bits >> 63 << 64) for doc_id, bits in fingerprints.items()
    }
    result_df = near_duplicate_groups(
        documents(spark, rows), radius=radius, tile_size=tile_size
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, signed_fingerprints[doc_id], groups.get(doc_id))
            for doc_id, _ in rows
        ],
    )


def test_simhash_matches_reference_for_large_shingle_counts():
    text = "again " * 70_000 + generate_text(0, 60_000)
    assert simhash(text.encode(), 4) % 2**64 == reference_simhash(text)


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    input_df = documents(
        spark,
        [
            (3, "One two"),
            (1, "one\ntwo"),
            (2, None),
            (4, ""),
            (5, "three"),
            (None, "three"),
        ],
    )
    assert_same_rows(
        drop_near_duplicates(input_df),
        input_df.where("doc_id IN (1, 2, 5) OR doc_id IS NULL"),
    )


def test_simhash_groups_query_returns_hex_fingerprints_and_group_ids(spark, small_data):
    texts = pd.read_parquet(f"{small_data}/documents.parquet").set_index("doc_id").text
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in reference_duplicate_groups(fingerprints, 4).items()
    ]
    assert_same_rows(simhash_groups(spark, small_data), expected)
