import random
import re

import pytest

from staylens.llm.decontamination import (
    build_postings,
    contamination_report,
    drop_contaminated,
    find_benchmark_text,
)
from staylens.operators import joins
from staylens.storage import stage
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    uses_python_workers,
)
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id bigint, text string"


def reference_tokenise(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination_report(
    rows: list[tuple], items: list[tuple], window: int, slop: int
) -> list[tuple]:
    """Build the expected report by checking every benchmark phrase at every token position."""
    phrases = [
        (item_id, tokens[pos : pos + window])
        for item_id, text in items
        if (tokens := reference_tokenise(text))
        for pos in range(max(len(tokens) - window + 1, 1))
    ]

    def build_report_row(doc_id: int | None, tokens: list[bytes]) -> tuple:
        matched_positions = set()
        exact_ids = set()
        near_ids = set()
        for pos, token in enumerate(tokens if doc_id is not None else []):
            for item_id, phrase in (entry for entry in phrases if entry[1][0] == token):
                lookahead = iter(tokens[pos : pos + len(phrase) + slop])
                if tokens[pos : pos + len(phrase)] == phrase:
                    matched_positions.update(range(pos, pos + len(phrase)))
                    exact_ids.add(item_id)
                elif all(term in lookahead for term in phrase):
                    near_ids.add(item_id)
        return (
            doc_id,
            len(tokens),
            len(matched_positions),
            sorted(exact_ids - {None}),
            sorted(near_ids - exact_ids - {None}),
        )

    return [build_report_row(doc_id, reference_tokenise(text)) for doc_id, text in rows]


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_exact_and_near_matches_agree_with_reference(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)

    def make_random_text(num_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b", "c7", "é", "É", "Dé"]) + rng.choice(" \n_,")
            for _ in range(num_words)
        )

    items = [(item_id, make_random_text(rng.randint(3, 9))) for item_id in range(14)]
    items += [
        items[0],
        (20, None),
        (21, "?!"),
        (22, "X"),
        (None, make_random_text(5)),
        (23, generate_text(1000, 9)),
        (24, "a b absent"),
    ]
    rows = [
        *((doc_id, make_random_text(rng.randrange(90))) for doc_id in range(150)),
        *edge_case_rows(1000),
    ]
    expected = reference_contamination_report(rows, items, window=5, slop=2)
    assert 20 < sum(bool(row[3]) for row in expected) < 140 and any(
        row[4] for row in expected
    )
    assert_same_rows(
        contamination_report(
            documents(spark, rows), documents(spark, items, ITEM_SCHEMA), 5, 2
        ),
        expected,
    )


def test_finds_match_positions_using_staged_postings(spark):
    input_df = documents(
        spark,
        [
            (1, "so: Red fox ran, red old fox ran"),
            (2, "fox red ran"),
            (3, "red a fox b ran"),
        ],
    )
    assert not uses_python_workers(build_postings(input_df))
    benchmark_df = documents(spark, [(9, "red fox ran")], ITEM_SCHEMA)
    matches_df = find_benchmark_text(
        input_df, benchmark_df, slop=1, postings=stage(build_postings(input_df))
    )
    assert_same_rows(matches_df, [(1, 9, 1, 4, 0), (1, 9, 4, 8, 1)])


def test_empty_benchmark_drops_no_rows(spark):
    input_df = documents(spark, edge_case_rows(0))
    assert_same_rows(
        drop_contaminated(input_df, documents(spark, [], ITEM_SCHEMA)), input_df
    )
