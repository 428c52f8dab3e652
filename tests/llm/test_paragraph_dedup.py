from itertools import batched

import numpy as np
import pandas as pd
import pytest

from staylens.llm.minhash import (
    Banding,
    Shingles,
    jaccard,
    jaccard_matrix,
    extract_shingles,
    words_of,
)
from staylens.llm.paragraph_dedup import ParagraphRules, remove_repeated_paragraphs
from staylens.llm.queries import deduplicated_paragraphs
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    replace_words,
    reference_connected_components,
)
from tests.support import assert_same_rows, collect_tuples


def reference_split_paragraphs(text: str) -> list[tuple[list[int], list[bytes]]]:
    """Return (line numbers, words) per paragraph: a long line, a long run of short lines, or an entire short text."""
    runs, prev_is_short = [], False
    for line_no, line in enumerate(text.split("\n")):
        if words := line.encode().lower().split():
            if len(words) >= 8 or not prev_is_short:
                runs.append(([], []))
            runs[-1][0].append(line_no)
            runs[-1][1].extend(words)
            prev_is_short = len(words) < 8
    return [run for run in runs if len(run[1]) >= 8 or len(runs) == 1]


def reference_dedup_paragraphs(rows: list[tuple]) -> list[tuple]:
    """Deduplicate paragraphs by pairwise Jaccard similarity, keeping the first in each cluster."""
    paragraphs = {
        (doc_id, line_nos[0]): (line_nos, words)
        for doc_id, text in rows
        if doc_id is not None
        for line_nos, words in reference_split_paragraphs(text or "")
    }
    shingles = {
        key: (
            {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
            if len(words) >= 8
            else {b" ".join(words)}
        )
        for key, (_, words) in paragraphs.items()
    }

    def is_near_duplicate(left: tuple, right: tuple) -> bool:
        overlap = len(shingles[left] & shingles[right])
        return 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap)

    canonical = {
        key: root
        for key, root in reference_connected_components(
            list(shingles), is_near_duplicate
        ).items()
        if key != root
    }
    canonical = {
        (key[0], line_no): root
        for key, root in canonical.items()
        for line_no in paragraphs[key][0]
    }

    def dedup_document(doc_id: int, text: str) -> tuple:
        lines = dict(enumerate((text or "").split("\n")))
        removed_lines = [line_no for line_no in lines if (doc_id, line_no) in canonical]
        removed = [
            dict(
                zip(
                    ("line", "kept_doc_id", "kept_line"),
                    (line_no, *canonical[doc_id, line_no]),
                )
            )
            for line_no in removed_lines
        ]
        return (
            doc_id,
            text
            and "\n".join(
                lines[line_no] for line_no in lines if line_no not in removed_lines
            ),
            removed,
        )

    return [dedup_document(*row) for row in rows]


def reference_duplicate_word_positions(rows: list[tuple]) -> dict[int, set[tuple]]:
    """Map each document ID to the (line, word index) positions covered by 50-word windows seen in an earlier document."""
    first_doc_by_window, duplicate_positions = {}, {}
    for doc_id, text in sorted(rows):
        lines = [line.split() for line in (text or "").encode().lower().split(b"\n")]
        words = [word for line in lines for word in line]
        positions = [
            (line_no, i) for line_no, line in enumerate(lines) for i in range(len(line))
        ]
        duplicate_positions[doc_id] = set()
        for i in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(b" ".join(words[i : i + 50]), doc_id)
                < doc_id
            ):
                duplicate_positions[doc_id].update(positions[i : i + 50])
    return duplicate_positions


def assert_removes_exactly_duplicate_passages(spark, rows: list[tuple]) -> None:
    text_by_id = dict(rows)
    duplicate_positions = reference_duplicate_word_positions(rows)
    actual = collect_tuples(remove_repeated_paragraphs(documents(spark, rows)))
    assert len(actual) == len(rows) and any(duplicate_positions.values())
    for doc_id, text, removed, passages in actual:
        removed_lines = {entry["line"] for entry in removed}
        removed_positions = [
            (span["line"], i)
            for span in passages
            for i in range(span["start"], span["end"])
        ]
        assert removed_positions == sorted(
            pos for pos in duplicate_positions[doc_id] if pos[0] not in removed_lines
        )
        assert (text or "").encode().split() == [
            word
            for line_no, line in enumerate(
                (text_by_id[doc_id] or "").encode().split(b"\n")
            )
            for i, word in enumerate(line.split())
            if line_no not in removed_lines
            and (line_no, i) not in duplicate_positions[doc_id]
        ]


def wrap_text(text: str, words_per_line: int, line_break: str = "\n") -> str:
    return line_break.join(map(" ".join, batched(text.split(" "), words_per_line)))


def test_paragraph_dedup_matches_pairwise_reference(spark):
    chain_text = generate_text(0, 70)
    hot_bucket_text = generate_text(1, 40)
    borderline_text = generate_text(2, 49)
    # These LSH false positives share buckets and only some have a near-duplicate, so tiled comparison must find the edges.
    false_positives = [
        replace_words(hot_bucket_text, 20, word=f"own{i}") for i in range(40)
    ]
    paragraphs = [
        *(replace_words(chain_text, *range(5, 5 + 6 * step, 6)) for step in range(8)),
        *false_positives,
        *(f"{paragraph} twin" for paragraph in false_positives[::4]),
        *[hot_bucket_text] * 30,
        hot_bucket_text.replace(" ", " \t").replace("a", "A"),
        borderline_text,
        replace_words(borderline_text, 20),
        replace_words(borderline_text, 30, 31),
    ]
    texts = [
        f"{generate_text(100 + i, 20)}\nToo short to count.\n\n{paragraph}\n"
        for i, paragraph in enumerate(paragraphs)
    ]
    rows = [
        *zip(range(len(texts), 0, -1), texts),
        (500, "\n".join([generate_text(3, 9)] * 3)),
        (501, chain_text),
        *edge_case_rows(1000),
    ]
    result_df = remove_repeated_paragraphs(
        documents(spark, rows), ParagraphRules(tile_words=2_000)
    )
    assert_same_rows(
        result_df, [(*row, []) for row in reference_dedup_paragraphs(rows)]
    )


def test_deduplicates_short_line_runs_and_short_texts_but_keeps_isolated_short_lines(
    spark,
):
    verse_text = wrap_text(generate_text(0, 8), 3, "\n\n")
    list_text = generate_text(1, 40)
    texts = [
        verse_text,
        wrap_text(list_text, 5),
        "Read more",
        f"Read more\n{generate_text(2, 20)}\n{wrap_text(generate_text(3, 7), 4)}",
        f"Read more\n{generate_text(4, 20)}\n{wrap_text(generate_text(3, 7), 4)}",
        verse_text,
        f"Read more\n{generate_text(5, 20)}\n{wrap_text(replace_words(list_text, 39), 7)}\n{generate_text(6, 20)}",
        "Read more",
    ]
    actual = sorted(
        collect_tuples(
            remove_repeated_paragraphs(documents(spark, list(enumerate(texts))))
        )
    )

    def build_removals(line_nos: range, kept_doc_id: int) -> list[dict]:
        return [
            {"line": line_no, "kept_doc_id": kept_doc_id, "kept_line": 0}
            for line_no in line_nos
        ]

    assert actual == [
        *((doc_id, text, [], []) for doc_id, text in enumerate(texts[:5])),
        (5, "\n", build_removals(range(0, 5, 2), 0), []),
        (
            6,
            f"Read more\n{generate_text(5, 20)}\n{generate_text(6, 20)}",
            build_removals(range(2, 8), 1),
            [],
        ),
        (7, "", build_removals(range(1), 2), []),
    ]


def test_removes_embedded_duplicate_passages_and_keeps_first_occurrence(spark):
    rows = [
        (
            i,
            f"Title\n {generate_text(100 + i, 60 + i)} {generate_text(i % 10, 50)} {generate_text(200 + i, 70)}",
        )
        for i in range(30)
    ]
    actual = sorted(collect_tuples(remove_repeated_paragraphs(documents(spark, rows))))
    assert actual[:10] == [(*row, [], []) for row in rows[:10]]
    for (i, input_text), (_, text, removed, (span,)) in zip(
        rows[10:], actual[10:], strict=True
    ):
        assert not removed and span["line"] == 1
        assert 60 + i <= span["start"] <= span["end"] - 33 and span["end"] <= 110 + i
        words = input_text.split()[1:]
        assert text == "Title\n " + " ".join(
            words[: span["start"]] + words[span["end"] :]
        )


def test_passage_dedup_matches_reference_regardless_of_line_breaks(spark):
    layouts = [
        (500, "\n"),
        (45, "\n"),
        (23, "\r\n"),
        (9, "\n\n"),
        (4, " \n\t"),
        (1, "\n"),
    ]
    texts = [
        wrap_text(
            f"{generate_text(1000 * length + i, 20 + i)} {generate_text(length, length)} {generate_text(999 * length + i, 30)}",
            *layout,
        )
        for length in (40, 49, 50, 51, 65, 200)
        for i, layout in enumerate(layouts)
    ]
    # Use overlapping slices of one text so that a single span combines passages from different documents.
    base_words = generate_text(7, 160).split(" ")
    texts += [
        wrap_text(" ".join(base_words[start : start + 55]), 10 + start)
        for start in (60, 0, 3, 57, 100, 30, 64, 1)
    ]
    rows = list(enumerate([*texts, " ".join(base_words)]))
    assert_removes_exactly_duplicate_passages(spark, [*rows, rows[12], rows[-1]])


def test_passage_dedup_matches_reference_on_documents_table(spark, data):
    docs_pdf = pd.read_parquet(f"{data}/documents.parquet")
    assert_removes_exactly_duplicate_passages(
        spark, list(zip(docs_pdf.doc_id, docs_pdf.text))
    )


def test_tuned_banding_reaches_target_recall():
    banding = Banding.tuned(0.8, recall=0.9, hashes=30)
    assert banding == Banding(bands=6, rows=5)
    originals = [generate_text(seed, 49) for seed in range(1_500)]
    corpora = (originals, [replace_words(text, 20) for text in originals])
    original_keys, edited_keys = (
        banding.keys(Shingles.of([words_of(text.encode()) for text in corpus], 5))
        for corpus in corpora
    )
    assert (original_keys == edited_keys).any(axis=1).mean() == pytest.approx(
        banding.collision_chance(0.8), abs=0.025
    )
    with pytest.raises(ValueError, match="recall"):
        Banding.tuned(0.1, recall=0.9999, hashes=8)


def test_jaccard_matrix_matches_pairwise_jaccard():
    texts = [
        text.encode()
        for text in (
            generate_text(0, 9_000),
            replace_words(generate_text(0, 10_000), 5, 500),
            generate_text(0, 7),
            generate_text(1, 9),
        )
    ]
    shingle_sets = [extract_shingles(text, 5) for text in texts]
    expected = [
        [jaccard(left, right) for right in shingle_sets] for left in shingle_sets
    ]
    np.testing.assert_array_equal(
        np.triu(jaccard_matrix(texts, 5), 1), np.triu(expected, 1)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_paragraphs(documents(spark, [])).isEmpty()


def test_deduplicated_paragraphs_query_matches_reference(spark, small_data):
    docs_pdf = pd.read_parquet(f"{small_data}/documents.parquet")
    expected = reference_dedup_paragraphs(list(zip(docs_pdf.doc_id, docs_pdf.text)))
    actual = sorted(collect_tuples(deduplicated_paragraphs(spark, small_data)))
    for (doc_id, count, removed, passages, text), expected_row in zip(
        actual, sorted(expected), strict=True
    ):
        assert (doc_id, removed, count) == (
            expected_row[0],
            expected_row[2],
            len(removed) + len(passages),
        )
        assert len(text.split()) + sum(
            span["end"] - span["start"] for span in passages
        ) == len(expected_row[1].split())
        assert passages or text == expected_row[1]
