"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published examples."""

import hashlib
import random
import re

import pandas as pd
import pytest

from staylens.llm.pii import find_personal_data, redact_personal_data
from staylens.llm.queries import personal_data
from tests.llm.corpus import documents, edge_case_rows, uses_python_workers
from tests.support import assert_same_rows, collect_tuples


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def spans_by_hand(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_pii_spans(spark, texts: list[str]) -> list[list[dict]]:
    return [
        spans
        for _, spans in sorted(
            collect_tuples(find_personal_data(documents(spark, list(enumerate(texts)))))
        )
    ]


def test_optimised_patterns_match_reference_patterns(spark):
    fragments = [
        *"0129..--+@@() ax😀é\n",
        "4111 1111 1111 1111",
        "10.0.",
        "255",
        "256",
        "+44 20 7946",
        "b.org",
        "0" * 11,
    ]
    rng = random.Random(0)
    rows = [
        *((doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(1500)),
        *edge_case_rows(2000),
    ]
    result_df = find_personal_data(documents(spark, rows))
    actual = [
        (
            doc_id,
            [
                (span["kind"], span["start"], span["end"])
                for span in spans
                if span["kind"] in REFERENCE_RULES
            ],
        )
        for doc_id, spans in collect_tuples(result_df)
    ]
    assert_same_rows(actual, [(doc_id, spans_by_hand(text)) for doc_id, text in rows])
    assert {span[0] for _, spans in actual for span in spans} == set(REFERENCE_RULES)
    assert not uses_python_workers(result_df)


def test_validates_checksums_and_scores_matches_by_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.8)],
        "IBAN: DE89370400440532013000.": [("iban", 1.0)],
        "IBAN: DE89370400440532013001.": [],
        "4111-1111-1111-1111": [("card", 0.75)],
        "order 4111111111111111": [("card", 0.55)],
        "4111111111111111 is my Visa": [("card", 1.0)],
        "card 4111111111111112": [],
        "SSN 219-09-9999": [("ssn", 0.6)],
        "SSN 666-09-9999": [],
        "SSN" + " " * 50 + "219-09-9999": [],
        "call (202) 555-0143": [("local_number", 0.6)],
        "recall (202) 555-0143": [],
        "call +1 (202) 555-0143": [("phone", 1.0)],
    }
    actual = [
        [(span["kind"], round(span["score"], 6)) for span in spans]
        for spans in find_pii_spans(spark, list(expected))
    ]
    assert dict(zip(expected, actual)) == expected


def test_adversarial_input_does_not_overflow_or_hang(spark):
    texts = [
        "1" * 500_000,
        "1 " * 300_000,
        "a" * 500_000 + "@",
        "a@b" + ".c" * 200_000,
        "é a@b.c 1.2.3.4" * 20_000,
    ]
    assert list(map(len, find_pii_spans(spark, texts))) == [0, 0, 0, 1, 40_000]


def test_redacts_pii_and_preserves_other_content(spark):
    redactions = {
        "😀 jo@example.com, é 192.0.2.1": "😀 [EMAIL], é [IP]",
        "192.0.2.1@example.com!": "[EMAIL]!",
        "to +1 202 555 0143@example.com.": "to [PHONE].",
        "version 300.1.2.3": "version 300.1.2.3",
    }
    input_df, expected_df = (
        documents(spark, [*enumerate(texts), *edge_case_rows(10)])
        for texts in (redactions, redactions.values())
    )
    assert_same_rows(redact_personal_data(input_df), expected_df)


@pytest.mark.parametrize("operator", [find_personal_data, redact_personal_data])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).isEmpty()


def test_personal_data_query_returns_span_counts_and_digest(spark, data):
    def build_expected_row(doc_id: int, spans: list[tuple]) -> tuple:
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return doc_id, *counts, hashlib.sha256(serialised.encode()).hexdigest()

    docs_pdf = pd.read_parquet(f"{data}/documents.parquet")
    expected = list(
        map(build_expected_row, docs_pdf.doc_id, map(spans_by_hand, docs_pdf.text))
    )
    assert_same_rows(personal_data(spark, data).drop("spans"), expected)


def test_iban_span_excludes_trailing_uppercase_and_numeric_tokens(spark):
    # Published example IBANs. The last case is from a country with no configured IBAN length.
    ibans = [
        "BE68 5390 0754 7034",
        "AT611904300234573201",
        "DE89370400440532013000",
        "GB82 WEST 1234 5698 7654 32",
    ]
    cases = [
        (iban, suffix)
        for iban in ibans
        for suffix in (" BIC ABCDEFGH", " 250 EUR", " SEPA", ".", "")
    ]
    cases.append(("SD21 2901 0501 2340 01", "."))
    rows = [
        (doc_id, f"Pay {iban}{suffix}") for doc_id, (iban, suffix) in enumerate(cases)
    ]
    spans_df = find_personal_data(documents(spark, rows)).selectExpr(
        "doc_id", "inline(spans)"
    )
    actual = spans_df.where("kind = 'iban'").select("doc_id", "start", "end").collect()
    assert sorted(actual) == [
        (doc_id, 4, 4 + len(iban)) for doc_id, (iban, _) in enumerate(cases)
    ]
