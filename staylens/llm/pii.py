"""PII detection and redaction using only native Spark expressions, with no shuffle.

A regex finds candidate spans, a check such as Luhn or mod-97 validates them, and context keywords raise or lower their
score. Every pattern runs in linear time and constant stack space, and offsets come from cumulative sums of match and
gap lengths, so the cost stays close to linear in text length even for long texts with many matches.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    flatten,
    forall,
    greatest,
    least,
    left,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from staylens.llm.arrays import let, prefix_scan, cumulative_sums

CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.5

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
}


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one PII type.

    A match of ``pattern`` that passes ``confirm`` gets the base ``score``. A nearby ``supporting`` keyword adds
    ``CONTEXT_BOOST`` and a nearby ``doubting`` keyword subtracts ``CONTEXT_PENALTY``. Texts that do not contain the
    substring ``mark`` are skipped.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting: str
    doubting: str
    mark: str = ""


def _strip_non_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _to_digit_array(digits: Column) -> Column:
    return regexp_extract_all(digits, lit("[0-9]"), 0).cast("array<int>")


def is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = transform(
        reverse(_to_digit_array(value)),
        lambda digit, idx: when(idx % 2 == 1, doubled[digit]).otherwise(digit),
    )
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        F.length(_strip_non_digits(value)).between(12, 19), total % 10 == 0
    ).otherwise(False)


def is_iban(value: Column) -> Column:
    """Check for 15 to 34 alphanumeric characters that equal 1 modulo 97 after moving the first four to the end."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    def is_valid(chars: Column) -> Column:
        rotated = concat(F.slice(chars, 5, 30), F.slice(chars, 1, 4))
        return size(chars).between(15, 34) & (
            aggregate(rotated, lit(0), update_remainder) == 1
        )

    return let(regexp_extract_all(value, lit("[A-Z0-9]"), 0), is_valid)


def _iban_pattern() -> str:
    """Build an IBAN regex with per-country lengths, so a trailing ``BIC`` or amount does not break the checksum."""
    by_country = (
        f"(?<=(?:{codes})..)(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES.items()
    )
    account_pattern = "|".join(
        [*by_country, "(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"]
    )
    return (
        f"[A-Z](?<![A-Za-z0-9]{{2}})[A-Z][0-9]{{2}}(?:{account_pattern})(?![A-Za-z0-9])"
    )


def is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def is_phone_number(value: Column) -> Column:
    return F.length(_strip_non_digits(value)).between(9, 15)


def is_social_security_number(value: Column) -> Column:
    """Check that none of the three SSN parts falls in a range that is never issued."""
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


# The first five PII types score above MIN_SCORE in any context. The last two need a supporting keyword to reach it.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        score=0.9,
        supporting="e-?mail|mailto|contact|write",
        doubting="git|ssh|scp",
        mark="@",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        is_ip_address,
        score=0.75,
        supporting="ip|address|host|server|client",
        doubting="version|release|section|chapter",
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        is_card_number,
        score=0.75,
        supporting="card|credit|debit|visa|mastercard|amex|karte|carte|tarjeta",
        doubting="isbn|imei|order|serial|tracking",
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        is_phone_number,
        score=0.75,
        supporting="phone|telephone|tel|mobile|call|fax|telefon",
        doubting="sum|total|offset",
        mark="+",
    ),
    Recogniser(
        "iban",
        _iban_pattern(),
        is_iban,
        score=0.8,
        supporting="iban|account|bank|transfer|konto|compte|cuenta",
        doubting="serial|tracking",
    ),
    Recogniser(
        "ssn",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        is_social_security_number,
        score=0.3,
        supporting="ssn|social security|taxpayer",
        doubting="order|part|invoice",
        mark="-",
    ),
    Recogniser(
        "local_number",
        r"[0-9(](?<![0-9+().-]{2})(?<![0-9] .)[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])",
        is_phone_number,
        score=0.3,
        supporting="phone|telephone|tel|mobile|call|fax|telefon",
        doubting="order|part|invoice",
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``: the ``kind``, ``start``, ``end`` and ``score`` of each PII match.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then by recogniser order;
    spans of different types may overlap. Null and empty texts have no spans. Rows are processed independently, so ids
    may be null or duplicated.
    """
    spans = _detect_spans(col("text"), recognisers, min_score)
    projected = transform(
        spans,
        lambda span: struct(
            *(span[n].alias(n) for n in ("kind", "start", "end", "score"))
        ),
    )
    return documents.select("doc_id", projected.alias("spans"))


def redact_personal_data(
    documents: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder such as ``[EMAIL]``. Other text and nulls are unchanged.

    Overlapping matches are merged into one placeholder, using the type of the first.
    """
    text = col("text")
    redacted = let(
        _detect_spans(text, recognisers, min_score),
        lambda spans: when(size(spans) > 0, _redact_spans(text, spans)).otherwise(text),
    )
    return documents.withColumn("text", redacted)


def _detect_spans(
    text: Column, recognisers: Sequence[Recogniser], min_score: float
) -> Column:
    validated = [
        _validate_matches(text, recogniser, rank)
        for rank, recogniser in enumerate(recognisers)
    ]
    all_spans = flatten(array_compact(array(*validated)))
    return sort_array(F.filter(all_spans, lambda span: span.score >= min_score))


def _validate_matches(text: Column, recogniser: Recogniser, rank: int) -> Column:
    """Return one recogniser's scored spans, with a null element per invalid match, or null if nothing matches."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
            return cumulative_sums(
                transform(
                    matches, lambda value, idx: length_fn(gaps[idx]) + length_fn(value)
                )
            )

        def build_span(
            value: Column, idx: Column, char_ends: Column, byte_ends: Column
        ) -> Column:
            return struct(
                (char_ends[idx] - F.length(value)).alias("start"),
                lit(rank).alias("rank"),
                char_ends[idx].alias("end"),
                lit(recogniser.kind).alias("kind"),
                _score_with_context(recogniser, gaps[idx], gaps[idx + 1]).alias(
                    "score"
                ),
                (byte_ends[idx] - octet_length(value)).alias("start_byte"),
                byte_ends[idx].alias("end_byte"),
            )

        return let(
            array(compute_end_offsets(F.length), compute_end_offsets(octet_length)),
            lambda ends: transform(
                matches,
                lambda value, idx: when(
                    recogniser.confirm(value), build_span(value, idx, ends[0], ends[1])
                ),
            ),
        )

    def build_spans_if_matched(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(
                split(text, recogniser.pattern), lambda gaps: build_spans(matches, gaps)
            ),
        )

    candidates = regexp_extract_all(text, lit(recogniser.pattern), 0)
    return when(text.contains(recogniser.mark), let(candidates, build_spans_if_matched))


def _score_with_context(
    recogniser: Recogniser, before: Column, after: Column
) -> Column:
    """Score a match using up to ``CONTEXT_CHARACTERS`` on each side, stopping at another match of the same type."""
    context_size = lit(CONTEXT_CHARACTERS)
    context = concat_ws(" ", right(before, context_size), left(after, context_size))

    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{keywords})\b").cast("int")

    adjusted = (
        recogniser.score
        + CONTEXT_BOOST * has_keyword(recogniser.supporting)
        - CONTEXT_PENALTY * has_keyword(recogniser.doubting)
    )
    return least(adjusted, lit(1.0))


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Uses byte offsets, since each string slice would rescan from the start."""

    def build_redacted_text(encoded: Column, max_ends: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return substring(encoded, start + 1, end - start).cast("string")

        def render_segment(span: Column, idx: Column) -> Column:
            label = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start_byte >= max_ends[idx],
                concat(slice_bytes(max_ends[idx], span.start_byte), label),
            )

        suffix = slice_bytes(element_at(max_ends, -1), F.length(encoded))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    prior_max_ends = array_prepend(prefix_scan(spans.end_byte, greatest), 0)
    return let(
        text.cast("binary"),
        lambda encoded: let(
            prior_max_ends, lambda max_ends: build_redacted_text(encoded, max_ends)
        ),
    )
