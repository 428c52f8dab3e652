"""Tests for WARC processing. All crawls, URLs and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest

from staylens.llm.warc import derive_records, read_warc, write_warc
from staylens.llm.warc.derivatives import build_derived_rows
from staylens.llm.warc.files import iter_records
from staylens.llm.warc.pages import parse_html
from staylens.llm.warc.records import Message, parse_record
from tests.llm.corpus import documents
from tests.support import collect_tuples

SAMPLE_HTML = (
    '<!DOCTYPE html><title>Caf&eacute;</title><script>if (a<b) s="</p>"</script><!-- <p>hidden</p> -->'
    """<P>One <b>bo</b>ld\n line<br>2 < 3 &amp; é</p><a title="a>b" HREF='/x?a=1&amp;b'>more</a><img src=pic.png>"""
)
EXPECTED_TEXT = "Café\nOne bold line\n2 < 3 & é\nmore"
GZIP_TEXT_HEADERS = "Content-Type: text/plain\r\nContent-Encoding: gzip"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(
    body: bytes,
    http_headers: str = "Content-Type: text/html",
    number: int = 1,
    kind: str = "response",
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-record-id: <urn:test:{number}>\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n"
        f"WARC-Target-URI: http://example.com/é\r\nWARC-Block-Digest: {sha1(block)}\r\n"
        f"WARC-Payload-Digest: {sha1(body)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def test_derived_records_are_linked_and_preserve_source_fields_and_digests():
    http_headers = (
        "Content-Type: text/html;\r\n charset=utf-8\r\nSet-Cookie: a\r\nSet-Cookie: b"
    )
    source = parse_record(data := response(SAMPLE_HTML.encode(), http_headers))
    metadata, conversion = (parse_record(row[-1]) for row in build_derived_rows(data))
    for record, record_type in ((metadata, "metadata"), (conversion, "conversion")):
        assert record.get("WARC-Type") == record_type
        assert record.get("WARC-Refers-To") == "<urn:test:1>"
        assert record.get("WARC-Block-Digest") == sha1(record.body)
        assert all(
            record.get(name) == source.get(name)
            for name in ("WARC-Date", "WARC-Target-URI")
        )
    assert (
        metadata.get("WARC-Concurrent-To")
        == conversion.get("WARC-Record-ID")
        != metadata.get("WARC-Record-ID")
    )
    assert conversion.body.decode() == EXPECTED_TEXT

    metadata_json = json.loads(metadata.body)
    assert metadata_json["warc"]["fields"] == list(map(list, source.fields))
    assert [value for _, value in metadata_json["http"]["fields"]] == [
        "text/html; charset=utf-8",
        "a",
        "b",
    ]
    assert metadata_json["digests"] == {
        "block": sha1(source.body),
        "payload": sha1(SAMPLE_HTML.encode()),
        "hold": True,
    }
    assert [link["url"] for link in metadata_json["page"]["links"]] == [
        "/x?a=1&b",
        "pic.png",
    ]


def chunked(body: bytes) -> bytes:
    return b"".join(
        b"%x;note\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in (body[:20], body[20:], b"")
    )


@pytest.mark.parametrize(
    ("body", "http"),
    [
        (
            chunked(gzip.compress(SAMPLE_HTML.encode(), mtime=0)),
            "Transfer-Encoding: chunked\r\nContent-Encoding: gzip",
        ),
        (zlib.compress(SAMPLE_HTML.encode(), wbits=-15), "Content-Encoding: deflate"),
        (SAMPLE_HTML.encode(), "Transfer-Encoding: chunked"),
        (SAMPLE_HTML.encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"),
        (
            f"<meta charset='cp1252'>{SAMPLE_HTML}".encode("cp1252"),
            "Content-Type: text/html",
        ),
        (SAMPLE_HTML.encode("utf-16"), "Content-Type: text/html"),
        (SAMPLE_HTML.encode(), "Content-Type: text/html; charset=hex"),
        (EXPECTED_TEXT.encode(), "Content-Type: text/plain"),
    ],
    ids=[
        "gzip",
        "deflate",
        "already unchunked",
        "declared",
        "meta",
        "marked",
        "no charset",
        "plain",
    ],
)
def test_decodes_transfer_content_and_character_encodings(body, http):
    assert (
        parse_record(build_derived_rows(response(body, http))[1][-1]).body.decode()
        == EXPECTED_TEXT
    )


def get_conversion_record(data: bytes) -> Message:
    return parse_record(build_derived_rows(data)[1][-1])


def test_reads_all_members_of_gzip_body():
    lines = [b"line %d\n" % i for i in range(5_000)]
    body = b"".join(map(gzip.compress, lines)) + b"\r\n"
    conversion = get_conversion_record(response(body, GZIP_TEXT_HEADERS))
    assert (
        conversion.body == b"".join(lines) and conversion.get("WARC-Truncated") is None
    )


def test_truncated_body_sets_warc_truncated_header():
    text = b" ".join(b"%d" % i for i in range(5_000))
    truncated = get_conversion_record(
        response(gzip.compress(text)[:2_000], GZIP_TEXT_HEADERS)
    )
    assert (
        truncated.body
        and text.startswith(truncated.body)
        and truncated.get("WARC-Truncated") == "unspecified"
    )
    declared_truncated = response(text).replace(
        b"WARC-Date", b"WARC-Truncated: length\r\nWARC-Date"
    )
    assert get_conversion_record(declared_truncated).get("WARC-Truncated") == "length"
    assert (
        get_conversion_record(response(b"", GZIP_TEXT_HEADERS)).get("WARC-Truncated")
        is None
    )


def test_body_size_limit_applies_to_combined_gzip_members(monkeypatch):
    monkeypatch.setattr("staylens.llm.warc.records.LARGEST_BODY", 1_000)
    ((*_, fault, _),) = build_derived_rows(
        response(gzip.compress(bytes(600)) * 2, GZIP_TEXT_HEADERS)
    )
    assert fault == "body_too_large"


@pytest.mark.parametrize("opener", ["<!--", "<script>", "<a b='", "<a ", "<", "&#1"])
def test_parses_unterminated_markup_in_linear_time(opener):
    assert parse_html("seen " + opener * 200_000 + "&#" + "1" * 5_000).text.startswith(
        "seen"
    )


def test_derive_records_handles_edge_cases_and_malformed_records(spark):
    valid_record = response(SAMPLE_HTML.encode())
    records = [
        valid_record,
        valid_record,
        response(b""),
        response(b"<p>long " * 700_000),
        valid_record.replace(b"line", b"lime"),
        response(b"\x89PNG", "Content-Type: image/png"),
        response(b"not zipped", "Content-Encoding: gzip"),
        response(b"", kind="request"),
        None,
        valid_record[:-40],
        valid_record.replace(b"HTTP/1.1", b"SMTP/1.1"),
        valid_record.replace(b"Content-Length: ", b"Content-Length: x"),
    ]
    input_df = documents(spark, list(enumerate(records)), "number int, record binary")
    derived_df = derive_records(input_df, carry=["number", "score"])
    paired_rows = [
        (number, kind, number != 4, None)
        for number in range(5)
        for kind in ("conversion", "metadata")
    ]
    reasons = ["not_warc", "cut_off", "not_http", "bad_header"]
    error_rows = [
        (number, None, None, reason) for number, reason in enumerate(reasons, 8)
    ]
    result_df = derived_df.select(
        "number", "record_type", "digests_hold", "fault"
    ).orderBy("number", "record_type")
    assert collect_tuples(result_df) == [
        *paired_rows,
        (5, "metadata", True, None),
        (6, "metadata", True, "bad_encoding"),
        *error_rows,
    ]
    assert (
        derived_df.filter("number < 2 AND score = 'mine'")
        .select("record")
        .distinct()
        .count()
        == 2
    )
    assert derive_records(input_df.filter("number < 0")).isEmpty()


def test_warc_write_read_round_trip(spark, tmp_path):
    records = [
        response(bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n\r\n", number=number)
        for number in range(7)
    ]
    write_warc(
        documents(spark, [(record,) for record in [*records, None]], "record binary"),
        str(tmp_path),
    )
    assert (
        sorted(record for _, record in collect_tuples(read_warc(spark, str(tmp_path))))
        == records
    )


def test_corrupt_file_yields_valid_records_then_one_malformed_record():
    first = response(b"one")
    second = response(SAMPLE_HTML.encode())
    assert list(iter_records(gzip.compress(first) + gzip.compress(second))) == [
        first,
        second,
    ]
    for corrupt_file in (
        first + second[:-30],
        first + b"noise\r\n\r\n",
        gzip.compress(first) + gzip.compress(second)[:-30],
    ):
        valid_record, malformed_record = iter_records(corrupt_file)
        assert (
            valid_record == first
            and build_derived_rows(malformed_record)[0][-1] is None
        )
