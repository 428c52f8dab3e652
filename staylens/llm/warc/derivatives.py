"""Derive metadata and plain-text records from crawl responses. Records are processed independently, with no shuffle."""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylens.llm.batches import pieces
from staylens.llm.warc.pages import Page, decode_content, parse_html
from staylens.llm.warc.records import (
    InvalidRecordError,
    Message,
    verify_digest,
    compute_digest,
    decode_transfer_encoding,
    format_record,
    decompress_entity,
    parse_record,
    parse_response,
)

_DERIVED_SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, source_digest string, "
    "digests_hold boolean, fault string, record binary"
)
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_CHUNK_BYTES = 4 << 20


def derive_records(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Derive a ``metadata`` and a ``conversion`` record from each HTTP response in the binary column ``record``.

    Both reference the response's id, target URI and date, and the metadata record links to the conversion record.
    The metadata is JSON with the source's WARC and HTTP headers in their original order, its digests, and the page's
    title and links. The conversion record holds the page text and is only produced for HTML and plain text, including
    empty pages. New ids are derived deterministically from the source id, so reruns, task retries and duplicate rows
    produce identical bytes. The conversion record is marked ``WARC-Truncated`` if its source is, or if a compressed
    body is truncated.

    The output has the pass-through columns in ``carry``, then ``record_type``, ``record_id``, ``refers_to``,
    ``target_uri``, the payload's ``source_digest``, ``digests_hold`` (null if the source declares no digests),
    ``fault`` and ``record``. Non-response records are skipped. A null or malformed record produces one row with only
    ``fault`` set. A body that cannot be decoded produces a metadata record with ``fault`` set.
    """
    derived_schema = StructType.fromDDL(_DERIVED_SCHEMA)
    if conflicting_columns := {name.lower() for name in carry} & set(
        derived_schema.names
    ):
        raise ValueError(
            f"Rename these columns to carry them along: {sorted(conflicting_columns)}."
        )
    arrow_types = to_arrow_schema(derived_schema).types
    input_records = records.select(*carry, col("record").cast("binary"))
    output_schema = StructType([*input_records.schema[:-1], *derived_schema])
    column_names = output_schema.names

    def convert_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, "record", _CHUNK_BYTES):
            sources = enumerate(chunk["record"].to_pylist())
            if rows := [
                (index, *row)
                for index, data in sources
                for row in build_derived_rows(data or b"")
            ]:
                source_indices, *columns = zip(*rows)
                passthrough_columns = [
                    column.take(pa.array(source_indices))
                    for column in chunk.columns[:-1]
                ]
                yield pa.record_batch(
                    [*passthrough_columns, *map(pa.array, columns, arrow_types)],
                    names=column_names,
                )

    return input_records.mapInArrow(convert_batches, output_schema)


def build_derived_rows(data: bytes) -> list[tuple]:
    """Build the ``derive_records`` output rows for a single WARC record."""
    try:
        source = parse_record(data)
        if (source.get("WARC-Type") or "").lower() != "response":
            return []
        status, response = parse_response(source.body)
    except InvalidRecordError as exc:
        return [(None, None, None, None, None, None, str(exc), None)]

    entity = decode_transfer_encoding(response)
    page, is_complete, error_message = None, True, None
    try:
        page, is_complete = _parse_page(response, entity)
    except InvalidRecordError as exc:
        error_message = str(exc)

    source_id = source.get("WARC-Record-ID")
    target_uri = source.get("WARC-Target-URI")
    digests = _resolve_digests(source, response, entity)

    def build_row(
        record_type: str,
        record_id: str,
        extra_fields: dict[str, str | None],
        block: str,
    ) -> tuple:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": source.get("WARC-Date"),
            "WARC-Target-URI": target_uri,
            "WARC-Refers-To": source_id,
        }
        record = format_record(fields | extra_fields, block.encode(errors="replace"))
        return (
            record_type,
            record_id,
            source_id,
            target_uri,
            digests["payload"],
            digests["hold"],
            error_message,
            record,
        )

    conversion_id = page and _derived_id(source_id, "conversion")
    metadata = {
        "warc": {"version": source.first_line, "fields": source.fields},
        "http": {
            "status": status,
            "status_line": response.first_line,
            "fields": response.fields,
        },
        "digests": digests,
        "payload_length": len(entity),
        "page": page
        and {"title": page.title, "links": page.links, "conversion": conversion_id},
    }
    metadata_fields = {
        "WARC-Concurrent-To": conversion_id,
        "Content-Type": "application/json",
    }
    rows = [
        build_row(
            "metadata",
            _derived_id(source_id, "metadata"),
            metadata_fields,
            json.dumps(metadata),
        )
    ]
    if page:
        truncation_reason = source.get("WARC-Truncated") or (
            None if is_complete else "unspecified"
        )
        conversion_fields = {
            "WARC-Truncated": truncation_reason,
            "Content-Type": "text/plain; charset=utf-8",
        }
        rows.append(
            build_row("conversion", conversion_id, conversion_fields, page.text)
        )
    return rows


def _parse_page(response: Message, entity: bytes) -> tuple[Page | None, bool]:
    """Return the parsed page and whether its body is complete. A missing Content-Type defaults to HTML."""
    content_type = response.get("Content-Type") or _HTML_TYPES[0]
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None, True
    content, is_complete = decompress_entity(entity, response.get("Content-Encoding"))
    text = decode_content(content, content_type)
    return (parse_html(text) if media_type in _HTML_TYPES else Page(text)), is_complete


def _resolve_digests(source: Message, response: Message, entity: bytes) -> dict:
    """Verify the source's declared digests and compute any that are missing.

    Crawlers hash the payload either before or after decoding chunked transfer encoding, so both are accepted.
    """
    block = source.get("WARC-Block-Digest")
    payload = source.get("WARC-Payload-Digest")
    checks = {
        verify_digest(block, source.body),
        verify_digest(payload, entity) or verify_digest(payload, response.body),
    }
    return {
        "block": block or compute_digest(source.body),
        "payload": payload or compute_digest(entity),
        "hold": None if checks == {None} else False not in checks,
    }


def _derived_id(source_id: str, record_type: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{record_type}')}>"
