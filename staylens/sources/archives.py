"""Read ZIP archives that each contain one CSV file with a header row.

Spark has no native ZIP support, so archives are extracted on the executors in bounded batches of records.
"""

import csv
import io
import itertools
import lzma
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from staylens.functions.sql import quoted, text
from staylens.session import ensure_min_partitions
from staylens.storage import materialise

_BATCH_LINES = 10_000
_READ_CHUNK_SIZE = 1 << 20
# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_archive_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read ZIP files from a path, folder or glob as ``archive_id`` (the file path) and ``zip_bytes``."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .selectExpr("path AS archive_id", "content AS zip_bytes")
    )


def read_archive_headers(archives: DataFrame) -> DataFrame:
    """Return each ``archive_id`` with its CSV ``header``, which is empty if missing or unreadable."""

    @arrow_udf("array<string>")
    def extract_header(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_validate_archive(content.as_py(), [])[1] for content in contents],
            pa.list_(pa.string()),
        )

    return archives.select("archive_id", extract_header("zip_bytes").alias("header"))


class UnpackedArchives:
    """Records extracted from archives whose CSV header must match ``columns`` exactly, in any order.

    ``records`` has one ``status`` row per archive, plus one row per CSV record of each ``ok`` archive,
    numbered by ``line_no``. An invalid archive yields no CSV records and does not affect the others.
    """

    def __init__(self, archives: DataFrame, columns: Sequence[str]):
        columns = list(columns)

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                records = (
                    (archive_id, *record)
                    for archive_id, content in zip(
                        batch["archive_id"].to_pylist(), batch["zip_bytes"]
                    )
                    for record in _iter_archive_records(content.as_py(), columns)
                )
                for chunk in itertools.batched(records, _BATCH_LINES):
                    yield _to_record_batch(chunk, batch["archive_id"].type, columns)

        id_type = archives.schema["archive_id"].dataType.simpleString()
        columns_ddl = "".join(f", {quoted(name)} string" for name in columns)
        self.records = ensure_min_partitions(
            archives.select("archive_id", "zip_bytes")
        ).mapInArrow(
            unpack,
            f"archive_id {id_type}, status string, line_no bigint, loose_fields array<string>{columns_ddl}",
        )

    def materialised(self) -> Self:
        """Checkpoint the records so that multiple outputs share a single extraction."""
        self.records = materialise(self.records)
        return self

    def lines(self) -> DataFrame:
        """Return records with the expected field count, as string columns. Empty fields are null."""
        return self.records.filter("line_no IS NOT NULL AND loose_fields IS NULL").drop(
            "status", "loose_fields"
        )

    def malformed(self) -> DataFrame:
        malformed_df = self.records.filter("loose_fields IS NOT NULL")
        return malformed_df.selectExpr(
            "archive_id",
            "line_no",
            "loose_fields AS fields",
            "'wrong field count' AS reason",
        )

    def skipped(self) -> DataFrame:
        return self.records.filter("status != 'ok'").selectExpr(
            "archive_id", "status AS reason"
        )

    def audit(self, **value_counts: tuple[str, str]) -> DataFrame:
        """Return status and line counts per archive. ``name=(column, value)`` adds a count of matching lines."""
        counts = {
            "line_count": "count(line_no)",
            "malformed_count": "count(loose_fields)",
        }
        for name, (column, value) in value_counts.items():
            counts[name] = f"count_if({quoted(column)} = {text(value)})"
        return self.records.groupBy("archive_id", "status").agg(
            *(
                expr(f"IF(status = 'ok', {count}, NULL) AS {name}")
                for name, count in counts.items()
            )
        )


def _iter_archive_records(content: bytes | None, columns: list[str]) -> Iterator[tuple]:
    """Yield (status, line number, malformed fields, valid fields in ``columns`` order), starting with a status row."""
    status, header = _validate_archive(content, columns)
    empty_fields = [""] * len(columns)
    yield status, None, None, empty_fields
    if status != "ok":
        return
    column_indices = [header.index(name) for name in columns]
    with zipfile.ZipFile(io.BytesIO(content)) as archive, _open_text(archive) as stream:
        records = filter(None, itertools.islice(csv.reader(stream), 1, None))
        for line_no, fields in enumerate(records, start=1):
            if len(fields) == len(column_indices):
                yield status, line_no, None, [fields[index] for index in column_indices]
            else:
                yield status, line_no, fields, empty_fields


def _to_record_batch(
    records: Sequence[tuple], id_type: pa.DataType, columns: list[str]
) -> pa.RecordBatch:
    dtypes = [
        id_type,
        pa.string(),
        pa.int64(),
        pa.list_(pa.string()),
        pa.list_(pa.string()),
    ]
    *metadata, valid_fields = (
        pa.array(values, dtype) for values, dtype in zip(zip(*records), dtypes)
    )
    fields = (pc.list_element(valid_fields, index) for index in range(len(columns)))
    data_arrays = [pc.if_else(pc.equal(field, ""), None, field) for field in fields]
    return pa.record_batch(
        [*metadata, *data_arrays],
        ["archive_id", "status", "line_no", "loose_fields", *columns],
    )


def _validate_archive(
    content: bytes | None, columns: list[str]
) -> tuple[str, list[str]]:
    """Return the status and header, reading to EOF to detect trailing corruption before any record is emitted."""
    csv.field_size_limit(sys.maxsize)
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        if len(_list_file_entries(archive)) != 1:
            return "unreadable" if archive.testzip() else "not_one_file", []
        try:
            with _open_text(archive) as stream:
                header = next(csv.reader(stream), [])
                while stream.read(_READ_CHUNK_SIZE):
                    pass
        except UnicodeDecodeError:
            return "unreadable" if archive.testzip() else "bad_header", []
    except _CORRUPT_ARCHIVE_ERRORS:
        return "unreadable", []
    return "ok" if sorted(header) == sorted(columns) else "bad_header", header


def _list_file_entries(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [entry for entry in archive.infolist() if not entry.is_dir()]


def _open_text(archive: zipfile.ZipFile) -> io.TextIOWrapper:
    return io.TextIOWrapper(
        archive.open(_list_file_entries(archive)[0]), encoding="utf-8-sig", newline=""
    )
