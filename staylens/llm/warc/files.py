"""Read and write WARC files through Spark, so that any file system Spark supports can be used."""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring

from staylens.llm.warc.records import GZIP_MAGIC, RECORD_END, Message
from staylens.storage import resolve_current_version, publish

_BATCH_BYTES = 8 << 20
_MAX_RECORD_BYTES = (1 << 31) - (1 << 20)


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read plain or gzipped WARC files into (``path``, ``record``) rows. Each file is streamed by a single task.

    For a corrupt file, the last row holds the readable part of the bad record, which ``derive_records`` reports.
    """

    def split_records(
        file_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in file_batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for records in _batch_records(iter_records(content.as_buffer())):
                    yield pa.record_batch(
                        {"path": [path] * len(records), "record": records}
                    )

    files = spark.read.format("binaryFile").load(
        resolve_current_version(spark, location)
    )
    return files.select("path", "content").mapInArrow(
        split_records, "path string, record binary"
    )


def write_warc(records: DataFrame, output_dir: str) -> str:
    """Publish non-null ``record`` values as gzipped WARC files, one per partition, and return their directory."""
    # Strip the record terminator: Spark's text writer copies the bytes unchanged and re-adds it as the line separator.
    stripped_record = substring("record", 1, F.length("record") - len(RECORD_END)).cast(
        "string"
    )
    writer = records.filter("record IS NOT NULL").select(stripped_record).write
    return publish(
        records.sparkSession,
        output_dir,
        lambda path: writer.text(path, "gzip", RECORD_END.decode()),
    )


def iter_records(content: bytes | pa.Buffer) -> Iterator[bytes]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    header = bytearray()
    try:
        while line := stream.readline():
            if line.strip():
                header += line
            elif header:
                length = Message.parse(bytes(header)).declared_length()
                if length is None or length > _MAX_RECORD_BYTES:
                    break
                block = stream.read(length)
                yield b"".join(
                    [header, line, block, RECORD_END if len(block) == length else b""]
                )
                header.clear()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield bytes(header)
    else:
        if header:
            yield bytes(header)


def _batch_records(records: Iterable[bytes]) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record)
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
