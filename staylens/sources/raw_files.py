"""Read raw CSV files, plain or zipped, whose headers may differ."""

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import first

from staylens.functions.sql import quoted
from staylens.sources.archives import UnpackedArchives, read_archive_headers
from staylens.sources.csv_files import MALFORMED, parse_header, read_texts
from staylens.storage import stage


class RawFiles(NamedTuple):
    """Well-formed records as string columns, plus the ``path``, ``content`` and ``reason`` of rejected input."""

    lines: DataFrame | None
    unreadable: DataFrame


def read_raw_files(
    spark: SparkSession, location: str, key: str, single_line_records: bool = False
) -> RawFiles:
    """Read a file, folder or glob. Each ``*.zip`` file must contain one CSV; all other files are read as CSV.

    Columns are matched by name. Missing columns and empty fields are null. Every header must include ``key``.
    """
    paths = spark.read.format("binaryFile").load(location).inputFiles()
    zip_paths = [path for path in paths if path.lower().endswith(".zip")]
    csv_paths = [path for path in paths if not path.lower().endswith(".zip")]
    groups = [
        *_read_csv_groups(spark, csv_paths, single_line_records),
        *_read_zip_groups(spark, zip_paths),
    ]
    readable_dfs = [group.lines for group in groups if group.lines is not None]
    if not readable_dfs:
        raise FileNotFoundError(f"There is no readable CSV at {location}.")
    if headers_missing_key := [
        df.columns for df in readable_dfs if key not in df.columns
    ]:
        raise ValueError(
            f"The key {key} is missing from the header {', '.join(headers_missing_key[0])}."
        )
    df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), readable_dfs)
    return RawFiles(df, reduce(DataFrame.union, (group.unreadable for group in groups)))


def _read_csv_groups(
    spark: SparkSession, paths: list[str], single_line_records: bool
) -> Iterator[RawFiles]:
    """Read CSV files grouped by header line, because Spark applies one header to all files in a single read."""
    if not paths:
        return
    first_blocks = spark.read.text(list(map(_uri_to_glob, paths)), lineSep="\n").filter(
        "_metadata.file_block_start = 0"
    )
    paths_by_header = defaultdict(list)
    for path, header_line in (
        first_blocks.groupBy("_metadata.file_path").agg(first("value")).collect()
    ):
        paths_by_header[header_line].append(_uri_to_glob(path))
    for header_line, group_paths in sorted(paths_by_header.items()):
        records_df = stage(
            read_texts(
                spark, group_paths, *parse_header(header_line), single_line_records
            )
        )
        malformed_df = records_df.filter(f"{MALFORMED} IS NOT NULL")
        yield RawFiles(
            records_df.filter(f"{MALFORMED} IS NULL").drop(MALFORMED),
            malformed_df.selectExpr(f"{MALFORMED}.*", "'wrong field count' AS reason"),
        )


def _read_zip_groups(spark: SparkSession, paths: list[str]) -> Iterator[RawFiles]:
    if not paths:
        return

    def read_archives(archive_paths: list[str]) -> DataFrame:
        files_df = spark.read.format("binaryFile").load(
            list(map(_uri_to_glob, archive_paths))
        )
        return files_df.selectExpr(
            "_metadata.file_path AS archive_id", "content AS zip_bytes"
        )

    paths_by_header = defaultdict(list)
    for path, header in read_archive_headers(read_archives(paths)).collect():
        paths_by_header[tuple(header)].append(path)
    for header, group_paths in sorted(paths_by_header.items()):
        unpacked = UnpackedArchives(read_archives(group_paths), header).materialised()
        skipped_df = unpacked.skipped().selectExpr(
            "archive_id AS path", "string(NULL) AS content", "reason"
        )
        malformed_df = unpacked.malformed().selectExpr(
            "archive_id", "array_join(fields, ',')", "reason"
        )
        yield RawFiles(
            unpacked.lines().select(*map(quoted, header)) if header else None,
            skipped_df.union(malformed_df),
        )


def _uri_to_glob(address: str) -> str:
    """Decode a file URI and escape glob characters, since Spark reports URIs but reads paths as glob patterns."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(address))
