import csv
import io
import json
import random
import re
import zipfile
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from staylens import storage
from staylens.plans.cleaning import clean_archives
from staylens.queries.cleaning import archive_audit, clean_archives_job
from staylens.queries.evaluation import gain_and_lift
from staylens.schema import CATEGORICAL_COLUMNS, CUSTOMER_COLUMNS, KEY
from staylens.sources.archives import UnpackedArchives
from staylens.sources.tables import load, read_table, create_small_table, write_table
from tests.support import assert_same_rows


def test_interrupted_write_preserves_previous_output(spark, tmp_path):
    def write_then_fail(path):
        spark.range(2).write.parquet(path)
        raise InterruptedError

    write_table(spark.range(1), str(tmp_path))
    with pytest.raises(InterruptedError):
        storage.publish(spark, str(tmp_path), write_then_fail)
    assert read_table(spark, str(tmp_path)).count() == 1
    write_table(spark.range(3), str(tmp_path))
    assert read_table(spark, str(tmp_path)).count() == 3


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, small_data):
    plan = (
        gain_and_lift(spark, small_data)._jdf.queryExecution().executedPlan().toString()
    )
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<model_name:string,probability:double,churn:boolean>"
    }
    assert "PushedFilters: [IsNotNull(churn), IsNotNull(probability)]" in plan


def test_missing_input_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        clean_archives(spark, f"{tmp_path}/absent", f"{tmp_path}/output")


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in storage.scratch_folder(spark)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(cluster_session)


def make_zip(*contents: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.mkdir("upload")
        for index, content in enumerate(contents):
            archive.writestr(f"upload/{index}.csv", content)
    return buffer.getvalue()


def test_archives_are_validated_independently(spark):
    # The corruption in these archives is synthetic.
    valid_csv = '\ufeffb,a\r\n" ","x\r\ny"\r\n\r\n,"q""q"\r\n1,2,3\r\n4\r\n'.encode()
    archives = {
        "sound": (make_zip(valid_csv), "ok", 4, 2, 1),
        "long": (make_zip(b"a,b\n" + b"1,2\n" * 25_000), "ok", 25_000, 0, 0),
        "no lines": (make_zip(b"a,b"), "ok", 0, 0, 0),
        "null": (None, "unreadable"),
        "plain": (valid_csv, "unreadable"),
        "cut off": (make_zip(valid_csv)[:-30], "unreadable"),
        "altered": (make_zip(valid_csv).replace(b"1,2,3", b"1,2,4"), "unreadable"),
        "two files": (make_zip(valid_csv, valid_csv), "not_one_file"),
        "no file": (make_zip(), "not_one_file"),
        "empty file": (make_zip(b""), "bad_header"),
        "column twice": (make_zip(b"a,b,b\n"), "bad_header"),
        "not UTF-8": (
            make_zip(b"a,b\n" + b"1,2\n" * 9_000 + b"\xe9,1\n"),
            "bad_header",
        ),
    }
    uploads = [(name, case[0]) for name, case in archives.items()]
    uploads_df = create_small_table(
        spark, uploads, "archive_id string, zip_bytes binary"
    )
    unpacked = UnpackedArchives(uploads_df, ["a", "b"])
    expected = [
        (name, *case[1:], None, None, None)[:5] for name, case in archives.items()
    ]
    assert_same_rows(unpacked.audit(blanks=("b", " ")), expected)
    lines_df = unpacked.lines().filter("archive_id != 'long'")
    assert_same_rows(lines_df, [("sound", 1, "x\r\ny", " "), ("sound", 2, 'q"q', None)])


def cleaned_by_hand(line: dict) -> tuple | None:
    def parse_field(name: str, raw: str):
        if name == KEY:
            return re.fullmatch("(?s).+", raw)[0]
        raw = re.sub("(?s)^No .+", "No", raw)
        if not raw or name in CATEGORICAL_COLUMNS:
            return raw or None
        if name == "tenure":
            return int(re.fullmatch("-?[0-9]+", raw)[0])
        if name.endswith("_charges"):
            return (
                0.0
                if (name, raw) == ("total_charges", " ")
                else float(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", raw)[0])
            )
        return (
            {"1": True, "0": False}
            if name == "senior_citizen"
            else {"Yes": True, "No": False}
        )[raw]

    try:
        return tuple(parse_field(name, line[name]) for name in CUSTOMER_COLUMNS)
    except (KeyError, TypeError):
        return None


def test_archive_cleaning_matches_reference_for_table_and_file_inputs(
    spark, data, tmp_path
):
    lines, expected_audit = [], []
    for upload in pq.read_table(f"{data}/export_archives.parquet").to_pylist():
        path = tmp_path / f"{upload['archive_id']}.zip"
        path.write_bytes(upload["zip_bytes"] or b"")
        if (
            zipfile.is_zipfile(path)
            and len(names := zipfile.ZipFile(path).namelist()) == 1
        ):
            text = zipfile.ZipFile(path).read(names[0]).decode("utf-8-sig")
            header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
            if sorted(header) == sorted(CUSTOMER_COLUMNS):
                well_formed = [
                    dict(zip(header, record))
                    for record in records
                    if len(record) == len(header)
                ]
                blank_count = sum(line["total_charges"] == " " for line in well_formed)
                expected_audit.append(
                    (
                        upload["archive_id"],
                        "ok",
                        len(records),
                        len(records) - len(well_formed),
                        blank_count,
                    )
                )
                lines += well_formed
    expected = list(filter(None, map(cleaned_by_hand, lines)))
    assert_same_rows(archive_audit(spark, data).filter("status = 'ok'"), expected_audit)
    assert_same_rows(clean_archives_job(spark, data), expected)
    assert_same_rows(
        clean_archives(
            spark, f"{tmp_path}/*.zip", f"{tmp_path}/output", zip_files=True
        ),
        expected,
    )
    assert read_table(
        spark, f"{tmp_path}/output/quarantine/rejected_lines"
    ).count() == len(lines) - len(expected)
