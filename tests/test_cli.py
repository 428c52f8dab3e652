import pytest

from staylens import cli
from staylens.sources.tables import load
from staylens.streaming.runner import Pace
from staylens.streaming.tracking import daily_confusion_table


def test_streaming_job_processes_available_data_and_stops(spark, small_data, tmp_path):
    load(spark, small_data, "past_scores").write.parquet(f"{tmp_path}/source")
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("source", "output", "progress")
    ]
    cli.main(["track-daily-confusion", *path_args], spark)
    assert not daily_confusion_table(f"{tmp_path}/output").read(spark).isEmpty()


def test_options_are_parsed_to_expected_types():
    parse_args = cli.build_parser().parse_args
    assert parse_args(
        ["train-stack", "--clean-csv=a", "--output=b", '--settings={"forest": {}}']
    ).settings == {"forest": {}}
    streaming_args = parse_args(
        [
            "track-customers",
            "--source=a",
            "--output=b",
            "--progress=c",
            "--interval=5 seconds",
        ]
    )
    assert streaming_args.pace == Pace("5 seconds")
    assert parse_args(
        ["clean-archives", "--archives=a", "--output=b", "--zip-files"]
    ).zip_files
