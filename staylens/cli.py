"""Command-line interface: ``python -m staylens <job> --<location> ...``."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import (
    cleaning,
    evaluation,
    profiling,
    scoring,
    segmentation,
    training,
)
from staylens.session import get_session
from staylens.streaming import tracking
from staylens.streaming.runner import Pace
from staylens.streaming.scoring import serve_requests
from staylens.streaming.segments import track_segments

JOBS = (
    cleaning.clean_export,
    cleaning.clean_archives,
    cleaning.clean_raw_files,
    cleaning.list_export_faults,
    cleaning.upsert_customers,
    profiling.profile_customers,
    profiling.encode_dummies,
    segmentation.segment_customers,
    training.train_from_export,
    training.train_stack,
    training.tune_classifier,
    training.tune_and_stack,
    training.refresh_model,
    evaluation.evaluate_scores,
    scoring.build_requests,
    scoring.score_customers,
    scoring.score_requests,
    serve_requests,
    tracking.track_customers,
    tracking.track_latest_scores,
    tracking.track_daily_confusion,
    track_segments,
)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="staylens", description="Customer-retention analytics on Apache Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        doc = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for param in list(inspect.signature(job).parameters.values())[1:]:
            option = "--" + param.name.replace("_", "-")
            if param.annotation is str:
                subparser.add_argument(option, required=True)
            elif param.annotation is bool:
                subparser.add_argument(option, action="store_true")
            elif param.annotation is Pace:
                help_text = "time between batches, such as '10 seconds'; without it the job stops once it has caught up"
                subparser.add_argument(
                    "--interval",
                    dest="pace",
                    metavar="TIME",
                    type=Pace,
                    default=Pace(),
                    help=help_text,
                )
            else:
                subparser.add_argument(option, type=json.loads, metavar="JSON")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    session = spark or get_session(master)
    try:
        result = job(session, **options)
        if isinstance(result, DataFrame):
            result.show()
        else:
            result.awaitTermination()
    finally:
        if spark is None:
            session.stop()
