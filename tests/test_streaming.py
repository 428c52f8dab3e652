import json

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from staylens.operators.cleaning import ParsedLines
from staylens.sources.tables import load, read_table, create_small_table
from staylens.streaming import runner, tracking
from staylens.streaming.keyed_table import KeyedTable
from staylens.streaming.runner import Pace
from tests.support import assert_same_rows


@pytest.fixture
def run_with_crash(spark, tmp_path, monkeypatch):
    """Run a job over three files, crash it between writing and committing the second micro-batch, then restart it."""

    def run(module, job, source_df, **job_kwargs) -> str:
        def start_with_failure(stream_df, write_batch, *args):
            def write_then_fail(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                if batch_id == 1:
                    raise InterruptedError("made-up crash")

            return runner.start(stream_df, write_then_fail, *args)

        source_df.repartition(3).write.parquet(f"{tmp_path}/source")
        job_kwargs |= {
            name: f"{tmp_path}/{name}" for name in ("source", "output", "progress")
        }
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            patch.setattr(module, "start", start_with_failure)
            job(spark, pace=Pace(files_per_batch=1), **job_kwargs).awaitTermination()
        job(spark, pace=Pace(files_per_batch=1), **job_kwargs).awaitTermination()
        return job_kwargs["output"]

    return run


def test_customer_and_quarantine_tables_recover_after_crash(
    spark, awkward_data, run_with_crash
):
    parsed = ParsedLines(load(spark, awkward_data, "subscriber_exports"))
    output_path = run_with_crash(tracking, tracking.track_customers, parsed.lines)
    assert_same_rows(
        tracking.customer_table(output_path).read(spark).drop("exported_at", "line_id"),
        parsed.latest(),
    )
    quarantined_df = (
        tracking.quarantine_table(output_path).read(spark).select("line_id", "reason")
    )
    assert_same_rows(
        quarantined_df, parsed.rejected().select("line_id", "reason").distinct()
    )


def test_upserts_are_consistent_across_snapshots(spark, tmp_path):
    table = KeyedTable(str(tmp_path), ["id"], batches_per_snapshot=2)
    expected = {}
    for batch_id, changes in enumerate(
        [{"a": 1, None: 1}, {"a": 2, "b": 2}, {None: 3, "b": None}, {}, {"c": 5}]
    ):
        table.upsert(
            create_small_table(spark, changes.items(), "id string, value int"), batch_id
        )
        expected |= changes
        assert_same_rows(table.read(spark), list(expected.items()))
