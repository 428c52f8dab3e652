import gc
import pickle

from staylens.ml.blocks import Blocks


def test_scan_freezes_gc_on_workers_but_not_on_driver(spark):
    initial_freeze_count = gc.get_freeze_count()
    with Blocks.of(spark.range(0, 100, numPartitions=2)) as blocks:
        assert blocks.reduce(lambda block: gc.get_freeze_count(), min) > 10_000
        assert blocks.reduce(lambda block: block["id"].sum()) == sum(range(100))
    assert gc.get_freeze_count() < initial_freeze_count + 10_000


def test_scan_does_not_load_whole_partition_into_worker_memory(spark, monkeypatch):
    def iter_batch_sizes(batches):
        for batch in batches:
            for value in batch.column("packed"):
                unpacked = pickle.loads(value.as_buffer())
                yield batch.nbytes if isinstance(unpacked, dict) else unpacked

    monkeypatch.setattr("staylens.ml.blocks.unpack", iter_batch_sizes)
    df = spark.range(0, 100_000, numPartitions=1).selectExpr(
        "array_repeat(double(id), 36) AS points"
    )
    with Blocks.of(df) as blocks:
        assert blocks.reduce(int, max) < 8 << 20
