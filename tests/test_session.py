from contextlib import ExitStack

from staylens.session import with_settings

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_setting_is_restored_only_after_last_overlapping_context_exits(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_KEY, None)
    with ExitStack() as first, ExitStack() as second:
        for stack in (first, second):
            stack.enter_context(with_settings(spark, {SHUFFLE_CLEANUP_KEY: "true"}))
        first.close()
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) == original_value


def test_nested_context_restores_outer_value(spark):
    with with_settings(spark, {SHUFFLE_CLEANUP_KEY: "true"}):
        with with_settings(spark, {SHUFFLE_CLEANUP_KEY: "false"}):
            assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
